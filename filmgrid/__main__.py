"""Run the whole job on a folder of landed tables.

    python -m filmgrid LANDING_FOLDER OUTPUT_FOLDER
    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files filmgrid.zip \
        filmgrid/__main__.py LANDING_FOLDER OUTPUT_FOLDER

Cleans the landed documents, computes every analysis and chart table, writes
them as Parquet, CSV and JSON under OUTPUT_FOLDER and prints what was written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from filmgrid.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="filmgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("landing", help="folder with movie_docs, movie_requests and fetch_attempts (Parquet)")
    parser.add_argument("output", help="folder to write every result into")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("filmgrid").getOrCreate()
    report = jobs.full_run(spark, args.landing, args.output)
    report.orderBy("result", "format").show(200, truncate=False)


if __name__ == "__main__":
    main()
