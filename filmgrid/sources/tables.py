"""Reading the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmgrid import schema as S

_SCHEMAS = {
    "movie_docs": S.MOVIE_DOCS,
    "movie_requests": S.MOVIE_REQUESTS,
    "fetch_attempts": S.FETCH_ATTEMPTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def movie_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_docs")


def movie_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_requests")


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")
