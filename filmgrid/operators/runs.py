"""Results of single fetch runs: each run's films, from its key list to its clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.functions import money_sum
from filmgrid.operators.cleaning import best_per_key, clean_values, valid_released
from filmgrid.operators.fetch_log import OK
from filmgrid.operators.flatten import flatten_documents

RUN_COLUMNS = ("run_id", *S.CLEAN_COLUMNS)


def run_documents(landed: DataFrame, attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``run_id`` and ``doc_id`` of the readable documents that each run's successful requests brought.

    Documents loaded in bulk, without an attempt, belong to no run.
    """
    fetched = attempts.where("http_status = 200").select("attempt_id", "request_id").distinct()
    successful = outcomes.where(F.col("outcome") == OK).select("request_id", "run_id")
    readable = landed.where("reason IS NULL AND attempt_id IS NOT NULL")
    return readable.select("attempt_id", "doc_id").join(fetched, "attempt_id").join(successful, "request_id").select("run_id", "doc_id")


def run_clean_movies(landed: DataFrame, attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The clean film table of every run, each built from that run's documents alone.

    A film fetched by two runs is in both tables, with each run's own values.
    """
    parsed = landed.where("reason IS NULL").select(*S.PARSED_COLUMNS)
    values = valid_released(clean_values(flatten_documents(parsed)))
    order = [F.col("vote_count").desc_nulls_last(), F.col("fetched_at").desc(), F.col("doc_id").desc()]
    of_runs = values.join(run_documents(landed, attempts, outcomes), "doc_id")
    return best_per_key(of_runs, ["run_id", "id"], order).select(*RUN_COLUMNS)


def run_results(outcomes: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per run: keys requested and fetched, whether results were written, and its clean table in brief."""
    requests = outcomes.groupBy("run_id").agg(
        F.count("*").alias("requested"), F.count_if(F.col("outcome") == OK).alias("successful")
    )
    best = F.min(F.when(F.col("revenue_musd").isNotNull(), F.struct(-F.col("revenue_musd"), F.col("id"))))
    tables = clean.groupBy("run_id").agg(
        F.count("*").alias("clean_films"), money_sum("revenue_musd").alias("total_revenue_musd"), best["id"].alias("top_film_id")
    )
    return requests.join(tables, "run_id", "left").select(
        "run_id",
        "requested",
        "successful",
        (F.col("successful") > 0).alias("results_written"),
        F.coalesce("clean_films", F.lit(0)).alias("clean_films"),
        "total_revenue_musd",
        "top_film_id",
    )
