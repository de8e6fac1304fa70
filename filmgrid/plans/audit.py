"""Accounting for every landed row on its way to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.operators.cleaning import RELEASED


def cleaning_audit(docs: DataFrame, landed: DataFrame, values: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of counts: landed, distinct, rejected, parsed, invalid, unreleased, duplicates, clean.

    Each count is a scalar subquery over the table it describes; the landed
    table is already one row per doc_id, so no distinct count is needed.
    """
    has_id_title = F.col("id").isNotNull() & F.col("title").isNotNull() & (F.trim("title") != "")
    released = F.coalesce(F.col("status") == F.lit(RELEASED), F.lit(False))
    per_doc = values.agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(~has_id_title).alias("no_id_or_title"),
        F.count_if(has_id_title & ~released).alias("not_released"),
        F.count_if(has_id_title & released).alias("remaining"),
    )
    landed_rows = docs.select(F.count(F.lit(1))).scalar()
    distinct_docs = landed.select(F.count(F.lit(1))).scalar()
    rejected = landed.where(F.col("reason").isNotNull()).select(F.count(F.lit(1))).scalar()
    clean_films = clean.select(F.count(F.lit(1))).scalar()
    return per_doc.select(
        landed_rows.alias("landed_rows"),
        distinct_docs.alias("distinct_docs"),
        rejected.alias("rejected"),
        "parsed",
        "no_id_or_title",
        "not_released",
        (F.col("remaining") - clean_films).alias("duplicates_dropped"),
        clean_films.alias("clean_films"),
    )
