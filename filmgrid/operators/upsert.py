"""Keeping the current film table up to date by merging newly landed documents.

The stored table carries each row's (fetched_at, doc_id); a row is replaced
only by one with a greater pair, so merging batches in any split and any
order, or merging a batch twice, ends in the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.operators.cleaning import best_per_key, valid_released
from filmgrid.workspace import staged

STORED_COLUMNS = S.CLEAN_COLUMNS + ("fetched_at", "doc_id")
PUBLISHED_COLUMNS = S.CLEAN_COLUMNS + ("fetched_at",)


def candidates(values: DataFrame) -> DataFrame:
    """Valid released rows of a batch of clean values, in the stored layout."""
    return valid_released(values).select(*STORED_COLUMNS)


def merge_latest(stored: DataFrame | None, values: DataFrame) -> DataFrame:
    """The stored table after merging one batch of clean values, by film id.

    Per id the row with the latest fetched_at, then highest doc_id, wins; a
    film whose new documents are all invalid keeps its stored row.
    """
    incoming = candidates(values)
    merged = incoming if stored is None else stored.select(*STORED_COLUMNS).unionByName(incoming)
    return best_per_key(merged, ["id"], [F.col("fetched_at").desc(), F.col("doc_id").desc()])


def published(stored: DataFrame) -> DataFrame:
    """The published current table: the 22 clean columns plus fetched_at."""
    return stored.select(*PUBLISHED_COLUMNS)


# The stored table is partitioned into this many hash buckets of id, so a
# batch rewrites only the buckets its films fall into.
BUCKETS = 64
BUCKET = "bucket"


# Rows per written file within a bucket.
ROWS_PER_FILE = 1_000_000


def _write_buckets(df: DataFrame, table_path: str, dynamic: bool) -> None:
    """Write rows into their bucket folders; small buckets share a task and large ones are split over several."""
    writer = df.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET).parquet(table_path)


def bucket_column(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def upsert_into(
    spark, table_path: str, values: DataFrame, buckets: int = BUCKETS, staging_root: str | None = None
) -> DataFrame:
    """Merge one batch of clean values into the stored table at ``table_path``, by film id.

    Only the buckets that the batch touches are read, merged and rewritten
    (dynamic partition overwrite); the others stay as they are.  The merged
    buckets are first landed in a staging folder, so the table is never read
    and overwritten by the same job.  Merging the same batch again changes
    nothing.  Returns the stored table.
    """
    order = [F.col("fetched_at").desc(), F.col("doc_id").desc()]
    newest = best_per_key(candidates(values), ["id"], order).withColumn(BUCKET, bucket_column(buckets))
    stored = stored_table(spark, table_path)
    if stored is None:
        _write_buckets(newest, table_path, dynamic=False)
        return spark.read.parquet(table_path)
    with staged(newest, "upsert_batch", staging_root) as incoming:
        # At most ``buckets`` small integers come back to the driver.
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return stored
        current = stored.where(F.col(BUCKET).isin(touched)).select(*STORED_COLUMNS, BUCKET)
        merged = best_per_key(current.unionByName(incoming), ["id"], order)
        with staged(merged, "upsert_staged", staging_root) as rows:
            _write_buckets(rows, table_path, dynamic=True)
    return spark.read.parquet(table_path)


def stored_table(spark, table_path: str) -> DataFrame | None:
    """The table at ``table_path``, or None where none or only an empty one was written; other errors are raised."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_by_key(
    spark,
    table_path: str,
    rows: DataFrame,
    key: str,
    buckets: int = BUCKETS,
    staging_root: str | None = None,
    bucket_by: str | None = None,
) -> None:
    """Replace the stored rows whose ``key`` appears in ``rows`` by ``rows``; keep every other row.

    The table is partitioned into hash buckets of ``bucket_by`` (the key by
    default; any column that a key's rows always share); only the touched
    buckets are read and rewritten (staged first, then dynamic partition
    overwrite).  Replaying the same rows changes nothing.
    """
    bucket = F.pmod(F.xxhash64(bucket_by or key), F.lit(buckets)).cast("int")
    stored = stored_table(spark, table_path)
    with staged(rows.withColumn(BUCKET, bucket), "replace_batch", staging_root) as incoming:
        if stored is None:
            _write_buckets(incoming, table_path, dynamic=False)
            return
        # At most ``buckets`` small integers come back to the driver.
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        kept = stored.where(F.col(BUCKET).isin(touched)).join(incoming.select(key), key, "left_anti")
        with staged(kept.unionByName(incoming.select(*kept.columns)), "replace_staged", staging_root) as merged:
            _write_buckets(merged, table_path, dynamic=True)
