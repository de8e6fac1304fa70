"""Exactly-once micro-batch sinks.

Every micro-batch is written to its own folder named by the batch id, with
overwrite.  Structured Streaming replays an uncommitted batch with the same
id and the same rows after a restart, so a replay rewrites the same folder
and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything written by a batch sink so far (an empty table before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)
