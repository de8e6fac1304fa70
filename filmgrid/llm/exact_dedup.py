"""Exact removal of copied documents.

Texts are compared by digest.  Every input partition reduces its rows to a
sorted run of distinct digests with the smallest document id of each; runs are
then merged in rounds, ``FAN_IN`` runs into one, until one run is left.  Each
round is spread over all tasks by digest, and a text that a third of all rows
share is one row of each run, so it never gathers in a task.  The answer goes
back the same way: to each run that held the text, and from the run to its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

#: Runs at most before the first round, and runs merged into one per round.
RUNS = 4096
FAN_IN = 64

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which documents are copies, and which one of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Null and empty texts are equal.  A null id counts as larger than any other.
    Of rows that repeat both text and id exactly one is kept.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    text = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    digests = land(
        text.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("proof"),
            F.monotonically_increasing_id().alias("row"),
            (F.spark_partition_id() % RUNS).alias("run"),
        ),
        "digests",
    )
    smallest = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first_runs = digests.groupBy("run", "digest", "proof").agg(
        F.min(smallest).alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    merged, runs = first_runs, RUNS
    while runs > 1:
        # A second hash is part of the key: only texts that agree in both are merged.
        runs = -(-runs // FAN_IN)
        merged = merged.groupBy((F.col("run") % runs).alias("run"), "digest", "proof").agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size")
        )
    answers = first_runs.select("run", "digest", "proof").join(merged.drop("run"), ["digest", "proof"])
    return digests.join(answers, ["run", "digest", "proof"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the ``documents`` table of ``folder``."""
    return find_copies(read_table(spark, folder, "documents"))
