"""Streaming jobs over arriving attempt rows and landed bodies.

Each job is a ``readStream`` -> per-batch transformation -> ``foreachBatch``
sink with a checkpoint folder, so a stopped job resumes where it left off.
The per-batch work is the same DataFrame code as the batch jobs, which keeps
the two paths in agreement by construction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmgrid import schema as S
from filmgrid.operators import fetch_log, history, upsert
from filmgrid.operators.cleaning import clean_values, require_id_title
from filmgrid.operators.flatten import flatten_documents
from filmgrid.sources import documents
from filmgrid.streaming.sinks import batch_folder, read_batches
from filmgrid.workspace import staged


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_to_end(stream: DataFrame, write, checkpoint: str, mode: str = "append") -> None:
    """Hand every batch available now to ``write``, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    # A stream keeps the settings it was started with.
    with documents.repeated_keys_allowed(stream.sparkSession):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------ landing bodies

_LANDED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("empty_object", T.BooleanType()),
        T.StructField("body", T.StringType()),
        *[f for f in S.PARSED_DOCUMENTS.fields if f.name not in ("doc_id", "movie_id", "fetched_at")],
    ]
)


def land_stream(docs_stream: DataFrame, folders: StreamFolders) -> None:
    """Parse arriving bodies batch by batch; append parsed rows and quarantined rows to their tables.

    Copies of a document (rows equal in doc_id) are dropped by the stream
    itself, with the seen doc_ids kept in the checkpointed state and no
    watermark, so a copy arriving in a later batch or after a restart is
    dropped and no late row is ever discarded.  Each batch is parsed once and
    written to folders named by its batch id (overwritten on replay), so the
    two tables are plain appends that readers scan without a shuffle.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = documents.parse_bodies(batch)
        with staged(parsed, "stream_batch", folders.table("_staging")) as landed:
            landed.where(F.col("reason").isNull()).write.mode("overwrite").parquet(
                batch_folder(folders.table("parsed"), batch_id)
            )
            landed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                batch_folder(folders.table("quarantine"), batch_id)
            )

    run_to_end(docs_stream.dropDuplicates(["doc_id"]), write, folders.checkpoint)


def parsed_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The parsed table so far: one row per doc_id."""
    return documents.load_documents(read_batches(spark, folders.table("parsed"), _LANDED_SCHEMA))


def quarantine_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The quarantine so far: one row per doc_id."""
    return documents.rejected_documents(read_batches(spark, folders.table("quarantine"), _LANDED_SCHEMA))


def landed_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Parsed and quarantined rows together."""
    return read_batches(spark, folders.table("parsed"), _LANDED_SCHEMA).unionByName(
        read_batches(spark, folders.table("quarantine"), _LANDED_SCHEMA)
    )


# ------------------------------------------------------------ current film table

def _batch_values(batch: DataFrame) -> DataFrame:
    parsed = documents.load_documents(documents.parse_bodies(batch))
    return clean_values(flatten_documents(parsed))


def latest_stream(docs_stream: DataFrame, folders: StreamFolders) -> None:
    """Upsert every batch's documents into the stored current film table, by id.

    The merge only replaces a stored row by a newer (fetched_at, doc_id), so
    a batch replayed after a restart changes nothing.
    """
    table = folders.table("latest_movies")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert_into(batch.sparkSession, table, _batch_values(batch), staging_root=folders.table("_staging"))

    run_to_end(docs_stream, merge, folders.checkpoint)


def latest_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current film table as stored by the stream."""
    try:
        return upsert.published(spark.read.parquet(folders.table("latest_movies")))
    except AnalysisException:
        return spark.createDataFrame([], upsert_schema())


def upsert_schema():
    return T.StructType([*S.CLEAN_MOVIES.fields, T.StructField("fetched_at", T.TimestampType())])


# ------------------------------------------------------------ film history

def history_stream(docs_stream: DataFrame, folders: StreamFolders) -> None:
    """Keep the dated versions of every film current, whatever the order in which documents arrive.

    The values that versions depend on are stored per document, in buckets of
    films.  A batch adds its documents and works out the versions of its films
    anew, so a late document takes its place by fetch time.  Replaying a batch
    changes nothing.
    """
    documents_path, versions_path, staging = (folders.table(t) for t in ("history_documents", "versions", "_staging"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = require_id_title(_batch_values(batch.dropDuplicates(["doc_id"]))).select(*S.HISTORY_INPUT.fieldNames())
        with staged(rows, "history_batch", staging) as arrived:
            films = arrived.select("id").distinct()
            # At most as many small integers as there are buckets.
            bucket = F.pmod(F.xxhash64("id"), F.lit(upsert.BUCKETS))
            touched = [r[0] for r in films.select(bucket).distinct().collect()]
            if not touched:
                return
            upsert.replace_by_key(spark, documents_path, arrived, "doc_id", staging_root=staging, bucket_by="id")
            stored = spark.read.parquet(documents_path).where(F.col(upsert.BUCKET).isin(touched))
            versions = history.film_history(stored.join(films, "id", "left_semi"))
            upsert.replace_by_key(spark, versions_path, versions, "id", staging_root=staging)

    run_to_end(docs_stream, write, folders.checkpoint)


def history_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The dated versions as stored by the stream."""
    stored = upsert.stored_table(spark, folders.table("versions"))
    if stored is None:
        return history.film_history(spark.createDataFrame([], S.HISTORY_INPUT))
    return stored.drop(upsert.BUCKET)


# ------------------------------------------------------------ fetch outcomes

def fetch_events(attempts_stream: DataFrame, docs_stream: DataFrame) -> DataFrame:
    """Attempt rows and landed bodies as one stream of small events."""
    attempts = attempts_stream.select(
        F.lit("attempt").alias("kind"),
        "attempt_id",
        "request_id",
        "attempt_no",
        "http_status",
        F.lit(None).cast("boolean").alias("body_ok"),
    )
    bodies = documents.parse_bodies(docs_stream.where(F.col("attempt_id").isNotNull())).select(
        F.lit("body").alias("kind"),
        "attempt_id",
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("int").alias("attempt_no"),
        F.lit(None).cast("int").alias("http_status"),
        (F.col("reason").isNull() & ~F.col("empty_object")).alias("body_ok"),
    )
    return attempts.unionByName(bodies)


def attempt_states(events: DataFrame) -> DataFrame:
    """Per attempt, its log fields merged with the quality of its landed body.

    A streaming aggregation keyed by attempt_id: the state holds one merged
    row per attempt, so an attempt and its body meet whichever arrives first,
    and repeated rows change nothing (every field is a maximum).
    """
    return events.groupBy("attempt_id").agg(
        F.max("request_id").alias("request_id"),
        F.max("attempt_no").alias("attempt_no"),
        F.max("http_status").alias("http_status"),
        F.max(F.col("kind") == "attempt").alias("logged"),
        F.max("body_ok").alias("body_ok"),
    )


def outcome_stream(
    attempts_stream: DataFrame, docs_stream: DataFrame, requests: DataFrame, folders: StreamFolders
) -> None:
    """Maintain per-request outcomes while attempts and bodies arrive.

    Each batch yields the attempts whose merged state changed; they replace
    their rows in an attempt table bucketed by request_id, and the outcomes of
    their requests are recomputed from the touched buckets only and replaced
    in the outcome table (bucketed the same way).
    """
    attempts_path = folders.table("attempts")
    outcomes_path = folders.table("outcomes")
    staging = folders.table("_staging")

    def write(changed: DataFrame, batch_id: int) -> None:
        # Used by several actions below; landed so that the stateful batch runs once.
        with staged(changed, "changed_attempts", staging) as landed:
            _merge_outcomes(landed.sparkSession, landed)

    def _merge_outcomes(spark, changed: DataFrame) -> None:
        logged = changed.where(F.col("logged"))
        upsert.replace_by_key(
            spark, attempts_path, logged, "attempt_id", staging_root=staging, bucket_by="request_id"
        )
        touched = logged.select("request_id").distinct()
        buckets = [r[0] for r in touched.select(F.pmod(F.xxhash64("request_id"), F.lit(upsert.BUCKETS))).distinct().collect()]
        if not buckets:
            return
        stored = spark.read.parquet(attempts_path).where(F.col(upsert.BUCKET).isin(buckets))
        mine = stored.join(touched, "request_id", "left_semi")
        recomputed = fetch_log.outcomes_from(
            requests.join(touched, "request_id", "left_semi"),
            mine.select("attempt_id", "request_id", "attempt_no", "http_status"),
            mine.select("attempt_id", "body_ok"),
        )
        upsert.replace_by_key(spark, outcomes_path, recomputed, "request_id", staging_root=staging)

    stream = attempt_states(fetch_events(attempts_stream, docs_stream))
    run_to_end(stream, write, folders.checkpoint, "update")


_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("last_status", T.IntegerType()),
    ]
)


def outcome_table(spark: SparkSession, requests: DataFrame, folders: StreamFolders) -> DataFrame:
    """Every request's outcome: the stored outcome, or the outcome of a request no event has touched."""
    try:
        stored = spark.read.parquet(folders.table("outcomes")).select(*_OUTCOME_SCHEMA.fieldNames())
    except AnalysisException:
        stored = spark.createDataFrame([], _OUTCOME_SCHEMA)
    untouched = requests.select("request_id", "run_id", "movie_id").join(stored.select("request_id"), "request_id", "left_anti")
    defaults = untouched.select(
        "request_id",
        "run_id",
        "movie_id",
        F.when(F.col("movie_id") <= 0, F.lit(fetch_log.INVALID_ID)).otherwise(F.lit(fetch_log.PENDING)).alias("outcome"),
        F.lit(0).alias("attempts"),
        F.lit(None).cast("int").alias("last_status"),
    )
    return stored.unionByName(defaults)
