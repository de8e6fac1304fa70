"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before kept and decides on all of
them.  Stages are written as Parquet and read again, so a lost executor repeats
one stage at most.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm.decontamination import find_passages
from filmgrid.llm.mixing import mix_sources
from filmgrid.llm.quality import quality_model, statistics
from filmgrid.llm.similar_documents import similar_groups
from filmgrid.llm.token_files import pack_documents
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learnt from the ``labels`` table, rejects."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score_column(statistics(F.col("text"))) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows without an id have no place in a group and stay.  Of rows that share an id
    those with different texts stay together, and one of those with equal texts stays.
    """
    first = similar_groups(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionAll(docs.where("doc_id IS NULL"))


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the ``benchmark`` table."""
    seen = find_passages(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(seen, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document is taken as often as the mix takes its words, a part of it
    counting as the whole from one half on.  Rows that share an id, or have none, are
    taken as often as the one of them taken most.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max(copies).alias("copies")).where("copies > 0")
    repeated = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    return repeated.select(F.explode(F.array_repeat(F.struct("d.*"), F.col("t.copies"))).alias("taken")).select("taken.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as packed token files; returns each document's place and checksum in them."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_distinct),
    ("benchmark passages", keep_unseen),
    ("source mix", mix),
    ("token files", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
