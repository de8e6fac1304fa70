"""Mixing the sources of a corpus to target weights.

Each source gets a share of the words to train on.  A source that is asked for
more than it holds repeats as a whole first; the rest of its share is drawn as
a weighted sample without replacement: a document's key is u ** (1 / quality)
with u uniform in (0, 1), and the largest keys are taken until the budget of
words is spent.  The document on which the budget ends is taken in part.

Keys are dealt into ``CELLS`` cells, none of which can hold more than
``10 / CELLS`` of a source's documents, good or bad.  Sums per source and cell are
small, so a source of any size is ranked cell by cell, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1 << 14


def text_quality(text: Column, words: Column) -> Column:
    """Weight of a document in the draw, 0.1 to 1: highest where words have about 6 characters."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.1), 1 / (1 + F.abs(F.ln(F.greatest(mean, F.lit(0.1)) / 6.5))))


def uniform(doc_id: Column, seed: int) -> Column:
    """A number in (0, 1) that depends only on the document's id and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5) / float(1 << 52)


def cell_of(key: Column) -> Column:
    """The cell of a key, 0 for the largest keys.

    Keys of documents of quality q lie below k with probability k ** q.  Cells are
    equal steps of the mean of that over q = 0.1, 0.2 ... 1, so low-quality
    documents, whose keys crowd near 0, spread over the cells like all others.
    """
    below = sum(F.pow(key, F.lit(q / 10)) for q in range(1, 11)) / 10
    return F.least(F.floor((1 - below) * CELLS), F.lit(CELLS - 1)).cast("int")


def source_targets(sources: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Adds ``target`` to sources (``source``, ``source_size``): words to take from each.

    Sources in order (null last) have the given weights in turn.  Targets share
    the total size by weight, but none exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight.  That is the level at
    which min(level * weight, limit) adds up to the total: with sources ordered
    by limit / weight, those before some place are at their limit.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * most_epochs
    return (
        sources.withColumn("weight", F.get(listed, F.pmod(place, F.lit(len(weights))).cast("int")))
        .withColumn("ratio", limit / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_ratio), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))),
        )
        .withColumn(
            "level", F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                              F.when(F.col("level") <= F.col("ratio"), F.col("ratio"))).over(everything)
        )
        .select("source", "source_size",
                F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit).cast("double").alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
    id_column: str = "doc_id",
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs the id column, ``text`` and ``source``.  Returns one row per
    input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from its source) and ``taken`` (words taken, repeats counted).  What
    a source gives adds up to its rounded target.  A null text has size 0, a
    null source is a source of its own, equal rows are drawn one by one, and an
    empty table gives an empty result.  Reruns take the same words.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_column).alias("doc_id"), "source", "text", words.alias("size"))
    quality = text_quality(F.coalesce("text", F.lit("")), F.col("size"))
    draw = F.pow(uniform(F.col("doc_id"), seed), 1 / quality)
    sized = land(
        sized.select("doc_id", "source", "size", draw.alias("key"))
        .withColumn("cell", cell_of(F.col("key"))),
        "sized",
    )
    cells = sized.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("cell_start", F.coalesce(F.sum("cell_size").over(before), F.lit(0)))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, most_epochs)
    cells = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias("cell_source"), F.col("cell").alias("cell_no"), "cell_start", "source_size", "target"
    )
    same = F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_no"))
    in_cell = (
        Window.partitionBy("source", "cell")
        .orderBy(F.desc("key"), "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("start")
    return (
        sized.withColumn("in_cell", F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
        .join(cells, same)
        .withColumn("start", F.col("cell_start") + F.col("in_cell"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long").alias("taken"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all sources of the ``documents`` table of ``folder``."""
    return mix_sources(read_table(spark, folder, "documents"))
