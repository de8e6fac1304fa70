"""A quality classifier for documents.

A regularised quadratic discriminant over statistics of the text.  Each class is
a normal distribution of the statistics.  Its covariance is shrunk towards that
of all classes, and this towards a multiple of the identity, so rare classes and
constant statistics do no harm.  A score is the difference of two Mahalanobis
log densities, computed with the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm import words as W
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

#: Share of the pooled covariance in each class, and of the identity in the pooled one.
TO_POOLED = 0.2
TO_IDENTITY = 0.01

_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
#: Printable ASCII that is neither letter, digit, white space nor usual punctuation.
_SYMBOL = ~W.ALPHANUMERIC & (np.arange(256) > 32) & ~np.isin(np.arange(256), [ord(c) for c in ".,;:?'\"()-"])


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Shares on a scale that spreads values near 0 and 1."""
    return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Statistics of consecutive texts, a row each; all finite, also for texts without words."""
    words = W.find_words(data, offsets, W.SPACED)
    texts, n = len(offsets) - 1, np.diff(words.first)
    text = np.repeat(np.arange(texts), n)

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), offsets))

    def of_words(kind: np.ndarray) -> np.ndarray:
        return np.bincount(text[kind], minlength=texts)

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, of))
        new = np.ones(len(of), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
        return np.bincount(of[order][new], minlength=texts)

    letters = np.concatenate([[0], np.cumsum(W.ALPHANUMERIC[data])])
    solid = letters[words.ends] - letters[words.starts]
    length = words.ends - words.starts
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    runs, first = W.windows(words, 3)
    size = np.bincount(text, weights=length, minlength=texts)
    return np.column_stack([
        np.log1p(n),
        np.log1p(size / np.maximum(n, 1)),
        np.log1p(distinct(words.hashes, text)) / np.log(n + 2),
        _shares(distinct(runs, text[first]), np.maximum(n - 2, 0)),
        _shares(of_words(again), n),
        _shares(of_words(solid == 0), n),
        _shares(of_words(length <= 3), n),
        _shares(of_bytes(_UPPER), size),
        _shares(of_bytes(_DIGIT), size),
        _shares(of_bytes(_SYMBOL), size),
    ])


def _statistics_column(text: pa.Array) -> pa.Array:
    rows = [text_statistics(data, offsets) for _, _, data, offsets in W.slices(text)]
    return pa.array(list(np.concatenate(rows)) if rows else [], pa.list_(pa.float64()))


def statistics(text: Column) -> Column:
    """Statistics of a text column as an array of numbers."""
    return F.arrow_udf(_statistics_column, "array<double>")(text)


class QualityModel:
    """Two normal distributions of text statistics and their log odds."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                 to_pooled: float = TO_POOLED, to_identity: float = TO_IDENTITY):
        """From the rows, sums and sums of outer products of class 0 and class 1."""
        self.counts = counts
        width = sums.shape[1]
        means = sums / np.maximum(counts, 1)[:, None]
        scatter = products - np.einsum("k,ki,kj->kij", counts, means, means)
        pooled = scatter.sum(0) / max(counts.sum() - 2, 1)
        pooled = (1 - to_identity) * pooled + to_identity * (np.trace(pooled) / width + 1e-9) * np.eye(width)
        self.means, self.factors, self.offsets = means, [], []
        for k in (0, 1):
            own = scatter[k] / max(counts[k] - 1, 1)
            share = to_pooled if counts[k] > width else 1.0
            factor = np.linalg.cholesky((1 - share) * own + share * pooled)
            self.factors.append(np.linalg.inv(factor).T)
            self.offsets.append(np.log(counts[k] + 1) - np.log(np.diag(factor)).sum())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics; 0.5 for all without two classes to learn from."""
        if not self.counts.all():
            return np.full(len(rows), 0.5)
        density = [
            offset - 0.5 * (((rows - mean) @ factor) ** 2).sum(1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score_column(self, values: Column) -> Column:
        """Scores of a column of statistics."""
        def run(values: pa.Array) -> pa.Array:
            rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            return pa.array(self.score(rows) if len(rows) else [], pa.float64())

        return F.arrow_udf(run, "double")(values)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column(0).to_numpy()
        if len(label):
            rows = batch.column(1).flatten().to_numpy().reshape(len(label), -1)
            rows = np.column_stack([np.ones(len(rows)), rows])
            values = [(rows[label == k].T @ rows[label == k]).ravel() for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(values)], names=["label", "sums"])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from all rows with a ``label`` of 0 or 1 and ``statistics``.

    Tasks send sums only, so the driver gets a few hundred numbers whatever the
    size of the table.  Rows with another or no label are left out.
    """
    sums = (
        labelled.where("label IN (0, 1)")
        .select(F.col("label").cast("int"), "statistics")
        .mapInArrow(_moments, "label int, sums array<double>")
        .select("label", F.posexplode("sums").alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    width = 1 + text_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    table = np.zeros((2, width * width))
    table[sums["label"], sums["place"]] = sums["value"]
    table = table.reshape(2, width, width)
    return QualityModel(table[:, 0, 0], table[:, 0, 1:], table[:, 1:, 1:])


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) covers."""
    marked = docs.select("doc_id", statistics(F.col("text")).alias("statistics"))
    return fit_quality(marked.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Quality of every document by a model learnt from labelled ones that are not held out.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0
    to 1, higher is better) and ``predicted`` (1 from 0.5 on).  Null and empty
    texts are scored as texts without words.  Labels that are null or neither 0
    nor 1 are left out, a document with several labels counts once for each, and
    without labels of both classes every score is 0.5.
    """
    rows = land(
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    statistics(F.col("text")).alias("statistics")),
        "statistics",
    )
    known = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(rows.where("NOT held_out").join(known, "doc_id"))
    return rows.select("doc_id", "held_out", model.score_column(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` table of ``folder``, learnt from two thirds of its ``labels``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
