"""Whitening vectors: their leading directions of variation, each scaled to variance 1.

Entries become integers, so sums over all vectors are exact whatever the
partitions.  Vectors are centred before they are multiplied: first by the
integer part of the mean, which keeps the products exact, then by the rest.
The covariance has the size of one vector squared; its leading eigenvectors are
found on the driver by ``spectrum``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm.spectrum import leading_eigenpairs
from filmgrid.llm.vectors import dense, summed, whole_numbers, whole_vectors
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

COMPONENTS = 8
SCALE = 1024
SHIFT = 100_000

WHITENED = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>"


def covariance(vectors: DataFrame, sums: np.ndarray, n: int) -> np.ndarray:
    """Covariance of integer vectors (divisor ``n``) around their mean ``sums / n``."""
    width = len(sums)
    centre = sums // n
    upper = np.triu_indices(width)

    def totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        products = None
        for batch in batches:
            near = (whole_numbers(dense(batch.column("embedding"), width), SCALE, SHIFT) - centre).astype(float)
            products = near.T @ near if products is None else products + near.T @ near
        return None if products is None else products[upper]

    products = np.zeros((width, width))
    products[upper] = summed(vectors.select("embedding"), totals, "double")
    products = products + np.triu(products, 1).T
    rest = (sums % n) / n
    return products / n - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns per vector
    ``vec_id``, ``n`` (vectors in all), ``deviation`` (n * n times the squared
    distance from the mean, exact; null where it exceeds 64 bits), ``whitened``
    (its coordinates along the leading directions, by falling variance) and
    ``explained`` (each direction's share of all variance).  Rows whose vector
    is null or holds null or non-finite entries are left out; shorter vectors
    are filled up with zeros.  There are fewer directions than ``components``
    where vectors vary in fewer, and none where all are equal.  Repeated rows
    count each time; other columns are not read; an empty table gives an empty
    result.  Entries beyond 65,536 in size count as 65,536.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"), "embedding")
    n, width = whole.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not width:
        return spark.createDataFrame([], WHITENED)

    def totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        found = [whole_numbers(dense(b.column("embedding"), width), SCALE, SHIFT).sum(axis=0) for b in batches]
        return np.sum(found, axis=0) if found else None

    sums = summed(whole.select("embedding"), totals, "long")
    matrix = covariance(whole, sums, n)
    values, directions = leading_eigenpairs(matrix, components)
    explained = values / np.trace(matrix) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(dense(batch.column("embedding"), width), SCALE, SHIFT)
            centred = (x - sums // n) - (sums % n) / n
            coordinates = centred @ directions.T / np.sqrt(values)
            too_large = (centred**2).sum(axis=1) * float(n) ** 2 > 2.0**62
            deviation = np.where(too_large, 0, ((n * x - sums) ** 2).sum(axis=1))
            ends = pa.array(np.arange(len(x) + 1) * len(values), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(np.full(len(x), n)),
                    pa.array(deviation, mask=too_large),
                    pa.ListArray.from_arrays(ends, pa.array(coordinates.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, len(x)))),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained"],
            )

    return whole.mapInArrow(project, WHITENED)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry (0 without rows)."""
    size = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    pairs = [
        F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))
        for i in range(size)
        for j in range(i + 1)
    ]
    return whitened.agg(F.array_max(F.array(*pairs))).first()[0] if pairs else 0.0


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of the ``embeddings`` table of ``folder``, one row per vector and component."""
    found = land(whiten(read_table(spark, folder, "embeddings")), "whitened")
    error = F.lit(identity_error(found))
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        error.alias("identity_error"),
    )
