"""Columns of vectors as whole numpy arrays, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers made from entries stay within this, so that sums of their squares fit in 64 bits.
LARGEST = 1 << 26


def whole_vectors(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and holds neither null nor infinite nor undefined entries, as doubles."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.where(finite).withColumn(column, F.col(column).cast("array<double>"))


def dense(column: pa.Array, width: int) -> np.ndarray:
    """A list column as one row per vector; vectors shorter than ``width`` are filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_numbers(vectors: np.ndarray, scale: int, shift: int = 0) -> np.ndarray:
    """floor(scale * x) + shift as 64-bit integers, kept within ``LARGEST``."""
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64) + shift


def summed(table: DataFrame, totals: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], kind: str) -> np.ndarray:
    """The sum over all tasks of one small array per task.

    ``totals`` turns a task's batches into a flat array of a length that does
    not depend on the number of rows, or None without rows.  ``kind`` is the
    element type, ``long`` or ``double``.  An empty table gives an empty array.
    """
    arrow = {"long": pa.int64(), "double": pa.float64()}[kind]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = totals(batches)
        if found is not None:
            values = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found, arrow))
            yield pa.RecordBatch.from_arrays([values], ["totals"])

    parts = table.mapInArrow(of_task, f"totals array<{kind}>").select(F.posexplode("totals").alias("place", "value"))
    places = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return places["value"].to_numpy()
