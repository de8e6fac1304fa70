"""Compressing vectors into short codes.

Vectors become integers and are cut into equal parts.  Each part has a codebook
of a few entries, and a vector is stored as the numbers of its nearest entries.
Codebooks are learnt on all vectors in rounds of assigning and averaging.

Integers repeat a lot within one dimension.  So vectors are stored once, in
blocks, as places in a dictionary of the distinct integers of each dimension.
Squared differences to the entries are then worked out once for each distinct
integer, and the distance of a part is a sum of values looked up by place.
Everything is exact, so codes depend neither on partitions nor on reruns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmgrid.llm.vectors import dense, summed, whole_numbers, whole_vectors
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

#: Entries (rows times dimensions) and rows of one stored block.
BLOCK_SIZE = 1 << 20
BLOCK_ROWS = 1 << 16
#: Copies of each label's sum, over which the rows of a frequent label are spread.
LABEL_COPIES = 64


def _blocks(batches: Iterator[pa.RecordBatch], width: int, label_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Vectors as places in per-dimension dictionaries, one row per block."""
    size = min(BLOCK_ROWS, max(1, BLOCK_SIZE // width))
    for batch in batches:
        for first in range(0, batch.num_rows, size):
            rows = batch.slice(first, size)
            values = whole_numbers(dense(rows.column("embedding"), width), SCALE)
            places = np.empty((width, len(values)), np.uint16)
            distinct = []
            for d in range(width):
                found, places[d] = np.unique(values[:, d], return_inverse=True)
                distinct.append(found)
            ends = np.cumsum([len(found) for found in distinct])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([rows.column("label").to_pylist()], pa.list_(label_type)),
                    pa.array([places.tobytes()], pa.binary()),
                    pa.array([np.concatenate(distinct)], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())),
                ],
                ["vec_id", "label", "places", "distinct", "ends"],
            )


def _unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Each block's row number in the batch, its places by dimension, and each dimension's distinct integers."""
    for i in range(batch.num_rows):
        places = np.frombuffer(batch.column("places")[i].as_buffer(), np.uint16).reshape(width, -1)
        ends = batch.column("ends")[i].values.to_numpy()
        yield i, places, np.split(batch.column("distinct")[i].values.to_numpy(), ends[:-1])


def nearest_entries(
    places: np.ndarray, distinct: list[np.ndarray], codebooks: np.ndarray, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, and the squared distances summed over the parts.

    ``codebooks`` has one row per entry and one column per dimension.
    """
    step = len(places) // parts
    codes = np.empty((places.shape[1], parts), np.uint8)
    error = np.zeros(places.shape[1], np.int64)
    for part in range(parts):
        distances = np.zeros((places.shape[1], len(codebooks)), np.int64)
        for d in range(part * step, (part + 1) * step):
            distances += np.take((distinct[d][:, None] - codebooks[:, d]) ** 2, places[d], axis=0)
        codes[:, part] = distances.argmin(axis=1)
        error += distances.min(axis=1)
    return codes, error


def _round(blocks: DataFrame, codebooks: np.ndarray, parts: int) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        sums, counts, rows = np.zeros((entries, width), np.int64), np.zeros((entries, parts), np.int64), 0
        for batch in batches:
            for _, places, distinct in _unpacked(batch, width):
                codes, _ = nearest_entries(places, distinct, codebooks, parts)
                rows += len(codes)
                for part in range(parts):
                    counts[:, part] += np.bincount(codes[:, part], minlength=entries)
                for d, found in enumerate(distinct):
                    cells = codes[:, d * parts // width].astype(np.int64) * len(found) + places[d]
                    held = np.bincount(cells, minlength=entries * len(found)).reshape(entries, -1)
                    sums[:, d] += held @ found
        return np.concatenate([sums.ravel(), counts.ravel()]) if rows else None

    found = summed(blocks.select("places", "distinct", "ends"), totals, "long")
    sums, counts = found[: entries * width].reshape(entries, width), found[entries * width :].reshape(entries, parts)
    counts = np.repeat(counts, width // parts, axis=1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (one row per entry, the parts side by side).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per vector with ``vec_id``, ``label``, ``code`` (two hex digits a part) and
    ``error`` (squared distance to the decoded vector).  Rows whose vector is
    null or holds null or non-finite entries are left out.  Shorter vectors are
    filled up with zeros, to a whole number of entries a part.  With fewer
    vectors than ``entries`` the codebooks are shorter; without any they are
    empty.  Repeated rows each get their code, and other columns are not read.
    Entries beyond 16,384 in size count as 16,384.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part, so a codebook has 1 to 256 entries")
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", "label"), "embedding")
    longest = whole.agg(F.max(F.size("embedding"))).first()[0]
    label = vectors.schema["label"].dataType
    coded = T.StructType([
        T.StructField("vec_id", T.LongType()), T.StructField("label", label),
        T.StructField("code", T.StringType()), T.StructField("error", T.LongType()),
    ])
    if longest is None:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((0, 0), np.int64)
    width = max(1, -(-longest // parts)) * parts
    stored = T.StructType([
        T.StructField("vec_id", T.ArrayType(T.LongType())), T.StructField("label", T.ArrayType(label)),
        T.StructField("places", T.BinaryType()), T.StructField("distinct", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _blocks(iter([batch]), width, batch.schema.field("label").type)

    blocks = land(whole.mapInArrow(pack, stored), "vector_blocks")
    start = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = whole_numbers(dense(start.column("embedding").combine_chunks(), width), SCALE)
    for _ in range(rounds):
        codebooks = _round(blocks, codebooks, parts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, places, distinct in _unpacked(batch, width):
                codes, error = nearest_entries(places, distinct, codebooks, parts)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id")[i].values,
                        batch.column("label")[i].values,
                        pa.array([text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)], pa.string()),
                        pa.array(error),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return blocks.mapInArrow(encode, coded), codebooks


def codebook_text(codebooks: np.ndarray, parts: int = PARTS) -> str:
    """All integers of the codebooks by part, entry and position, joined by commas."""
    step = codebooks.shape[1] // parts
    ordered = [codebooks[:, part * step : (part + 1) * step].ravel() for part in range(parts)]
    return ",".join(map(str, np.concatenate(ordered).tolist()))


def with_label_error(coded: DataFrame, copies: int = LABEL_COPIES) -> DataFrame:
    """Adds ``label_error``, the error summed over equal labels (nulls together).

    Each label's sum is copied and the label's rows are spread over the copies,
    so no task gets all rows of a frequent label.
    """
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    spread = coded.withColumn("row_copy", F.pmod(F.xxhash64("vec_id", "code"), F.lit(copies)).cast("int"))
    same = F.col("label").eqNullSafe(F.col("of_label")) & (F.col("row_copy") == F.col("copy"))
    return spread.join(sums, same).drop("of_label", "copy", "row_copy")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the ``embeddings`` table of ``folder``."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    text = codebook_text(codebooks) if len(codebooks) else ""
    return with_label_error(land(coded, "vector_codes")).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )
