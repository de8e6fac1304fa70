"""Finding benchmark passages in documents.

A multi-pattern search over words in the manner of Wu and Manber.  Patterns are
all runs of ``WINDOW`` words of the benchmark items.  For each block of two
words the shift table holds how far it stands at least from the end of a
pattern.  A scan looks at one block in ``WINDOW - 1``; where it stands in no
pattern, none of the windows over it can match and all are skipped.  Windows
that end in a pattern's last block are looked up by their hash.

The tables have a fixed number of slots whatever the size of the benchmark, so
each task can hold them; a fuller table only lets more windows through.  These
few are joined with the patterns and confirmed by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm import words as W
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

WINDOW = 10
BLOCK_SLOTS = 1 << 18
WINDOW_SLOTS = 1 << 21


class Tables(NamedTuple):
    """Search tables for patterns of ``length`` words.  shift: by block slot; ends: which window slots are taken."""

    length: int
    shift: np.ndarray
    windows: np.ndarray


def _block_words(length: int) -> int:
    return min(2, length)


def _run_hash(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place in ``first`` on."""
    out = hashes[first].copy()
    for k in range(1, length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[first + k]
    return W.mix(out)


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes % np.uint64(slots)).astype(np.int64)


def _phrase(words: W.Words, first: int, length: int) -> str:
    spans = zip(words.starts[first : first + length], words.ends[first : first + length], strict=True)
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in spans).decode()


def _item_patterns(window: int):
    """Each run of ``window`` words of an item (a shorter item is one run) with the slots of its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for low, high, data, offsets in W.slices(batch.column(1)):
                words = W.find_words(data, offsets, W.ALPHANUMERIC)
                for i in range(high - low):
                    a, b = words.first[i], words.first[i + 1]
                    length = int(min(window, b - a))
                    if not length:
                        continue
                    block = _block_words(length)
                    first = np.arange(a, b - length + 1)
                    found = _run_hash(words.hashes, first, length).view(np.int64)
                    slots = _slot(_run_hash(words.hashes, np.arange(a, b - block + 1), block), BLOCK_SLOTS)
                    for k, start in enumerate(first):
                        rows.append({
                            "item_id": batch.column(0)[low + i].as_py(), "length": length, "window": int(found[k]),
                            "phrase": _phrase(words, start, length),
                            "blocks": slots[k : k + length - block + 1].tolist(),
                        })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", pa.string()), ("length", pa.int32()), ("window", pa.int64()), ("phrase", pa.string()),
                ("blocks", pa.list_(pa.int32()))]))

    return run


def search_tables(patterns: DataFrame) -> list[Tables]:
    """Tables of each pattern length; at most ``BLOCK_SLOTS + WINDOW_SLOTS`` numbers per length reach the driver."""
    blocks = (
        patterns.select("length", F.posexplode("blocks").alias("place", "slot"), F.size("blocks").alias("n"))
        .groupBy("length", "slot")
        .agg(F.min(F.col("n") - 1 - F.col("place")).alias("distance"))
        .toArrow()
    )
    taken = F.pmod("window", F.lit(WINDOW_SLOTS)).cast("int").alias("slot")
    ends = patterns.select("length", taken).distinct().toArrow()
    out = []
    for length in np.unique(blocks["length"].to_numpy()):
        own, own_ends = (t.filter(np.asarray(t["length"]) == length) for t in (blocks, ends))
        shift = np.full(BLOCK_SLOTS, length - _block_words(int(length)) + 1, dtype=np.uint8)
        shift[own["slot"].to_numpy()] = own["distance"].to_numpy()
        windows = np.zeros(WINDOW_SLOTS, dtype=bool)
        windows[own_ends["slot"].to_numpy()] = True
        out.append(Tables(int(length), shift, windows))
    return out


def find_candidates(words: W.Words, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that may be patterns; no window that is one is left out."""
    block = _block_words(tables.length)
    tail = tables.length - block  # from a window's first word to its last block
    jump = tail + 1
    room = np.maximum(np.diff(words.first) - tail - block + 1, 0)
    looks = -(-room // jump)
    looked = np.repeat(words.first[:-1] + tail - (np.cumsum(looks) - looks) * jump, looks) + np.arange(looks.sum()) * jump
    last = np.repeat(words.first[1:] - block, looks)
    shift = tables.shift[_slot(_run_hash(words.hashes, looked, block), BLOCK_SLOTS)].astype(np.int64)
    left = np.minimum(jump, last - looked + 1) - shift
    some = left > 0
    looked, shift, left = looked[some] + shift[some], shift[some], left[some]
    ends = np.repeat(looked - np.cumsum(left) + left, left) + np.arange(left.sum())
    ends = ends[tables.shift[_slot(_run_hash(words.hashes, ends, block), BLOCK_SLOTS)] == 0]
    found = _run_hash(words.hashes, ends - tail, tables.length)
    hit = tables.windows[found.view(np.int64) % WINDOW_SLOTS]
    return (ends - tail)[hit], found[hit]


_FOUND = pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int32()), ("window", pa.int64()), ("phrase", pa.string())]))


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            counts, found = [np.zeros(0, np.int64)], []
            for low, high, data, offsets in W.slices(batch.column(1)):
                words = W.find_words(data, offsets, W.ALPHANUMERIC)
                counts.append(np.diff(words.first))
                own: list[list[dict]] = [[] for _ in range(high - low)]
                for table in tables:
                    first, hashes = find_candidates(words, table)
                    text = np.searchsorted(words.first, first, side="right") - 1
                    for i, start, window in zip(text, first, hashes.view(np.int64), strict=True):
                        own[i].append({"first": int(start - words.first[i]), "length": table.length,
                                       "window": int(window), "phrase": _phrase(words, start, table.length)})
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts)), pa.array(found, _FOUND)],
                names=["doc_id", "n_words", "found"],
            )

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are letters, digits and non-ASCII characters, A-Z as a-z.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any passage) and ``items`` (ids of the items found, as sorted
    texts).  Null and empty texts have no words and match nothing, as does an
    empty benchmark; an item without an id is found but not listed.  Other
    columns are not read.
    """
    patterns = land(
        benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
            _item_patterns(window), "item_id string, length int, window long, phrase string, blocks array<int>"
        ),
        "patterns",
    )
    tables = docs.sparkSession.sparkContext.broadcast(search_tables(patterns))
    found = "array<struct<first: long, length: int, window: long, phrase: string>>"
    scanned = land(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_scan(tables), f"doc_id long, n_words long, found {found}")
        .withColumn("row", F.monotonically_increasing_id()),
        "scanned",
    )
    hits = (
        scanned.select("row", F.inline("found"))
        .join(patterns.select("window", "phrase", "item_id"), ["window", "phrase"])
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("items"),
            F.size(F.array_distinct(F.flatten(F.collect_set(
                F.sequence(F.col("first"), F.col("first") + F.col("length") - 1)
            )))).cast("long").alias("n_hit"),
        )
    )
    return scanned.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table of ``folder``."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
