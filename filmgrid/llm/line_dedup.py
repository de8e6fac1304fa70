"""Removing lines that repeat across documents.

A repeated line stays only in the document with the smallest id that holds it.
Distinct repeated lines are split into shards by hash.  Each shard becomes a
minimal perfect hash: bit levels that send the n lines to the places 0 to n - 1
without gaps, and arrays of fingerprints, document counts and owners at these
places.  Documents send the hashes of their lines to the shards, which answer
with the lines to drop; texts are then cut where they are joined with the answers.

The number of shards follows from the number of lines, so the arrays and questions
of one shard always fit a task.  Only very frequent lines could overfill a shard.
At most ``FREQUENT_LINES`` lines can each make up more than one part in
``FREQUENT_LINES`` of all lines; their index goes to every task instead.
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

MIN_CHARS = 10
LINES_PER_SHARD = 1 << 20
FREQUENT_LINES = 1 << 16

_NEWLINE = 10
NO_ID = np.iinfo(np.int64).max


class Lines(NamedTuple):
    """Lines of some texts in order; text i has lines first[i]:first[i + 1].  key: hash; long: key has enough characters."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    key: np.ndarray
    long: np.ndarray


def find_lines(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> Lines:
    """Split texts at newlines; a line's key has no outer white space and A-Z as a-z."""
    breaks = np.flatnonzero(data == _NEWLINE)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    solid = np.append(np.flatnonzero(W.SPACED[data]), len(data))
    begin = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    end = np.maximum(np.append(solid, -1)[np.searchsorted(solid, ends) - 1] + 1, begin)
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    return Lines(starts, ends, first, W.hash_ranges(data, begin, end), chars[end] - chars[begin] >= min_chars)


class LineIndex:
    """A minimal perfect hash of line keys with arrays of what is known of each line.

    At each level a key that shares its bit with no other is placed there; the
    others go to the next level.  A key's place is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray, owners: np.ndarray):
        self.levels, self.fingerprints, self.counts, self.owners = levels, fingerprints, counts, owners
        before = np.cumsum(np.concatenate([np.zeros(1, np.int64), *levels])).astype(np.int32)
        self.ranks = np.split(before[:-1], np.cumsum([len(bits) for bits in levels])[:-1]) if levels else []

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineIndex:
        """Index distinct keys."""
        levels, placed, left = [], [np.zeros(0, np.int64)], np.arange(len(keys))
        while len(left):
            slot = cls._slots(keys[left], len(levels), 2 * len(left))
            bits = np.bincount(slot, minlength=2 * len(left)) == 1
            fits = bits[slot]
            levels.append(bits)
            placed.append(left[fits][np.argsort(slot[fits])])
            left = left[~fits]
        order = np.concatenate(placed)
        return cls(levels, keys[order], counts[order], owners[order])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (W.mix(keys ^ np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def owner(self, keys: np.ndarray) -> np.ndarray:
        """The document that keeps each line, or -1 where the line is not in the index."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            slot = self._slots(keys[left], level, len(bits))
            hit = bits[slot]
            place, probe = rank[slot[hit]], left[hit]
            known = self.fingerprints[place] == keys[probe]
            found[probe[known]] = self.owners[place[known]]
            left = left[~hit]
        return found


def _line_holders(min_chars: int):
    """Per batch of documents: each distinct line with the smallest and largest id holding it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            keys, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for low, high, data, offsets in W.slices(batch.column(1)):
                lines = find_lines(data, offsets, min_chars)
                keys.append(lines.key[lines.long])
                holders.append(np.repeat(ids[low:high], np.diff(lines.first))[lines.long])
            key, holder = np.concatenate(keys), np.concatenate(holders)
            order = np.lexsort((holder, key))
            key, holder = key[order][holder[order] != NO_ID], holder[order][holder[order] != NO_ID]
            new = np.append(True, (key[1:] != key[:-1]) | (holder[1:] != holder[:-1]))[: len(key)]
            key, holder = key[new], holder[new]
            at = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            size = np.diff(np.append(at, len(key)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[at].view(np.int64)), pa.array(holder[at]), pa.array(holder[at + size - 1]), pa.array(size)],
                names=["line", "owner", "last", "documents"],
            )

    return run


def _index(lines: pa.Table) -> LineIndex:
    line, owner, documents = (lines[c].to_numpy() for c in ("line", "owner", "documents"))
    return LineIndex.build(line.view(np.uint64), documents.astype(np.int64), owner)


def _questions(frequent, min_chars: int):
    """Each document's distinct lines that the index of frequent lines doesn't know."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in W.slices(batch.column(1)):
                lines = find_lines(data, offsets, min_chars)
                holder = np.repeat(ids[low:high], np.diff(lines.first))
                asked = np.flatnonzero(lines.long & (holder != NO_ID))
                asked = asked[frequent.value.owner(lines.key[asked]) < 0]
                key, holder = lines.key[asked], holder[asked]
                order = np.lexsort((key, holder))
                key, holder = key[order], holder[order]
                new = np.append(True, (key[1:] != key[:-1]) | (holder[1:] != holder[:-1]))[: len(key)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(holder[new]), pa.array(key[new].view(np.int64))], names=["doc_id", "line"]
                )

    return run


def _answers(lines: pa.Table, questions: pa.Table) -> pa.Table:
    """Index one shard's lines and return the questions whose line belongs to another document."""
    owner = _index(lines).owner(questions["line"].to_numpy().view(np.uint64))
    return questions.select(["doc_id", "line"]).filter(pa.array((owner >= 0) & (owner != questions["doc_id"].to_numpy())))


def _drop_lines(frequent, min_chars: int):
    """Remove from each text the lines listed for it and the frequent lines of other documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            listed, listed_first = batch.column(2).values.to_numpy(), batch.column(2).offsets.to_numpy()
            texts, counts, dropped = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for low, high, data, offsets in W.slices(batch.column(1)):
                lines = find_lines(data, offsets, min_chars)
                holder = np.repeat(ids[low:high], np.diff(lines.first))
                owner = np.full(len(holder), -1)
                owner[lines.long] = frequent.value.owner(lines.key[lines.long])
                drop = (owner >= 0) & (owner != holder) & (holder != NO_ID)
                for i in np.flatnonzero(np.diff(listed_first[low : high + 1])):
                    own = slice(lines.first[i], lines.first[i + 1])
                    others = listed[listed_first[low + i] : listed_first[low + i + 1]]
                    drop[own] |= lines.long[own] & np.isin(lines.key[own].view(np.int64), others)
                lost = np.add.reduceat(drop.astype(np.int64), lines.first[:-1])
                raw = data.tobytes()
                for i in range(high - low):
                    a, b = lines.first[i], lines.first[i + 1]
                    if lost[i]:
                        kept = [raw[lines.starts[k] : lines.ends[k]] for k in range(a, b) if not drop[k]]
                        texts.append(b"\n".join(kept))
                    else:
                        texts.append(raw[offsets[i] : offsets[i + 1]])
                counts.append(np.diff(lines.first))
                dropped.append(lost)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate(counts)), pa.array(np.concatenate(dropped))],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    return run


def held_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each distinct line: hash, owner and last (smallest and largest id holding it) and number of documents."""
    held = docs.select("doc_id", "text").mapInArrow(
        _line_holders(min_chars), "line long, owner long, last long, documents long"
    )
    return held.groupBy("line").agg(
        F.min("owner").alias("owner"), F.max("last").alias("last"), F.sum("documents").alias("documents")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    lines_per_shard: int = LINES_PER_SHARD,
    frequent_lines: int = FREQUENT_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id that holds it.

    Lines are compared without outer white space and with A-Z as a-z; lines of
    fewer than ``min_chars`` characters always stay.  Returns one row per input
    row: ``doc_id``, ``text`` (the lines that stay), ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line.  Rows that repeat an
    id count as one document; rows without an id keep all their lines and own
    none.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    lines = land(held_lines(docs, min_chars), "lines")
    total = lines.agg(F.sum("documents")).first()[0] or 0
    repeated = lines.where("owner < last").select("line", "owner", "documents")
    is_frequent = F.col("documents") * frequent_lines > total
    frequent = docs.sparkSession.sparkContext.broadcast(_index(repeated.where(is_frequent).toArrow()))

    shard = F.pmod("line", F.lit(total // lines_per_shard + 1)).alias("shard")
    asked = docs.mapInArrow(_questions(frequent, min_chars), "doc_id long, line long")
    others = (
        repeated.where(~is_frequent).select("*", shard).groupBy("shard")
        .cogroup(asked.select("*", shard).groupBy("shard"))
        .applyInArrow(_answers, "doc_id long, line long")
        .groupBy("doc_id").agg(F.collect_set("line").alias("others"))
    )
    # Rows without an id match nothing; the hash only spreads them over the tasks.
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return (
        docs.withColumn("key", key)
        .join(others.withColumnRenamed("doc_id", "key"), "key", "left")
        .select("doc_id", "text", F.when(F.col("doc_id").isNotNull(), F.col("others")).alias("others"))
        .mapInArrow(_drop_lines(frequent, min_chars), "doc_id long, text string, n_lines long, n_dropped long")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines removed from the ``documents`` table of ``folder``: counts and the digest of each kept text."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
