"""Groups of documents whose word shingles overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, and linked documents form a group.  Links are found by parity sketches:

* Each shingle flips one bit of a sketch by XOR.  A shingle in only one of two
  documents changes one bit at most, so the Hamming distance of two sketches
  never exceeds the number of shingles they do not share.
* Sizes are cut into bands.  Within a band the threshold allows at most some
  number d of unshared shingles.  Shingles are dealt into more than d blocks,
  and the XOR of a block's hashes is its key: of similar documents at least one
  key is equal.  A document uses only its fullest blocks, as a block with few
  shingles says little: one more than the shingles that it and a partner of the
  largest allowed size may not share.
* Documents with an equal key are compared: first their sizes and sketches,
  then their whole sets.

Documents with equal sets are one from the start, so copies are never compared.
A document is first compared with the smallest of its candidates; pairs of all
others are looked at only where a key still holds documents of different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmgrid.llm import words as W
from filmgrid.llm.components import connected_components
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
SKETCH_LONGS = 16
BAND_GROWTH = 2
SPARE_BLOCKS = 0.25
#: Bits of the filter on wanted ids: this many for each id, within these limits (8 MB at most).
BITS_PER_ID = 16
FILTER_BITS = (1 << 16, 1 << 26)
#: Copies of one text are spread over this many parts when they get their group.
COPY_PARTS = 1024

_BITS = 64 * SKETCH_LONGS
_SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of consecutive texts, text by text, and where each text's begin.

    A text of fewer than ``size`` words has one shingle of all its words.
    """
    words = W.find_words(data, offsets, W.SPACED)
    hashes, first = W.windows(words, size)
    text = np.searchsorted(words.first, first, side="right") - 1
    counts = np.diff(words.first)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            own = words.hashes[words.first[short]].copy()
            for k in range(1, length):
                own = own * np.uint64(0x9E3779B97F4A7C15) + words.hashes[words.first[short] + k]
            hashes, text = np.concatenate([hashes, W.mix(own)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def band_limits(percent: int, largest: int) -> list[int]:
    """Upper size limit of each band; neighbouring sizes beyond one band's limit fall in the next."""
    growth, limits = max(BAND_GROWTH, 100 / percent), [1]
    while limits[-1] < largest * 100 / percent + 1:
        limits.append(int(limits[-1] * growth) + 1)
    return limits


def band_keys(
    sets: np.ndarray, first: np.ndarray, texts: np.ndarray, limit: int, percent: int, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the given texts in the band of sizes up to ``limit``, and the text of each key."""
    unshared = 2 * limit * (100 - percent) // (100 + percent)
    if not unshared or not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = unshared + 1 + int(SPARE_BLOCKS * unshared)
    sizes = first[texts + 1] - first[texts]
    ends = np.cumsum(sizes)
    at = np.repeat(first[texts] - ends + sizes, sizes) + np.arange(ends[-1])
    hashes = W.mix(sets[at] + np.uint64(band + 1))
    place = np.repeat(np.arange(len(texts)) * blocks, sizes) + (hashes % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    fill = np.bincount(place, minlength=len(texts) * blocks)
    keys = np.zeros(len(fill), dtype=np.uint64)
    filled = np.flatnonzero(fill)
    keys[filled] = np.bitwise_xor.reduceat(W.mix(hashes[order]), (np.cumsum(fill) - fill)[filled])
    block = np.tile(np.arange(blocks, dtype=np.uint64), len(texts))
    keys = W.mix(keys ^ W.mix(block + np.uint64(band << 32)))
    # The order depends on a block's contents alone, so both documents of a pair rank an equal block alike.
    ranked = np.lexsort((keys.reshape(-1, blocks), -fill.reshape(-1, blocks)), axis=1)[:, : unshared + 1]
    # At most this many blocks differ between a text and a partner, so their best equal block comes right after at worst.
    differ = (sizes + np.minimum(limit, sizes * 100 // percent)) * (100 - percent) // (100 + percent)
    used = (np.arange(unshared + 1) <= differ[:, None]) & (differ[:, None] > 0)
    return np.take_along_axis(keys.reshape(-1, blocks), ranked, 1)[used], np.repeat(texts, used.sum(axis=1))


def parity_sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A sketch of ``SKETCH_LONGS`` 64-bit numbers per text, each shingle flipping one bit."""
    texts = len(first) - 1
    out = np.zeros((texts, SKETCH_LONGS), dtype=np.int64)
    bit = (W.mix(sets ^ np.uint64(0x5BD1E995)) % np.uint64(_BITS)).astype(np.int64)
    for low in range(0, texts, 1024):
        high = min(low + 1024, texts)
        sizes = np.diff(first[low : high + 1])
        place = np.repeat(np.arange(high - low) * _BITS, sizes) + bit[first[low] : first[high]]
        odd = (np.bincount(place, minlength=(high - low) * _BITS) & 1).astype(np.uint8)
        out[low:high] = np.packbits(odd).view(np.int64).reshape(-1, SKETCH_LONGS)
    return out


def _reduce_sets(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One value per text, 0 for an empty set."""
    out, filled = np.zeros(len(first) - 1, dtype=np.uint64), np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = ufunc.reduceat(values, first[filled])
    return out


def _sketch(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in W.slices(batch.column(1)):
                sets, first = shingle_sets(data, offsets, size)
                sizes = np.diff(first)
                found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
                lower = 0
                for band, limit in enumerate(band_limits(percent, int(sizes.max(initial=0)))):
                    # Also documents below the band that are large enough for a partner in it.
                    fits = (sizes > 0) & (sizes <= limit) & (sizes * 100 >= (lower + 1) * percent)
                    found.append(band_keys(sets, first, np.flatnonzero(fits), limit, percent, band))
                    lower = limit
                keys, texts = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(texts, kind="stable")
                counts = np.bincount(texts, minlength=high - low)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                    pa.array(keys[order].view(np.int64)),
                )
                marks = [_reduce_sets(np.add, W.mix(sets + np.uint64(1)), first),
                         _reduce_sets(np.bitwise_xor, W.mix(sets + np.uint64(2)), first)]
                sketches = parity_sketches(sets, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(sizes.astype(np.int64)),
                     *[pa.array(m.view(np.int64)) for m in marks], lists,
                     *[pa.array(np.ascontiguousarray(sketches[:, i])) for i in range(SKETCH_LONGS)]],
                    names=["doc_id", "n_shingles", "sum", "xor", "keys", *_SKETCH],
                )

    return run


def _maybe_wanted(bits):
    """Rows (id, text, slot) whose slot is set in the broadcast bits, without the slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bits.value
        for batch in batches:
            slot = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((words[slot >> 6] >> (slot & 63)) & 1 == 1))

    return run


def _documents_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents with the given distinct ids.

    A filter of bounded size keeps most other texts out of the shuffle; the join decides.
    """
    size = FILTER_BITS[0]
    wanted = BITS_PER_ID * ids.count()
    while size < min(wanted, FILTER_BITS[1]):
        size *= 2
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size)).cast("int").alias("slot")
    set_bits = (
        ids.select(slot).groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")).toArrow()
    )
    words = np.zeros(size // 64, dtype=np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(words)
    found = docs.select("doc_id", "text", slot).mapInArrow(_maybe_wanted(bits), "doc_id long, text string")
    return found.join(ids, "doc_id", "left_semi")


def _sets_of(size: int):
    """Shingle sets of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in W.slices(batch.column(1)):
                sets, first = shingle_sets(data, offsets, size)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), lists], names=["doc", "shingles"])

    return run


def _alike(percent: int) -> Column:
    """Whether sizes and sketches of documents a and b allow the similarity."""
    distance = sum(F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in _SKETCH)
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (distance * (100 + percent) <= (n + m) * (100 - percent))
    )


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    ids = land(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = _documents_of(docs, ids).mapInArrow(_sets_of(size), "doc long, shingles array<long>")
    sets = land(sets, "shingle_sets")
    both = (
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared"))
    )
    return both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``.  Words stand between white space, A-Z
    as a-z; a shingle is ``size`` words, or all words of a shorter text.  Two
    documents link when the shingles they share are at least ``percent`` percent
    of all their shingles.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Null texts and texts without words have no shingles and link with nothing.
    Rows that repeat an id count as one document; a row without an id joins only its
    exact copies.  Other
    columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = ", ".join(f"{s} long" for s in _SKETCH)
    sketches = land(
        docs.mapInArrow(
            _sketch(size, percent), f"doc_id long, n_shingles long, sum long, xor long, keys array<long>, {sketch}"
        ),
        "sketches",
    )
    same = ["sum", "xor", "n_shingles"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part")
    parts = sketches.where("n_shingles > 0").groupBy(*same, part).agg(F.min("doc_id").alias("first"))
    classes = parts.groupBy(same).agg(F.min("first").alias("class"))
    # The id is part of the join, so the copies of one text do not meet in one task.
    firsts = sketches.join(classes.withColumnRenamed("class", "doc_id"), ["doc_id", *same])

    by_key = Window.partitionBy("key").orderBy("doc_id")
    shared = land(
        firsts.select("doc_id", F.explode("keys").alias("key"))
        .withColumn("smallest", F.first("doc_id").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead("doc_id").over(by_key))
        .where("doc_id <> smallest OR next <> doc_id"),
        "shared_keys",
    )
    profile = land(firsts.select("doc_id", "n_shingles", *_SKETCH), "classes")
    a, b = profile.alias("a"), profile.alias("b")
    nearest = shared.where("smallest < doc_id").groupBy("doc_id").agg(F.min("smallest").alias("smallest")).alias("p")
    pairs = land(
        nearest.join(a, F.col("p.smallest") == F.col("a.doc_id"))
        .join(b, F.col("p.doc_id") == F.col("b.doc_id"))
        .where(_alike(percent))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")),
        "pairs",
    )
    links = land(_verified(pairs, docs, size, percent), "links")

    groups = connected_components(links)
    placed = land(
        shared.select("key", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")),
        "placed",
    )
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = placed.join(apart.where("low < high").select("key"), "key").join(profile, "doc_id")
    a, b = open_keys.alias("a"), open_keys.alias("b")
    across = land(
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _alike(percent))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .distinct(),
        "pairs",
    )
    links = links.unionAll(_verified(across, docs, size, percent))
    # Documents lead to their part of the class, parts to their class, classes to their group.
    groups = connected_components(links).select(F.col("node").alias("class"), "component")
    grouped = (
        parts.join(classes, same)
        .join(groups, "class", "left")
        .select(*same, "part", F.coalesce("component", "class").alias("component"))
    )
    return (
        sketches.select("doc_id", *same, part)
        .join(grouped, [*same, "part"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table of ``folder`` that share 90% of their three-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), size=3, percent=90)
