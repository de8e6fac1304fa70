"""Token ids of a corpus in compact files.

Documents are tokenised in ascending id order and their ids packed with as few
bits each as the vocabulary needs.  A file row is a block of whole documents:

========== ======================================================
shard      number of the range of document ids the block is from
block      place of the block in its shard
start      ids before the block in its shard
bits       bits of each id
doc_ids    documents of the block
lengths    ids of each document, its end id included
packed     all ids, lowest bit first, the last byte filled with 0
========== ======================================================

Blocks are rows of Parquet files, so every store that Spark reads can hold them
and readers find a block by its ``shard`` and ``start`` without reading others.

Words repeat, so a text is cut into pieces that the tokenizer treats alone
(each starts with a single space before a visible character), and each distinct
piece is tokenised once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmgrid.llm import words as W
from filmgrid.sources.tables import read_table
from filmgrid.workspace import new_location

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 18
SLICE_BYTES = 1 << 20
#: Distinct pieces a process remembers before it starts anew.
REMEMBERED_PIECES = 1 << 21
BLOCK_SCHEMA = (
    "shard int, block int, start long, bits int, doc_ids array<long>, lengths array<long>, packed binary"
)

#: Bytes that may begin a piece after its space: none that can begin white space.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[:33] = False
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, one after another; 8 ids fill ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), dtype=np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = rows[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` on; reads only the bytes that hold them."""
    row, rows = first // 8, -(-(first + count) // 8)
    data = np.zeros((rows - row) * bits, dtype=np.uint8)
    part = np.frombuffer(packed, np.uint8)[row * bits : rows * bits]
    data[: len(part)] = part
    data = data.reshape(-1, bits)
    out = np.zeros((len(data), 8), dtype=np.uint64)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        for j in range(-(-(shift + bits) // 8)):
            out[:, k] |= data[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (out[:, k] >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[first - row * 8 :][:count].astype(np.uint32)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Tokenises texts by their distinct pieces."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.bytes = np.zeros(size, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.bytes[number] = len(token)  # byte-level vocabularies write each byte as one character
        self._forget()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and the number of ids of each text."""
        cuts = np.flatnonzero((data[:-1] == 32) & _VISIBLE[data[1:]]) if len(data) else np.zeros(0, np.int64)
        edges = np.unique(np.concatenate([offsets, cuts]))
        starts, ends = edges[:-1], edges[1:]
        hashes, first, piece = np.unique(
            W.hash_ranges(data, starts, ends, W.EXACT_CASE), return_index=True, return_inverse=True
        )
        at = self._known(hashes)
        if (new := np.flatnonzero(at < 0)).size:
            if len(self.hashes) + len(new) > REMEMBERED_PIECES:
                self._forget()
                new = np.arange(len(hashes))
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
            at = self._known(hashes)
        lengths = self.lengths[at][piece]
        total = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(total[np.searchsorted(starts, offsets)])
        return self.ids[_ragged(self.starts[at][piece], lengths)], counts

    def _forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, sizes = data.tobytes(), ends - starts
        # Pieces that begin with a space before a visible character can stand in one text.
        joins = (data[starts] == 32) & (sizes > 1) & _VISIBLE[data[np.minimum(starts + 1, len(data) - 1)]]
        order = np.concatenate([np.flatnonzero(~joins), np.flatnonzero(joins)])
        ids, lengths = [], []
        for i in order[: (~joins).sum()]:
            found = self.tokenizer.encode(raw[starts[i] : ends[i]].decode(), add_special_tokens=False).ids
            ids.append(np.array(found, np.uint32))
            lengths.append([len(found)])
        joined = order[(~joins).sum() :]
        for part in np.array_split(joined, max(1, len(joined) // 4096)):
            text = b"".join([raw[a:b] for a, b in zip(starts[part], ends[part], strict=True)]).decode()
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            token_ends = np.cumsum(self.bytes[found])
            places = np.searchsorted(token_ends, np.cumsum(sizes[part])) + 1
            ids.append(found)
            lengths.append(np.diff(places, prepend=0) if len(part) else np.zeros(0, np.int64))
        lengths = np.concatenate(lengths).astype(np.int64)
        begin = np.cumsum(lengths) - lengths + len(self.ids)
        self.ids = np.concatenate([self.ids, *ids])
        hashes = np.concatenate([self.hashes, hashes[order]])
        sort = np.argsort(hashes, kind="stable")
        self.hashes = hashes[sort]
        self.starts = np.concatenate([self.starts, begin])[sort]
        self.lengths = np.concatenate([self.lengths, lengths])[sort]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per Python process, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(tokenizer_json)


def _write_blocks(tokenizer_json: str, end_id: int, block_ids: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        bits = max(1, int(max(len(encoder.bytes) - 1, end_id)).bit_length())
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for low, high, data, offsets in W.slices(batch.column(1), SLICE_BYTES):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.cumsum(counts + 1)
                doc = 0
                while doc < high - low:
                    before = int(ends[doc - 1]) if doc else 0
                    last = min(int(np.searchsorted(ends, before + block_ids)) + 1, high - low)
                    part = ids[before : ends[last - 1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([start]),
                         pa.array([bits], pa.int32()),
                         pa.array([batch.column(0)[low + doc : low + last].to_pylist()], pa.list_(pa.int64())),
                         pa.array([counts[doc:last] + 1], pa.list_(pa.int64())),
                         pa.array([pack(part, bits)], pa.binary())],
                        names=["shard", "block", "start", "bits", "doc_ids", "lengths", "packed"],
                    )
                    block, start, doc = block + 1, start + len(part), last

    return run


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) into token files in the new folder ``path``.

    Documents stand in ascending id order, those without an id first and rows
    that repeat an id in the order of a hash of their texts.  A null text counts
    as empty: its document holds the end id alone.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    (
        docs.select(F.col("doc_id").cast("long"), text)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(_write_blocks(tokenizer_json, end_id, block_ids), BLOCK_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of token files, with ``start`` counted from the first id of all files."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(shards, "shard").withColumn("start", F.col("start") + F.col("shard_start")).drop("shard_start")


def _documents(value: Callable[[np.ndarray], object], kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, sum(row["lengths"]))
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                values = [value(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(values, kind)],
                    names=["doc_id", "start", "n_tokens", "value"],
                )

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start``, ``n_tokens`` and its ``tokens``."""
    columns = "doc_id long, start long, n_tokens long, value array<long>"
    return read_blocks(spark, path).mapInArrow(
        _documents(lambda ids: ids.astype(np.int64), pa.list_(pa.int64())), columns
    ).withColumnRenamed("value", "tokens")


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files with the CRC-32 of its ids as little-endian 32-bit numbers."""
    columns = "doc_id long, start long, n_tokens long, value long"
    return read_blocks(spark, path).mapInArrow(_documents(_checksum, pa.int64()), columns).withColumnRenamed(
        "value", "ids_crc32"
    )


def load_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's definition, read once on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenised_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table of ``folder`` as token files and read them back."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the shared folder and read each one's checksum back."""
    path = new_location(docs.sparkSession, "tokens")
    write_tokens(docs, path, load_tokenizer())
    return token_checksums(docs.sparkSession, path)
