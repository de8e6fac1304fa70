"""Scoring texts with a Katz backoff model of the corpus itself.

The probability of a token after its context is its discounted count there, or
else that after the shorter context times a backoff weight.  Discounts follow
Good and Turing, and the weights make all probabilities of a context add up to 1.
A context seen more than ``DISCOUNTED`` times keeps one count for what never
followed it, so that something is left even where no count is discounted.

Every word counts as itself, however rare.  Texts are cut into blocks of some
million tokens.  A block sends each distinct n-gram once, with its count, to the
shard of its hash, and gets the count over all blocks back in the same order.
Sorted hashes travel as differences and nothing else is sent with them: a
context is counted as often as something follows it, so all other numbers of the
model can be worked out where the text is.  Backoff weights are summed up only for
contexts that occur in held-out texts, each n-gram adding to them in one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm import words as W
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land, staged

ORDER = 3
BLOCK_TOKENS = 1 << 20
#: N-grams of one size that a shard gets at most, if no two blocks have one in common.
SHARD_GRAMS = 1 << 20
#: Spark keeps each batch in memory beside its heap, so messages and rows leave in small ones.
BATCH_MESSAGES = 64
BATCH_ROWS = 1 << 16
#: Texts are scored in so many steps, so that only a part of all texts and counts is shuffled at once.
STEPS = 3
#: Counts up to this are discounted.
DISCOUNTED = 5

END, START = (np.uint64(x) for x in (0x1F3D5B79, 0x2E4C6A88))
_STEP = np.uint64(0x9E3779B97F4A7C15)

_BLOCK = (
    "block long, tokens long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, "
    "words array<long>, low binary, high binary"
)
_BLOCK_COLUMNS = ["block", "tokens", "doc_ids", "held_out", "lengths", "words", "low", "high"]


class Model(NamedTuple):
    """What a task needs to know of the whole corpus: tokens, distinct words, and discounts by n-gram size and count."""

    tokens: int
    distinct: int
    total: int  # tokens, and one more where no word is rare enough to be discounted
    unknown_p: float
    discounts: dict[int, np.ndarray]

    def discounted(self, size: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[size][np.minimum(counts, DISCOUNTED + 1)] * counts


def good_turing(counts: dict[int, int]) -> np.ndarray:
    """Discount of each count up to ``DISCOUNTED`` from how many n-grams have which count; 1 beyond.

    Where these numbers are too few for an estimate below 1, half a count is taken off.
    """
    n = [counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    out = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        out[r] = share if 0 < share < 1 else (r - 0.5) / r
    return out


def _cut_blocks(block_tokens: int):
    """Blocks of whole texts, numbered by their first text: token numbers, and the distinct words, frequent ones first."""

    def pack(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, held, lengths, hashes, tokens, counts = zip(*parts, strict=True)
        ids, held, lengths = pa.concat_arrays(ids), np.concatenate(held), np.concatenate(lengths)
        words, number_of = np.unique(np.concatenate(hashes), return_inverse=True)
        order = np.argsort(-np.bincount(number_of, weights=np.concatenate(counts)), kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        starts = np.cumsum([0, *map(len, hashes)])
        token = np.concatenate([place[number_of[a : a + len(h)]][t] for a, h, t in zip(starts, hashes, tokens)])
        columns = [pa.array([number]), pa.array([len(token)]), _one(ids), _one(pa.array(held)),
                   _one(pa.array(lengths.astype(np.int32))), _one(pa.array(words[order].view(np.int64))),
                   pa.array([(token & 0xFFFF).astype(np.uint16).tobytes()], pa.binary()),
                   pa.array([(token >> 16).astype(np.uint16).tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=_BLOCK_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            held = batch.column(2).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in W.slices(batch.column(1)):
                words = W.find_words(data, offsets, W.SPACED)
                hashes = np.insert(words.hashes, words.first[1:], END)
                distinct, token, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                parts.append((batch.column(0).slice(low, high - low), held[low:high], np.diff(words.first) + 1,
                              distinct, token.astype(np.uint32), counts))
                size += len(hashes)
                if size >= block_tokens:
                    yield pack(number, parts)
                    number, parts, size = number + sum(len(part[0]) for part in parts), [], 0
        if parts:
            yield pack(number, parts)

    return run


def _one(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def to_planes(values: np.ndarray) -> bytes:
    """64-bit numbers as all their lowest bytes, then all their second ones and so on; the high bytes of small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class Tokens(NamedTuple):
    """Tokens of a block with a start before each text: word hashes, texts and places in them."""

    words: np.ndarray
    text: np.ndarray
    place: np.ndarray
    held_out: np.ndarray


def _unpack(block: pa.RecordBatch | pa.Table) -> Tokens:
    """Tokens of the only row of ``block``."""
    low, high = (np.frombuffer(block[c][0].as_buffer(), np.uint16) for c in ("low", "high"))
    words, lengths, held = (block[c][0].values.to_numpy(zero_copy_only=False) for c in ("words", "lengths", "held_out"))
    first = np.cumsum(lengths, dtype=np.int64) - lengths
    hashes = np.insert(words.view(np.uint64)[low + (high.astype(np.int32) << 16)], first, START)
    text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    place = np.arange(len(hashes), dtype=np.int32) - (first + np.arange(len(first))).astype(np.int32)[text]
    return Tokens(hashes, text, place, held)


class Grams(NamedTuple):
    """N-grams of one size: the key that ends at each token, the tokens that end one, and the distinct ones by ascending key."""

    size: int
    keys: np.ndarray
    ends: np.ndarray
    distinct: np.ndarray
    first: np.ndarray  # a token that ends each distinct one
    number: np.ndarray  # which distinct one ends at each of ``ends``


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and which one stands at each place; 32-bit places keep large blocks small."""
    order = np.argsort(keys).astype(np.int32)
    sorted_keys = keys[order]
    new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(keys)]
    number = np.empty(len(keys), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return sorted_keys[new], order[new], number


def _grams(tokens: Tokens, order: int, shortest: int = 1) -> Iterator[Grams]:
    keys = W.mix(tokens.words)
    for n in range(1, order + 1):
        if n > 1:
            longer = np.zeros(len(keys), dtype=np.uint64)
            longer[1:] = W.mix(keys[:-1] * _STEP + tokens.words[1:] + np.uint64(n))
            keys = longer
        if n < shortest:
            continue
        ends = np.flatnonzero(tokens.place >= max(n - 1, 1)).astype(np.int32)
        distinct, first, number = _distinct(keys[ends])
        yield Grams(n, keys, ends, distinct, ends[first], number)


_MESSAGE = "size int, shard long, block long, keys binary, counts binary"


def _send_grams(shards: int, size: int):
    """Each block's distinct n-grams of one size by shard: keys, and twice the count in training texts, plus 1 if held-out texts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                tokens = _unpack(block)
                trains = ~tokens.held_out[tokens.text]
                for grams in _grams(tokens, size, shortest=size):
                    n = len(grams.distinct)
                    trained = np.bincount(grams.number[trains[grams.ends]], minlength=n)
                    counts = 2 * trained + (np.bincount(grams.number, minlength=n) > trained)
                    shard = ((grams.distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                    cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), n)
                    for low in range(0, len(cuts) - 1, BATCH_MESSAGES):
                        parts = [slice(a, b) for a, b in zip(cuts[low:-1], cuts[low + 1 :])][:BATCH_MESSAGES]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([grams.size] * len(parts), pa.int32()), pa.array([shard[p.start] for p in parts]),
                             pa.array([block["block"][0].as_py()] * len(parts)),
                             pa.array([to_planes(np.diff(grams.distinct[p], prepend=np.uint64(0))) for p in parts]),
                             pa.array([to_planes(counts[p]) for p in parts])],
                            names=["size", "shard", "block", "keys", "counts"],
                        )

    return run


def _count_grams(messages: pa.Table) -> pa.Table:
    """Counts over all blocks for each message, in its order, and once how many n-grams have which count.

    A count comes times 4, plus 2 if held-out texts have the n-gram, plus 1 in the
    one block that adds it to the backoff weights.
    """
    keys = [np.cumsum(from_planes(x), dtype=np.uint64) for x in messages["keys"]]
    sent = np.concatenate([from_planes(x) for x in messages["counts"]])
    ends = np.cumsum([len(k) for k in keys])
    _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    count = np.bincount(number, weights=sent >> np.uint64(1)).astype(np.int64)
    tested = np.bincount(number, weights=sent & np.uint64(1)) > 0
    answer = (4 * count + 2 * tested)[number]
    answer[first] += 1
    few = np.bincount(np.minimum(count, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    sizes = [int(count.sum()), int((count > 0).sum()), *few.tolist()]
    return pa.table({
        "size": messages["size"], "shard": messages["shard"], "block": messages["block"],
        "counts": pa.array([to_planes(x) for x in np.split(answer, ends[:-1])], pa.binary()),
        "sizes": pa.array([sizes] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
    })


def _count_size(blocks: DataFrame, shards: int, size: int) -> DataFrame:
    """What each block is told of its n-grams of one size."""
    return (
        blocks.mapInArrow(_send_grams(shards, size), _MESSAGE)
        .groupBy("size", "shard")
        .applyInArrow(_count_grams, "size int, shard long, block long, counts binary, sizes array<long>")
    )


def learn_model(counted: DataFrame, order: int) -> Model:
    """Sizes and discounts from what the shards have counted."""
    sums = [F.sum(F.col("sizes")[i]).alias(f"n{i}") for i in range(DISCOUNTED + 3)]
    found = {r["size"]: list(r)[1:] for r in counted.where("sizes IS NOT NULL").groupBy("size").agg(*sums).collect()}
    few = {n: dict(enumerate(found.get(n, [0] * (DISCOUNTED + 3))[2:], 1)) for n in range(1, order + 1)}
    discounts = {n: good_turing(few[n]) for n in few}
    tokens, distinct = found.get(1, [0, 0])[:2]
    rare = {r: n for r, n in few[1].items() if r <= DISCOUNTED and n}
    lost = sum((1 - discounts[1][r]) * r * n for r, n in rare.items()) if rare else 1
    total = tokens + (0 if rare else 1)
    return Model(tokens, distinct, total, lost / max(total, 1), discounts)


_PART = (
    "text long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
    "context long, times int, seen_p double, shorter_p double"
)


def _score_block(model: Model, order: int):
    """Three kinds of rows for a block.

    Texts have no ``context``; their score lacks the backoff weights.  Rows with
    ``text`` and ``context`` say how often a text needs the weight of a context.
    Rows without ``text`` add to the weight of a context.
    """

    def rows(nothing: list[pa.Array], **columns: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
        size = len(next(iter(columns.values())))
        for low in range(0, size, BATCH_ROWS):
            n = min(BATCH_ROWS, size - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name][low : low + n]).cast(f.type) if f.name in columns else empty.slice(0, n)
                 for f, empty in zip(schema, nothing)],
                schema=schema,
            )

    schema = pa.schema([
        ("text", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
        ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("context", pa.int64()),
        ("times", pa.int32()), ("seen_p", pa.float64()), ("shorter_p", pa.float64()),
    ])

    def run(block: pa.Table, counted: pa.Table) -> pa.Table:
        tokens, out = _unpack(block), []
        nothing = [pa.nulls(BATCH_ROWS, f.type) for f in schema]
        number, texts = block["block"][0].as_py(), len(tokens.held_out)
        starts = tokens.place == 0
        sizes, by_shard = counted["size"].to_numpy(), np.argsort(counted["shard"].to_numpy())
        for grams in _grams(tokens, order):
            own = (from_planes(counted["counts"][int(i)]) for i in by_shard[sizes[by_shard] == grams.size])
            answer = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
            told = np.zeros(len(starts), np.int64)
            told[grams.ends] = answer[grams.number]
            if grams.size == 1:
                told[starts] = told[-1]  # texts start as often as they end
                count = told >> 2
                p = np.where(count > 0, model.discounted(1, count) / max(model.total, 1), model.unknown_p)
                score = np.where(starts, 0.0, np.log10(p))
                base = np.where(starts, 0.0, np.log10((count + 1) / (model.tokens + model.distinct + 1)))
                known = (count > 0) & ~starts
            else:
                count = told >> 2
                total = np.append(0, context_told[:-1] >> 2)
                total += total > DISCOUNTED
                longer_p = model.discounted(grams.size, count) / np.maximum(total, 1)
                adds = grams.first[((answer & 1) > 0) & (answer >= 4)]
                adds = adds[(context_told[adds - 1] & 2) > 0]
                context, at = np.unique(context_keys[adds - 1], return_inverse=True)
                out += rows(nothing, context=context.view(np.int64), seen_p=np.bincount(at, weights=longer_p[adds]),
                            shorter_p=np.bincount(at, weights=p[adds]))
                backs = grams.ends[(count[grams.ends] == 0) & (total[grams.ends] > 0)]
                pairs = np.stack([tokens.text[backs], context_keys[backs - 1].view(np.int64)])
                pairs = pairs[:, np.lexsort(pairs[::-1])]
                new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: pairs.shape[1]])
                out += rows(nothing, text=number + pairs[0, new], context=pairs[1, new], times=np.diff(np.append(new, pairs.shape[1])))
                p = longer_p
                score = np.where(count > 0, np.log10(p, out=np.zeros(len(p)), where=p > 0), score)
            context_told, context_keys = told, grams.keys
            # Large arrays are let go before the next size needs its own.
            del grams, answer, told, count
        first = np.flatnonzero(starts)
        out += rows(
            nothing, text=number + np.arange(texts), doc_id=block["doc_ids"].combine_chunks()[0].values, held_out=tokens.held_out,
            n_tokens=block["lengths"].combine_chunks()[0].values,
            n_known=np.add.reduceat(known.astype(np.int64), first),
            base_score=np.add.reduceat(base, first), score=np.add.reduceat(score, first),
        )
        return pa.Table.from_batches(out, schema)

    return run


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    block_tokens: int = BLOCK_TOKENS,
    shard_grams: int = SHARD_GRAMS,
) -> DataFrame:
    """Log probability of every text under a model learnt from those not held out.

    ``docs`` has ``doc_id`` and ``text``; tokens are the words between white
    space, A-Z as a-z, and an end.  Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score`` (the backoff model), both as log10.  Null and empty texts are an
    end alone.  Other columns are not read.
    """
    numbered = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with ExitStack() as needed:
        blocks = needed.enter_context(staged(numbered.mapInArrow(_cut_blocks(block_tokens), _BLOCK), "token_blocks"))
        shards = (blocks.agg(F.sum("tokens").alias("n")).first()["n"] or 0) // shard_grams + 1
        # One size after the other: only the n-grams of one are shuffled at once.
        counted = reduce(DataFrame.union, [
            needed.enter_context(staged(_count_size(blocks, shards, size), "gram_counts")) for size in range(1, order + 1)
        ])
        model = learn_model(counted, order)
        counts = counted.select("size", "shard", "block", "counts")
        parts = reduce(DataFrame.union, [
            land(
                blocks.where(F.pmod(F.xxhash64("block"), F.lit(STEPS)) == step).groupBy("block")
                .cogroup(counts.where(F.pmod(F.xxhash64("block"), F.lit(STEPS)) == step).groupBy("block"))
                .applyInArrow(_score_block(model, order), _PART),
                "text_parts",
            )
            for step in range(STEPS)
        ])
    left, shorter = (F.greatest(F.lit(1.0) - F.sum(c), F.lit(1e-12)) for c in ("seen_p", "shorter_p"))
    weights = parts.where("text IS NULL").groupBy("context").agg(F.log10(left / shorter).alias("weight"))
    backed = (
        parts.where("text IS NOT NULL AND context IS NOT NULL").select("text", "context", "times")
        .join(weights, "context").groupBy("text").agg(F.sum(F.col("times") * F.col("weight")).alias("backed"))
    )
    return parts.where("context IS NULL").join(backed, "text", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backed", F.lit(0.0))).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table of ``folder``; one text in seven is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out)
