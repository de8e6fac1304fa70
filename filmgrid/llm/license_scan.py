"""Finding licence notices in documents.

Known notices are indexed by word and place.  One pass over the texts notes
where words of the notices stand.  Their frequencies over all documents tell
which are rare.  A notice is looked for wherever the word of its key phrase
that the document holds least often stands, and it counts once the key phrase is
found there word for word.  So no notice depends on what else a document holds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm import words as W
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

#: Phrases that name a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key phrase and wording of common notices, as plain words.
NOTICES = (
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
     "the free software foundation"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
)

MIN_SHARE = 0.5
#: Shorter words are indexed only where they belong to a key phrase.
INDEXED_CHARS = 4


def word_hashes(phrase: str) -> np.ndarray:
    data, offsets = W.text_buffer(pa.array([phrase]))
    return W.find_words(data, offsets, W.ALPHANUMERIC).hashes


class Notice(NamedTuple):
    """A notice as word numbers by place (-1: not indexed) and the places of its key phrase."""

    label: str
    words: list[int]
    key: range


def notice_index(notices: tuple[tuple[str, str, str], ...]) -> tuple[list[str], list[Notice]]:
    """The indexed words of all notices, and the notices written with their numbers."""
    numbers: dict[str, int] = {}
    texts = []
    for label, key, wording in notices:
        words, phrase = wording.split(), key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        texts.append((label, words, range(start, start + len(phrase))))
        for place, word in enumerate(words):
            if len(word) >= INDEXED_CHARS or start <= place < start + len(phrase):
                numbers.setdefault(word, len(numbers))
    return list(numbers), [Notice(label, [numbers.get(w, -1) for w in words], key) for label, words, key in texts]


_POSTINGS = "words array<int>, places array<long>"


def _post(vocabulary: list[str], names: dict[str, str]):
    """Word counts, named licences and the places of indexed words of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.array([word_hashes(w)[0] for w in vocabulary], np.uint64)
        order = np.argsort(hashes)
        phrases = [(word_hashes(phrase), label) for phrase, label in names.items()]
        for batch in batches:
            for low, high, data, offsets in W.slices(batch.column(1)):
                words = W.find_words(data, offsets, W.ALPHANUMERIC)
                counts = np.diff(words.first)
                place = np.minimum(np.searchsorted(hashes[order], words.hashes), len(hashes) - 1)
                at = np.flatnonzero(hashes[order][place] == words.hashes)
                text = np.searchsorted(words.first, at, side="right") - 1
                cut = pa.array(np.searchsorted(at, words.first).astype(np.int32))
                named: dict[int, list[tuple[int, str]]] = defaultdict(list)
                for phrase, label in phrases:
                    start = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        start = start[words.hashes[start + k] == phrase[k]]
                    own = np.searchsorted(words.first, start, side="right") - 1
                    whole = start + len(phrase) <= words.first[own + 1]
                    for i, first in zip(own[whole], start[whole], strict=True):
                        named[i].append((int(first - words.first[i]), label))
                found = [named.get(i, []) for i in range(high - low)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts),
                     pa.array([[f for f, _ in x] for x in found], pa.list_(pa.int64())),
                     pa.array([sorted({label for _, label in x}) for x in found], pa.list_(pa.string())),
                     pa.ListArray.from_arrays(cut, pa.array(order[place[at]].astype(np.int32))),
                     pa.ListArray.from_arrays(cut, pa.array(at - words.first[text]))],
                    names=["doc_id", "n_words", "named_at", "named", "words", "places"],
                )

    return run


def match_notices(
    words: np.ndarray, places: np.ndarray, notices: list[Notice], rarity: np.ndarray
) -> tuple[set[str], float]:
    """Labels of the notices in one document, and the largest share of a notice's weight found in place."""
    present = set(words.tolist())
    possible = [n for n in notices if all(n.words[k] in present for k in n.key)]
    if not possible:
        return set(), 0.0
    times = dict(zip(*np.unique(words, return_counts=True), strict=True))
    at = dict(zip(places.tolist(), words.tolist(), strict=True))
    labels, best = set(), 0.0
    for notice in possible:
        own = np.array(notice.words)
        weight = np.where(own >= 0, rarity[own], 0)
        sign = min(notice.key, key=lambda k: times[notice.words[k]])
        for first in (places[words == notice.words[sign]] - sign).tolist():
            if all(at.get(first + k) == notice.words[k] for k in notice.key):
                found = [at.get(first + k) == w for k, w in enumerate(notice.words)]
                share = float(weight[np.array(found) & (own >= 0)].sum() / weight.sum())
                best = max(best, share)
                if share >= MIN_SHARE:
                    labels.add(notice.label)
    return labels, min(best, 1.0)


def _match(notices: list[Notice], rarity: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            words, places = (batch[c].flatten().to_numpy() for c in ("words", "places"))
            ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
            for first, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                found, score = match_notices(words[first:end], places[first:end], notices, rarity)
                labels.append(sorted(found))
                scores.append(score)
            kept = [batch[c] for c in ("doc_id", "n_words", "named_at", "named")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "named_at", "named", "noticed", "score"],
            )

    return run


def scan_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str, str], ...] = NOTICES,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Licences named or declared in each document.

    ``docs`` has ``doc_id`` and ``text``.  Words are letters, digits and
    non-ASCII characters, A-Z as a-z.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``named_at`` (first word of each place that names a
    licence), ``named`` (their labels), ``noticed`` (labels of whole notices) and
    ``score`` (0 to 1: how much of the best notice is there, rare words counting
    most).  Null and empty texts hold nothing.  Other columns are not read.
    """
    vocabulary, index = notice_index(notices)
    columns = f"doc_id long, n_words long, named_at array<long>, named array<string>, {_POSTINGS}"
    posted = land(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_post(vocabulary, names or NAMES), columns),
        "postings",
    )
    total = posted.count()
    frequency = posted.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    rarity = np.full(len(vocabulary), math.log(total + 2))
    for row in frequency.collect():  # one row per indexed word at most
        rarity[row["word"]] = math.log((total + 2) / (row["count"] + 1))
    return posted.mapInArrow(
        _match(index, rarity),
        "doc_id long, n_words long, named_at array<long>, named array<string>, noticed array<string>, score double",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the ``documents`` table of ``folder``."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    every = F.array_sort(F.array_distinct(F.concat("named", "noticed")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named_at").cast("long").alias("n_base"),
        F.array_min("named_at").alias("first_word"),
        F.array_max("named_at").alias("last_word"),
        F.array_join(F.array_sort("named"), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        "score",
    )
