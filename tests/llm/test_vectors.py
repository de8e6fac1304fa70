"""Whitening, vector codes and the spectrum against brute force on small made-up vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmgrid.llm import vector_codes, whitening
from filmgrid.llm.spectrum import count_above, leading_eigenpairs, tridiagonal

RNG = np.random.default_rng(4)
GOOD = [(i, row.tolist(), i % 3 if i % 7 else None) for i, row in enumerate(RNG.normal(size=(90, 16)) / 3)]
#: Row 3 twice, and vectors that must be left out.
ROWS = GOOD + [GOOD[3], (200, None, 1), (201, [math.nan] * 16, 1), (202, [None] + [0.5] * 15, 1), (203, [math.inf] * 16, 0)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"code": F.lit("x"), "error": F.lit(1), "n": F.lit(2)}).repartition(3)


@pytest.fixture(scope="module")
def vectors(spark):
    return table(spark, ROWS)


def plain_codes(rows, rounds):
    """The same codes with plain loops over parts and entries."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(4096 * np.array([r[1] for r in rows])).astype(int).reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()

    def distances():
        return np.stack([((x[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(8)], 1)

    for _ in range(rounds):
        nearest = distances().argmin(2)
        for p in range(8):
            for e in range(len(books[p])):
                held = x[nearest[:, p] == e, p]
                if len(held):
                    books[p, e] = held.sum(0) // len(held)
    found = distances()
    return rows, found.argmin(2), found.min(2).sum(1), books


def test_codes_equal_plain_loops(vectors):
    coded, books = vector_codes.compress_vectors(vectors)
    rows, codes, errors, want_books = plain_codes(GOOD + [GOOD[3]], vector_codes.ROUNDS)
    want = sorted((r[0], "".join(f"{c:02x}" for c in code), int(e)) for r, code, e in zip(rows, codes, errors))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == want
    assert vector_codes.codebook_text(books) == ",".join(map(str, want_books.ravel().tolist()))
    sums = defaultdict(int)
    for r, e in zip(rows, errors):
        sums[r[2]] += int(e)
    got = vector_codes.with_label_error(coded, copies=4).collect()
    assert len(got) == len(want) and all(r.label_error == sums[r.label] for r in got)


def test_codes_of_few_short_and_no_vectors(spark):
    few = [(2, [0.5, -0.5], None), (1, [0.25], 1), (3, [], 1), (4, [1e300, 0.0], 1)]
    coded, books = vector_codes.compress_vectors(table(spark, few))
    assert books.shape == (4, 8)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
    nothing, books = vector_codes.compress_vectors(table(spark, ROWS[-3:]))
    assert nothing.count() == 0 and nothing.columns == coded.columns and not len(books)


def test_whitened_coordinates(vectors):
    found = whitening.whiten(vectors)
    assert whitening.identity_error(found) < 1e-12
    rows = sorted(found.collect(), key=lambda r: r.vec_id)
    x = np.floor(1024 * np.array([r[1] for r in sorted(GOOD + [GOOD[3]], key=lambda r: r[0])])).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(rows[0].explained, values[:-9:-1] / values.sum())
    assert [r.deviation for r in rows] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()


def test_whitening_where_vectors_hardly_vary(spark):
    assert whitening.whiten(table(spark, ROWS[-3:])).count() == 0
    same = whitening.whiten(table(spark, [(i, [0.5, 0.25], None) for i in range(5)]))
    assert [(r.n, r.deviation, list(r.whitened)) for r in same.collect()] == [(5, 0, [])] * 5
    assert whitening.identity_error(same) == 0.0
    line = whitening.whiten(table(spark, [(i, [i / 8, i / 4, 0.0], None) for i in range(5)]))
    assert {len(r.whitened) for r in line.collect()} == {1}
    assert whitening.identity_error(line) < 1e-12


@pytest.mark.parametrize(
    "values",
    [[9, 5, 3, 2, 1], [4, 4, 4, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0], [7, 0, 0, 0, 0], [1e12, 1, 1e-3, 0, 0], [0] * 5],
)
def test_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    want = [v for v in values[:4] if v > 1e-14 * sum(values)]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-14 * sum(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-13 * max(values) + 1e-300)


def test_eigenvalues_are_counted():
    matrix = np.diag([5.0, 3.0, 3.0, 1.0]) + 0.0
    form = tridiagonal(matrix)
    assert [count_above(form, shift, 1e-300) for shift in (0, 2, 4, 6)] == [4, 3, 1, 0]
