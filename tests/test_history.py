"""Versions, careers and growth of films on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.operators import history
from filmgrid.sources import documents
from filmgrid.streaming import jobs as sj
from tests.helpers import T0, clean_frame, doc

KEYS = ("title", "status", "release_date", "budget_musd", "revenue_musd", "runtime")


def plain_history(rows):
    """The same versions with plain loops over ordered rows (id, fetched_at, doc_id, state)."""
    out = []
    for film, group in itertools.groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        versions = [list(g) for _, g in itertools.groupby(group, key=lambda r: r[3])]
        starts = [v[0][1] for v in versions] + [None]
        out += [(film, i + 1, *v[0][3], starts[i], starts[i + 1], len(v)) for i, v in enumerate(versions)]
    return out


def made_up_rows(n, seed=5):
    """Films 1 (half of all rows) to 9, fetched within days or at the same time, with values that come back."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        film = 1 if rng.random() < 0.5 else rng.randint(2, 9)
        at = T0.replace(tzinfo=None) + dt.timedelta(hours=rng.randint(0, 200))
        rows.append((film, at, i, ("Film", "Released", None, rng.choice([None, 1.0]), 2.0, rng.choice([90, 91]))))
    return rows


def test_history_equals_plain_loops(spark):
    rows = made_up_rows(400)
    flat = [(i, at, "Released", film, *[state[KEYS.index(c)] for c in ("title", "release_date", "budget_musd", "revenue_musd", "runtime")])
            for film, at, i, state in rows]
    flat += [(1000, rows[0][1], "Released", 1, " ", None, None, None, 1), (1001, rows[0][1], "Released", None, "x", None, None, None, 1)]
    found = history.film_history(spark.createDataFrame(flat, S.HISTORY_INPUT).repartition(5))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_history(rows)
    first = rows[0][1] + dt.timedelta(days=4)
    day = history.as_of(found, first).collect()
    assert len({r.id for r in day}) == len(day) > 0


def bodies(rows):
    return [
        (i, None, film, at, at, json.dumps(doc(id=film, title=state[0], budget=state[3] and 1_000_000, runtime=state[5])))
        for film, at, i, state in rows
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_history_in_any_order(spark, scratch, seed):
    rows = bodies(made_up_rows(60))
    want = None
    random.Random(seed).shuffle(rows)
    inbox, folders = os.path.join(scratch, "inbox"), sj.StreamFolders(os.path.join(scratch, "out"))
    for part in range(3):
        # Each part repeats a row of the one before; the stream is stopped and started in between.
        chunk = rows[part * 20 : part * 20 + 20] + rows[max(0, part * 20 - 1) : part * 20]
        spark.createDataFrame(chunk, S.MOVIE_DOCS).coalesce(1).write.mode("append").parquet(inbox)
        sj.history_stream(spark.readStream.schema(S.MOVIE_DOCS).parquet(inbox), folders)
    docs = spark.createDataFrame(rows, S.MOVIE_DOCS)
    values = sj._batch_values(docs)
    want = history.film_history(values)
    assert sorted(map(tuple, sj.history_table(spark, folders).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_the_last_of_repeated_keys_counts(spark):
    # Made-up bodies; the second one has text after its end.
    docs = documents.docs_from_records(spark, ['{"id":1,"id":2,"title":"a","title":"b"}', '{"id":1} x'])
    landed = documents.land_parsed(docs)
    assert [(r.id, r.title) for r in documents.load_documents(landed).collect()] == [(2, "b")]
    assert [r.reason for r in documents.rejected_documents(landed).collect()] == [documents.NOT_JSON]
    events = docs.withColumn("attempt_id", F.col("doc_id"))
    attempts = spark.createDataFrame([], S.FETCH_ATTEMPTS)
    with documents.repeated_keys_allowed(spark):
        quality = {r.attempt_id: r.body_ok for r in sj.fetch_events(attempts, events).collect()}
    assert quality == {0: True, 1: False}


def test_careers(spark):
    day = dt.date
    films = [
        {"id": 3, "title": "c", "belongs_to_collection": "S", "director": "A|B", "release_date": day(2001, 5, 1), "revenue_musd": None},
        {"id": 1, "title": "a", "belongs_to_collection": "S", "director": "A", "release_date": day(2001, 5, 1), "revenue_musd": 0.1},
        {"id": 2, "title": "b", "belongs_to_collection": "S", "director": "", "release_date": day(2003, 1, 1), "revenue_musd": 0.2},
        {"id": 4, "title": "d", "belongs_to_collection": "S", "release_date": day(2003, 1, 2), "revenue_musd": 5.0},
        {"id": 5, "title": "e", "belongs_to_collection": "S", "director": "A", "revenue_musd": 9.0},
    ]
    found = history.performance_over_time(clean_frame(spark, films)).orderBy("position").collect()
    saga = [(r.position, r.id, r.revenue_change_musd, r.revenue_to_date_musd) for r in found if r.kind == "franchise"]
    assert saga == [(1, 1, None, 0.1), (2, 3, None, 0.1), (3, 2, None, 0.3), (4, 4, 4.8, 5.3)]
    assert {(r.name, r.id) for r in found if r.kind == "director"} == {("A", 1), ("A|B", 3), ("", 2)}


def test_growth_and_staleness(spark):
    def reading(i, film, at, votes, **more):
        return (i, None, film, at, at, json.dumps(doc(id=film, vote_count=votes, **more)))

    utc = lambda *x: dt.datetime(*x, tzinfo=dt.timezone.utc)
    rows = [
        reading(1, 7, utc(2024, 1, 1), 100),
        reading(2, 7, utc(2024, 1, 11), 5, popularity=60.5),
        reading(3, 7, utc(2024, 3, 31), 85),
        reading(4, 8, utc(2024, 2, 2), 5),
        (5, None, 8, utc(2024, 4, 1), utc(2024, 4, 1), "broken"),
    ]
    landed = documents.land_parsed(spark.createDataFrame(rows, S.MOVIE_DOCS))
    grown = history.audience_growth(documents.load_documents(landed)).orderBy("month").collect()
    assert [(r.movie_id, r.month.month, r.votes, r.votes_gained) for r in grown] == [(7, 1, 100, None), (7, 2, 26, -74), (7, 3, 55, 29)]
    stale = {r.movie_id: (r.days_since, r.vote_count_spread, r.popularity_spread) for r in history.stale_films(landed).collect()}
    assert stale == {7: (1, 95, 10.0), 8: (59, 0, 0.0)}
    earlier = history.stale_films(landed, utc(2024, 1, 12)).collect()
    assert [(r.movie_id, r.days_since) for r in earlier] == [(7, 1)]
