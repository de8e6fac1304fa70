"""Merging batches of documents into the current film table by id."""

from __future__ import annotations

import random

from filmgrid.operators import upsert
from filmgrid.operators.cleaning import clean_values
from filmgrid.operators.flatten import flatten_documents
from filmgrid.sources import documents
from tests.helpers import doc, docs_frame


def _values(frame):
    landed = documents.parse_bodies(frame)
    return clean_values(flatten_documents(documents.load_documents(landed)))


def test_any_split_and_order_gives_the_same_table(spark):
    bodies = [doc(id=i % 4, vote_count=i, title=f"v{i}") for i in range(1, 13)]
    bodies += [doc(id=1, status="Rumored", title="newest but invalid")]
    frame = docs_frame(spark, bodies)
    whole = sorted(upsert.published(upsert.merge_latest(None, _values(frame))).collect())
    rows = frame.collect()
    rng = random.Random(7)
    for _ in range(3):
        rng.shuffle(rows)
        stored = None
        for part in (rows[:4], rows[4:9], rows[9:]):
            batch = spark.createDataFrame(part, frame.schema)
            stored = upsert.merge_latest(stored, _values(batch))
            stored = spark.createDataFrame(stored.collect(), stored.schema)
        again = upsert.merge_latest(stored, _values(spark.createDataFrame(rows[:4], frame.schema)))
        assert sorted(upsert.published(stored).collect()) == whole
        assert sorted(upsert.published(again).collect()) == whole
    titles = {r.id: r.title for r in whole}
    assert titles[1] == "v9"


def test_bucketed_upsert_in_any_split_and_order(spark, scratch):
    import os

    bodies = [doc(id=i % 5, vote_count=i, title=f"v{i}") for i in range(1, 16)]
    bodies += [doc(id=2, status="Rumored", title="newest but invalid")]
    frame = docs_frame(spark, bodies)
    whole = sorted(upsert.published(upsert.merge_latest(None, _values(frame))).collect())
    rows = frame.collect()
    rng = random.Random(11)
    for attempt in range(2):
        rng.shuffle(rows)
        table = os.path.join(scratch, f"table{attempt}")
        for part in (rows[:5], rows[5:11], rows[11:], rows[:5]):
            stored = upsert.upsert_into(spark, table, _values(spark.createDataFrame(part, frame.schema)), buckets=4)
        assert sorted(upsert.published(stored).collect()) == whole
