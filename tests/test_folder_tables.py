"""Landed tables may be single files or folders of part files; results and outputs are the same."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from filmgrid.functions.columns import double_or_null, money_mean_half_up, money_sum
from filmgrid.sources import documents


@pytest.fixture(scope="module")
def part_files(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("movie_docs", "movie_requests", "fetch_attempts"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_only_one_json_value_per_body(spark):
    bodies = ['{"id": 1}', '{"id": 1} more', '{"id": 2}{"id": 3}', '{"id": 2},{"id": 3}', '{"id": 1},"~end"', "[1]", "null"]
    rows = [(i, None, i, None, None, b) for i, b in enumerate(bodies)]
    docs = spark.createDataFrame(
        rows, "doc_id long, attempt_id long, movie_id long, fetched_at timestamp, landed_at timestamp, body string"
    )
    reasons = {r.doc_id: r.reason for r in documents.parse_bodies(docs).collect()}
    assert reasons == {0: None, **dict.fromkeys((1, 2, 3, 4), documents.NOT_JSON), 5: documents.NOT_OBJECT, 6: documents.NOT_OBJECT}


def test_numbers_of_any_size(spark):
    row = spark.createDataFrame([(1e40,), (2.5,), (None,)], "x double").agg(money_sum("x"), money_mean_half_up("x")).first()
    assert row[0] == pytest.approx(1e40) and row[1] == pytest.approx(5e39)
    texts = spark.createDataFrame([("12d",), ("0x1p3",), ("97.7",), ("1e3",), ("-.5",)], "t string")
    assert [r[0] for r in texts.select(double_or_null(F.col("t"))).collect()] == [None, None, 97.7, 1000.0, -0.5]
