"""Estimates, quantiles and results per run on small made-up films."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from filmgrid import schema as S
from filmgrid.operators import estimates, monitoring, runs, spread
from filmgrid.operators.flatten import flatten_documents
from filmgrid.sources import documents
from tests.helpers import clean_frame, doc, docs_frame

RNG = np.random.default_rng(8)


def films(n=120):
    budget = np.exp(RNG.normal(3, 1, n))
    return [
        {"id": i, "title": f"t{i}", "budget_musd": round(float(b), 2), "revenue_musd": round(float(b * np.exp(RNG.normal(1, 0.3))), 2),
         "runtime": 90 + i % 40, "genres": "Drama|Drama" if i % 2 else "Action", "vote_count": i % 9 * 20, "vote_average": 5 + i % 5 / 2}
        for i, b in enumerate(budget)
    ]


def test_boxes_of_genres(spark):
    rows = films() + [{"id": 999, "genres": "Single", "budget_musd": 2.0, "revenue_musd": 3.0}, {"id": 998, "genres": "None"}]
    found = {r.genre: r for r in spread.roi_distribution_by_genre(clean_frame(spark, rows)).collect()}
    assert set(found) == {"Drama", "Action", "Single"}
    assert tuple(found["Single"])[1:] == (1, 1.5, 1.5, 1.5, 1.5, 1.5, 0)
    rois = sorted(r["revenue_musd"] / r["budget_musd"] for r in rows if r.get("genres") == "Drama|Drama" for _ in range(2))
    q1, median, q3 = np.quantile(rois, [0.25, 0.5, 0.75])
    inside = [x for x in rois if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)]
    want = (len(rois), inside[0], q1, median, q3, inside[-1], len(rois) - len(inside))
    assert np.allclose(tuple(found["Drama"])[1:], want)


def test_outliers_do_not_depend_on_the_currency(spark):
    # Made-up budgets; film 7 was entered in thousands.
    amounts = {i: int(np.exp(RNG.normal(17, 0.4))) for i in range(60)}
    amounts[7] //= 5000

    def flagged(rate):
        bodies = [doc(id=i, budget=a * rate, revenue=0, runtime=100, genres=[{"name": "Drama"}] * 2) for i, a in amounts.items()]
        flat = flatten_documents(documents.load_documents(documents.land_parsed(docs_frame(spark, bodies))))
        return [(r.id, r.genre, r.measure, r.value) for r in spread.film_outliers(flat).collect()]

    assert flagged(1) == [(7, "Drama", "budget", amounts[7])]
    assert [x[:3] for x in flagged(3)] == [(7, "Drama", "budget")]


def test_own_values_do_not_enter_their_estimates(spark):
    rows = films()
    def estimated(rows):
        found = estimates.infer_missing_values(clean_frame(spark, rows)).collect()
        return {(r.id, r.measure): r for r in found}

    before = estimated(rows)
    assert len(before) == 3 * len(rows) and all(r.estimate > 0 and r.filled == r.known for r in before.values())
    for measure, column in estimates.MEASURES.items():
        for value in (None, 77):
            changed = [dict(r, **{column: value if column == "runtime" or value is None else float(value)}) if r["id"] == 5 else r for r in rows]
            row = estimated(changed)[5, measure]
            assert row.estimate == before[5, measure].estimate
            assert row.filled == (value or row.estimate)
    alone = estimates.infer_missing_values(clean_frame(spark, rows[:1])).collect()
    assert {r.estimate for r in alone} == {None}


def test_ratings_are_drawn_towards_the_mean(spark):
    rows = films()
    found = estimates.adjusted_ratings(clean_frame(spark, rows)).collect()
    rated = [r for r in found if r.vote_count]
    mean = np.mean([r.vote_average for r in rated])
    assert all(min(r.vote_average, mean) - 1e-9 <= r.adjusted_rating <= max(r.vote_average, mean) + 1e-9 for r in rated)
    assert np.allclose([r.adjusted_rating for r in found if not r.vote_count], mean)
    two = [{"id": 1, "vote_count": 10, "vote_average": 8.0}, {"id": 2, "vote_count": 30, "vote_average": 4.0}, {"id": 3}]
    assert [r.adjusted_rating for r in estimates.adjusted_ratings(clean_frame(spark, two)).orderBy("id").collect()] == [7.0, 4.5, 6.0]
    assert estimates.adjusted_ratings(clean_frame(spark, two[2:])).first().adjusted_rating is None


def test_forecasts_use_earlier_years_only(spark):
    rows = [dict(r, release_date=dt.date(2000 + r["id"] % 6, 1, 1), status="Released", doc_id=r["id"], fetched_at=dt.datetime(2024, 1, 1)) for r in films()]

    def forecasts(rows):
        fields = [*S.HISTORY_INPUT.fieldNames()]
        values = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], S.HISTORY_INPUT)
        return {r.id: r for r in estimates.forecast_revenue(values).collect()}

    before = forecasts(rows)
    assert all((r.forecast_musd is None) == (r.release_date.year == 2000) for r in before.values())
    late = [dict(r, revenue_musd=9999.0, status="Planned") if r["release_date"].year >= 2003 else r for r in rows]
    after = forecasts(late)
    assert all(after[i].forecast_musd == r.forecast_musd for i, r in before.items() if r.release_date.year <= 2003)
    assert after[3].known_musd is None


def test_runs_keep_their_own_films(spark):
    bodies = [doc(id=1, revenue=5_000_000), doc(id=1, revenue=7_000_000), doc(id=2, revenue=1), doc(id=3)]
    landed = documents.land_parsed(docs_frame(spark, bodies).selectExpr("doc_id", "IF(doc_id < 4, doc_id, NULL) AS attempt_id", "movie_id", "fetched_at", "landed_at", "body"))
    attempts = spark.createDataFrame([(1, 10, 200), (1, 10, 200), (2, 20, 200), (3, 21, 200)], "attempt_id long, request_id long, http_status int")
    outcomes = spark.createDataFrame([(10, 1, "ok"), (20, 2, "ok"), (21, 2, "empty"), (30, 3, "not_found")], "request_id long, run_id long, outcome string")
    clean = runs.run_clean_movies(landed, attempts, outcomes)
    assert sorted((r.run_id, r.id, r.revenue_musd) for r in clean.collect()) == [(1, 1, 5.0), (2, 1, 7.0)]
    found = sorted(map(tuple, runs.run_results(outcomes, clean).collect()))
    assert found == [(1, 1, 1, True, 1, 5.0, 1), (2, 2, 1, True, 1, 7.0, 1), (3, 1, 0, False, 0, None, None)]


def test_value_counts_add_up(spark):
    bodies = [doc(id=1), doc(id=1), doc(id=None, genres=[]), doc(id=4, belongs_to_collection={"name": ""})]
    flat = flatten_documents(documents.load_documents(documents.land_parsed(docs_frame(spark, bodies))))
    found = {(r.column_name, r.value): (r.documents, r.films) for r in monitoring.extracted_value_counts(flat).collect()}
    assert found["genres", None] == (1, 0) and found["genres", "Action|Science Fiction"] == (3, 2)
    assert found["belongs_to_collection", ""] == (1, 1)
    assert sum(n for (column, _), (n, _) in found.items() if column == "genres") == 4
