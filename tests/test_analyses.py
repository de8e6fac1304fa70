"""Rankings, searches, summaries and chart data on a small made-up clean table."""

from __future__ import annotations

import datetime as dt

import pytest

from filmgrid.operators import aggregates, measures, ranking
from tests.helpers import clean_frame

D = dt.date
FILMS = [
    dict(id=1, title="Harbour Lights", release_date=D(2019, 4, 24), genres="Action|Science Fiction",
         belongs_to_collection="Harbour", budget_musd=100.0, revenue_musd=400.0, vote_count=1000,
         vote_average=8.0, popularity=50.0, runtime=120, cast="Ann Lee|Bo Ray", director="Dee"),
    dict(id=2, title="Harbour Lights Again", release_date=D(2021, 6, 1), genres="Action|Science Fiction",
         belongs_to_collection="Harbour", budget_musd=200.0, revenue_musd=400.0, vote_count=500,
         vote_average=6.0, popularity=70.0, runtime=130, cast="Ann Leeds", director="Dee|Eli"),
    dict(id=3, title="Small Hours", release_date=D(2019, 10, 10), genres="Horror", budget_musd=1.0,
         revenue_musd=50.0, vote_count=9, vote_average=9.5, popularity=10.0, cast="Bo Ray", director="Dee"),
    dict(id=4, title="The Threshold", release_date=D(2020, 1, 1), genres="Drama", budget_musd=10.0,
         revenue_musd=5.0, vote_count=10, vote_average=4.0, popularity=5.0, runtime=95, cast="Cy Fox",
         director="Eli"),
    dict(id=5, title="Unknown Cost", genres="Drama", belongs_to_collection="Lone", revenue_musd=900.0,
         vote_count=0, vote_average=0.0, popularity=1.0, runtime=100),
    dict(id=6, title="Pocket Money", release_date=D(2021, 3, 3), budget_musd=0.0, revenue_musd=2.0,
         vote_count=20, vote_average=7.0, popularity=3.0, runtime=80, cast="Bo Ray", director="Eli|Dee"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_frame(spark, FILMS)


def ids(df):
    return [r.id for r in df.collect()]


def test_rankings_order_and_floors(clean):
    assert ids(ranking.highest_revenue(clean, 3)) == [5, 1, 2]
    assert ids(ranking.highest_budget(clean, 3)) == [2, 1, 4]
    assert ids(ranking.highest_profit(clean, 3)) == [1, 2, 3]
    assert ids(ranking.lowest_profit(clean, 3)) == [4, 6, 3]
    assert ids(ranking.highest_roi(clean)) == [1, 2, 4]
    assert [r.roi for r in ranking.highest_roi(clean).collect()] == [4.0, 2.0, 0.5]
    assert ids(ranking.lowest_roi(clean)) == [4, 2, 1]
    assert ids(ranking.most_voted(clean, 3)) == [1, 2, 6]
    assert ids(ranking.highest_rated(clean)) == [1, 6, 2, 4]
    assert ids(ranking.lowest_rated(clean)) == [4, 2, 6, 1]
    assert ids(ranking.most_popular(clean, 3)) == [2, 1, 3]


def test_top_k_is_a_prefix_of_the_full_order(clean):
    full = ids(ranking.top_k(clean, "popularity", n=100))
    for n in range(0, 7):
        assert ids(ranking.top_k(clean.repartition(3), "popularity", n=n)) == full[:n]
    assert ids(ranking.top_k(clean, "popularity", descending=False, n=2, condition="runtime > 90")) == [5, 4]


def test_segments(clean):
    rows = {r.segment: r for r in aggregates.franchise_vs_standalone(clean).collect()}
    f, s = rows["franchise"], rows["standalone"]
    assert (f["count"], f.mean_revenue_musd, f.median_roi, f.mean_budget_musd, f.mean_popularity, f.mean_rating) == (
        3, 566.67, 2.0, 150.0, 40.33, 4.67)
    assert (s["count"], s.mean_revenue_musd, s.median_roi, s.mean_budget_musd, s.mean_popularity, s.mean_rating) == (
        3, 19.0, 0.5, 3.67, 6.0, 6.83)
    only_franchise = aggregates.franchise_vs_standalone(clean.where("id in (1, 2)")).collect()
    empty = [r for r in only_franchise if r.segment == "standalone"][0]
    assert (empty["count"], empty.mean_revenue_musd, empty.median_roi, empty.mean_rating) == (0, 0.0, 0.0, 0.0)
    approx = {r.segment: r for r in aggregates.approx_franchise_vs_standalone(clean).collect()}
    assert approx["franchise"].median_roi == 2.0 and approx["standalone"]["count"] == 3
    long = {r.metric: (r.franchise, r.standalone) for r in aggregates.segment_metrics_long(clean).collect()}
    assert long["mean_revenue_musd"] == (566.67, 19.0) and len(long) == 5


def test_leaderboards_and_trends(clean):
    fr = {r.belongs_to_collection: r for r in aggregates.successful_franchises(clean).collect()}
    assert tuple(fr["Lone"])[1:] == (1, None, None, 900.0, 900.0, 0.0)
    assert tuple(fr["Harbour"])[1:] == (2, 300.0, 150.0, 800.0, 400.0, 7.0)
    di = [tuple(r) for r in aggregates.successful_directors(clean).collect()]
    assert di == [("Dee", 2, 450.0, 8.75), ("Dee|Eli", 1, 400.0, 6.0), ("Eli", 1, 5.0, 4.0), ("Eli|Dee", 1, 2.0, 7.0)]
    genre = {r.genre: (r.mean_roi, r.movie_count) for r in aggregates.roi_by_genre(clean).collect()}
    assert genre == {"Horror": (50.0, 1), "Action": (3.0, 2), "Science Fiction": (3.0, 2), "Drama": (0.5, 2)}
    years = [tuple(r) for r in aggregates.yearly_trends(clean).collect()]
    assert years == [(2019, 450.0, 225.0, 2), (2020, 5.0, 5.0, 1), (2021, 402.0, 201.0, 2)]


def test_measures_and_genres(clean):
    assert {r.id: r.profit_musd for r in measures.profit(clean).collect()}[5] is None
    assert sorted(ids(measures.roi_eligible(clean))) == [1, 2, 4]
    roi = {r.id: r.roi for r in measures.roi_unrounded(clean).collect()}
    assert roi[6] is None and roi[3] == 50.0
    rows = measures.explode_genres(clean).collect()
    assert len(rows) == 7 and {r.id for r in rows} == {1, 2, 3, 4, 5}


def test_per_group_tops(clean):
    per_year = [(r.year, r.position, r.id) for r in ranking.top_revenue_per_year(clean, 1).orderBy("year").collect()]
    assert per_year == [(2019, 1, 1), (2020, 1, 4), (2021, 1, 2)]
    per_genre = {(r.genre, r.position): r.id for r in ranking.top_roi_per_genre(clean, 1).collect()}
    assert per_genre == {("Action", 1): 1, ("Science Fiction", 1): 1, ("Drama", 1): 4}


def test_exact_half_up_means(spark):
    # Means that land exactly on a half cent round up, whatever the partitioning.
    films = [dict(id=i, title="t", revenue_musd=v) for i, v in enumerate([0.01, 0.02, 1.005 - 0.005, 0.0], 1)]
    clean = clean_frame(spark, films).repartition(3)
    fr = aggregates.franchise_vs_standalone(clean).where("segment = 'standalone'").first()
    assert fr.mean_revenue_musd == 0.26


def test_median_of_many_films_is_exact(spark):
    # Many ties, and far more films than the bracket around the median holds.
    returns = [(i * i) % 1009 / 4 for i in range(3000)]
    films = [
        dict(id=i, title="t", budget_musd=1.0, revenue_musd=r, belongs_to_collection="c" if i % 3 else None)
        for i, r in enumerate(returns)
    ]
    rows = {r.segment: r.median_roi for r in aggregates.franchise_vs_standalone(clean_frame(spark, films)).collect()}
    for segment, own in (
        ("franchise", sorted(r for i, r in enumerate(returns) if i % 3)),
        ("standalone", sorted(r for i, r in enumerate(returns) if not i % 3)),
    ):
        assert rows[segment] == own[(len(own) + 1) // 2 - 1]
