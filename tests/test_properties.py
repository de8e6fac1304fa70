"""Properties that must hold for any input: exact rounding, prefixes, totals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmgrid.functions import mean_half_up, money_mean_half_up, money_sum
from filmgrid.operators import aggregates, ranking
from tests.helpers import clean_frame

cents = st.integers(min_value=-10**9, max_value=10**9)
thousandths = st.integers(min_value=0, max_value=10_000)


def half_up(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=12, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_money_means_are_exact(spark, values, parts):
    amounts = [Decimal(v) / 100 for v in values]
    df = spark.createDataFrame([(float(a),) for a in amounts], "x double").repartition(parts)
    row = df.agg(money_mean_half_up("x").alias("m"), money_sum("x").alias("s")).first()
    assert row.m == half_up(sum(amounts) / len(amounts))
    assert row.s == float(sum(amounts))


@settings(max_examples=12, deadline=None)
@given(st.lists(thousandths, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_rating_means_round_half_up(spark, values, parts):
    ratings = [Decimal(v) / 1000 for v in values]
    df = spark.createDataFrame([(float(r),) for r in ratings], "x double").repartition(parts)
    assert df.agg(mean_half_up("x").alias("m")).first().m == half_up(sum(ratings) / len(ratings))


films = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(float)),
        st.one_of(st.none(), st.just("Saga"), st.just("")),
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=10, deadline=None)
@given(films, st.integers(min_value=0, max_value=8))
def test_top_k_prefix_and_segment_totals(spark, rows, n):
    clean = clean_frame(
        spark,
        [dict(id=i, title=f"f{i}", popularity=p, belongs_to_collection=c) for i, (p, c) in enumerate(rows)],
    ).repartition(3)
    full = [r.id for r in ranking.top_k(clean, "popularity", n=1000).collect()]
    assert [r.id for r in ranking.top_k(clean, "popularity", n=n).collect()] == full[:n]
    expected = sorted((i for i, (p, _) in enumerate(rows) if p is not None), key=lambda i: (-rows[i][0], i))
    assert full == expected
    seg = aggregates.franchise_vs_standalone(clean).agg(F.sum("count")).first()[0]
    assert seg == len(rows)
