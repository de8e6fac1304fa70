"""The named result sets over one clean film table.

``analysis_results`` and ``chart_results`` return lazily planned DataFrames
over the same (landed) clean table; ``land_results`` computes them, writes each
as a table and reports the rows written, so no rows are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.operators import aggregates, charts, ranking, search
from filmgrid.workspace import land

# Preset search terms for this catalogue's two named searches.
PRESET_ACTOR = "Mira Kostelund"
PRESET_DIRECTOR = "Tavo Renquist"

ANALYSIS_NAMES = (
    "highest_revenue",
    "highest_budget",
    "highest_profit",
    "lowest_profit",
    "highest_roi",
    "lowest_roi",
    "most_voted",
    "highest_rated",
    "lowest_rated",
    "most_popular",
    "search_genres_actor",
    "search_actor_director",
    "franchise_vs_standalone",
    "successful_franchises",
    "successful_directors",
)

CHART_NAMES = (
    "budget_revenue_points",
    "budget_revenue_fit",
    "budget_revenue_trend",
    "top_revenue_labels",
    "popularity_rating_points",
    "top_popularity_labels",
    "segment_metrics_long",
    "roi_by_genre",
    "yearly_trends",
)


def analysis_results(
    clean: DataFrame, n: int = ranking.DEFAULT_N, actor: str = PRESET_ACTOR, director: str = PRESET_DIRECTOR
) -> dict[str, DataFrame]:
    """The fifteen named analyses: ten rankings, two searches and three summaries."""
    return {
        "highest_revenue": ranking.highest_revenue(clean, n),
        "highest_budget": ranking.highest_budget(clean, n),
        "highest_profit": ranking.highest_profit(clean, n),
        "lowest_profit": ranking.lowest_profit(clean, n),
        "highest_roi": ranking.highest_roi(clean, n),
        "lowest_roi": ranking.lowest_roi(clean, n),
        "most_voted": ranking.most_voted(clean, n),
        "highest_rated": ranking.highest_rated(clean, n),
        "lowest_rated": ranking.lowest_rated(clean, n),
        "most_popular": ranking.most_popular(clean, n),
        "search_genres_actor": search.search_genres_actor(clean, actor),
        "search_actor_director": search.search_actor_director(clean, actor, director),
        "franchise_vs_standalone": aggregates.franchise_vs_standalone(clean),
        "successful_franchises": aggregates.successful_franchises(clean),
        "successful_directors": aggregates.successful_directors(clean),
    }


def chart_results(clean: DataFrame) -> dict[str, DataFrame]:
    """The data behind the five charts, one table each (no drawing, nothing collected)."""
    points = charts.budget_revenue_points(clean)
    pop_points = charts.popularity_rating_points(clean)
    return {
        "budget_revenue_points": points,
        "budget_revenue_fit": charts.budget_revenue_fit(points),
        "budget_revenue_trend": charts.budget_revenue_trend(points),
        "top_revenue_labels": charts.top_revenue_labels(points),
        "popularity_rating_points": pop_points,
        "top_popularity_labels": charts.top_popularity_labels(pop_points),
        "segment_metrics_long": aggregates.segment_metrics_long(clean),
        "roi_by_genre": aggregates.roi_by_genre(clean),
        "yearly_trends": aggregates.yearly_trends(clean),
    }


def _all_contain(conditions) -> Column:
    """True when every (column, term) holds as a substring; NULL text counts as no match."""
    cond = F.lit(True)
    for column, term in conditions:
        cond = cond & F.coalesce(F.col(column).contains(F.lit(term)), F.lit(False))
    return cond


def row_counts(clean: DataFrame, actor: str = PRESET_ACTOR, director: str = PRESET_DIRECTOR) -> DataFrame:
    """Clean films and the matches of the two preset searches, in one pass over the table."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_films"),
        F.count_if(_all_contain(search.genres_actor_condition(actor))).alias("genres_actor_matches"),
        F.count_if(_all_contain([("cast", actor), ("director", director)])).alias("actor_director_matches"),
    )


def land_results(results: Mapping[str, DataFrame], concurrency: int = 4) -> DataFrame:
    """Compute and land every named result; returns (result, row_count) of the tables written."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        return item[0], land(item[1], item[0]).count()

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        sizes = list(pool.map(write, results.items()))
    spark = next(iter(results.values())).sparkSession
    return spark.createDataFrame(sizes, "result string, row_count bigint")
