"""Top-k rankings of the clean film table.

Global rankings are sort + limit, which Spark executes as a per-partition
top-k followed by a merge of at most k rows per partition
(TakeOrderedAndProject): no full sort, no single-task bottleneck.
Per-group rankings use ``row_number() <= k`` so that each partition keeps at
most k rows per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmgrid.operators.measures import ROI_BUDGET_FLOOR_MUSD, genre_names, profit_column, roi_rounded_column

# Films need at least this many votes to enter the rating rankings.
MIN_VOTES_FOR_RATING = 10
# Length of the published rankings.
DEFAULT_N = 5

_HEAD = ("id", "title", "release_date")


def top_k(
    df: DataFrame,
    metric: str,
    descending: bool = True,
    n: int = 10,
    condition: str | Column | None = None,
) -> DataFrame:
    """Rows satisfying ``condition`` with a non-NULL ``metric``, best ``n`` first.

    Ties are broken by id ascending, so the result is a prefix of one total
    order and does not depend on partitioning.  All columns are kept.
    """
    if condition is not None:
        df = df.where(F.expr(condition) if isinstance(condition, str) else condition)
    m = F.col(metric)
    order = m.desc() if descending else m.asc()
    return df.where(m.isNotNull()).orderBy(order, F.col("id").asc()).limit(n)


def _ranked(df: DataFrame, metric: str, descending: bool, n: int, cols: tuple[str, ...]) -> DataFrame:
    return top_k(df, metric, descending, n).select(*_HEAD, *cols)


def highest_revenue(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n films with the most revenue (id, title, release_date, revenue_musd, budget_musd)."""
    return _ranked(clean, "revenue_musd", True, n, ("revenue_musd", "budget_musd"))


def highest_budget(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n films with the largest budget (id, title, release_date, budget_musd)."""
    return _ranked(clean, "budget_musd", True, n, ("budget_musd",))


def _with_profit(clean: DataFrame) -> DataFrame:
    return clean.withColumn("profit_musd", profit_column())


def highest_profit(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n films with the largest profit, revenue minus budget."""
    return _ranked(_with_profit(clean), "profit_musd", True, n, ("revenue_musd", "budget_musd", "profit_musd"))


def lowest_profit(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n films with the smallest profit (the largest losses)."""
    return _ranked(_with_profit(clean), "profit_musd", False, n, ("revenue_musd", "budget_musd", "profit_musd"))


def _with_roi(clean: DataFrame, floor_musd: float) -> DataFrame:
    return clean.where(F.col("budget_musd") >= floor_musd).withColumn("roi", roi_rounded_column())


def highest_roi(clean: DataFrame, n: int = DEFAULT_N, floor_musd: float = ROI_BUDGET_FLOOR_MUSD) -> DataFrame:
    """The n films with the best rounded ROI among budgets of at least ``floor_musd`` millions."""
    return _ranked(_with_roi(clean, floor_musd), "roi", True, n, ("revenue_musd", "budget_musd", "roi"))


def lowest_roi(clean: DataFrame, n: int = DEFAULT_N, floor_musd: float = ROI_BUDGET_FLOOR_MUSD) -> DataFrame:
    """The n films with the worst rounded ROI among budgets of at least ``floor_musd`` millions."""
    return _ranked(_with_roi(clean, floor_musd), "roi", False, n, ("revenue_musd", "budget_musd", "roi"))


def most_voted(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n films with the most votes."""
    return _ranked(clean, "vote_count", True, n, ("vote_count", "vote_average"))


def _rated(clean: DataFrame, min_votes: int) -> DataFrame:
    return clean.where(F.col("vote_count") >= min_votes)


def highest_rated(clean: DataFrame, n: int = DEFAULT_N, min_votes: int = MIN_VOTES_FOR_RATING) -> DataFrame:
    """The n best-rated films among those with at least ``min_votes`` votes."""
    return _ranked(_rated(clean, min_votes), "vote_average", True, n, ("vote_average", "vote_count"))


def lowest_rated(clean: DataFrame, n: int = DEFAULT_N, min_votes: int = MIN_VOTES_FOR_RATING) -> DataFrame:
    """The n worst-rated films among those with at least ``min_votes`` votes."""
    return _ranked(_rated(clean, min_votes), "vote_average", False, n, ("vote_average", "vote_count"))


def most_popular(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n most popular films."""
    return _ranked(clean, "popularity", True, n, ("popularity", "vote_average"))


def top_per_group(df: DataFrame, group: str, metric: str, n: int, descending: bool = True) -> DataFrame:
    """The best ``n`` rows of every group with a 1-based ``position`` column.

    Ties are broken by id ascending.  Spark cuts every group to ``n`` rows per
    partition before the shuffle, so one huge group cannot overload a task.
    """
    m = F.col(metric)
    w = Window.partitionBy(group).orderBy(m.desc() if descending else m.asc(), F.col("id").asc())
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def top_revenue_per_year(clean: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` highest-earning films of every release year."""
    dated = clean.where(F.col("release_date").isNotNull() & F.col("revenue_musd").isNotNull()).withColumn(
        "year", F.year("release_date")
    )
    return top_per_group(dated, "year", "revenue_musd", n).select(
        "year", F.col("position").cast("int").alias("position"), "id", "title", "revenue_musd", "budget_musd"
    )


def top_roi_per_genre(
    clean: DataFrame, n: int = DEFAULT_N, floor_musd: float = ROI_BUDGET_FLOOR_MUSD
) -> DataFrame:
    """Per genre, the ``n`` films with the best rounded ROI among budgets of at least the floor."""
    eligible = _with_roi(clean, floor_musd).where(F.col("roi").isNotNull())
    per_genre = eligible.select(
        F.explode(F.array_distinct(genre_names())).alias("genre"),
        "id",
        "title",
        "budget_musd",
        "revenue_musd",
        "roi",
    )
    return top_per_group(per_genre, "genre", "roi", n).select(
        "genre",
        F.col("position").cast("int").alias("position"),
        "id",
        "title",
        "budget_musd",
        "revenue_musd",
        "roi",
    )


# Reference statements (DuckDB, over a relation named clean_movies).
TOP_K_SQL = """
SELECT * FROM clean_movies WHERE vote_count IS NOT NULL ORDER BY vote_count DESC, id LIMIT 10
"""
HIGHEST_REVENUE_SQL = """
SELECT id, title, release_date, revenue_musd, budget_musd FROM clean_movies
WHERE TRUE AND revenue_musd IS NOT NULL
ORDER BY revenue_musd DESC, id LIMIT 5
"""
HIGHEST_BUDGET_SQL = """
SELECT id, title, release_date, budget_musd FROM clean_movies
WHERE TRUE AND budget_musd IS NOT NULL
ORDER BY budget_musd DESC, id LIMIT 5
"""
HIGHEST_PROFIT_SQL = """
SELECT id, title, release_date, revenue_musd, budget_musd, profit_musd FROM (SELECT *, CAST(round(TRY_CAST(CAST(revenue_musd - budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS profit_musd FROM clean_movies)
WHERE TRUE AND profit_musd IS NOT NULL
ORDER BY profit_musd DESC, id LIMIT 5
"""
LOWEST_PROFIT_SQL = """
SELECT id, title, release_date, revenue_musd, budget_musd, profit_musd FROM (SELECT *, CAST(round(TRY_CAST(CAST(revenue_musd - budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS profit_musd FROM clean_movies)
WHERE TRUE AND profit_musd IS NOT NULL
ORDER BY profit_musd ASC, id LIMIT 5
"""
HIGHEST_ROI_SQL = """
SELECT id, title, release_date, revenue_musd, budget_musd, roi FROM (SELECT *, CAST(round(TRY_CAST(CAST(revenue_musd / budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS roi FROM clean_movies WHERE budget_musd >= 10)
WHERE TRUE AND roi IS NOT NULL
ORDER BY roi DESC, id LIMIT 5
"""
LOWEST_ROI_SQL = """
SELECT id, title, release_date, revenue_musd, budget_musd, roi FROM (SELECT *, CAST(round(TRY_CAST(CAST(revenue_musd / budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS roi FROM clean_movies WHERE budget_musd >= 10)
WHERE TRUE AND roi IS NOT NULL
ORDER BY roi ASC, id LIMIT 5
"""
MOST_VOTED_SQL = """
SELECT id, title, release_date, vote_count, vote_average FROM clean_movies
WHERE TRUE AND vote_count IS NOT NULL
ORDER BY vote_count DESC, id LIMIT 5
"""
HIGHEST_RATED_SQL = """
SELECT id, title, release_date, vote_average, vote_count FROM clean_movies
WHERE vote_count >= 10 AND vote_average IS NOT NULL
ORDER BY vote_average DESC, id LIMIT 5
"""
LOWEST_RATED_SQL = """
SELECT id, title, release_date, vote_average, vote_count FROM clean_movies
WHERE vote_count >= 10 AND vote_average IS NOT NULL
ORDER BY vote_average ASC, id LIMIT 5
"""
MOST_POPULAR_SQL = """
SELECT id, title, release_date, popularity, vote_average FROM clean_movies
WHERE TRUE AND popularity IS NOT NULL
ORDER BY popularity DESC, id LIMIT 5
"""
TOP_REVENUE_PER_YEAR_SQL = """
SELECT year, position, id, title, revenue_musd, budget_musd FROM (
    SELECT CAST(year(release_date) AS INTEGER) AS year, id, title, revenue_musd, budget_musd,
           CAST(row_number() OVER (PARTITION BY year(release_date) ORDER BY revenue_musd DESC, id) AS INTEGER) AS position
    FROM clean_movies WHERE release_date IS NOT NULL AND revenue_musd IS NOT NULL
) WHERE position <= 5
"""
TOP_ROI_PER_GENRE_SQL = """
WITH eligible AS (
    SELECT id, title, budget_musd, revenue_musd, CAST(round(TRY_CAST(CAST(revenue_musd / budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS roi, genres
    FROM clean_movies WHERE budget_musd >= 10
), per_genre AS (
    SELECT DISTINCT unnest(string_split(genres, '|')) AS genre, id, title, budget_musd, revenue_musd, roi
    FROM eligible WHERE roi IS NOT NULL AND genres IS NOT NULL
)
SELECT genre, position, id, title, budget_musd, revenue_musd, roi FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY roi DESC, id) AS INTEGER) AS position FROM per_genre
) WHERE position <= 5
"""
