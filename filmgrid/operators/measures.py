"""Derived measures over the clean film table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.functions.columns import SEP

# Films below this budget (millions of USD) are left out of the rounded ROI rankings.
ROI_BUDGET_FLOOR_MUSD = 10.0


def profit_column() -> Column:
    """Revenue minus budget in millions of USD, rounded half up to 2 decimals."""
    return F.round(F.col("revenue_musd") - F.col("budget_musd"), 2)


def roi_rounded_column() -> Column:
    """Revenue divided by budget, rounded half up to 2 decimals (1.0 is break-even)."""
    return F.round(F.try_divide(F.col("revenue_musd"), F.col("budget_musd")), 2)


def roi_column() -> Column:
    """Unrounded revenue / budget for a positive budget and known revenue, else NULL."""
    return F.when(
        (F.col("budget_musd") > 0) & F.col("revenue_musd").isNotNull(),
        F.col("revenue_musd") / F.col("budget_musd"),
    )


def profit(clean: DataFrame) -> DataFrame:
    """Profit of every film; NULL when budget or revenue is unknown."""
    return clean.select("id", "title", "budget_musd", "revenue_musd", profit_column().alias("profit_musd"))


def roi_eligible(clean: DataFrame, floor_musd: float = ROI_BUDGET_FLOOR_MUSD) -> DataFrame:
    """Rounded ROI of the films with a budget of at least ``floor_musd`` millions."""
    return clean.where(F.col("budget_musd") >= floor_musd).select(
        "id", "title", "budget_musd", "revenue_musd", roi_rounded_column().alias("roi")
    )


def roi_unrounded(clean: DataFrame) -> DataFrame:
    """Unrounded ROI of every film, with no budget floor."""
    return clean.select("id", "title", roi_column().alias("roi"))


def genre_names() -> Column:
    """The pipe-joined genre list split on the literal '|' into an array."""
    return F.split(F.col("genres"), "\\" + SEP)


def explode_genres(clean: DataFrame) -> DataFrame:
    """One row per film and genre piece (repeats kept; NULL genres give no row)."""
    return clean.select("id", F.explode(genre_names()).alias("genre"))


# Reference statements (DuckDB, over a relation named clean_movies).
PROFIT_SQL = """
SELECT id, title, budget_musd, revenue_musd,
       CAST(round(TRY_CAST(CAST(revenue_musd - budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS profit_musd
FROM clean_movies
"""
ROI_ELIGIBLE_SQL = """
SELECT id, title, budget_musd, revenue_musd,
       CAST(round(TRY_CAST(CAST(revenue_musd / budget_musd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS roi
FROM clean_movies WHERE budget_musd >= 10
"""
ROI_UNROUNDED_SQL = """
SELECT id, title, CASE WHEN budget_musd > 0 AND revenue_musd IS NOT NULL THEN revenue_musd / budget_musd END AS roi
FROM clean_movies
"""
EXPLODE_GENRES_SQL = """
SELECT id, unnest(string_split(genres, '|')) AS genre FROM clean_movies WHERE genres IS NOT NULL
"""
