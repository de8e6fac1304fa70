"""Typing, cleaning and de-duplicating flattened film rows into the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.functions import (
    double_or_null,
    int_or_null,
    placeholder_to_null,
    strict_date,
    to_millions,
)

# The only status a published film may have (case-sensitive).
RELEASED = "Released"


# Measures typed as doubles and as integers by the cleaning.
DOUBLE_MEASURES = ("budget", "revenue", "popularity", "vote_average")
INT_MEASURES = ("vote_count", "runtime")
# Measures where 0 means unknown.
ZERO_MEANS_UNKNOWN = ("budget", "revenue", "runtime")
# Money columns published in millions of USD.
MONEY = ("budget", "revenue")
# Free texts whose placeholders mean missing.
PLACEHOLDER_TEXTS = ("tagline", "overview")


def cast_numerics(df: DataFrame) -> DataFrame:
    """Measures to numbers: doubles, and ints truncated toward zero; invalid values become NULL."""
    return df.withColumns(
        {
            **{c: double_or_null(c) for c in DOUBLE_MEASURES},
            **{c: int_or_null(c) for c in INT_MEASURES},
            "cast_size": F.col("cast_size").cast("int"),
            "crew_size": F.col("crew_size").cast("int"),
        }
    )


def parse_release_date(df: DataFrame) -> DataFrame:
    """release_date as a date when it is exactly yyyy-MM-dd and a real day, else NULL."""
    return df.withColumn("release_date", strict_date("release_date"))


def zero_to_null(df: DataFrame, columns=ZERO_MEANS_UNKNOWN) -> DataFrame:
    """0 means unknown: it becomes NULL (negatives stay)."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns})


def scale_to_millions(df: DataFrame, columns=MONEY) -> DataFrame:
    """Money in whole USD replaced by ``*_musd`` in millions, rounded half up to 2 decimals."""
    return df.withColumns({f"{c}_musd": to_millions(c) for c in columns}).drop(*columns)


def placeholders_to_null(df: DataFrame, columns=PLACEHOLDER_TEXTS) -> DataFrame:
    """Blank texts and the untrimmed, lower-cased 'no data' placeholder become NULL."""
    return df.withColumns({c: placeholder_to_null(c) for c in columns})


def order_columns(df: DataFrame, listed=S.CLEAN_VALUE_COLUMNS) -> DataFrame:
    """Listed columns first (absent ones skipped), the others after them in their order."""
    first = [c for c in listed if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def clean_values(flat: DataFrame) -> DataFrame:
    """Type and clean every flattened row; no rows are removed.

    Money becomes millions of USD at 2 decimals with 0 meaning unknown (NULL);
    counts are truncated toward zero; impossible dates and placeholder texts
    become NULL.  The steps are plain projections, which Spark fuses into one.
    """
    cleaned = (
        flat.transform(cast_numerics)
        .transform(parse_release_date)
        .transform(zero_to_null)
        .transform(scale_to_millions)
        .transform(placeholders_to_null)
    )
    return cleaned.select(*S.CLEAN_VALUE_COLUMNS)


def require_id_title(values: DataFrame) -> DataFrame:
    """Rows with an id and a title that is not blank (spaces only)."""
    return values.where(F.col("id").isNotNull() & F.col("title").isNotNull() & (F.trim("title") != ""))


def released_only(values: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Released' (case-sensitive; NULL fails)."""
    return values.where(F.col("status") == F.lit(RELEASED))


def valid_released(values: DataFrame) -> DataFrame:
    """Rows with an id, a non-blank title and status exactly 'Released'."""
    return released_only(require_id_title(values))


def best_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order``.

    Written as ``row_number() = 1`` so that Spark limits each key to one row
    per partition before the shuffle (WindowGroupLimit); a key holding a large
    share of all rows therefore costs no more in the shuffle than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_by_id(valid: DataFrame) -> DataFrame:
    """One row per film id: most votes (NULL lowest), then latest fetch, then highest doc_id."""
    return best_per_key(
        valid,
        ["id"],
        [F.col("vote_count").desc_nulls_last(), F.col("fetched_at").desc(), F.col("doc_id").desc()],
    )


def clean_movies(values: DataFrame) -> DataFrame:
    """The clean film table: one typed row per released film id.

    Among the valid copies of a film, the one with most votes wins (NULL
    lowest), then the latest fetch, then the highest doc_id.
    """
    return dedup_by_id(valid_released(values)).select(*S.CLEAN_COLUMNS)


def latest_movies(values: DataFrame) -> DataFrame:
    """Current film table: per id, the valid row with the latest fetch, then highest doc_id."""
    chosen = best_per_key(
        valid_released(values), ["id"], [F.col("fetched_at").desc(), F.col("doc_id").desc()]
    )
    return chosen.select(*S.CLEAN_COLUMNS, "fetched_at")


# Reference statements (DuckDB, over the relations defined in clean_movies.sql).
FLATTEN_DOCUMENTS_SQL = "SELECT * FROM flat"
CLEAN_VALUES_SQL = "SELECT * FROM clean_values"
CLEAN_MOVIES_SQL = "SELECT * FROM clean_movies"
LATEST_MOVIES_SQL = """
SELECT id, title, tagline, release_date, genres, belongs_to_collection, original_language,
       budget_musd, revenue_musd, production_companies, production_countries, vote_count,
       vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast",
       cast_size, director, crew_size, fetched_at
FROM clean_values
WHERE id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> '' AND status = 'Released'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_id DESC) = 1
"""
PREVIEW_SQL = "SELECT id, title, release_date, budget_musd, revenue_musd FROM clean_movies ORDER BY id LIMIT 5"
CLEANING_AUDIT_SQL = """
SELECT (SELECT count(*) FROM movie_docs) AS landed_rows,
       (SELECT count(DISTINCT doc_id) FROM movie_docs) AS distinct_docs,
       (SELECT count(DISTINCT doc_id) FROM docs) - (SELECT count(*) FROM readable) AS rejected,
       (SELECT count(*) FROM readable) AS parsed,
       (SELECT count(*) FROM clean_values WHERE id IS NULL OR title IS NULL OR trim(title, ' ') = '') AS no_id_or_title,
       (SELECT count(*) FROM clean_values WHERE NOT (id IS NULL OR title IS NULL OR trim(title, ' ') = '')
            AND (status IS NULL OR status <> 'Released')) AS not_released,
       (SELECT count(*) - count(DISTINCT id) FROM clean_values WHERE NOT (id IS NULL OR title IS NULL OR trim(title, ' ') = '')
            AND status = 'Released') AS duplicates_dropped,
       (SELECT count(*) FROM clean_movies) AS clean_films
"""
