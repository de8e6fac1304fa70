"""Each flattening and cleaning step on its own, over the whole landed table.

The clean table is these steps composed; running one alone shows exactly
what it does to every document (for audits and for debugging a rule).
All take (spark, folder) and reuse the session's landed catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmgrid import schema as S
from filmgrid.operators import cleaning as C
from filmgrid.plans.catalogue import Catalogue


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return Catalogue.from_folder(spark, folder).flat


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return Catalogue.from_folder(spark, folder).values


def collection_name(spark: SparkSession, folder: str) -> DataFrame:
    """The collection (franchise) name of every document; '' stays, no object gives NULL."""
    return _flat(spark, folder).select("doc_id", "belongs_to_collection")


def joined_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-joined names of genres, companies, countries and spoken languages per document."""
    return _flat(spark, folder).select("doc_id", *S.DOC_NAME_LISTS)


def top_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Named cast among the first ten entries, and the size of the whole cast, per document."""
    return _flat(spark, folder).select("doc_id", "cast", "cast_size")


def directors(spark: SparkSession, folder: str) -> DataFrame:
    """Named crew members whose job is exactly 'Director', and the crew size, per document."""
    return _flat(spark, folder).select("doc_id", "director", "crew_size")


def cast_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures as numbers (invalid values NULL; zeros still present)."""
    return C.cast_numerics(_flat(spark, folder)).select(
        "doc_id", *C.DOUBLE_MEASURES, *C.INT_MEASURES, "cast_size", "crew_size"
    )


def parse_release_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's release date, strictly parsed."""
    return C.parse_release_date(_flat(spark, folder)).select("doc_id", "release_date")


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Budget, revenue and runtime with 0 (unknown) as NULL."""
    return C.zero_to_null(C.cast_numerics(_flat(spark, folder))).select("doc_id", *C.ZERO_MEANS_UNKNOWN)


def scale_to_millions(spark: SparkSession, folder: str) -> DataFrame:
    """Budget and revenue in millions of USD, rounded half up to 2 decimals."""
    flat = _flat(spark, folder)
    scaled = flat.transform(C.cast_numerics).transform(C.zero_to_null).transform(C.scale_to_millions)
    return scaled.select("doc_id", "budget_musd", "revenue_musd")


def placeholder_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Tagline and overview with blank and placeholder texts as NULL."""
    return C.placeholders_to_null(_flat(spark, folder)).select("doc_id", *C.PLACEHOLDER_TEXTS)


def require_id_title(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows that have an id and a non-blank title."""
    return C.require_id_title(_values(spark, folder))


def released_only(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose status is exactly 'Released', without the status column."""
    return C.released_only(_values(spark, folder)).drop("status")


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Valid released rows, one per film id (most votes, then latest fetch, then highest doc_id)."""
    return C.dedup_by_id(C.valid_released(_values(spark, folder)))


def order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with the published clean-table columns first and the rest after them."""
    return C.order_columns(_values(spark, folder), S.CLEAN_COLUMNS)


# Reference statements (DuckDB, over the relations defined in clean_movies.sql).
_INT = "CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"
_VALID = "id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> ''"
STEP_SQL = {
    "collection_name": "SELECT doc_id, belongs_to_collection FROM flat",
    "joined_names": "SELECT doc_id, genres, production_companies, production_countries, spoken_languages FROM flat",
    "top_cast": 'SELECT doc_id, "cast", cast_size FROM flat',
    "directors": "SELECT doc_id, director, crew_size FROM flat",
    "cast_numerics": "SELECT doc_id, budget_d AS budget, revenue_d AS revenue, popularity_d AS popularity, "
    "vote_average_d AS vote_average, "
    + _INT.format(d="vote_count_d") + " AS vote_count, "
    + _INT.format(d="runtime_d") + " AS runtime, cast_size, crew_size FROM numbers",
    "parse_release_date": "SELECT doc_id, release_date FROM clean_values",
    "zero_to_null": "SELECT doc_id, NULLIF(budget_d, 0) AS budget, NULLIF(revenue_d, 0) AS revenue, "
    "NULLIF(" + _INT.format(d="runtime_d") + ", 0) AS runtime FROM numbers",
    "scale_to_millions": "SELECT doc_id, budget_musd, revenue_musd FROM clean_values",
    "placeholder_to_null": "SELECT doc_id, tagline, overview FROM clean_values",
    "require_id_title": f"SELECT * FROM clean_values WHERE {_VALID}",
    "released_only": "SELECT * EXCLUDE (status) FROM clean_values WHERE status = 'Released'",
    "dedup_by_id": f"SELECT * FROM clean_values WHERE {_VALID} AND status = 'Released' "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, fetched_at DESC, doc_id DESC) = 1",
    "order_columns": "SELECT * EXCLUDE (doc_id, fetched_at, status), doc_id, fetched_at, status FROM clean_values",
}
