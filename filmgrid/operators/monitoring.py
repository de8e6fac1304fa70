"""Monitoring the landing: repeated fetches of one film and late-arriving bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.operators.cleaning import valid_released

# A body is late when it lands more than this many seconds after it was fetched.
LATE_AFTER_SECONDS = 3600


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def refetch_drift(values: DataFrame) -> DataFrame:
    """Films with more than one valid landed document, and how their measures drifted.

    One row per film id: fetches (distinct valid documents), the first and last
    fetch time, and the least and greatest vote_count and popularity seen.  A
    single grouped aggregate, so a film fetched very often is reduced on the
    map side.
    """
    return (
        valid_released(values)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min("vote_count").alias("min_vote_count"),
            F.max("vote_count").alias("max_vote_count"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
        .where(F.col("fetches") > 1)
    )


def landing_delays(docs: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC landing day: distinct documents landed, how many were late, and the longest delay."""
    delay_s = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    distinct = docs.select("doc_id", "fetched_at", "landed_at").dropDuplicates(["doc_id"])
    return (
        distinct.groupBy(utc_day("landed_at").alias("landed_on"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(delay_s > late_after_seconds).alias("late_documents"),
            (F.max(delay_s) / F.lit(3600.0)).alias("max_delay_hours"),
        )
        .orderBy("landed_on")
    )



def collection_completeness(values: DataFrame, clean: DataFrame) -> DataFrame:
    """Per collection: films seen in any readable document versus films in the clean table.

    seen_films counts distinct film ids of parsed documents naming the
    collection (released or not, valid or not, any copy); clean_films counts
    the clean table's films in it; missing_films counts the seen films that are
    nowhere in the clean table, i.e. those dropped as unreleased or invalid.
    """
    members = (
        values.where(F.col("belongs_to_collection").isNotNull() & F.col("id").isNotNull())
        .select("belongs_to_collection", "id")
        .distinct()
    )
    seen = (
        members.join(clean.select("id", F.lit(True).alias("is_clean")), "id", "left")
        .groupBy("belongs_to_collection")
        .agg(F.count(F.lit(1)).alias("seen_films"), F.count_if(F.col("is_clean").isNull()).alias("missing_films"))
    )
    kept = (
        clean.where(F.col("belongs_to_collection").isNotNull())
        .groupBy("belongs_to_collection")
        .agg(F.count(F.lit(1)).alias("clean_films"))
    )
    return (
        seen.join(kept, "belongs_to_collection", "left")
        .select(
            "belongs_to_collection",
            "seen_films",
            F.coalesce("clean_films", F.lit(0)).alias("clean_films"),
            "missing_films",
        )
        .orderBy(F.col("missing_films").desc(), "belongs_to_collection")
    )


EXTRACTED = ("belongs_to_collection", "genres", "production_companies", "production_countries", "spoken_languages")


def extracted_value_counts(flat: DataFrame) -> DataFrame:
    """Every distinct value of the columns taken from nested fields, with the documents and films that hold it.

    NULL is a value too.  Rows are first summed up per film, so a value that
    most documents hold does not fill one task.
    """
    return (
        flat.unpivot("id", list(EXTRACTED), "column_name", "value")
        .groupBy("column_name", "value", "id")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("documents"), F.count("id").alias("films"))
    )


# Reference statements (DuckDB).  REFETCH_DRIFT_SQL reads the relations of clean_movies.sql.
REFETCH_DRIFT_SQL = """
SELECT id, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       min(vote_count) AS min_vote_count, max(vote_count) AS max_vote_count,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM clean_values
WHERE id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> '' AND status = 'Released'
GROUP BY id HAVING count(*) > 1
"""
LANDING_DELAYS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, count(*) AS documents,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 > 3600) AS late_documents,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) / 3600.0 AS max_delay_hours
FROM (SELECT DISTINCT doc_id, fetched_at, landed_at FROM movie_docs)
GROUP BY 1 ORDER BY 1
"""
COLLECTION_COMPLETENESS_SQL = """
WITH seen AS (
    SELECT belongs_to_collection, count(DISTINCT id) AS seen_films,
           count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM clean_movies)) AS missing_films
    FROM clean_values
    WHERE belongs_to_collection IS NOT NULL AND id IS NOT NULL GROUP BY 1
), kept AS (
    SELECT belongs_to_collection, count(*) AS clean_films FROM clean_movies
    WHERE belongs_to_collection IS NOT NULL GROUP BY 1
)
SELECT s.belongs_to_collection, s.seen_films, coalesce(k.clean_films, 0) AS clean_films,
       s.missing_films
FROM seen s LEFT JOIN kept k USING (belongs_to_collection)
ORDER BY missing_films DESC, belongs_to_collection
"""
EXTRACTED_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS documents, count(DISTINCT id) AS films FROM flat GROUP BY {c}"
    for c in EXTRACTED
)
