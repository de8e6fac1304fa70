"""Films over time: dated versions, freshness, audience growth and careers.

A film fetched very often, or a group with very many films, is first summed up
per day or year.  Only these sums are put in order for the whole film or group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmgrid.functions import double_or_null, int_or_null
from filmgrid.operators.cleaning import require_id_title
from filmgrid.reference_sql import rnd2

#: A film has a new version when one of these changes.
VERSIONED = ("title", "status", "release_date", "budget_musd", "revenue_musd", "runtime")
DAY_MICROS = 24 * 3600 * 1_000_000


def film_history(values: DataFrame) -> DataFrame:
    """Dated versions of every film from its repeated fetches.

    ``values`` holds cleaned rows with ``doc_id`` and ``fetched_at``; those
    without an id or title are left out.  A version lasts while all
    ``VERSIONED`` values stay the same; a value that returns opens a new one.
    """
    rows = require_id_title(values).select(
        "id", "fetched_at", "doc_id", F.struct(*VERSIONED).alias("state"), F.to_date("fetched_at").alias("day")
    )
    in_day = Window.partitionBy("id", "day").orderBy("fetched_at", "doc_id")
    new_in_day = ~F.col("state").eqNullSafe(F.lag("state").over(in_day))
    stretches = (
        rows.withColumn("new", new_in_day.cast("int"))
        .withColumn("part", F.sum("new").over(in_day))
        .groupBy("id", "day", "part")
        .agg(F.first("state").alias("state"), F.min("fetched_at").alias("since"), F.count("*").alias("rows"))
    )
    in_order = Window.partitionBy("id").orderBy("day", "part")
    new = ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    versions = (
        stretches.withColumn("new", new.cast("int"))
        .withColumn("version", F.sum("new").over(in_order).cast("int"))
        .groupBy("id", "version")
        .agg(F.first("state").alias("state"), F.min("since").alias("valid_from"), F.sum("rows").alias("documents"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "state.*", "valid_from", following.alias("valid_to"), "documents")


def as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The version of every film that was valid at a time."""
    return history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))


def stale_films(landed: DataFrame, when: dt.datetime | None = None) -> DataFrame:
    """Per film key, its last readable fetch, full days since, and how far votes and popularity have moved.

    ``landed`` holds parsed and quarantined documents.  ``when`` is the time to
    count from, by default that of the latest fetch, readable or not.
    """
    until = F.lit(when).cast("timestamp") if when else landed.agg(F.max("fetched_at")).scalar()
    readable = landed.where((F.col("movie_id") > 0) & F.col("reason").isNull()).withColumn("until", until)
    votes, popularity = int_or_null("vote_count").cast("long"), double_or_null("popularity")
    last = F.max("fetched_at")
    return (
        readable.where("fetched_at <= until")
        .groupBy("movie_id")
        .agg(
            last.alias("last_fetched_at"),
            F.floor((F.unix_micros(F.max("until")) - F.unix_micros(last)) / DAY_MICROS).cast("int").alias("days_since"),
            (F.max(votes) - F.min(votes)).alias("vote_count_spread"),
            (F.max(popularity) - F.min(popularity)).alias("popularity_spread"),
        )
    )


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))


def _start(day: str) -> Column:
    """Microseconds at which a UTC day starts."""
    return F.unix_date(day).cast("long") * DAY_MICROS


def audience_growth(parsed: DataFrame) -> DataFrame:
    """Each film's vote count at the start of every month between its first and last reading.

    Between two readings votes are taken to grow evenly.  Of readings at the
    same time the one with the highest doc_id counts.
    """
    votes = int_or_null("vote_count")
    readings = parsed.where(F.col("movie_id") > 0).select("movie_id", "fetched_at", "doc_id", votes.alias("votes"))
    readings = (
        readings.where("votes IS NOT NULL")
        .groupBy("movie_id", "fetched_at")
        .agg(F.max_by("votes", "doc_id").alias("votes"))
        .withColumn("month", F.trunc(_utc_day("fetched_at"), "MM"))
    )
    # Only the first and last reading of a month can be next to a month's start.
    reading = F.struct("fetched_at", "votes")
    months = readings.groupBy("movie_id", "month").agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    by_month = Window.partitionBy("movie_id").orderBy("month")
    gaps = months.withColumn("before", F.lag("last").over(by_month))
    at_start = F.unix_micros("first.fetched_at") == _start("month")
    # A month's own start lies in the gap before its first reading, or on that reading.
    starts = gaps.select(
        "movie_id",
        "first",
        F.coalesce("before", F.when(at_start, F.col("first"))).alias("before"),
    ).where("before IS NOT NULL")
    begin = F.trunc(_utc_day("before.fetched_at"), "MM")
    on_first = F.col("before.fetched_at") == F.col("first.fetched_at")
    wanted = F.when(on_first, F.array(begin)).otherwise(
        F.sequence(F.add_months(begin, 1), F.trunc(_utc_day("first.fetched_at"), "MM"), F.expr("INTERVAL 1 MONTH"))
    )
    moment = _start("month")
    start, end = F.unix_micros("before.fetched_at"), F.unix_micros("first.fetched_at")
    share = F.coalesce(F.try_divide(moment - start, end - start), F.lit(0.0))
    monthly = starts.select("movie_id", "before", "first", F.explode(wanted).alias("month")).select(
        "movie_id", "month", (F.col("before.votes") + (F.col("first.votes") - F.col("before.votes")) * share).alias("votes")
    )
    return monthly.withColumn("votes_gained", F.col("votes") - F.lag("votes").over(by_month))


def _exact(money: Column) -> Column:
    return money.cast("decimal(28,2)")


def performance_over_time(clean: DataFrame) -> DataFrame:
    """Every franchise's and director's films in release order, with the change and running total of revenue.

    Groups are named by the whole text, so a directing team is its own group.
    Films without a release date are left out.
    """
    names = F.array(
        F.struct(F.lit("franchise").alias("kind"), F.col("belongs_to_collection").alias("name")),
        F.struct(F.lit("director").alias("kind"), F.col("director").alias("name")),
    )
    films = (
        clean.where("release_date IS NOT NULL")
        .select("id", "title", "release_date", "revenue_musd", "vote_average", F.inline(names))
        .where("name IS NOT NULL")
        .withColumn("year", F.year("release_date"))
    )
    group = ["kind", "name"]
    film = F.struct("release_date", "id", "revenue_musd")
    years = films.groupBy(*group, "year").agg(
        F.count("*").alias("n"), F.sum(_exact(F.col("revenue_musd"))).alias("total"), F.max(film).alias("last")
    )
    earlier = Window.partitionBy(*group).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = years.select(
        *group,
        "year",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("total").over(earlier).alias("total_before"),
        F.last("last").over(earlier)["revenue_musd"].alias("revenue_before"),
    )
    in_year = Window.partitionBy(*group, "year").orderBy("release_date", "id")
    place = F.row_number().over(in_year)
    own_total = F.sum(_exact(F.col("revenue_musd"))).over(in_year.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.when(F.col("place") == 1, F.col("revenue_before")).otherwise(F.col("revenue_last"))
    to_date = F.coalesce(F.col("own_total") + F.col("total_before"), "own_total", "total_before")
    return (
        films.withColumns({"place": place, "own_total": own_total, "revenue_last": F.lag("revenue_musd").over(in_year)})
        .join(before, [*group, "year"])
        .select(
            *group,
            (F.col("n_before") + F.col("place")).cast("int").alias("position"),
            "id",
            "title",
            "release_date",
            "revenue_musd",
            "vote_average",
            F.round(F.col("revenue_musd") - previous, 2).alias("revenue_change_musd"),
            to_date.cast("double").alias("revenue_to_date_musd"),
        )
    )


# Reference statements (DuckDB, over the relations defined in clean_movies.sql).
FILM_HISTORY_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS place,
           row_number() OVER w = 1 OR (title, status, release_date, budget_musd, revenue_musd, runtime) IS DISTINCT FROM
               lag((title, status, release_date, budget_musd, revenue_musd, runtime)) OVER w AS new
    FROM clean_values WHERE id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> ''
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, doc_id)
), numbered AS (
    SELECT *, CAST(sum(CAST(new AS INT)) OVER (PARTITION BY id ORDER BY place) AS INT) AS version FROM ordered
), versions AS (
    SELECT id, version, first(title) AS title, first(status) AS status, first(release_date) AS release_date,
           first(budget_musd) AS budget_musd, first(revenue_musd) AS revenue_musd, first(runtime) AS runtime,
           min(fetched_at) AS valid_from, count(*) AS documents
    FROM numbered GROUP BY id, version
)
SELECT id, version, title, status, release_date, budget_musd, revenue_musd, runtime, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, documents
FROM versions
"""
STALE_FILMS_SQL = """
WITH latest AS (SELECT max(fetched_at) AS until FROM movie_docs)
SELECT movie_id, max(fetched_at) AS last_fetched_at,
       CAST(epoch_us(any_value(until)) - epoch_us(max(fetched_at)) AS BIGINT) // 86400000000 AS days_since,
       max(CAST(v.vote_count AS BIGINT)) - min(v.vote_count) AS vote_count_spread, max(v.popularity) - min(v.popularity) AS popularity_spread
FROM clean_values v JOIN (SELECT DISTINCT doc_id, movie_id FROM movie_docs) d USING (doc_id), latest
WHERE movie_id > 0 GROUP BY movie_id
"""
PERFORMANCE_OVER_TIME_SQL = f"""
WITH films AS (
    SELECT 'franchise' AS kind, belongs_to_collection AS name, * FROM clean_movies
    UNION ALL SELECT 'director', director, * FROM clean_movies
)
SELECT kind, name, row_number() OVER w AS position, id, title, release_date, revenue_musd, vote_average,
       {rnd2("revenue_musd - lag(revenue_musd) OVER w")} AS revenue_change_musd,
       CAST(sum(CAST(revenue_musd AS DECIMAL(28, 2))) OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS revenue_to_date_musd
FROM films WHERE name IS NOT NULL AND release_date IS NOT NULL
WINDOW w AS (PARTITION BY kind, name ORDER BY release_date, id)
"""
