"""Grouped summaries of the clean film table.

Every summary is a single ``groupBy`` (or a single global aggregate) with
partial aggregation on the map side, so a franchise, director, genre or year
holding a large share of all films is reduced before the shuffle.  Money sums
and means are exact (DECIMAL / integer cents) so that the 2-decimal results do
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmgrid.functions import mean_half_up, money_mean_half_up, money_sum
from filmgrid.functions.columns import SEP
from filmgrid.operators.measures import genre_names, roi_column
from filmgrid.reference_sql import money_mean, money_sum as money_sum_sql, rnd2

FRANCHISE = "franchise"
STANDALONE = "standalone"
SEGMENTS = (FRANCHISE, STANDALONE)
# Metrics of the segment comparison, in their published order.
SEGMENT_METRICS = ("mean_revenue_musd", "median_roi", "mean_budget_musd", "mean_popularity", "mean_rating")
# Relative rank error allowed to the approximate median (1 / accuracy of the sketch).
APPROX_MEDIAN_ACCURACY = 20000
# Quantiles around the median, further from it than the sketch can err.
MEDIAN_BRACKET = (0.499, 0.501)


def segment_column() -> Column:
    """'franchise' when the film belongs to a collection (an empty name counts), else 'standalone'."""
    return F.when(F.col("belongs_to_collection").isNotNull(), F.lit(FRANCHISE)).otherwise(F.lit(STANDALONE))


def _exact_medians(films: DataFrame) -> Column:
    """Lower median (position ceil(k/2)) of ``roi_2dp`` by segment, as a scalar map.

    A quantile sketch brackets the median.  Values outside the bracket are only
    counted, so a task never ranks more than the few between its ends.
    """
    films = films.where("roi_2dp IS NOT NULL")
    ends = films.groupBy("segment").agg(
        F.percentile_approx("roi_2dp", F.array(*map(F.lit, MEDIAN_BRACKET)), APPROX_MEDIAN_ACCURACY).alias("ends")
    )
    # One row per segment, of which there are two.
    counted = films.groupBy("segment", "roi_2dp").agg(F.count("*").alias("n")).join(F.broadcast(ends), "segment")
    below = F.when(F.col("roi_2dp") < F.col("ends")[0], F.col("n")).otherwise(0)
    sizes = counted.groupBy("segment").agg(F.sum("n").alias("total"), F.sum(below).alias("below"))
    inside = counted.where(F.col("roi_2dp").between(F.col("ends")[0], F.col("ends")[1]))
    so_far = F.sum("n").over(Window.partitionBy("segment").orderBy("roi_2dp"))
    medians = (
        inside.join(F.broadcast(sizes), "segment")
        .withColumn("reached", F.col("below") + so_far)
        .where("2 * reached >= total")
        .groupBy("segment")
        .agg(F.min("roi_2dp").alias("median"))
    )
    return medians.agg(F.map_from_entries(F.collect_list(F.struct("segment", "median")))).scalar()


def _segment_metrics(clean: DataFrame, approximate: bool) -> DataFrame:
    """One wide row holding every metric of both segments."""
    prepared = clean.select(
        segment_column().alias("segment"),
        "revenue_musd",
        "budget_musd",
        "popularity",
        "vote_average",
        roi_column().alias("roi"),
    ).withColumn("roi_2dp", F.round("roi", 2))
    aggs: list[Column] = []
    for seg in SEGMENTS:
        is_seg = F.col("segment") == F.lit(seg)

        def only(c: str) -> Column:
            return F.when(is_seg, F.col(c))

        if approximate:
            median = F.round(F.percentile_approx(only("roi"), 0.5, APPROX_MEDIAN_ACCURACY), 2)
        else:
            median = F.lit(None)
        aggs += [
            F.count_if(is_seg).alias(f"{seg}__count"),
            money_mean_half_up(only("revenue_musd")).alias(f"{seg}__mean_revenue_musd"),
            median.alias(f"{seg}__median_roi"),
            money_mean_half_up(only("budget_musd")).alias(f"{seg}__mean_budget_musd"),
            mean_half_up(only("popularity")).alias(f"{seg}__mean_popularity"),
            mean_half_up(only("vote_average")).alias(f"{seg}__mean_rating"),
        ]
    wide = prepared.agg(*aggs)
    if not approximate:
        medians = _exact_medians(prepared)
        wide = wide.withColumns({f"{seg}__median_roi": F.try_element_at(medians, F.lit(seg)) for seg in SEGMENTS})
    zero = F.lit(0.0)
    return wide.select(
        *[
            F.coalesce(F.col(f"{seg}__{m}").cast("double"), zero).alias(f"{seg}__{m}")
            for seg in SEGMENTS
            for m in SEGMENT_METRICS
        ],
        *[F.col(f"{seg}__count").cast("long").alias(f"{seg}__count") for seg in SEGMENTS],
    )


def _segment_rows(wide: DataFrame) -> DataFrame:
    rows = [
        F.struct(
            F.lit(seg).alias("segment"),
            F.col(f"{seg}__count").alias("count"),
            *[F.col(f"{seg}__{m}").alias(m) for m in SEGMENT_METRICS],
        )
        for seg in SEGMENTS
    ]
    return wide.select(F.inline(F.array(*rows)))


def franchise_vs_standalone(clean: DataFrame) -> DataFrame:
    """Franchise versus standalone films: counts, means and the exact lower median ROI.

    Both segments always appear; a metric without values is 0.
    """
    return _segment_rows(_segment_metrics(clean, approximate=False))


def approx_franchise_vs_standalone(clean: DataFrame) -> DataFrame:
    """The same comparison with an approximate median ROI (a quantile sketch)."""
    return _segment_rows(_segment_metrics(clean, approximate=True))


def segment_metrics_long(clean: DataFrame) -> DataFrame:
    """The segment comparison as one row per metric, for a grouped bar chart."""
    wide = _segment_metrics(clean, approximate=False)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{FRANCHISE}__{m}").alias(FRANCHISE),
            F.col(f"{STANDALONE}__{m}").alias(STANDALONE),
        )
        for m in SEGMENT_METRICS
    ]
    return wide.select(F.inline(F.array(*rows)))


def successful_franchises(clean: DataFrame) -> DataFrame:
    """Franchises by total revenue, with counts, budget and revenue totals and means, and rating."""
    return (
        clean.where(F.col("belongs_to_collection").isNotNull())
        .groupBy("belongs_to_collection")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            money_sum("budget_musd").alias("total_budget_musd"),
            money_mean_half_up("budget_musd").alias("mean_budget_musd"),
            money_sum("revenue_musd").alias("total_revenue_musd"),
            money_mean_half_up("revenue_musd").alias("mean_revenue_musd"),
            mean_half_up("vote_average").alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), F.col("belongs_to_collection").asc())
    )


def successful_directors(clean: DataFrame) -> DataFrame:
    """Directors (a directing team is its own key) by total revenue, with count and rating."""
    return (
        clean.where(F.col("director").isNotNull())
        .groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            money_sum("revenue_musd").alias("total_revenue_musd"),
            mean_half_up("vote_average").alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), F.col("director").asc())
    )


def roi_by_genre(clean: DataFrame) -> DataFrame:
    """Mean unrounded ROI per genre over films of every budget, with the genre's film count."""
    return (
        clean.select(F.explode(genre_names()).alias("genre"), roi_column().alias("roi"))
        .groupBy("genre")
        .agg(F.avg("roi").alias("mean_roi"), F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.col("mean_roi").desc_nulls_last(), F.col("genre").asc())
    )


def yearly_trends(clean: DataFrame) -> DataFrame:
    """Total and mean revenue and film count per release year (no gaps filled)."""
    return (
        clean.where(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").alias("year"))
        .agg(
            money_sum("revenue_musd").alias("total_revenue"),
            money_mean_half_up("revenue_musd").alias("avg_revenue"),
            F.count(F.lit(1)).alias("movie_count"),
        )
        .orderBy("year")
    )


def genre_yearly_trends(clean: DataFrame) -> DataFrame:
    """Film count, total and mean revenue per genre and release year."""
    return (
        clean.where(F.col("release_date").isNotNull())
        .select(F.explode(genre_names()).alias("genre"), F.year("release_date").alias("year"), "revenue_musd")
        .groupBy("genre", "year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            money_sum("revenue_musd").alias("total_revenue_musd"),
            money_mean_half_up("revenue_musd").alias("mean_revenue_musd"),
        )
        .orderBy("genre", "year")
    )


def yearly_franchise_share(clean: DataFrame) -> DataFrame:
    """Per release year, films and revenue from franchises versus standalone films."""
    is_franchise = F.col("belongs_to_collection").isNotNull()
    zero = F.lit(0.0)
    return (
        clean.where(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").alias("year"))
        .agg(
            F.count_if(is_franchise).alias("franchise_films"),
            F.count_if(~is_franchise).alias("standalone_films"),
            F.coalesce(money_sum(F.when(is_franchise, F.col("revenue_musd"))), zero).alias("franchise_revenue_musd"),
            F.coalesce(money_sum(F.when(~is_franchise, F.col("revenue_musd"))), zero).alias(
                "standalone_revenue_musd"
            ),
        )
        .withColumn(
            "franchise_share",
            F.col("franchise_films") / (F.col("franchise_films") + F.col("standalone_films")),
        )
        .orderBy("year")
    )


def language_summary(clean: DataFrame) -> DataFrame:
    """Film count, mean rating, total and mean revenue per original language."""
    return (
        clean.where("original_language IS NOT NULL")
        .groupBy("original_language")
        .agg(
            F.count("*").alias("movie_count"),
            mean_half_up("vote_average").alias("mean_rating"),
            money_sum("revenue_musd").alias("total_revenue_musd"),
            money_mean_half_up("revenue_musd").alias("mean_revenue_musd"),
        )
        .orderBy("original_language")
    )


def runtime_bands(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """Film count, mean rating and mean ROI per band of ``minutes`` of runtime."""
    start = F.col("runtime") - F.pmod("runtime", F.lit(minutes))
    return (
        clean.where("runtime IS NOT NULL")
        .groupBy(start.alias("band_start"))
        .agg(
            F.count("*").alias("movie_count"),
            mean_half_up("vote_average").alias("mean_rating"),
            F.avg(roi_column()).alias("mean_roi"),
        )
        .orderBy("band_start")
    )


def successful_actors(clean: DataFrame) -> DataFrame:
    """Actors by the total revenue of their films, with film count and mean rating.

    An actor is a name in the cast column (the named entries among a film's
    first ten); a name listed twice in one film counts once for it.  Actors
    who appear in very many films are reduced by partial aggregation before
    the shuffle.
    """
    per_film = clean.where(F.col("cast").isNotNull() & (F.col("cast") != "")).select(
        F.explode(F.array_distinct(F.split("cast", "\\" + SEP))).alias("actor"), "revenue_musd", "vote_average"
    )
    return (
        per_film.groupBy("actor")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            money_sum("revenue_musd").alias("total_revenue_musd"),
            mean_half_up("vote_average").alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), F.col("actor").asc())
    )

# Reference statements (DuckDB, over a relation named clean_movies).
def _seg_sql(median: str) -> str:
    return f"""
WITH films AS (
    SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'franchise' ELSE 'standalone' END AS segment,
           revenue_musd, budget_musd, popularity, vote_average,
           CASE WHEN budget_musd > 0 AND revenue_musd IS NOT NULL THEN revenue_musd / budget_musd END AS roi
    FROM clean_movies
), segments AS (SELECT * FROM (VALUES ('franchise'), ('standalone')) AS t(segment)),
agg AS (
    SELECT segment, count(*) AS count,
           {money_mean("revenue_musd")} AS mean_revenue_musd,
           {median} AS median_roi,
           {money_mean("budget_musd")} AS mean_budget_musd,
           {rnd2("avg(CAST(popularity AS DECIMAL(38, 10)))")} AS mean_popularity,
           {rnd2("avg(CAST(vote_average AS DECIMAL(38, 10)))")} AS mean_rating
    FROM films GROUP BY segment
)
SELECT s.segment, CAST(coalesce(a.count, 0) AS BIGINT) AS count,
       coalesce(a.mean_revenue_musd, 0) AS mean_revenue_musd, coalesce(a.median_roi, 0) AS median_roi,
       coalesce(a.mean_budget_musd, 0) AS mean_budget_musd, coalesce(a.mean_popularity, 0) AS mean_popularity,
       coalesce(a.mean_rating, 0) AS mean_rating
FROM segments s LEFT JOIN agg a USING (segment)
"""


FRANCHISE_VS_STANDALONE_SQL = _seg_sql(f"quantile_disc({rnd2('roi')}, 0.5)")
SEGMENT_METRICS_LONG_SQL = (
    "WITH seg AS (" + FRANCHISE_VS_STANDALONE_SQL + """)
SELECT metric,
       max(CASE WHEN segment = 'franchise' THEN value END) AS franchise,
       max(CASE WHEN segment = 'standalone' THEN value END) AS standalone
FROM (UNPIVOT seg ON mean_revenue_musd, median_roi, mean_budget_musd, mean_popularity, mean_rating
      INTO NAME metric VALUE value)
GROUP BY metric
""")
SUCCESSFUL_FRANCHISES_SQL = f"""
SELECT belongs_to_collection, count(*) AS movie_count,
       {money_sum_sql("budget_musd")} AS total_budget_musd, {money_mean("budget_musd")} AS mean_budget_musd,
       {money_sum_sql("revenue_musd")} AS total_revenue_musd, {money_mean("revenue_musd")} AS mean_revenue_musd,
       {rnd2("avg(CAST(vote_average AS DECIMAL(38, 10)))")} AS mean_rating
FROM clean_movies WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
ORDER BY total_revenue_musd DESC NULLS LAST, belongs_to_collection
"""
SUCCESSFUL_DIRECTORS_SQL = f"""
SELECT director, count(*) AS movie_count, {money_sum_sql("revenue_musd")} AS total_revenue_musd,
       {rnd2("avg(CAST(vote_average AS DECIMAL(38, 10)))")} AS mean_rating
FROM clean_movies WHERE director IS NOT NULL GROUP BY director
ORDER BY total_revenue_musd DESC NULLS LAST, director
"""
ROI_BY_GENRE_SQL = """
SELECT genre, avg(roi) AS mean_roi, count(*) AS movie_count FROM (
    SELECT unnest(string_split(genres, '|')) AS genre,
           CASE WHEN budget_musd > 0 AND revenue_musd IS NOT NULL THEN revenue_musd / budget_musd END AS roi
    FROM clean_movies WHERE genres IS NOT NULL
) GROUP BY genre ORDER BY mean_roi DESC NULLS LAST, genre
"""
YEARLY_TRENDS_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS year, {money_sum_sql("revenue_musd")} AS total_revenue,
       {money_mean("revenue_musd")} AS avg_revenue, count(*) AS movie_count
FROM clean_movies WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
GENRE_YEARLY_TRENDS_SQL = f"""
SELECT genre, year, count(*) AS movie_count, {money_sum_sql("revenue_musd")} AS total_revenue_musd,
       {money_mean("revenue_musd")} AS mean_revenue_musd
FROM (
    SELECT unnest(string_split(genres, '|')) AS genre, CAST(year(release_date) AS INTEGER) AS year, revenue_musd
    FROM clean_movies WHERE release_date IS NOT NULL AND genres IS NOT NULL
) GROUP BY genre, year ORDER BY genre, year
"""
YEARLY_FRANCHISE_SHARE_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE belongs_to_collection IS NOT NULL) AS franchise_films,
       count(*) FILTER (WHERE belongs_to_collection IS NULL) AS standalone_films,
       coalesce({money_sum_sql("CASE WHEN belongs_to_collection IS NOT NULL THEN revenue_musd END")}, 0) AS franchise_revenue_musd,
       coalesce({money_sum_sql("CASE WHEN belongs_to_collection IS NULL THEN revenue_musd END")}, 0) AS standalone_revenue_musd,
       count(*) FILTER (WHERE belongs_to_collection IS NOT NULL) / count(*) AS franchise_share
FROM clean_movies WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
SUCCESSFUL_ACTORS_SQL = f"""
SELECT actor, count(*) AS movie_count, {money_sum_sql("revenue_musd")} AS total_revenue_musd,
       {rnd2("avg(CAST(vote_average AS DECIMAL(38, 10)))")} AS mean_rating
FROM (
    SELECT DISTINCT id, unnest(string_split("cast", '|')) AS actor, revenue_musd, vote_average
    FROM clean_movies WHERE "cast" IS NOT NULL AND "cast" <> ''
) GROUP BY actor ORDER BY total_revenue_musd DESC NULLS LAST, actor
"""
LANGUAGE_SUMMARY_SQL = f"""
SELECT original_language, count(*) AS movie_count,
       CAST(round(avg(CAST(vote_average AS DECIMAL(20, 10))::DOUBLE) + 1e-9, 2) AS DOUBLE) AS mean_rating,
       {money_sum_sql("revenue_musd")} AS total_revenue_musd, {money_mean("revenue_musd")} AS mean_revenue_musd
FROM clean_movies WHERE original_language IS NOT NULL GROUP BY original_language
"""
RUNTIME_BANDS_SQL = """
SELECT CAST(floor(runtime / 30) * 30 AS INT) AS band_start, count(*) AS movie_count,
       round(avg(vote_average) + 1e-9, 2) AS mean_rating,
       avg(CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END) AS mean_roi
FROM clean_movies WHERE runtime IS NOT NULL GROUP BY ALL
"""
