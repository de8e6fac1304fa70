"""How measures spread: quartiles of return on investment, and films far from their genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.operators.cleaning import cast_numerics, dedup_by_id, valid_released
from filmgrid.operators.measures import genre_names, roi_column
from filmgrid.operators.quantiles import with_quantiles

#: Whiskers of a box plot reach this many interquartile ranges beyond the quartiles.
WHISKER = 1.5
#: A film is an outlier beyond this many median deviations from its genre.
OUTLIER = 5.0


def roi_distribution_by_genre(clean: DataFrame, whisker: float = WHISKER) -> DataFrame:
    """Box-plot figures of unrounded ROI per genre: quartiles, whiskers and number of outliers.

    Whiskers end at the last values within ``whisker`` interquartile ranges of
    the quartiles.  A film counts once for each time it names the genre.
    """
    rois = clean.select(F.explode(genre_names()).alias("genre"), roi_column().alias("roi")).where("roi IS NOT NULL")
    placed = with_quantiles(rois, ["genre"], "roi", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = (F.col("q3") - F.col("q1")) * whisker
    inside = (F.col("roi") >= F.col("q1") - reach) & (F.col("roi") <= F.col("q3") + reach)
    return placed.groupBy("genre").agg(
        F.count("*").alias("films"),
        F.min(F.when(F.col("roi") >= F.col("q1") - reach, F.col("roi"))).alias("whisker_low"),
        *[F.max(q).alias(q) for q in ("q1", "median", "q3")],
        F.max(F.when(F.col("roi") <= F.col("q3") + reach, F.col("roi"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )


def film_outliers(flat: DataFrame, limit: float = OUTLIER) -> DataFrame:
    """Films whose budget, revenue (whole USD) or runtime is far from what is usual in their genre.

    Distances are measured on logarithms, from the genre's median and in units
    of its median absolute deviation, so the currency doesn't matter.  ``flat``
    holds flattened documents; of each film the one in the clean table counts.
    Genres whose films hardly differ (a deviation of 0) have no outliers.
    """
    films = dedup_by_id(valid_released(cast_numerics(flat)))
    measures = films.select("id", "genres", "budget", "revenue", F.col("runtime").cast("double").alias("runtime")).unpivot(
        ["id", "genres"], ["budget", "revenue", "runtime"], "measure", "value"
    )
    logs = measures.where("value > 0").select(
        "id", "measure", "value", F.ln("value").alias("log"), F.explode(F.array_distinct(genre_names())).alias("genre")
    )
    group = ["genre", "measure"]
    centred = with_quantiles(logs, group, "log", {"centre": 0.5}).withColumn("distance", F.abs(F.col("log") - F.col("centre")))
    spread = with_quantiles(centred, group, "distance", {"spread": 0.5}).where("spread > 0")
    return (
        spread.withColumn("deviation", (F.col("log") - F.col("centre")) / F.col("spread"))
        .where(F.abs("deviation") > limit)
        .select("id", "genre", "measure", "value", F.exp("centre").alias("usual_value"), "deviation")
    )


# Reference statements (DuckDB).
ROI_DISTRIBUTION_BY_GENRE_SQL = """
WITH rois AS (
    SELECT genre, revenue_musd / budget_musd AS roi
    FROM (SELECT unnest(string_split(genres, '|')) AS genre, revenue_musd, budget_musd FROM clean_movies WHERE genres IS NOT NULL)
    WHERE budget_musd > 0 AND revenue_musd IS NOT NULL
), boxes AS (
    SELECT genre, count(*) AS films, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.5) AS median, quantile_cont(roi, 0.75) AS q3
    FROM rois GROUP BY genre
)
SELECT genre, any_value(films) AS films, min(roi) FILTER (roi >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       max(roi) FILTER (roi <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (roi < q1 - 1.5 * (q3 - q1) OR roi > q3 + 1.5 * (q3 - q1)) AS outliers
FROM rois JOIN boxes USING (genre) GROUP BY genre
"""
