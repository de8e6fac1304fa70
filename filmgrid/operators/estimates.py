"""Estimates from other films: unknown values, fair ratings and revenue before release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.operators.cleaning import best_per_key, require_id_title, released_only
from filmgrid.operators.ranking import MIN_VOTES_FOR_RATING

MEASURES = {"budget": "budget_musd", "revenue": "revenue_musd", "runtime": "runtime"}
#: What tells whether films are alike for a measure: another measure.
ALIKE_BY = {"budget": "revenue", "revenue": "budget", "runtime": "budget"}
#: Films of one band differ by at most 2 ** (1 / BANDS_PER_DOUBLING) times in that measure.
BANDS_PER_DOUBLING = 2
WIDEST_BAND = 80
#: How many films of its own a band needs to count as much as all films together.
PRIOR_FILMS = 3
#: Logarithms are summed as whole numbers of this unit, so that taking a film out of a sum leaves no trace.
UNIT = 1e-6


def _band(value: Column) -> Column:
    """A band of similar values: a small whole number, 1000 where the value is unknown."""
    steps = F.floor(F.log2(value) * BANDS_PER_DOUBLING)
    return F.when(value > 0, F.greatest(F.lit(-WIDEST_BAND), F.least(F.lit(WIDEST_BAND), steps))).otherwise(1000).cast("int")


def infer_missing_values(clean: DataFrame) -> DataFrame:
    """Budget, revenue (millions of USD) and runtime of every film, with an estimate from similar films.

    Films are similar when they fall into the same budget band (for budgets:
    revenue band) and are both in a franchise or both not.  The estimate is the
    geometric mean of the others' values, drawn towards that of all films where
    few are similar.  A film's own value never enters its estimate, known or
    not, so the estimates of known values show how good they are.
    """
    value = {m: F.col(c).cast("double") for m, c in MEASURES.items()}
    rows = clean.select(
        "id",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), value[m].alias("known"), _band(value[ALIKE_BY[m]]).alias("band"))
            for m in MEASURES
        ])),
        F.col("belongs_to_collection").isNotNull().alias("franchise"),
    )
    log = F.when(F.col("known") > 0, F.round(F.ln("known") / UNIT).cast("long"))
    rows = rows.withColumn("log", log)
    sums = rows.groupBy("measure", "band", "franchise").agg(F.sum("log").alias("total"), F.count("log").alias("n"))
    everything = sums.groupBy("measure").agg(F.sum("total").alias("total_all"), F.sum("n").alias("n_all"))
    # At most a few hundred bands.
    known = F.broadcast(sums.join(F.broadcast(everything), "measure"))
    own, one = F.coalesce("log", F.lit(0)), F.when(F.col("log").isNotNull(), 1).otherwise(0)
    all_others = F.try_divide(F.coalesce("total_all", F.lit(0)) - own, F.col("n_all") - one)
    similar = F.coalesce("total", F.lit(0)) - own
    mean = (similar + PRIOR_FILMS * all_others) / (F.col("n") - one + PRIOR_FILMS)
    return rows.join(known, ["measure", "band", "franchise"]).select(
        "id", "measure", "known", F.exp(mean * UNIT).alias("estimate")
    ).withColumn("filled", F.coalesce("known", "estimate"))


def adjusted_ratings(clean: DataFrame) -> DataFrame:
    """Ratings drawn towards the mean of all films, the more so the fewer votes they rest on.

    How strongly is worked out from the ratings themselves: the spread between
    films is told from the noise of single votes by comparing plain and
    vote-weighted deviations.  Films without votes get the mean.
    """
    n, r = F.col("vote_count").cast("double"), F.col("vote_average")
    rated = clean.where((n > 0) & r.isNotNull())
    films, mean, weighted, inverse, votes, squares, least, most = rated.agg(
        F.count("*"), F.avg(r), F.sum(n * r) / F.sum(n), F.avg(1 / n), F.sum(n), F.sum(n * n), F.min(n), F.max(n)
    ).first()
    result = clean.select("id", "title", "vote_count", "vote_average")
    if not films:
        return result.withColumn("adjusted_rating", F.lit(None).cast("double"))
    strength, between = float(MIN_VOTES_FOR_RATING), 1.0
    if films >= 3 and least < most:
        plain, by_votes = rated.agg(F.sum((r - mean) ** 2), F.sum(n * (r - weighted) ** 2)).first()
        free, part = films - 1, votes - squares / votes
        noise = (by_votes - part * plain / free) / (free - part * inverse)
        between = plain / free - noise * inverse
        strength = max(noise, 0.0) / between if between > 0 else 0.0
    drawn = (n * r + strength * mean) / (n + strength)
    has_rating = (n > 0) & r.isNotNull() & F.lit(between > 0)
    return result.withColumn("adjusted_rating", F.when(has_rating, drawn).otherwise(mean))


def forecast_revenue(values: DataFrame) -> DataFrame:
    """Expected revenue of every dated film from its budget, as films of earlier years earned.

    ``values`` holds cleaned rows; of each film the latest counts, released or
    not.  For each year a line of log revenue on log budget is fitted to the
    released films of all earlier years; a film without a known budget gets
    their geometric mean.
    """
    newest = [F.col("fetched_at").desc(), F.col("doc_id").desc()]
    films = best_per_key(require_id_title(values), ["id"], newest).where("release_date IS NOT NULL")
    films = films.select("id", "status", "release_date", "revenue_musd", "budget_musd", F.year("release_date").alias("year"))
    x, y = F.when(F.col("budget_musd") > 0, F.ln("budget_musd")), F.ln("revenue_musd")
    both = x.isNotNull()
    by_year = released_only(films).where("revenue_musd > 0").groupBy("year").agg(
        F.count("*").alias("films"), F.sum(y).alias("y_all"), F.count_if(both).alias("n"), F.sum(x).alias("x"),
        F.sum(F.when(both, y)).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
    )
    # Years have four digits, so both sides of this join are small.
    wanted = films.select(F.col("year").alias("of_year")).distinct()
    earlier = by_year.join(F.broadcast(wanted), F.col("year") < F.col("of_year")).groupBy("of_year").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("films", "y_all", "n", "x", "y", "xx", "xy")]
    )
    spread = F.col("n") * F.col("xx") - F.col("x") ** 2
    slope = F.when((F.col("n") > 2) & (spread > 1e-6), (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread)
    lines = earlier.select(
        F.col("of_year").alias("year"), slope.alias("slope"), (F.col("x") / F.col("n")).alias("mean_x"),
        (F.col("y") / F.col("n")).alias("mean_y"), (F.col("y_all") / F.col("films")).alias("mean_all"),
    )
    on_line = F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))
    return films.join(F.broadcast(lines), "year", "left").select(
        "id",
        "release_date",
        F.when(F.col("status") == "Released", F.col("revenue_musd")).alias("known_musd"),
        F.exp(F.coalesce(on_line, "mean_all")).alias("forecast_musd"),
    )
