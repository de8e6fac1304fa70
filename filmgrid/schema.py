"""Declared schemas and column lists of the film tables.

Nothing here is inferred: schema inference fails on all-NULL or mixed columns
and costs a pass over the data, so every table the jobs produce is declared.
"""

from pyspark.sql import types as T

# Scalar text fields of a film document, read only when the JSON value is a string.
DOC_TEXT_FIELDS = (
    "title",
    "tagline",
    "release_date",
    "status",
    "original_language",
    "overview",
    "poster_path",
)

# Measures of a film document, kept as the text of the JSON value so that the
# cleaning step alone decides what is invalid.
DOC_MEASURE_FIELDS = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")

# Lists of named objects that are flattened into pipe-joined names.
DOC_NAME_LISTS = ("genres", "production_companies", "production_countries", "spoken_languages")

NAMED = T.StructType([T.StructField("name", T.StringType())])
NAMED_LIST = T.ArrayType(NAMED)
CREW_MEMBER = T.StructType([T.StructField("name", T.StringType()), T.StructField("job", T.StringType())])
CREDITS = T.StructType(
    [
        T.StructField("cast", NAMED_LIST),
        T.StructField("crew", T.ArrayType(CREW_MEMBER)),
    ]
)

# Parsed film documents, one row per readable landed body.
PARSED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("budget", T.StringType()),
        T.StructField("revenue", T.StringType()),
        T.StructField("runtime", T.StringType()),
        T.StructField("popularity", T.StringType()),
        T.StructField("vote_average", T.StringType()),
        T.StructField("vote_count", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("belongs_to_collection", NAMED),
        T.StructField("genres", NAMED_LIST),
        T.StructField("production_companies", NAMED_LIST),
        T.StructField("production_countries", NAMED_LIST),
        T.StructField("spoken_languages", NAMED_LIST),
        T.StructField("credits", CREDITS),
    ]
)
PARSED_COLUMNS = tuple(PARSED_DOCUMENTS.fieldNames())

REJECTED_COLUMNS = ("doc_id", "movie_id", "fetched_at", "body", "reason")

FLAT_COLUMNS = (
    "doc_id", "fetched_at", "id", "title", "tagline", "release_date", "status",
    "original_language", "budget", "revenue", "runtime", "popularity", "vote_average",
    "vote_count", "overview", "poster_path", "belongs_to_collection", "genres",
    "production_companies", "production_countries", "spoken_languages", "cast",
    "cast_size", "director", "crew_size",
)

# The clean film table, in its published column order.
CLEAN_MOVIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.StringType()),
        T.StructField("belongs_to_collection", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("budget_musd", T.DoubleType()),
        T.StructField("revenue_musd", T.DoubleType()),
        T.StructField("production_companies", T.StringType()),
        T.StructField("production_countries", T.StringType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("overview", T.StringType()),
        T.StructField("spoken_languages", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("cast_size", T.IntegerType()),
        T.StructField("director", T.StringType()),
        T.StructField("crew_size", T.IntegerType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_MOVIES.fieldNames())

CLEAN_VALUE_COLUMNS = ("doc_id", "fetched_at", "status") + CLEAN_COLUMNS

# What film versions are made from.
HISTORY_INPUT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        *[CLEAN_MOVIES[c] for c in ("id", "title", "release_date", "budget_musd", "revenue_musd", "runtime")],
    ]
)

# Raw landed tables.
MOVIE_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
MOVIE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
FETCH_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("retry_after", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)
