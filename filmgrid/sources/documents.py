"""Parsing landed response bodies into typed film documents.

Each body is parsed exactly once, into Spark's binary VARIANT form, and every
field the jobs read is taken out of it with a declared type.  Casting a
VARIANT is tolerant per element: one malformed entry of a list becomes NULL
while its neighbours survive, which a struct-typed ``from_json`` would not do.

Parsed and quarantined rows leave the parse in one pass and are landed
together, so downstream jobs read columnar Parquet and never re-parse text.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.workspace import land

# Reasons a landed body is quarantined.
NULL_BODY = "null_body"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _text(v: Column, field: str) -> Column:
    """A string field, NULL when absent, null or of any other JSON type."""
    value = F.variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", _get(v, f"$.{field}", "string"))


def _number_text(v: Column, field: str) -> Column:
    """The text of a measure: a string's content, or a number in its usual JSON form.

    VARIANT keeps exact decimals and prints a whole one without its point
    (0.0 as '0'); such values get their '.0' back so that they read as written.
    """
    value = F.variant_get(v, f"$.{field}", "variant")
    text = _get(v, f"$.{field}", "string")
    whole_decimal = F.schema_of_variant(value).startswith("DECIMAL") & ~text.contains(".")
    return F.when(whole_decimal, F.concat(text, F.lit(".0"))).otherwise(text)


def typed_fields(v: Column) -> list[Column]:
    """Typed film fields out of a parsed VARIANT document, in the parsed-table order."""
    # A variant casts true to 1, which is no id.
    is_flag = F.schema_of_variant(F.variant_get(v, "$.id", "variant")) == "BOOLEAN"
    cols: list[Column] = [F.when(~is_flag, _get(v, "$.id", "bigint")).alias("id")]
    for name in ("title", "tagline", "release_date", "status", "original_language"):
        cols.append(_text(v, name).alias(name))
    for name in S.DOC_MEASURE_FIELDS:
        cols.append(_number_text(v, name).alias(name))
    for name in ("overview", "poster_path"):
        cols.append(_text(v, name).alias(name))
    # An object gives its name (or a NULL name); anything else gives NULL.
    cols.append(_get(v, "$.belongs_to_collection", "struct<name:string>").alias("belongs_to_collection"))
    for name in S.DOC_NAME_LISTS:
        cols.append(_get(v, f"$.{name}", "array<struct<name:string>>").alias(name))
    credits = F.variant_get(v, "$.credits", "variant")
    is_object = F.try_variant_get(credits, "$", "struct<>").isNotNull()
    cols.append(
        F.when(
            is_object,
            F.struct(
                _get(credits, "$.cast", "array<struct<name:string>>").alias("cast"),
                _get(credits, "$.crew", "array<struct<name:string,job:string>>").alias("crew"),
            ),
        ).alias("credits")
    )
    return cols


END_MARK = "~end"


def parse_bodies(docs: DataFrame) -> DataFrame:
    """Parse every landed row once; keep typed fields and a quarantine reason.

    Output columns: doc_id, movie_id, fetched_at, attempt_id, reason,
    empty_object, body (kept only for quarantined rows), then the typed fields.
    One row per input row; copies are not removed here.
    """
    # The parse sits in a one-element explode: filters placed later on the
    # typed fields cannot be pushed below it, so each body is parsed once.
    parsed = docs.select(
        "doc_id",
        "movie_id",
        "fetched_at",
        "attempt_id",
        "body",
        F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]'))))).alias("whole"),
    )
    # In a list closed by a mark, a body with anything after its first value moves the mark.
    one_value = F.coalesce(F.try_variant_get("whole", "$[1]", "string") == END_MARK, F.lit(False)) & (
        F.try_variant_get("whole", "$[2]", "string").isNull()
    )
    parsed = parsed.withColumn("v", F.try_variant_get("whole", "$[0]", "variant"))
    # A body that parsed is an object exactly when its first non-blank character is '{'.
    starts_object = F.col("body").rlike(r"^[ \t\r\n]*\{")
    reason = (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(~one_value, F.lit(NOT_JSON))
        .when(~starts_object, F.lit(NOT_OBJECT))
    )
    fields = typed_fields(F.col("v"))
    return parsed.select(
        "doc_id",
        "movie_id",
        "fetched_at",
        "attempt_id",
        reason.alias("reason"),
        (F.col("body").rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$")).alias("empty_object"),
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
        *fields,
    )


def one_row_per_doc(parsed: DataFrame) -> DataFrame:
    """Remove identical copies of a landed row (rows equal in doc_id are copies).

    ``row_number() = 1`` lets Spark cut each key to one row on the map side
    (WindowGroupLimit) before the shuffle, so a heavily copied key never piles
    up in one task.
    """
    w = Window.partitionBy("doc_id").orderBy("fetched_at")
    return parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Within the block, the last value of a repeated JSON key counts.

    Spark reads this setting when it plans a parse, so the parse must be run
    (or its stream started) inside the block.
    """
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def land_parsed(docs: DataFrame, root: str | None = None) -> DataFrame:
    """Parse, drop copies and land the result as Parquet; returns the landed table."""
    with repeated_keys_allowed(docs.sparkSession):
        return land(one_row_per_doc(parse_bodies(docs)), "parsed_documents", root)


def load_documents(landed: DataFrame) -> DataFrame:
    """Typed film documents: one row per distinct doc_id whose body is a JSON object."""
    return landed.where(F.col("reason").isNull()).select(*S.PARSED_COLUMNS)


def rejected_documents(landed: DataFrame) -> DataFrame:
    """The quarantine: bodies that are NULL, not JSON, or JSON but not an object."""
    return landed.where(F.col("reason").isNotNull()).select(*S.REJECTED_COLUMNS)



def docs_from_json_lines(spark, path: str) -> DataFrame:
    """Landed documents from JSON Lines files (one response body per line).

    The result has the movie_docs shape.  doc_id is a hash of the file and
    the line's text, so identical lines of one file are treated as copies;
    fetched_at and landed_at are the file's modification time.  Empty lines
    are kept and quarantined like any other unreadable body.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    return lines.select(
        F.xxhash64("_file", "body").alias("doc_id"),
        F.lit(None).cast("long").alias("attempt_id"),
        F.lit(None).cast("long").alias("movie_id"),
        F.col("_mtime").alias("fetched_at"),
        F.col("_mtime").alias("landed_at"),
        "body",
    )


def docs_from_records(spark, records, fetched_at=None) -> DataFrame:
    """Landed documents from an in-memory list of parsed documents (dicts) or JSON texts.

    Meant for small hand-made inputs and tests; large inputs belong in files.
    doc_id is the position in the list.
    """
    when = fetched_at or dt.datetime.now(dt.timezone.utc)
    rows = [
        (i, None, None, when, when, r if isinstance(r, str) or r is None else json.dumps(r, ensure_ascii=False))
        for i, r in enumerate(records)
    ]
    return spark.createDataFrame(rows, S.MOVIE_DOCS)

# Reference statement (DuckDB, over a view movie_docs) of the quarantine.
REJECTED_DOCUMENTS_SQL = """
SELECT DISTINCT doc_id, movie_id, fetched_at, body,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM movie_docs
WHERE body IS NULL OR NOT json_valid(body) OR CASE WHEN json_valid(body) THEN json_type(body) END <> 'OBJECT'
"""

# Reference statement (DuckDB, over the relations defined in clean_movies.sql) of
# the typed documents, nested fields included.
LOAD_DOCUMENTS_SQL = """
SELECT doc_id, movie_id, fetched_at, id, title, tagline, release_date, status, original_language,
       budget, revenue, runtime, popularity, vote_average, vote_count, overview, poster_path,
       CASE WHEN json_type(body, '$.belongs_to_collection') = 'OBJECT'
            THEN {'name': json_extract_string(body, '$.belongs_to_collection.name')} END AS belongs_to_collection,
       list_transform(genres_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': json_extract_string(e, '$.name')} END) AS genres,
       list_transform(companies_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': json_extract_string(e, '$.name')} END) AS production_companies,
       list_transform(countries_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': json_extract_string(e, '$.name')} END) AS production_countries,
       list_transform(languages_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': json_extract_string(e, '$.name')} END) AS spoken_languages,
       CASE WHEN json_type(body, '$.credits') = 'OBJECT' THEN {
           'cast': list_transform(cast_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': json_extract_string(e, '$.name')} END),
           'crew': list_transform(crew_l, lambda e: CASE WHEN json_type(e) = 'OBJECT'
                       THEN {'name': json_extract_string(e, '$.name'), 'job': json_extract_string(e, '$.job')} END)
       } END AS credits
FROM lists
"""
