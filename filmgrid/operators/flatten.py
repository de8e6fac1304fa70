"""Flattening parsed film documents into one flat row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.functions import directors, joined_names, top_names

# How many leading cast entries the cast column keeps.
TOP_CAST = 10


def flatten_documents(parsed: DataFrame, top_cast: int = TOP_CAST) -> DataFrame:
    """Collection name, pipe-joined names, top cast, directors and credit sizes.

    Scalars are copied as they are; every other nested field is dropped.
    """
    cast = F.col("credits.cast")
    crew = F.col("credits.crew")
    return parsed.select(
        "doc_id",
        "fetched_at",
        "id",
        "title",
        "tagline",
        "release_date",
        "status",
        "original_language",
        *S.DOC_MEASURE_FIELDS,
        "overview",
        "poster_path",
        F.col("belongs_to_collection.name").alias("belongs_to_collection"),
        *[joined_names(name).alias(name) for name in S.DOC_NAME_LISTS],
        top_names(cast, top_cast).alias("cast"),
        F.coalesce(F.array_size(cast), F.lit(0)).alias("cast_size"),
        directors(crew).alias("director"),
        F.coalesce(F.array_size(crew), F.lit(0)).alias("crew_size"),
    )
