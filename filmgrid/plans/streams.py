"""Streaming entry points taking (spark, folder): stream the landed tables to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid import schema as S
from filmgrid.sources import tables
from filmgrid.streaming import jobs as sj
from filmgrid.workspace import new_location


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream one landed table, whether it is a single file or a folder of part files."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def stream_land_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movie_docs into the parsed table (and its quarantine); return the parsed table."""
    folders = sj.StreamFolders(new_location(spark, "stream_land_documents"))
    sj.land_stream(_stream(spark, folder, "movie_docs", S.MOVIE_DOCS), folders)
    return sj.parsed_table(spark, folders)


def stream_latest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movie_docs into the current film table, upserting by id."""
    folders = sj.StreamFolders(new_location(spark, "stream_latest_movies"))
    sj.latest_stream(_stream(spark, folder, "movie_docs", S.MOVIE_DOCS), folders)
    return sj.latest_table(spark, folders)


def stream_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fetch_attempts and movie_docs and maintain the per-request outcomes."""
    folders = sj.StreamFolders(new_location(spark, "stream_fetch_outcomes"))
    requests = tables.movie_requests(spark, folder)
    sj.outcome_stream(
        _stream(spark, folder, "fetch_attempts", S.FETCH_ATTEMPTS),
        _stream(spark, folder, "movie_docs", S.MOVIE_DOCS),
        requests,
        folders,
    )
    return sj.outcome_table(spark, requests, folders)


def stream_film_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movie_docs and keep the dated versions of every film."""
    folders = sj.StreamFolders(new_location(spark, "stream_film_history"))
    sj.history_stream(_stream(spark, folder, "movie_docs", S.MOVIE_DOCS), folders)
    return sj.history_table(spark, folders)
