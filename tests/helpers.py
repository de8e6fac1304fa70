"""Builders of small made-up film documents and tables for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from filmgrid import schema as S

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# A made-up base film document with credits embedded.
BASE_DOC = {
    "id": 1,
    "title": "Harbour Lights",
    "tagline": "No Data",
    "release_date": "2019-04-24",
    "status": "Released",
    "original_language": "en",
    "budget": 100000000,
    "revenue": 2500005000,
    "runtime": 120,
    "popularity": 50.5,
    "vote_average": 8.25,
    "vote_count": 1000,
    "overview": "A pilot comes home.",
    "poster_path": "/1.jpg",
    "adult": False,
    "belongs_to_collection": {"id": 9, "name": "Harbour Saga"},
    "genres": [{"name": "Action"}, {"name": "Science Fiction"}],
    "production_companies": [{"name": "North Studio"}],
    "production_countries": [{"name": "Canada"}],
    "spoken_languages": [{"name": "English"}, {"name": "Français"}],
    "credits": {
        "cast": [{"name": "Ann Lee"}, {"name": "Bo Ray"}],
        "crew": [{"name": "Dee", "job": "Director"}, {"name": "Pat", "job": "Producer"}],
    },
}


def doc(**changes) -> dict:
    """The base document with top-level fields replaced (pass DELETE to remove a field)."""
    d = copy.deepcopy(BASE_DOC)
    for k, v in changes.items():
        if v is DELETE:
            d.pop(k, None)
        else:
            d[k] = v
    return d


DELETE = object()


def docs_frame(spark: SparkSession, bodies: list, start_id: int = 1, minutes: bool = True) -> DataFrame:
    """movie_docs rows for the given bodies (dicts are serialised, strings kept as they are)."""
    rows = []
    for i, body in enumerate(bodies):
        text = json.dumps(body, ensure_ascii=False) if isinstance(body, (dict, list)) else body
        ts = T0 + dt.timedelta(minutes=i)
        rows.append((start_id + i, None, 1000 + i, ts, ts, text))
    return spark.createDataFrame(rows, S.MOVIE_DOCS)


def clean_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A clean film table from partial rows (missing columns are NULL)."""
    full = [tuple(r.get(c) for c in S.CLEAN_COLUMNS) for r in rows]
    return spark.createDataFrame(full, S.CLEAN_MOVIES)
