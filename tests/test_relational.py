"""Linked tables against a plain reading of the same documents, and names that keep their numbers."""

from __future__ import annotations

import json

import pytest

from filmgrid.operators import relational


def _plain_links(document):
    """Key and first position of everything named in one parsed document."""
    lists = {role: document[column.split(".")[0]] for role, column in relational.LISTS.items()}
    credits = document["credits"]
    lists["cast"], lists["crew"] = (credits["cast"], credits["crew"]) if credits else (None, None)
    lists["collection"] = [document["belongs_to_collection"]]
    out = {}
    for role, entries in lists.items():
        for position, entry in enumerate(entries or [], 1):
            if entry and entry["name"]:
                job = entry["job"] if role == "crew" else None
                out.setdefault((document["id"], role, job, entry["name"]), position)
    return out


def _land(spark, folder, films):
    """Made-up documents: {film id: genre names}."""
    rows = []
    for film, genres in films.items():
        body = {"id": film, "title": f"Film {film}", "status": "Released", "genres": [{"name": g} for g in genres],
                "credits": {"cast": [{"name": "Both"}, {"name": ""}, {"name": "Both"}], "crew": [{"name": "Both", "job": "Writer"}]}}
        rows.append((film, None, film, None, None, json.dumps(body)))
    columns = "doc_id long, attempt_id long, movie_id long, fetched_at timestamp, landed_at timestamp, body string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/movie_docs.parquet")
    return str(folder)


def test_broken_links_are_found(spark):
    links = spark.createDataFrame(
        [(1, "genre", None, "War", 1, 7), (1, "genre", None, "Lost", 2, None), (2, "genre", None, "War", 1, 7)],
        "id long, role string, job string, name string, position int, entity_id long",
    )
    found = relational.broken_links(links, spark.createDataFrame([(1,)], "id long")).collect()
    assert sorted((r.id, r.name) for r in found) == [(1, "Lost"), (2, "War")]
