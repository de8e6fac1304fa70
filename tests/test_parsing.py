"""Parsing landed bodies: quarantine reasons, typed fields and tolerant lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmgrid.sources import documents
from filmgrid.operators.flatten import flatten_documents
from tests.helpers import DELETE, doc, docs_frame


def _landed(spark, bodies):
    return documents.one_row_per_doc(documents.parse_bodies(docs_frame(spark, bodies)))


def test_quarantine_reasons(spark):
    # Made-up bodies; some are deliberately truncated or not objects.
    bodies = [doc(), '{"id":9,', "[1]", "null", '"ok"', "", None, "{}", "  " + '{"id": 5}']
    landed = _landed(spark, bodies)
    reasons = {r.doc_id: r.reason for r in landed.select("doc_id", "reason").collect()}
    assert reasons == {
        1: None, 2: "not_json", 3: "not_object", 4: "not_object", 5: "not_object",
        6: "not_json", 7: "null_body", 8: None, 9: None,
    }
    rejected = documents.rejected_documents(landed)
    assert rejected.where(F.col("body").isNull()).count() == 1  # only the NULL body itself
    parsed_ids = {r.doc_id for r in documents.load_documents(landed).collect()}
    assert parsed_ids.isdisjoint({r.doc_id for r in rejected.collect()})
    assert len(parsed_ids) + rejected.count() == len(bodies)


def test_typed_fields(spark):
    bodies = [
        doc(id="12", title=5, budget="abc", popularity="NaN", runtime="12.7", vote_average=0.0),
        doc(id=None, title=None, tagline=DELETE),
        doc(belongs_to_collection="x", genres="Action", credits=None),
        doc(belongs_to_collection={}, credits={"cast": None, "crew": [{"name": "A", "job": "Director"}]}),
    ]
    rows = {r.doc_id: r for r in documents.load_documents(_landed(spark, bodies)).collect()}
    r = rows[1]
    assert (r.id, r.title, r.budget, r.popularity, r.runtime, r.vote_average) == (12, None, "abc", "NaN", "12.7", "0.0")
    assert rows[1].revenue == "2500005000" and rows[1].belongs_to_collection.name == "Harbour Saga"
    assert rows[2].id is None and rows[2].title is None and rows[2].tagline is None
    assert rows[3].belongs_to_collection is None and rows[3].genres is None and rows[3].credits is None
    assert rows[4].belongs_to_collection.name is None
    assert rows[4].credits.cast is None and rows[4].credits.crew[0].job == "Director"


def test_ids_are_numbers(spark):
    # Made-up ids, two of them of other types.
    bodies = [doc(id=i) for i in (7, "8", True, False)]
    assert {r.doc_id: r.id for r in documents.load_documents(_landed(spark, bodies)).collect()} == {1: 7, 2: 8, 3: None, 4: None}


def test_one_bad_list_entry_keeps_the_rest(spark):
    genres = [{"name": "A"}, 7, {"name": ""}, {}, None, {"name": "B"}]
    row = documents.load_documents(_landed(spark, [doc(genres=genres)])).first()
    assert [g.name if g is not None else "-" for g in row.genres] == ["A", "-", "", None, "-", "B"]


def test_flatten_names_cast_and_directors(spark):
    cast12 = [{"name": f"P{i}"} for i in range(1, 13)]
    cast12[1]["name"] = ""
    crew = [
        {"name": "B", "job": "Director"},
        {"name": "X", "job": "director"},
        {"name": "A", "job": "Director"},
        {"job": "Director"},
    ]
    bodies = [
        doc(genres=[{"name": "A"}, 7, {"name": ""}, {}, None, {"name": "B"}]),
        doc(credits={"cast": cast12, "crew": crew}),
        doc(credits={"cast": [{}, {"name": ""}], "crew": None}),
        doc(credits=None, genres=[], belongs_to_collection={"name": ""}),
        doc(spoken_languages=[{"name": "English"}, {"name": ""}, {"name": "Français"}]),
    ]
    flat = {r.doc_id: r for r in flatten_documents(documents.load_documents(_landed(spark, bodies))).collect()}
    assert flat[1].genres == "A|B"
    assert flat[1].cast == "Ann Lee|Bo Ray" and flat[1].cast_size == 2 and flat[1].director == "Dee"
    assert flat[2].cast == "P1|" + "|".join(f"P{i}" for i in range(3, 11)) and flat[2].cast_size == 12
    assert flat[2].director == "B|A" and flat[2].crew_size == 4
    assert flat[3].cast == "" and flat[3].cast_size == 2 and flat[3].director is None and flat[3].crew_size == 0
    assert flat[4].cast is None and flat[4].cast_size == 0 and flat[4].genres is None
    assert flat[4].belongs_to_collection == ""
    assert flat[5].spoken_languages == "English|Français"


def test_copies_count_once(spark):
    frame = docs_frame(spark, [doc(), doc(id=2)])
    doubled = frame.unionByName(frame)
    landed = documents.one_row_per_doc(documents.parse_bodies(doubled))
    assert landed.count() == 2


def test_json_lines_and_records_sources(spark, scratch):
    import json
    import os

    # Made-up documents; the second line repeats the first, the third is deliberately truncated.
    path = os.path.join(scratch, "bodies.jsonl")
    with open(path, "w") as f:
        f.write(json.dumps(doc(id=1)) + "\n")
        f.write(json.dumps(doc(id=1)) + "\n")  # an identical copy of the line above
        f.write('{"id": 2,\n')
        f.write(json.dumps(doc(id=3, title="Other")) + "\n")
    landed = documents.one_row_per_doc(documents.parse_bodies(documents.docs_from_json_lines(spark, path)))
    parsed = sorted(r.id for r in documents.load_documents(landed).collect())
    assert parsed == [1, 3]
    assert [r.reason for r in documents.rejected_documents(landed).collect()] == ["not_json"]
    records = documents.docs_from_records(spark, [doc(id=4), "[1]", None])
    landed = documents.one_row_per_doc(documents.parse_bodies(records))
    assert sorted(r.reason or "" for r in landed.collect()) == ["", "not_object", "null_body"]


def test_catalogue_from_json_lines(spark, scratch):
    import json
    import os

    from filmgrid.plans.catalogue import Catalogue

    path = os.path.join(scratch, "landing.jsonl")
    with open(path, "w") as f:
        # Made-up documents: two copies of one film with different vote counts, and an unreleased one.
        f.write(json.dumps(doc(id=1, vote_count=5)) + "\n")
        f.write(json.dumps(doc(id=1, vote_count=9)) + "\n")
        f.write(json.dumps(doc(id=2, status="Planned")) + "\n")
    cat = Catalogue(documents.docs_from_json_lines(spark, path), root=os.path.join(scratch, "work"))
    assert [(r.id, r.vote_count) for r in cat.clean.collect()] == [(1, 9)]
