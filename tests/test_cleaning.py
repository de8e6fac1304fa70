"""Typing and cleaning values, validity, and the choice among copies of a film."""

from __future__ import annotations

import datetime as dt

from filmgrid.operators.cleaning import clean_movies, clean_values
from filmgrid.operators.flatten import flatten_documents
from filmgrid.sources import documents
from tests.helpers import doc, docs_frame


def _values(spark, bodies):
    landed = documents.one_row_per_doc(documents.parse_bodies(docs_frame(spark, bodies)))
    return clean_values(flatten_documents(documents.load_documents(landed)))


def _by_doc(df):
    return {r.doc_id: r for r in df.collect()}


def test_numbers_dates_and_markers(spark):
    # Made-up documents with deliberately invalid numbers, dates and placeholders.
    bodies = [
        doc(budget="abc", runtime="12.7"),
        doc(vote_count=3000000000, popularity="NaN"),
        doc(release_date=""),
        doc(release_date="2019-02-30"),
        doc(release_date="2019-4-2"),
        doc(budget=0, revenue=0, runtime=0, vote_count=0),
        doc(budget=4999, revenue=5000),
        doc(budget=1005000, revenue=-1),
        doc(tagline="", overview="  "),
        doc(tagline=" No Data ", overview="\t"),
        doc(tagline="NO DATA", overview="no data"),
        doc(vote_count="97.7", vote_average="7.5", budget="15000000"),
    ]
    v = _by_doc(_values(spark, bodies))
    assert v[1].budget_musd is None and v[1].runtime == 12
    assert v[2].vote_count is None and v[2].popularity is None
    assert v[3].release_date is None and v[4].release_date is None and v[5].release_date is None
    assert v[1].release_date == dt.date(2019, 4, 24)
    assert (v[6].budget_musd, v[6].revenue_musd, v[6].runtime, v[6].vote_count) == (None, None, None, 0)
    assert (v[7].budget_musd, v[7].revenue_musd) == (0.0, 0.01)
    assert v[8].budget_musd == 1.01 and v[8].revenue_musd == -0.0
    assert v[9].tagline is None and v[9].overview is None
    assert v[10].tagline == " No Data " and v[10].overview == "\t"
    assert v[11].tagline is None and v[11].overview is None
    assert (v[12].vote_count, v[12].vote_average, v[12].budget_musd) == (97, 7.5, 15.0)
    assert v[1].revenue_musd == 2500.01 and v[1].tagline is None


def test_validity_and_dedup(spark):
    bodies = [
        doc(id=1, vote_count=5),
        doc(id=1, vote_count=9),
        doc(id=2, vote_count=50, status="Post Production"),
        doc(id=2, vote_count=1),
        doc(id=3, status="released"),
        doc(id=4, status=None),
        doc(id=5, title="  "),
        doc(id=None),
        doc(id=6, title=" Padded "),
        "{}",
    ]
    clean = {r.id: r for r in clean_movies(_values(spark, bodies)).collect()}
    assert sorted(clean) == [1, 2, 6]
    assert clean[1].vote_count == 9
    assert clean[2].vote_count == 1
    assert clean[6].title == " Padded "


def test_tie_breaks_are_deterministic(spark):
    # Same votes: the later fetch wins; same fetch time: the higher doc_id wins.
    bodies = [doc(id=7, vote_count=3, title="early"), doc(id=7, vote_count=3, title="late")]
    clean = clean_movies(_values(spark, bodies)).first()
    assert clean.title == "late"


def test_no_documents_gives_empty_table_with_all_columns(spark):
    empty = docs_frame(spark, [doc()]).limit(0)
    landed = documents.one_row_per_doc(documents.parse_bodies(empty))
    clean = clean_movies(clean_values(flatten_documents(documents.load_documents(landed))))
    assert clean.count() == 0 and len(clean.columns) == 22


def test_result_independent_of_partitioning(spark):
    bodies = [doc(id=i % 5, vote_count=i) for i in range(1, 30)]
    frame = docs_frame(spark, bodies)
    a = sorted(clean_movies(_values(spark, bodies)).collect())
    shuffled = frame.repartition(7).orderBy("body")
    landed = documents.one_row_per_doc(documents.parse_bodies(shuffled))
    b = sorted(clean_movies(clean_values(flatten_documents(documents.load_documents(landed)))).collect())
    assert a == b
