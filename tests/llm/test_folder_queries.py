"""Each corpus query on a folder of tables: without documents, and its digests on a few made-up ones."""

from __future__ import annotations

import hashlib
import re

import pytest

from filmgrid.llm import (
    decontamination, exact_dedup, language_model, license_scan, line_dedup, mixing, personal_data, quality, secrets,
    similar_documents, vector_codes, whitening,
)

QUERIES = {
    "similar": similar_documents.similar_documents,
    "personal": personal_data.personal_data,
    "copies": exact_dedup.exact_copies,
    "benchmark": decontamination.contamination,
    "mix": mixing.source_mix,
    "licences": license_scan.license_scan,
    "lines": line_dedup.line_dedup,
    "scores": language_model.text_scores,
    "quality": quality.document_quality,
    "secrets": secrets.secret_scan,
    "codes": vector_codes.vector_codes,
    "whitened": whitening.whitened_embeddings,
}
#: Made up for the test.
TEXTS = {1: "mail ann@mail.example é\n  Shared LINE of text", 2: "mail  ann@mail.example é\nshared line of text\nend", 3: None}


def write(spark, folder, texts):
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, "some other words")], "item_id long, text string"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "embeddings": ([], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("none"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_no_rows_give_no_rows(spark, no_documents, name):
    assert QUERIES[name](spark, no_documents).collect() == []


def test_digests(spark, tmp_path):
    folder = write(spark, tmp_path, TEXTS)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    spans = {r.doc_id: r.base_sha256 for r in personal_data.personal_data(spark, folder).collect()}
    assert spans == {1: digest("email:5:21"), 2: digest("email:6:22"), 3: digest("")}
    texts = {r.doc_id: r.text_sha256 for r in exact_dedup.exact_copies(spark, folder).collect()}
    assert texts == {i: digest(re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in TEXTS.items()}
    kept = {r.doc_id: r.kept_sha256 for r in line_dedup.line_dedup(spark, folder).collect()}
    assert kept == {1: digest(TEXTS[1]), 2: digest("mail  ann@mail.example é\nend"), 3: digest("")}
