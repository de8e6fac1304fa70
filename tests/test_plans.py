"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from filmgrid.operators.cleaning import clean_movies
from filmgrid.plans import steps
from filmgrid.plans.catalogue import Catalogue
from filmgrid.sources import documents


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _explained(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_each_body_is_parsed_once(spark, folder):
    cat = Catalogue.from_folder(spark, folder)
    df = cat.docs.transform(documents.parse_bodies).where("id is not null and title is not null")
    text = _explained(df)
    optimized = text[text.index("== Optimized Logical Plan ==") : text.index("== Physical Plan ==")]
    assert optimized.count("parseJson(") == 1 and "Generate explode" in optimized


def test_clean_table_cuts_each_id_before_the_shuffle(spark, folder):
    plan = plan_of(clean_movies(Catalogue.from_folder(spark, folder).values))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        
        
         steps.dedup_by_id,
    ],
)
def test_no_pairwise_joins(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
