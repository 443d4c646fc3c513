"""Plan shape: no Python in silver, gold or reports; the HTML step after the cheap filters; scans pruned."""

import os

import pytest

from hiring_signals import jobs
from hiring_signals.operators import threads as T
from hiring_signals.plans import ingest as I

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["gold_unnest", "top_technologies", "tech_counts", "seniority_distribution", "job_explorer", "tech_stack",
     "dictionary_matches", "company", "roles", "work_mode_counts", "gold_cross_pairs", "role_options"],
)
def test_no_python_in_silver_gold_and_reports(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_html_cleaning_runs_once_after_filters(spark, small):
    stories, comments, checkpoints = jobs._ingest_inputs(spark, small)
    lookup = T.checkpoint_lookup(T.latest_thread(stories), checkpoints)
    plan = _plan(I.new_posts(comments, lookup, T.DEFAULT_AS_OF))
    assert plan.count("ArrowEvalPython") == 1
    first_join = min(plan.index(j) for j in ("BroadcastHashJoin", "SortMergeJoin") if j in plan)
    assert plan.index("ArrowEvalPython") < first_join
    assert "(fetched_at" in plan and "PushedFilters" in plan


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(jobs.hiring_threads(spark, small))
    assert "EqualTo(author,hiring_desk)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "_tags" not in read_schema and "url" not in read_schema
    assert "StringStartsWith(file_name,jobs_2025-03-03)" in _plan(jobs.bronze_read_day(spark, small))
