"""The shape of the physical plans: no Python in the data path, no pairwise joins, pushdown."""

from __future__ import annotations

import re

import pytest

from pitrating import jobs
from pitrating.plans.params import ReportParams
from pitrating.plans.snapshot import Snapshot
from pitrating.sources.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "step", ["selected", "resolved", "candidates", "legacy_matches", "current_matches", "union", "outcomes"]
)
def test_snapshot_steps_stay_in_the_jvm_without_pairwise_joins(spark, small_dir, step):
    snapshot = Snapshot(Warehouse(spark, small_dir), ReportParams(jobs.DEFAULT_REPORT_DATE, jobs.DEFAULT_TODAY),
                        materialize=False)
    plan = _plan(getattr(snapshot, step))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{step} plan uses {operator}"


@pytest.mark.parametrize("name", ["event_asof_last_purchase", "entity_version_history", "snapshot_diff",
                                  "statement_version_asof", "financials_as_of", "grade_history", "grade_changes",
                                  "review_calendar", "statement_year_gaps"])
def test_jobs_without_pairwise_joins(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plan uses {operator}"


def test_selection_filters_reach_the_scan(spark, small_dir):
    df = jobs.latest_scenario_per_entity(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\n]*scenario\.parquet[^\n]*", plan)
    assert scans
    assert any("PushedFilters: [" in s and "approveddate" in s and "modelid" in s for s in scans)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.missing_amounts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<pkid_:string,versionid_:int>" for s in schemas)


def test_large_tables_are_read_once(spark, small_dir):
    # What a kept step has read does not show up again in the plans built on it.
    snapshot = Snapshot(Warehouse(spark, small_dir), ReportParams(jobs.DEFAULT_REPORT_DATE, jobs.DEFAULT_TODAY))
    assert "statement_legacy.parquet" not in _plan(snapshot.union)
    assert "events.parquet" not in _plan(jobs.event_asof_last_purchase(spark, small_dir))
