"""Report files, landing and backfill: round trips, replacement and resumption."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
from pitrating import jobs
from pitrating.sources.landing import land_tables
from pitrating.sources.warehouse import TABLE_SCHEMAS, WAREHOUSE_TABLES

DAY = dt.date(2025, 6, 30)


def _copy(spark, small_dir, folder, names=WAREHOUSE_TABLES):
    """A copy of the warehouse whose files a test may change."""
    for name in names:
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _times(folder):
    """When each published output under ``folder`` was written."""
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/*/part-*")}


def test_landing_copies_again_only_what_changed(spark, small_dir, tmp_path):
    source, landed = _copy(spark, small_dir, tmp_path / "source"), str(tmp_path / "landed")
    first = {r.table_name: (r.rows_read, r.rows_written) for r in land_tables(spark, source, landed).collect()}
    assert set(first) == set(WAREHOUSE_TABLES) and all(a == b for a, b in first.values())
    before = _times(landed)
    land_tables(spark, source, landed)
    assert _times(landed) == before
    spark.createDataFrame([(1, "k1")], TABLE_SCHEMAS["rating"]).write.mode("overwrite").parquet(f"{source}/rating.parquet")
    again = {r.table_name: (r.rows_read, r.rows_written) for r in land_tables(spark, source, landed).collect()}
    assert again == {**first, "rating": (1, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{landed}/rating.parquet").collect()] == [(1, "k1")]
    assert {p for p in before if "rating.parquet" not in p} == {p for p in _times(landed) if "rating.parquet" not in p}


def test_run_summary_is_written(spark, small_dir, scratch_dir):
    outcomes = jobs.scenario_outcomes(spark, small_dir, out_dir=scratch_dir)
    written = spark.read.json(f"{scratch_dir}/summary_20250630")
    summary = {(r.route, r.outcome): r.scenarios for r in written.collect()}
    assert sum(summary.values()) == outcomes.count()
