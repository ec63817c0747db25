"""Properties of the report that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import canonical_rows, spark_rows
from conftest import data_root
from pitrating import jobs
from pitrating.plans.params import ReportParams
from pitrating.plans.snapshot import Snapshot
from pitrating.sources.warehouse import WAREHOUSE_TABLES, Warehouse

PARAMS = ReportParams(jobs.DEFAULT_REPORT_DATE, jobs.DEFAULT_TODAY)


def _odd():
    return str(data_root() / "odd")


def test_report_does_not_depend_on_input_order_or_partitioning(spark):
    wh = Warehouse(spark, _odd())
    baseline = Snapshot(wh, PARAMS).ordered
    shuffled = Warehouse.from_frames(
        spark, **{name: wh.table(name).orderBy(F.rand(7)).repartition(5) for name in WAREHOUSE_TABLES}
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Snapshot(shuffled, PARAMS).ordered
        columns = baseline.columns
        assert canonical_rows(spark_rows(other), columns) == canonical_rows(spark_rows(baseline), columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_no_reported_version_was_loaded_after_its_scenario(spark):
    wh = Warehouse(spark, _odd())
    snapshot = Snapshot(wh, PARAMS)
    loads = snapshot.selected.select("approveid", "entityid", F.col("sourcepopulateddate_").alias("scenario_load"))
    # A version may be recorded more than once; its earliest load is the one that counts.
    legacy = wh.statement_legacy.groupBy("pkid_", "versionid_").agg(F.min("sourcepopulateddate_").alias("loaded"))
    current = wh.statement_current.groupBy("pkid_", "versionid_").agg(F.min("sourcepopulateddate_").alias("loaded"))
    used = snapshot.first_available.join(loads, ["approveid", "entityid"])
    late = (
        used.filter(F.col("route") == "legacy").join(legacy, ["pkid_", "versionid_"])
        .unionByName(used.filter(F.col("route") == "current").join(current, ["pkid_", "versionid_"]))
        .filter(F.col("loaded") > F.col("scenario_load"))
    )
    assert used.count() > 0
    assert late.count() == 0


def test_outcomes_cover_each_selected_scenario_once(spark):
    wh = Warehouse(spark, _odd())
    snapshot = Snapshot(wh, PARAMS)
    outcomes = snapshot.outcomes
    selected = snapshot.selected
    assert outcomes.count() == selected.count() == outcomes.select("entityid").distinct().count()
    reported = {r.entityid for r in outcomes.filter(F.col("outcome") == "reported").collect()}
    figure_entities = {r._entity_no for r in snapshot.union.filter(F.col("kind") == "figures").collect()}
    assert reported == figure_entities
