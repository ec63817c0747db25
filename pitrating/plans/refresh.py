"""Bring a stored report up to date after new loads by redoing only the borrowers they touch.

A borrower's rows depend on its own scenarios, entity versions and statements, and on
the legacy statements of the financial spreads that its contexts name, whoever these
belong to. New rows are traced to borrowers along these lines. The borrowers found go
through the report again, the rows of all others stay as stored, and the whole is
numbered anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.context import financial_id
from pitrating.functions.parsing import to_long
from pitrating.operators.temporal import ntz
from pitrating.plans.audit import TIMED_TABLES, loaded_by
from pitrating.plans.params import ReportParams
from pitrating.plans.selection import latest_scenario_per_entity
from pitrating.plans.snapshot import REPORT_COLUMNS, Snapshot, numbered_report
from pitrating.session import ensure_checkpoint_dir
from pitrating.sources.published import publish
from pitrating.sources.warehouse import WAREHOUSE_TABLES, Warehouse

STORED_COLUMNS = [*REPORT_COLUMNS, "row_no", "pkid_", "kind", "_entity_no"]


def store_report(snapshot: Snapshot, folder: str) -> None:
    """Write the report with what a later refresh needs, in place of an earlier one in ``folder``."""
    rows = numbered_report(snapshot.union).select(*STORED_COLUMNS, F.lit(False).alias("redone"))
    publish(snapshot.warehouse.spark, folder, rows.write.parquet)


def touched_entities(warehouse: Warehouse, since: dt.datetime) -> DataFrame:
    """Entities whose report rows may change through rows loaded after ``since``."""
    new = {name: warehouse.table(name).filter(F.col("sourcepopulateddate_") > ntz(since)) for name in TIMED_TABLES}
    touched = new["entity_legacy"].select("entityid")
    for name in ("scenario", "statement_legacy", "statement_current"):
        touched = touched.union(new[name].select(to_long("entityid")))
    spreads = new["statement_legacy"].select("financialid").distinct()
    named = warehouse.scenario.select(to_long("entityid").alias("entityid"), financial_id("financialcontext").alias("financialid"))
    touched = touched.union(named.join(spreads, "financialid", "left_semi").select("entityid"))
    return touched.filter("entityid is not null").distinct()


def refresh_report(warehouse: Warehouse, params: ReportParams, folder: str, since: dt.datetime) -> DataFrame:
    """Update the report stored in ``folder``, made from the rows loaded by ``since``, to all rows of ``warehouse``.

    The new report takes the old one's place only when it is complete. ``redone``
    tells which rows were worked out again. The result equals a full run.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    touched = touched_entities(warehouse, since).checkpoint(eager=True)
    own = warehouse.scenario.join(touched, to_long(warehouse.scenario["entityid"]) == touched["entityid"], "left_semi")
    tables = {name: warehouse.table(name) for name in WAREHOUSE_TABLES}
    selected = latest_scenario_per_entity(
        Warehouse.from_frames(spark, **{**tables, "scenario": own}), params.report_date, params.models
    )
    again = Snapshot(warehouse, params, selected=selected).union.withColumn("redone", F.lit(True))
    stored = spark.read.parquet(folder).withColumn("redone", F.lit(False))
    kept = stored.join(touched, stored["_entity_no"] == touched["entityid"], "left_anti")
    columns = [c for c in STORED_COLUMNS if c != "row_no"] + ["redone"]
    rows = numbered_report(kept.select(*columns).unionByName(again.select(*columns)))
    publish(spark, folder, rows.select(*STORED_COLUMNS, "redone").write.parquet)
    return spark.read.parquet(folder).select(*REPORT_COLUMNS, "row_no", "redone")


def snapshot_refresh(warehouse: Warehouse, params: ReportParams, since: dt.datetime, folder: str) -> DataFrame:
    """Store the report as a run at ``since`` made it, then refresh it."""
    store_report(Snapshot(loaded_by(warehouse, since), params), folder)
    return refresh_report(warehouse, params, folder, since)
