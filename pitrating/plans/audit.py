"""Explaining and re-checking a report: reruns on later data, other tables, and each candidate's fate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.parsing import to_long
from pitrating.operators.ranking import first_available
from pitrating.operators.temporal import ntz
from pitrating.plans.params import CURRENT, LEGACY, ReportParams
from pitrating.plans.snapshot import REPORT_COLUMNS, SCENARIO_KEY, Snapshot
from pitrating.sources.warehouse import WAREHOUSE_TABLES, Warehouse

# Tables whose rows carry the time at which they were loaded.
TIMED_TABLES = ("scenario", "entity_legacy", "statement_legacy", "statement_current")

FIGURE_COLUMNS = ["statementid", "pkid_", "statementyear", "salesrevenues", "totalassets"]


def loaded_by(warehouse: Warehouse, moment: dt.datetime) -> Warehouse:
    """The warehouse as it was at ``moment``. Rows without a load time stay."""
    loaded = F.col("sourcepopulateddate_")
    frames = {name: warehouse.table(name) for name in WAREHOUSE_TABLES}
    for name in TIMED_TABLES:
        frames[name] = frames[name].filter(loaded.isNull() | (loaded <= ntz(moment)))
    return Warehouse.from_frames(warehouse.spark, **frames)


def rerun_differences(warehouse: Warehouse, params: ReportParams, earlier_run: dt.datetime) -> DataFrame:
    """Entities whose report rows differ between a run at ``earlier_run`` and a run on all rows.

    Rows are compared by their report columns, repeats counted. Equal rows of the
    two runs cancel out in a sum, so no rows are paired.
    """
    then = Snapshot(loaded_by(warehouse, earlier_run), params).union
    now = Snapshot(warehouse, params).union
    columns = ["_entity_no", *REPORT_COLUMNS]
    rows = then.select(*columns, F.lit(1).alias("then"), F.lit(0).alias("now")).unionByName(
        now.select(*columns, F.lit(0).alias("then"), F.lit(1).alias("now"))
    )
    distinct = rows.groupBy(*columns).agg(F.sum("then").alias("then"), F.sum("now").alias("now"))
    entities = distinct.groupBy(F.col("_entity_no").alias("entityid")).agg(
        F.max(F.col("then") != F.col("now")).alias("differs"),
        F.sum("then").alias("then"),
        F.sum("now").alias("now"),
        F.max(F.when(F.col("then") > 0, F.col("grade"))).alias("grade_then"),
        F.max(F.when(F.col("now") > 0, F.col("grade"))).alias("grade_now"),
    )
    change = F.when(F.col("then") == 0, "added").when(F.col("now") == 0, "removed").otherwise("changed")
    return entities.filter("differs").select("entityid", change.alias("change"), "grade_then", "grade_now")


def legacy_retirement_check(snapshot: Snapshot) -> DataFrame:
    """Per legacy-route scenario with candidates, how its figures would change if read from the current tables.

    Candidates, their order and the entity version still come from the legacy tables.
    """
    before = snapshot.first_available.filter(F.col("route") == LEGACY)
    after = first_available(snapshot.matches_in_current_tables(LEGACY), SCENARIO_KEY, "candidate_rank")
    scenarios = snapshot.routed(LEGACY).select(*SCENARIO_KEY).distinct()
    rows = before.select(*SCENARIO_KEY, *FIGURE_COLUMNS, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        after.select(*SCENARIO_KEY, *FIGURE_COLUMNS, F.lit(False).alias("old"), F.lit(True).alias("new"))
    )
    figures = rows.groupBy(*SCENARIO_KEY, *FIGURE_COLUMNS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    compared = figures.groupBy(*SCENARIO_KEY).agg(
        F.min(F.col("old") == F.col("new")).alias("equal"),
        F.max(F.when(F.col("old"), F.col("statementid"))).alias("statement_before"),
        F.max(F.when(F.col("new"), F.col("statementid"))).alias("statement_after"),
    )
    change = (
        F.when(F.col("equal").isNull(), "none")
        .when(F.col("statement_after").isNull(), "lost")
        .when(F.col("statement_before").isNull(), "gained")
        .when(F.col("equal"), "same")
        .otherwise("changed")
    )
    return scenarios.join(compared, SCENARIO_KEY, "left").select(
        *SCENARIO_KEY, change.alias("change"), "statement_before", "statement_after"
    )


def candidate_trace(snapshot: Snapshot) -> DataFrame:
    """Every candidate statement of the selected scenarios with what became of it.

    ``used`` and ``not_tried`` (a newer one was used) come first. Of the others the
    routed table has no row of the entity (``absent``), none loaded by the scenario's
    load time (``late``), none of those with figures (``no_figures``), or else the
    scenario or entity row that a match also needs is missing (``no_counterpart``).
    """
    warehouse = snapshot.warehouse
    figures = warehouse.amounts_legacy.select("pkid_", "versionid_").distinct().withColumn("has_figures", F.lit(True))
    columns = [*SCENARIO_KEY, "statementid", "row_entity", "loaded", "has_figures"]
    legacy = snapshot.referenced.join(figures, ["pkid_", "versionid_"], "left").select(*columns)
    current = (
        snapshot.routed(CURRENT).select(*SCENARIO_KEY, "financialid", "statementid")
        .join(
            warehouse.statement_current.select(
                "financialid", "statementid", F.col("entityid").alias("row_entity"),
                F.col("sourcepopulateddate_").alias("loaded"), F.lit(True).alias("has_figures"),
            ),
            ["financialid", "statementid"],
        )
        .select(*columns)
    )
    in_time = F.coalesce(F.col("loaded") <= F.col("scenario_load"), F.lit(False))
    candidate = [*SCENARIO_KEY, "route", "statementid", "candidate_rank"]
    traced = []
    for route, rows in ((LEGACY, legacy), (CURRENT, current)):
        own = rows.filter(to_long("row_entity") == F.col("entityid")).drop("row_entity").withColumn("found", F.lit(True))
        traced.append(
            snapshot.routed(route).withColumn("route", F.lit(route))
            .join(own, [*SCENARIO_KEY, "statementid"], "left")
            .groupBy(*candidate)
            .agg(
                F.max("found").alias("found"),
                F.max(in_time).alias("in_time"),
                F.max(in_time & F.col("has_figures").isNotNull()).alias("has_figures"),
            )
        )
    used = snapshot.first_available.groupBy(*SCENARIO_KEY).agg(F.min("candidate_rank").alias("used_rank"))
    verdict = (
        F.when(F.col("candidate_rank") == F.col("used_rank"), "used")
        .when(F.col("candidate_rank") > F.col("used_rank"), "not_tried")
        .when(F.col("found").isNull(), "absent")
        .when(~F.col("in_time"), "late")
        .when(~F.col("has_figures"), "no_figures")
        .otherwise("no_counterpart")
    )
    return traced[0].unionByName(traced[1]).join(used, SCENARIO_KEY, "left").select(*candidate, verdict.alias("verdict"))
