"""Which scenarios a report date selects, and with which grade.

The report keeps approved scenarios up to the report date and takes the
latest per entity. Filters are written on raw columns so they reach the
Parquet scan; the top-1 per entity runs before the grade join so the join
only sees one row per entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.formatting import normalize_grade
from pitrating.functions.parsing import flag_value, is_true, to_long
from pitrating.operators.temporal import latest_per_key, route_by_cutover, up_to, with_next
from pitrating.plans.params import CUTOVER, DEFAULT_MODELS
from pitrating.sources.warehouse import Warehouse


def approved_scenarios(scenario: DataFrame, models: tuple[str, ...] = DEFAULT_MODELS) -> DataFrame:
    """Rows of ``ever_approved_scenarios`` that still carry a true latest-approved flag."""
    return ever_approved_scenarios(scenario, models).filter(is_true("islatestapprovedscenario"))


def ever_approved_scenarios(scenario: DataFrame, models: tuple[str, ...] = DEFAULT_MODELS) -> DataFrame:
    """Scenario rows that were approved, later superseded or not: not deleted, primary,
    of a model in ``models`` (exact text), status exactly '2', with an approval time.

    ``isdeleted_`` must be exactly 'false'; ``isprimary`` must read as true.
    """
    return scenario.filter(
        (F.col("isdeleted_") == "false")
        & is_true("isprimary")
        & F.col("modelid").isin(*models)
        & (F.col("approvalstatus") == "2")
        & F.col("approveddate").isNotNull()
    )


def report_date_cutoff(scenario: DataFrame, report_date: dt.date) -> DataFrame:
    """Scenario rows approved on ``report_date`` or earlier (the whole day counts)."""
    return up_to(scenario, "approveddate", report_date).select("entityid", "approveid", "approveddate")


def cutover_routing(scenario: DataFrame, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Each scenario row with an approval time and its table generation."""
    return scenario.filter(F.col("approveddate").isNotNull()).select(
        "approveid", "approveddate", route_by_cutover("approveddate", cutover).alias("route")
    )


def grade_labels(rating: DataFrame, rating_scale: DataFrame) -> DataFrame:
    """Rating rows with the scale label of their final grade (exact text key).

    The scale is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    scale = rating_scale.select(
        F.col("ratingscalekey_").alias("_key"), F.col("ratingscalevalue").alias("grade_label")
    )
    return rating.join(scale, rating["finalgrade"] == scale["_key"], "left").select(
        "approveid", "finalgrade", "grade_label"
    )


def grade_lookup(scenario: DataFrame, rating: DataFrame, rating_scale: DataFrame) -> DataFrame:
    """Every scenario row with each of its rating rows and the raw grade label."""
    return scenario.select("approveid", "entityid").join(
        grade_labels(rating, rating_scale), "approveid", "left"
    ).select("approveid", "entityid", "finalgrade", "grade_label")


def best_grade_label(rating: DataFrame, rating_scale: DataFrame) -> DataFrame:
    """Per approval the label a tie-break picks: the smallest one, NULL last.

    Pre-aggregated (partial aggregation before the shuffle), so a join with it
    never multiplies rows.
    """
    return grade_labels(rating, rating_scale).groupBy("approveid").agg(F.min("grade_label").alias("grade_label"))


def latest_scenario_per_entity(
    warehouse: Warehouse,
    report_date: dt.date,
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> DataFrame:
    """Per entity the latest approved scenario up to ``report_date`` with its grade label.

    The entity is the text id read as an integer; rows without one are dropped.
    Ties on approval time go to the larger approval id. The grade label of an
    approval is a function of the approval id, so the top-1 can run before the
    label join.
    """
    candidates = (
        up_to(approved_scenarios(warehouse.scenario, models), "approveddate", report_date)
        .withColumn("entity", to_long("entityid"))
        .filter(F.col("entity").isNotNull())
    )
    latest = latest_per_key(
        candidates,
        ["entity"],
        [
            F.desc("approveddate"),
            F.desc("approveid"),
            F.desc_nulls_last("sourcepopulateddate_"),
            F.asc_nulls_last("financialcontext"),
            F.desc_nulls_last("nextreviewdate"),
            F.asc_nulls_last("modelid"),
        ],
    )
    return latest.join(best_grade_label(warehouse.rating, warehouse.rating_scale), "approveid", "left").select(
        F.col("entity").alias("entityid"),
        "approveid",
        "financialcontext",
        "approveddate",
        "sourcepopulateddate_",
        "nextreviewdate",
        "modelid",
        "grade_label",
    )


def review_calendar(warehouse: Warehouse, report_date: dt.date, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Entities per month of their next review after ``report_date``, by route and grade.

    Counts the latest approved scenario of each entity as of ``report_date``
    whose review falls after that day, to plan the review workload.
    """
    latest = latest_scenario_per_entity(warehouse, report_date)
    review = F.to_date("nextreviewdate")
    return (
        latest.filter(review > F.lit(report_date))
        .groupBy(
            F.trunc(review, "month").alias("review_month"),
            route_by_cutover("approveddate", cutover).alias("route"),
            normalize_grade("grade_label").alias("grade"),
        )
        .agg(F.count(F.lit(1)).alias("entities"))
    )


def approval_spans(warehouse: Warehouse, models: tuple[str, ...] = DEFAULT_MODELS) -> DataFrame:
    """Per entity its approved scenarios, one per approval, with the next approval's time.

    Of several rows with the same approval time and id the tie-breaks of
    ``latest_scenario_per_entity`` keep one. ``next_approval`` is NULL for an
    entity's newest approval. The per-entity ordering runs in time buckets
    (``with_next``), so an entity with very many approvals is spread out.
    """
    candidates = (
        approved_scenarios(warehouse.scenario, models)
        .withColumn("entity", to_long("entityid"))
        .filter(F.col("entity").isNotNull())
    )
    per_approval = latest_per_key(
        candidates,
        ["entity", "approveddate", "approveid"],
        [
            F.desc_nulls_last("sourcepopulateddate_"),
            F.asc_nulls_last("financialcontext"),
            F.desc_nulls_last("nextreviewdate"),
            F.asc_nulls_last("modelid"),
        ],
    )
    return with_next(per_approval, ["entity"], "approveddate", ["approveid"], "next_approval")


def grade_history(warehouse: Warehouse) -> DataFrame:
    """Each entity's approved grades as validity intervals of report dates.

    A scenario is the entity's latest for every report date from its approval
    day up to, not including, the day of the entity's next approval; spans
    that are empty (a later approval on the same day) are left out. The grade
    valid for report date D is the row with ``valid_from <= D < valid_to``
    (``valid_to`` NULL: still current), the same answer as
    ``latest_grade_as_of`` for D.
    """
    spans = approval_spans(warehouse).select(
        "entity", "approveid", "approveddate",
        F.to_date("approveddate").alias("valid_from"), F.to_date("next_approval").alias("valid_to"),
    ).filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    return spans.join(best_grade_label(warehouse.rating, warehouse.rating_scale), "approveid", "left").select(
        F.col("entity").alias("entityid"),
        "approveid",
        "approveddate",
        normalize_grade("grade_label").alias("grade"),
        "valid_from",
        "valid_to",
    )


def grade_changes(warehouse: Warehouse) -> DataFrame:
    """Approvals that changed an entity's normalised grade, with the grade before and after.

    Consecutive spans of ``grade_history`` meet on (entity, day): a span's
    ``valid_to`` is the next span's ``valid_from``. Pairing them is an equi-join
    on that key, so no window over a whole entity is needed.
    """
    history = grade_history(warehouse)
    before = history.select(
        "entityid",
        F.col("valid_to").alias("changed_on"),
        F.col("grade").alias("grade_before"),
        F.col("valid_from").alias("previous_from"),
    ).filter(F.col("changed_on").isNotNull())
    after = history.select("entityid", "approveid", F.col("valid_from").alias("changed_on"), F.col("grade").alias("grade_after"))
    return (
        after.join(before, ["entityid", "changed_on"], "inner")
        .filter(F.col("grade_before") != F.col("grade_after"))
        .select(
            "entityid", "approveid", "changed_on", "grade_before", "grade_after",
            F.datediff("changed_on", "previous_from").alias("days_held"),
        )
    )


def latest_scenario_per_entity_on_dates(
    warehouse: Warehouse,
    report_dates: list[dt.date],
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> DataFrame:
    """``latest_scenario_per_entity`` for many report dates at once, with ``report_date``.

    A scenario is an entity's latest from its approval day up to (not
    including) the day of the entity's next approved scenario, so each
    scenario is expanded only into the requested dates inside that span. No
    date is joined against the table; the date list rides along as a literal
    array, and the per-entity ordering runs in time buckets (``with_next``).
    """
    dates = sorted(set(report_dates))
    spans = approval_spans(warehouse, models)
    first_day = F.to_date("approveddate")
    last_day = F.to_date("next_approval")
    inside = F.filter(
        F.array(*[F.lit(d) for d in dates]),
        lambda day: (day >= first_day) & (last_day.isNull() | (day < last_day)),
    )
    expanded = spans.select(F.explode(inside).alias("report_date"), *[c for c in spans.columns if c != "next_approval"])
    return expanded.join(best_grade_label(warehouse.rating, warehouse.rating_scale), "approveid", "left").select(
        "report_date",
        F.col("entity").alias("entityid"),
        "approveid",
        "financialcontext",
        "approveddate",
        "sourcepopulateddate_",
        "nextreviewdate",
        "modelid",
        "grade_label",
    )


def latest_grade_as_of(warehouse: Warehouse, report_date: dt.date) -> DataFrame:
    """Per entity the latest approved grade up to ``report_date``, normalised ('' when ungraded)."""
    return latest_scenario_per_entity(warehouse, report_date).select(
        "entityid", "approveid", "approveddate", normalize_grade("grade_label").alias("grade")
    )


def normalize_grades(rating_scale: DataFrame) -> DataFrame:
    """The scale with each label's normalised grade."""
    return rating_scale.select("ratingscalekey_", "ratingscalevalue", normalize_grade("ratingscalevalue").alias("grade"))


def conform_types(scenario: DataFrame) -> DataFrame:
    """The text-typed scenario table with integer ids, boolean flags and review dates."""
    return scenario.select(
        to_long("entityid").alias("entityid"),
        "approveid",
        "financialcontext",
        "approveddate",
        "sourcepopulateddate_",
        F.to_date("nextreviewdate").alias("nextreviewdate"),
        "modelid",
        "approvalstatus",
        flag_value("isdeleted_").alias("isdeleted_"),
        flag_value("islatestapprovedscenario").alias("islatestapprovedscenario"),
        flag_value("isprimary").alias("isprimary"),
    )


def reviews_due(warehouse: Warehouse, report_date: dt.date, today: dt.date) -> DataFrame:
    """Entities whose latest approved rating is due for review on or before ``today``."""
    latest = latest_scenario_per_entity(warehouse, report_date)
    review = F.to_date("nextreviewdate")
    return latest.filter(review <= F.lit(today)).select(
        "entityid",
        "approveid",
        normalize_grade("grade_label").alias("grade"),
        review.alias("review_date"),
        F.datediff(F.lit(today), review).alias("days_overdue"),
    )
