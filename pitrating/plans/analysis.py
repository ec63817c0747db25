"""Comparisons and summaries over report snapshots and past ratings.

Comparisons of two report dates run as one plan: the scenarios selected on
either date go through the report once (``report_rows_on_dates``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitrating.functions.parsing import to_long
from pitrating.operators.temporal import asof_join, ntz, up_to
from pitrating.plans.backfill import report_rows_on_dates
from pitrating.plans.params import ReportParams
from pitrating.plans.selection import ever_approved_scenarios
from pitrating.plans.snapshot import Snapshot
from pitrating.sources.warehouse import Warehouse


def snapshot_diff(warehouse: Warehouse, before: dt.date, after: dt.date, today: dt.date) -> DataFrame:
    """Entities that entered, left, changed grade or kept it between two report dates.

    An entity's grade is the grade of its report rows (the same on all of them).
    """
    rows = report_rows_on_dates(warehouse, [before, after], ReportParams(after, today))
    grades = rows.groupBy(F.col("_entity_no").alias("entityid")).agg(
        F.max(F.when(F.col("report_date") == F.lit(before), F.col("grade"))).alias("grade_before"),
        F.max(F.when(F.col("report_date") == F.lit(after), F.col("grade"))).alias("grade_after"),
    )
    change = (
        F.when(F.col("grade_before").isNull(), F.lit("added"))
        .when(F.col("grade_after").isNull(), F.lit("removed"))
        .when(F.col("grade_before") != F.col("grade_after"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return grades.select("entityid", "grade_before", "grade_after", change.alias("change"))


def grade_migration(warehouse: Warehouse, before: dt.date, after: dt.date, today: dt.date) -> DataFrame:
    """Number of entities per (grade before, grade after) among entities in both snapshots."""
    return (
        snapshot_diff(warehouse, before, after, today)
        .filter(F.col("change").isin("changed", "same"))
        .groupBy("grade_before", "grade_after")
        .agg(F.count(F.lit(1)).alias("entities"))
    )


def grade_distribution(snapshot: Snapshot) -> DataFrame:
    """Per grade the number of reported entities and of report rows."""
    per_entity = snapshot.union.groupBy("grade", "entityid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_entity.groupBy("grade").agg(
        F.count(F.lit(1)).alias("entities"), F.sum("_rows").cast("bigint").alias("report_rows")
    )


def past_ratings(scenario: DataFrame, rating: DataFrame) -> DataFrame:
    """Approved ratings of entities, superseded ones included, with their final grade (the smallest of several)."""
    grades = rating.groupBy("approveid").agg(F.min("finalgrade").alias("finalgrade"))
    return (
        ever_approved_scenarios(scenario)
        .select(to_long("entityid").alias("entityid"), "approveid", "approveddate")
        .filter(F.col("entityid").isNotNull())
        .join(grades, "approveid", "left")
    )


def grade_transitions(
    scenario: DataFrame, rating: DataFrame, grade_rank: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """One-year moves between grades over all past ratings, superseded ones included.

    For each year the grade that an entity held at its end is compared with the
    one held a year later. An ungraded rating has the grade NULL. The latest rating
    at every year end comes from one aggregation per entity, which runs partly
    before the shuffle, so an entity with many ratings costs no more than others.
    """
    ratings = past_ratings(scenario, rating)
    rated = F.struct("approveddate", "approveid", "finalgrade")
    held = ratings.groupBy("entityid").agg(
        *(
            F.max(F.when(F.col("approveddate") < ntz(dt.date(year + 1, 1, 1)), rated)).alias(f"end_{year}")
            for year in range(first_year, last_year + 2)
        )
    )
    moves = F.array(
        *(
            F.struct(
                F.lit(year).alias("cohort_year"),
                F.col(f"end_{year}").isNotNull().alias("is_rated"),
                F.col(f"end_{year}.finalgrade").alias("grade_before"),
                F.col(f"end_{year + 1}.finalgrade").alias("grade_after"),
            )
            for year in range(first_year, last_year + 1)
        )
    )
    counts = (
        held.select(F.inline(moves)).filter("is_rated")
        .groupBy("cohort_year", "grade_before", "grade_after").agg(F.count(F.lit(1)).alias("entities"))
    )
    for side in ("before", "after"):
        ranks = grade_rank.select(F.col("ratingscalekey_").alias(f"grade_{side}"), F.col("rank").alias(f"rank_{side}"))
        counts = counts.join(ranks, f"grade_{side}", "left")
    direction = (
        F.when(F.col("grade_before").eqNullSafe(F.col("grade_after")), "same")
        .when(F.col("rank_before") == F.col("rank_after"), "same")
        .when(F.col("rank_after") < F.col("rank_before"), "upgrade")
        .when(F.col("rank_after") > F.col("rank_before"), "downgrade")
        .otherwise("unranked")
    )
    cohort = F.sum("entities").over(Window.partitionBy("cohort_year", "grade_before"))
    return counts.select(
        "cohort_year", "grade_before", "grade_after", "entities",
        (F.col("entities") / cohort).alias("share"), direction.alias("direction"),
    )


def grade_survival(scenario: DataFrame, rating: DataFrame, grade_rank: DataFrame, end: dt.date) -> DataFrame:
    """Share of ratings not yet followed by a downgrade n months later, per grade.

    Every rating with a ranked grade starts a case. It ends at the entity's first later
    rating with a worse rank, or is open at the end of day ``end``; open cases count as
    long as they are observed. The first downgrade comes from an as-of join per entity
    and rank, so an entity with very many ratings is spread over time buckets.
    """
    ranks = grade_rank.filter("rank is not null").select(F.col("ratingscalekey_").alias("finalgrade"), "rank")
    rated = up_to(past_ratings(scenario, rating), "approveddate", end).distinct().join(ranks, "finalgrade")
    # The join looks back in time, so times are mirrored to find the next rating.
    turn = ntz(dt.date(2000, 1, 1))
    mirrored = lambda time: turn - (F.col(time) - turn)
    cases = rated.withColumn("after", mirrored("approveddate") - F.expr("INTERVAL '0.000001' SECOND"))
    better = ranks.select(F.col("rank").alias("better")).distinct()
    worse = rated.join(better, F.col("better") < F.col("rank")).select(
        "entityid", F.col("better").alias("rank"), mirrored("approveddate").alias("at")
    )
    ended = asof_join(cases, worse.distinct(), ["entityid", "rank"], "after", "at", complete=True)
    month = lambda day: F.year(day) * 12 + F.month(day)
    last = F.coalesce(mirrored("asof_at"), ntz(end))
    lengths = ended.select(
        F.col("finalgrade").alias("grade"), (month(last) - month(F.col("approveddate"))).alias("month"),
        F.col("asof_at").isNotNull().cast("bigint").alias("downgraded"),
    )
    # From here on there is one row per grade and month.
    counts = lengths.groupBy("grade", "month").agg(F.count(F.lit(1)).alias("cases"), F.sum("downgraded").alias("downgraded"))
    months = counts.groupBy("grade").agg(F.max("month").alias("longest"))
    months = months.select("grade", F.explode(F.sequence(F.lit(0), "longest")).alias("month"))
    filled = months.join(counts, ["grade", "month"], "left").fillna(0, ["cases", "downgraded"])
    onward, until = Window.partitionBy("grade").orderBy(F.desc("month")), Window.partitionBy("grade").orderBy("month")
    filled = filled.withColumn("at_risk", F.sum("cases").over(onward))
    survival = F.product(1 - F.col("downgraded") / F.col("at_risk")).over(until)
    return filled.select("grade", "month", "at_risk", "downgraded", survival.alias("survival"))
