"""Ratings from two streams, scenarios and their grades, which arrive in any order and grouping.

``run_latest_grade_stream`` keeps each entity's latest approved grade, and
``run_missing_rating_stream`` the approved scenarios that still wait for a rating. Both
hold the scenarios and the ratings as results per key, each under its own key, and
put them together when the result is read. So a rating finds its scenario however
late either of them comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.functions.formatting import normalize_grade
from pitrating.functions.parsing import to_long
from pitrating.plans.selection import approved_scenarios, grade_labels
from pitrating.sources.warehouse import TABLE_SCHEMAS, read_table
from pitrating.streaming.keyed_results import KeyedResult, finish, stream_files, table_stream_path


def approved_with_entity(scenarios: DataFrame) -> DataFrame:
    """Approved scenario rows whose entity id reads as an integer."""
    return approved_scenarios(scenarios).withColumn("entityid", to_long("entityid")).filter("entityid is not null")


def run_latest_grade_stream(
    spark: SparkSession,
    scenario_source: str,
    rating_source: str,
    rating_scale: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available scenario and rating files; return each entity's latest approved grade.

    The latest scenario has the newest approval time, ties by the larger approval id. An
    approval's grade is the smallest label of its ratings. After all rows have arrived
    the result equals the batch job for a report date after every approval.
    """
    root = out_dir.rstrip("/")
    latest = KeyedResult(f"{root}/latest_scenario", ["entityid"], F.max(F.struct("approveddate", "approveid")).alias("latest"))
    labels = KeyedResult(f"{root}/grade_label", ["approveid"], F.min("grade_label").alias("grade_label"))
    scenarios = stream_files(spark, scenario_source, TABLE_SCHEMAS["scenario"], max_files_per_trigger)
    ratings = stream_files(spark, rating_source, TABLE_SCHEMAS["rating"], max_files_per_trigger)
    finish(latest.start(approved_with_entity(scenarios)), labels.start(grade_labels(ratings, rating_scale)))

    chosen = spark.read.parquet(latest.folder).groupBy("entityid").agg(F.max("latest").alias("latest"))
    graded = spark.read.parquet(labels.folder).groupBy("approveid").agg(labels.best)
    return chosen.select("entityid", "latest.*").join(graded, "approveid", "left").select(
        "entityid", "approveid", "approveddate", normalize_grade("grade_label").alias("grade")
    )


def run_missing_rating_stream(
    spark: SparkSession,
    scenario_source: str,
    rating_source: str,
    out_dir: str,
    max_days: int,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available files; return approved scenarios loaded over ``max_days`` days ago that have no rating.

    Days count back from the latest load time of all scenario rows. Of several rows of
    an approval and entity the one loaded first counts, ties by the earlier approval.
    Any rating row takes its scenarios off the list, also one without a grade.
    """
    root = out_dir.rstrip("/")
    loaded = F.struct(F.col("sourcepopulateddate_").alias("loaded_at"), "approveddate")
    first = KeyedResult(f"{root}/first_load", ["approveid", "entityid"], F.min(loaded).alias("first"))
    rated = KeyedResult(f"{root}/rated", ["approveid"], F.max(F.lit(True)).alias("rated"))
    newest = KeyedResult(f"{root}/newest_load", [], F.max("sourcepopulateddate_").alias("newest"))
    scenarios = lambda: stream_files(spark, scenario_source, TABLE_SCHEMAS["scenario"], max_files_per_trigger)
    ratings = stream_files(spark, rating_source, TABLE_SCHEMAS["rating"], max_files_per_trigger)
    finish(
        first.start(approved_with_entity(scenarios()).filter("sourcepopulateddate_ is not null")),
        newest.start(scenarios()),
        rated.start(ratings),
    )
    waiting = spark.read.parquet(first.folder).groupBy(*first.keys).agg(F.min("first").alias("first")).select(*first.keys, "first.*")
    # One value, so it can go to every task.
    limit = spark.read.parquet(newest.folder).agg(F.max("newest").alias("newest"))
    overdue = waiting.join(F.broadcast(limit), F.col("loaded_at") < F.col("newest") - F.make_dt_interval(F.lit(max_days)))
    return overdue.join(spark.read.parquet(rated.folder), "approveid", "left_anti").select(
        "approveid", "entityid", "approveddate", "loaded_at"
    )


def latest_grade_stream(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Run the stream over a warehouse's scenario and rating tables."""
    paths = [table_stream_path(warehouse_dir, name) for name in ("scenario", "rating")]
    return run_latest_grade_stream(spark, *paths, read_table(spark, warehouse_dir, "rating_scale"), out_dir)


def ratings_without_grade(spark: SparkSession, warehouse_dir: str, out_dir: str, max_days: int) -> DataFrame:
    """Run the list of missing ratings over a warehouse's scenario and rating tables."""
    paths = [table_stream_path(warehouse_dir, name) for name in ("scenario", "rating")]
    return run_missing_rating_stream(spark, *paths, out_dir, max_days)
