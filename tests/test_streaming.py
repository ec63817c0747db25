"""Streams fed in several shuffled batches, with a restart in the middle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import canonical_rows, diff, spark_rows
from pitrating.plans.selection import latest_grade_as_of
from pitrating.sources.warehouse import Warehouse
from pitrating.streaming.keyed_results import KeyedResult, finish, stream_files
from pitrating.streaming.latest_grade import run_latest_grade_stream
from pitrating.streaming.statement_versions import current_versions, run_statement_version_stream


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a random order of rows; return their paths."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for part in range(parts):
        path = f"{folder}/part{part}"
        shuffled.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, target):
    """Copy batch files into the folder a stream watches."""
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(target)


def test_statement_versions_in_batches_with_restart(spark, small_dir, scratch_dir):
    statements = Warehouse(spark, small_dir).statement_current
    parts = _split(statements, f"{scratch_dir}/parts", 4, seed=11)
    source = f"{scratch_dir}/source"
    _feed(spark, parts[:2], source)
    run_statement_version_stream(spark, source, f"{scratch_dir}/out", max_files_per_trigger=1)
    _feed(spark, parts[2:], source)
    result = run_statement_version_stream(spark, source, f"{scratch_dir}/out", max_files_per_trigger=1)
    expected = current_versions(statements)
    assert canonical_rows(spark_rows(result), expected.columns) == canonical_rows(spark_rows(expected), expected.columns)


def test_latest_grade_in_batches_with_restart(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, small_dir)
    scenario_parts = _split(wh.scenario, f"{scratch_dir}/sparts", 3, seed=5)
    rating_parts = _split(wh.rating, f"{scratch_dir}/rparts", 3, seed=6)
    scenarios, ratings, out = f"{scratch_dir}/scenarios", f"{scratch_dir}/ratings", f"{scratch_dir}/out"
    # Ratings of the first batch arrive before most of their scenarios.
    _feed(spark, rating_parts[:2], ratings)
    _feed(spark, scenario_parts[:1], scenarios)
    run_latest_grade_stream(spark, scenarios, ratings, wh.rating_scale, out, max_files_per_trigger=1)
    _feed(spark, scenario_parts[1:], scenarios)
    _feed(spark, rating_parts[2:], ratings)
    result = run_latest_grade_stream(spark, scenarios, ratings, wh.rating_scale, out, max_files_per_trigger=1)
    expected = latest_grade_as_of(wh, dt.date(9999, 12, 31))
    assert canonical_rows(spark_rows(result), expected.columns) == canonical_rows(spark_rows(expected), expected.columns)


def test_a_batch_appends_only_the_keys_it_improves(spark, scratch_dir):
    source, schema = f"{scratch_dir}/source", "k bigint, v bigint"
    kept = KeyedResult(f"{scratch_dir}/best", ["k"], F.max("v").alias("v"))
    for rows in ([(k, k) for k in range(200)], [(7, 1000), (7, 5), (500, None)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        finish(kept.start(stream_files(spark, source, spark.createDataFrame([], schema).schema)))
    appended = spark.read.parquet(kept.folder)
    assert appended.count() == 202
    assert {r.k: r.v for r in appended.groupBy("k").agg(kept.best).collect()} == {**{k: k for k in range(200)}, 7: 1000, 500: None}


def test_a_new_stream_over_an_old_table_is_not_skipped(spark, small_dir, scratch_dir):
    statements = Warehouse(spark, small_dir).statement_current
    parts = _split(statements, f"{scratch_dir}/parts", 2, seed=3)
    for part in parts:  # each run has a source and a checkpoint of its own, so its batches begin at 0
        source, checkpoint = f"{part}-source", f"{part}-checkpoint"
        _feed(spark, [part], source)
        result = run_statement_version_stream(spark, source, f"{scratch_dir}/out", checkpoint=checkpoint)
    expected = current_versions(statements)
    assert canonical_rows(spark_rows(result), expected.columns) == canonical_rows(spark_rows(expected), expected.columns)
