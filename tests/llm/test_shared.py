"""The measured join, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitrating.llm import shared


def broadcasts(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_a_side_is_small_by_rows_and_by_bytes(spark):
    narrow = spark.createDataFrame([(1, None), (None, [])], "key int, `a.b` array<string>")
    wide = narrow.union(spark.createDataFrame([(2, ["x" * 5000])], narrow.schema))
    assert shared.is_small(narrow, 2, 1000) and shared.is_small(narrow.limit(0), 0, 0)
    assert not shared.is_small(narrow, 1, 1000)
    assert not shared.is_small(wide, 3, 1000)


def test_few_wide_rows_are_joined_without_a_broadcast_and_with_the_same_result(spark, monkeypatch):
    rows = spark.range(20).select((F.col("id") % 5).alias("key"), "id")
    side = spark.createDataFrame([(n, "y" * 500) for n in (0, 3, 9)], "key bigint, text string")
    small = shared.join_measured(rows, side, ["key"], "left")
    monkeypatch.setattr(shared.is_small, "__defaults__", (100, 1000))
    large = shared.join_measured(rows, side, ["key"], "left")
    assert broadcasts(small) and not broadcasts(large)
    assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)
