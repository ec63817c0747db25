"""Schema checks over all files of a table, and the options of database reads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitrating import jobs
from pitrating.sources.jdbc import RangeSplit, check_plan, declared_columns, reader_options
from pitrating.sources.warehouse import TABLE_SCHEMAS, WAREHOUSE_TABLES, SchemaMismatch


def drop(rows):
    return rows.drop("totalassets")


def retype(rows):
    return rows.withColumn("totalassets", F.col("totalassets").cast("string"))


def add(rows):
    return rows.withColumn("remark", F.lit("x"))


@pytest.mark.parametrize("change", [drop, retype, add])
@pytest.mark.parametrize("whole", [True, False])
def test_a_file_that_departs_from_the_schema_is_an_error(spark, small_dir, tmp_path, change, whole):
    for name in WAREHOUSE_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(20).coalesce(1)
        path = str(tmp_path / f"{name}.parquet")
        if name != "statement_current" or not whole:
            rows.write.parquet(path)
        if name == "statement_current":
            change(rows).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="statement_current"):
        jobs.warehouse_scan(spark, str(tmp_path))


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.warehouse_scan(spark, str(tmp_path))


def test_database_reads_are_split_and_named_by_the_caller(spark):
    split = RangeSplit("entityid", 1, 1000, 8)
    options = reader_options("jdbc:made-up:db", "ratings.scenario", {"driver": "made.up.Driver"}, split)
    assert options["dbtable"] == "ratings.scenario" and options["numPartitions"] == "8"
    assert options["partitionColumn"] == "entityid" and options["driver"] == "made.up.Driver"
    names = {name: f"ratings.{name}" for name in WAREHOUSE_TABLES}
    splits = {name: split for name in WAREHOUSE_TABLES if name != "rating_scale"}
    check_plan(names, splits)
    for bad in (({"rating": "ratings.rating"}, splits), (names, {})):
        with pytest.raises(ValueError):
            check_plan(*bad)
    frame = spark.createDataFrame([("1", "2", "x")], "approveid string, finalgrade string, other string")
    assert declared_columns(frame, "rating").schema == TABLE_SCHEMAS["rating"]
    with pytest.raises(SchemaMismatch):
        declared_columns(frame, "entity_legacy")
