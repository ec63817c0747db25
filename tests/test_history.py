"""Grade history answers the same as the point-in-time selection on any date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from pitrating.plans.selection import grade_history, latest_grade_as_of
from pitrating.plans.statements import statement_year_gaps
from pitrating.sources.warehouse import TABLE_SCHEMAS, Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_lookup_equals_selection(spark, folder):
    wh = Warehouse(spark, str(data_root() / folder))
    history = grade_history(wh).cache()
    for day in (dt.date(2019, 6, 30), dt.date(2023, 10, 10), dt.date(2025, 6, 30), dt.date(2026, 12, 31)):
        valid = history.filter(
            (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        )
        got = {(r.entityid, r.approveid, r.grade) for r in valid.collect()}
        want = {(r.entityid, r.approveid, r.grade) for r in latest_grade_as_of(wh, day).collect()}
        assert got == want, day
    history.unpersist()


def test_statement_year_gaps_on_made_up_spreads(spark):
    rows = [
        ("a1", 1, "1", 1, 11, 20151231, 2015, dt.datetime(2016, 1, 1)),
        ("a2", 1, "1", 1, 12, 20161231, 2016, dt.datetime(2017, 1, 1)),
        ("a2", 2, "1", 1, 12, 20161231, 2016, dt.datetime(2017, 2, 1)),
        ("a3", 1, "1", 1, 13, 20191231, 2019, dt.datetime(2020, 1, 1)),
        ("a4", 1, "1", 1, 14, None, None, dt.datetime(2020, 1, 1)),
        ("b1", 1, "2", 2, 21, 20201231, 2020, dt.datetime(2021, 1, 1)),
        ("c1", 1, "3", None, 31, 20101231, 2010, dt.datetime(2011, 1, 1)),
    ]
    statements = spark.createDataFrame(rows, TABLE_SCHEMAS["statement_legacy"])
    got = [tuple(r) for r in statement_year_gaps(statements).collect()]
    assert got == [(1, 2016, 2019, 2)]
