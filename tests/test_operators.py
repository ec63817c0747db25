"""Generic operators against brute-force answers on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitrating.operators.ranking import first_available, number_rows
from pitrating.operators.temporal import asof_join, latest_per_key, route_by_cutover, up_to, with_next

BASE = dt.datetime(2024, 1, 1)


def _random_sides(seed: int):
    rng = random.Random(seed)
    left, right = [], []
    for i in range(300):
        key = rng.choice([1, 2, 3, None]) if i % 17 else 1
        t = None if rng.random() < 0.05 else BASE + dt.timedelta(hours=rng.randrange(0, 24 * 90))
        left.append((i, key, t))
    for j in range(200):
        key = rng.choice([1, 1, 1, 2, 3, None])
        t = None if rng.random() < 0.05 else BASE + dt.timedelta(hours=rng.randrange(0, 24 * 90))
        right.append((key, t, rng.randrange(0, 5), f"p{j}"))
    # Some right rows exactly at left times, to test that equal times match.
    for i, key, t in left[:20]:
        if t is not None and key is not None:
            right.append((key, t, 9, f"same{i}"))
    return left, right


def _brute_force(left, right):
    expected = {}
    for i, key, t in left:
        best = None
        if key is not None and t is not None:
            for rkey, rt, order, payload in right:
                if rkey == key and rt is not None and rt <= t:
                    candidate = (rt, order, payload)
                    if best is None or candidate > best:
                        best = candidate
        expected[i] = best
    return expected


@pytest.mark.parametrize("bucket_days", [1, 7, 30, 365])
@pytest.mark.parametrize("seed", [1, 2])
def test_asof_join_matches_brute_force(spark, bucket_days, seed):
    left, right = _random_sides(seed)
    ldf = spark.createDataFrame(left, "id int, k int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k int, rt timestamp_ntz, o int, payload string")
    out = asof_join(ldf, rdf, ["k"], "t", "rt", right_order=["o"], prefix="m_", bucket_days=bucket_days)
    got = {r.id: (None if r.m_rt is None else (r.m_rt, r.m_o, r.m_payload)) for r in out.collect()}
    assert out.count() == len(left)
    assert got == _brute_force(left, right)


def test_with_next_matches_brute_force(spark):
    rng = random.Random(5)
    rows = sorted({(rng.choice([1, 2]), rng.randrange(1, 6), BASE + dt.timedelta(days=rng.randrange(0, 400))) for _ in range(150)})
    df = spark.createDataFrame(rows, "k int, v int, t timestamp_ntz")
    for bucket_days in (1, 30, 365):
        got = {(r.k, r.v, r.t): r.next_time for r in with_next(df, ["k"], "t", ["v"], "next_time", bucket_days).collect()}
        for key in (1, 2):
            ordered = sorted((t, v) for k, v, t in rows if k == key)
            for pos, (t, v) in enumerate(ordered):
                nxt = ordered[pos + 1][0] if pos + 1 < len(ordered) else None
                assert got[(key, v, t)] == nxt


def test_latest_per_key_and_first_available(spark):
    df = spark.createDataFrame(
        [(1, 3, "a"), (1, 1, "b"), (1, 1, "c"), (2, 5, "d"), (2, None, "e")], "k int, r int, p string"
    )
    latest = {(r.k, r.p) for r in latest_per_key(df, ["k"], [F.desc_nulls_last("r"), F.asc("p")]).collect()}
    assert latest == {(1, "a"), (2, "d")}
    best = sorted((r.k, r.p) for r in first_available(df.filter(F.col("r").isNotNull()), ["k"], "r").collect())
    assert best == [(1, "b"), (1, "c"), (2, "d")]


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(3)
    values = [(rng.randrange(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(values, "a int, b int").repartition(7)
    rows = number_rows(df, [F.col("a"), F.col("b")]).collect()
    numbered = sorted((r.row_no, r.a, r.b) for r in rows)
    assert [n for n, _, _ in numbered] == list(range(1, 501))
    assert [(a, b) for _, a, b in numbered] == sorted(values)


def test_date_cutoff_and_route_boundaries(spark):
    times = [
        dt.datetime(2025, 6, 30, 23, 59, 59, 999999),
        dt.datetime(2025, 7, 1, 0, 0, 0),
        dt.datetime(2023, 10, 10, 0, 0, 0),
        dt.datetime(2023, 10, 10, 0, 0, 0, 1),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    kept = [r.t for r in up_to(df, "t", dt.date(2025, 6, 30)).collect()]
    assert dt.datetime(2025, 6, 30, 23, 59, 59, 999999) in kept and dt.datetime(2025, 7, 1) not in kept
    assert None not in kept
    routes = [r[0] for r in df.select(route_by_cutover("t", dt.datetime(2023, 10, 10))).collect()]
    assert routes == ["current", "current", "legacy", "current", None]
