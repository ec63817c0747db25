"""Figures over time, medians, merged statements and event sequences, with expected rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from pitrating.operators.ranking import medians
from pitrating.plans.events import event_sequences
from pitrating.plans.statements import financial_trend
from pitrating.sources.warehouse import SHARED_SCHEMAS, TABLE_SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def current(spark, rows):
    """Rows of (pkid_, version, entity, spread, statement, year, sales, assets, load)."""
    rows = [(*r[:6], *(None if a is None else Decimal(a) for a in r[6:8]), r[8]) for r in rows]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["statement_current"])


def test_medians_of_groups_of_any_size(spark):
    rng = random.Random(7)
    groups = {key: [rng.choice([1.0, 2.5, rng.random()]) for _ in range(size)] for key, size in enumerate((1, 2, 3, 4, 501, 800))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double").repartition(5)
    assert {r.k: (r.rows, r.median) for r in medians(rows, ["k"], "v").collect()} == {k: (len(v), median(v)) for k, v in groups.items()}


LEGACY = [
    # pkid_, version, entity, spread, statement, date, year, load
    ("a", 1, "1", 1, 1, 20200101, 2020, day(1)), ("a", 2, "1", 1, 1, 20210101, 2020, day(2)), ("a", 2, "1", 1, 1, None, 2019, day(3)),
    ("b", 1, "1", 1, 2, None, 2021, None), ("b", 2, "n/a", 1, 2, 20220101, 2021, day(1)),
]
AMOUNTS = [("a", 1, Decimal(1), Decimal(2)), ("a", 2, Decimal(3), None), ("a", 2, Decimal(4), None), ("b", 2, Decimal(9), None)]
CURRENT = [("a", 1, "1", 1, 1, 2020, 7, 8, None), ("b", 3, " 1", 1, 2, 2021, None, None, day(9)), ("c", 1, "?", 1, 3, 2021, 1, 1, day(9))]


def plain_sequences(rows, steps, within):
    best = {}
    for user, start in {(u, t) for u, t, kind in rows if kind == steps[0]}:
        times = [start]
        for step in steps[1:]:
            later = [t for u, t, kind in rows if u == user and kind == step and t > times[-1]]
            if not later or min(later) - start > within:
                break
            times.append(min(later))
        best[user] = min(best.get(user, (0,)), (-len(times), start, times[-1]))
    return {(u, -n, start, end, steps[-n] if -n < len(steps) else None) for u, (n, start, end) in best.items()}


def test_sequences_match_following_every_start(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(12), dt.datetime(1969, 12, 30) + dt.timedelta(hours=rng.randrange(200)), rng.choice("abcd")) for _ in range(400)]
    events = [(n, t, u, kind, None, None) for n, (u, t, kind) in enumerate(rows)] + [(1, None, 1, "a", None, None), (2, day(1), None, "a", None, None)]
    events = spark.createDataFrame(events, SHARED_SCHEMAS["events"])
    for steps, hours in (("abc", 5), ("abc", 30), ("aab", 12), ("d", 1), ("abcd", 0)):
        within = dt.timedelta(hours=hours)
        got = event_sequences(events, tuple(steps), within).collect()
        assert len(got) == len({r.user_id for r in got})
        assert {tuple(r) for r in got} == plain_sequences(rows, steps, within)
