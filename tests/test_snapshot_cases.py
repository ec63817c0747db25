"""The report on a small hand-made warehouse, one entity per edge case.

All ids, codes and figures below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from compare import diff
from pitrating import jobs
from pitrating.plans.analysis import grade_survival
from pitrating.sources.warehouse import SHARED_SCHEMAS, TABLE_SCHEMAS

T = dt.datetime
D = Decimal
FLAGS = ("false", "true", "true")

SCENARIOS = [
    # entityid, approveid, context, approved, loaded, review, model, status, deleted, latest, primary
    ("1", 11, "100:1;1#0#1001:1;1002:1", T(2023, 1, 10, 10, 0, 0, 500000), T(2023, 2, 1), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("1", 10, "100:1;1#0#1002:1", T(2022, 1, 10), T(2022, 2, 1), T(2023, 1, 1), "FA_FIN", "2", *FLAGS),
    ("1", 12, "100:1;1#0#1001:1", T(2025, 7, 1, 0, 0, 0), T(2025, 7, 2), T(2026, 7, 1), "FA_FIN", "2", *FLAGS),
    ("2 ", 21, "200:1;1#0#2001:1;2002:1", T(2023, 3, 1), T(2023, 3, 5), T(2025, 1, 1), "FA_FIN", "2", *FLAGS),
    ("003", 31, "300:1;2#0#3001:1;3002:1", T(2024, 5, 1), T(2024, 5, 10), T(2025, 7, 1, 12), "FA_FIN", "2", *FLAGS),
    ("4", 41, "400:1;1#0#4001:1", T(2024, 6, 1), T(2024, 6, 2), None, "FA_FIN", "2", *FLAGS),
    ("5", 51, "500:1;1#0#", T(2024, 6, 1), T(2024, 6, 2), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("6", 61, "600:1;9#0#6001:1", T(2024, 6, 1), T(2024, 6, 2), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("7", 71, "700:1;1#0#7001:1;7002:1", T(2023, 5, 1), T(2023, 5, 2), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("8", 81, None, T(2024, 6, 1), T(2024, 6, 2), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("9", 91, "900:1;1#0#9001:1", T(2023, 10, 10), T(2023, 10, 11), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("10", 101, "910:1;1#0#9101:1", T(2023, 10, 10, 0, 0, 0, 1), T(2023, 10, 11), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("11", 111, "920:1;1#0#9201:1", T(2025, 6, 30, 23, 59, 59, 999999), T(2025, 7, 1), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
    ("12", 121, "930:1;1#0#9301:1", T(2024, 1, 1), T(2024, 1, 2), T(2026, 1, 1), "FA_FIN", "2", "false", " YES", "on"),
    ("13", 131, "940:1;1#0#9401:1", T(2024, 1, 1), T(2024, 1, 2), T(2026, 1, 1), "FA_FIN ", "2", *FLAGS),
    ("14", 141, "950:1;1#0#9501:1", T(2024, 1, 1), T(2024, 1, 2), T(2026, 1, 1), "QL_SME", "2", *FLAGS),
    ("N/A", 151, "960:1;1#0#9601:1", T(2024, 1, 1), T(2024, 1, 2), T(2026, 1, 1), "FA_FIN", "2", *FLAGS),
]
SCENARIOS_LEGACY = [
    (1, "100:1;1#0#1001:1;1002:1", T(2023, 1, 10, 10, 0, 0, 500000), T(2026, 2, 1), "FA_FIN", "2", False, True, True),
    (2, "200:1;1#0#2001:1;2002:1", T(2023, 3, 1), None, "FA_FIN", "2", False, True, True),
    (7, "700:1;1#0#7001:1;7002:1", T(2023, 5, 1), T(2026, 3, 1), "FA_FIN", "2", False, True, True),
    (9, "900:1;1#0#9001:1", T(2023, 10, 10), T(2026, 1, 1), "FA_FIN", "2", False, True, True),
]
RATINGS = [(11, "k1"), (21, "k10"), (31, "knr"), (41, "k10"), (71, None), (91, "k1"), (101, "k1"), (111, "k99"),
           (141, "k1"), (31, "k1")]
SCALE = [("k1", "1A"), ("k10", "10"), ("knr", "NR")]
RANKS = [("k1", 1), ("k10", 2), ("knr", None)]
ENTITIES_LEGACY = [
    (1, 1, T(2020, 1, 1), "C1", "A1"), (2, 1, T(2020, 1, 1), "C2", None), (3, 2, T(2020, 1, 1), "C3", "A3"),
    (4, 1, T(2020, 1, 1), "C4", "A4"), (5, 1, T(2020, 1, 1), "C5", "A5"), (6, 1, T(2020, 1, 1), "C6", "A6"),
    (7, 1, T(2020, 1, 1), "C7", "A7"), (8, 1, T(2020, 1, 1), "C8-1", "A8"), (8, 2, T(2024, 6, 2), "C8-2", "A8"),
    (9, 1, T(2020, 1, 1), "C9", "A9"), (10, 1, T(2020, 1, 1), "C10", "A10"), (11, 1, T(2020, 1, 1), "C11", "A11"),
    (12, 1, T(2020, 1, 1), "C12", "A12"), (14, 1, T(2020, 1, 1), "C14", "A14"),
    (1, 1, T(2020, 2, 1), "B1", "A1"),
]
ENTITIES_CURRENT = [("3", 2, "C3N", "A3N"), ("10 ", 1, "C10N", None)]
STATEMENTS_LEGACY = [
    # pkid, version, entity, financialid, statementid, datekey, year, loaded
    ("P1", 1, "1", 100, 1001, 20221231, 2022, T(2022, 6, 1)),
    ("P1", 2, "1", 100, 1001, 20221231, 2022, T(2022, 12, 1)),
    ("P2", 1, "1", 100, 1002, 20211231, 2021, T(2021, 6, 1)),
    ("Q1", 1, "2", 200, 2001, 20221231, 2022, T(2023, 4, 1)),
    ("Q2", 1, "2 ", 200, 2002, 20211231, 2021, T(2022, 1, 1)),
    ("R1", 1, "3", 300, 3001, 20231231, 2023, T(2024, 1, 1)),
    ("R1b", 1, "3", 300, 3001, 20231231, 2023, T(2024, 2, 1)),
    ("R2", 1, "3", 300, 3002, 20221231, 2022, T(2023, 1, 1)),
    ("S1", 1, "4", 400, 4001, 20231231, 2023, T(2025, 1, 1)),
    ("U1", 1, "7", 700, 7001, None, 2023, T(2023, 4, 1)),
    ("U2", 1, "7", 700, 7002, 20221231, 2022, T(2023, 1, 1)),
    ("V1", 1, "9", 900, 9001, 20221231, 2022, T(2023, 1, 1)),
    ("W1", 1, "10", 910, 9101, 20221231, 2022, T(2023, 1, 1)),
]
AMOUNTS = [("P1", 1, D("100.129"), D("200")), ("P2", 1, D("5"), D("6")), ("Q1", 1, D("1"), D("1")),
           ("Q2", 1, D("-0.001"), D("12.5")), ("U1", 1, D("3"), D("4")), ("U2", 1, D("9"), D("9")),
           ("V1", 1, D("1"), D("2"))]
STATEMENTS_CURRENT = [
    ("R1", 1, "3", 300, 3001, 2023, None, None, T(2024, 1, 1)),
    ("R1b", 1, "003", 300, 3001, 2023, D("7"), D("8"), T(2024, 2, 1)),
    ("R2", 1, "3", 300, 3002, 2022, D("1"), D("1"), T(2023, 1, 1)),
    ("W1", 1, "10", 910, 9101, 2022, D("1234.567"), D("-1234.567"), T(2023, 1, 1)),
    ("W1", 11, "10", 910, 9101, 2022, D("1"), D("1"), T(2023, 11, 1)),
]
# Users: 1 gets through all steps in exactly a day, 2 stops at equal times, 3 is a moment too late, 4 never starts.
EVENTS = [
    (n, None if day is None else T(2024, 2, day, *clock), user, kind, float(n), None)
    for n, (user, day, clock, kind) in enumerate([
        (1, 1, (8,), "signup"), (1, 1, (9,), "view"), (1, 1, (10,), "error"), (1, 1, (11,), "click"), (1, 2, (8,), "purchase"),
        (1, 1, (8,), "signup"), (2, 1, (8,), "signup"), (2, 1, (9,), "view"), (2, 1, (9,), "click"),
        (3, 1, (8,), "signup"), (3, 2, (8, 0, 0, 1), "view"), (3, 5, (8,), "signup"), (4, 1, (8,), "view"),
        (None, 1, (8,), "signup"), (5, None, (), "signup"),
    ])
]


@pytest.fixture(scope="module")
def cases_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cases")
    tables = {
        "scenario": SCENARIOS, "scenario_legacy": SCENARIOS_LEGACY, "rating": RATINGS, "rating_scale": SCALE,
        "grade_rank": RANKS, "events": EVENTS,
        "entity_legacy": ENTITIES_LEGACY, "entity_current": ENTITIES_CURRENT,
        "statement_legacy": STATEMENTS_LEGACY, "amounts_legacy": AMOUNTS, "statement_current": STATEMENTS_CURRENT,
    }
    for name, rows in tables.items():
        schema = {**TABLE_SCHEMAS, **SHARED_SCHEMAS}[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_report_rows(spark, cases_dir):
    rows = {tuple(r[:-1]): r.row_no for r in jobs.rating_snapshot(spark, cases_dir).collect()}
    expected = [
        # entity 1: newest version of P1 has no figures, so version 1; review from the legacy copy;
        # its entity version is recorded twice, and the smaller code wins
        ("B1", "A1", "1", "2023-01-10 10:00:00.5", "01-02-2026", "FA_FIN", "2022", "100.12", "200.00", "1"),
        # entity 2: the newest statement was loaded after the scenario, the older one is used
        ("C2", None, "1", "2023-03-01 00:00:00", None, "FA_FIN", "2021", "0.00", "12.50", "2"),
        # entity 3: current route, both rows of the newest statement, NULL figures kept
        ("C3N", "A3N", "1", "2024-05-01 00:00:00", "", "FA_FIN", "2023", None, None, "3"),
        ("C3N", "A3N", "1", "2024-05-01 00:00:00", "", "FA_FIN", "2023", "7.00", "8.00", "3"),
        # entity 7: the undated statement is tried first
        ("C7", "A7", "", "2023-05-01 00:00:00", "01-03-2026", "FA_FIN", "2023", "3.00", "4.00", "7"),
        # entity 9: approved exactly at the cut-over, so legacy
        ("C9", "A9", "1", "2023-10-10 00:00:00", "01-01-2026", "FA_FIN", "2022", "1.00", "2.00", "9"),
        # entity 10: one microsecond later, current; version 11 came after the scenario
        ("C10N", None, "1", "2023-10-10 00:00:00.000001", "01-01-2026", "FA_FIN", "2022", "1234.56", "-1234.56", "10"),
        # entity 4: candidates but no usable figures, one placeholder
        ("C4", "A4", "1", "2024-06-01 00:00:00.000000", None, "FA_FIN", None, None, None, "4"),
        # entity 11: approved in the last microsecond of the report date; its statement is unknown
    ]
    assert set(rows) == set(expected) and len(rows) == len(expected)
    assert sorted(rows.values()) == list(range(1, len(expected) + 1))
    assert rows[expected[0]] == 1 and rows[expected[-1]] == len(expected)


def test_outcomes(spark, cases_dir):
    got = {r.entityid: (r.route, r.outcome, r.malformed) for r in jobs.scenario_outcomes(spark, cases_dir).collect()}
    assert got == {
        1: ("legacy", "reported", False), 2: ("legacy", "reported", False), 3: ("current", "reported", False),
        4: ("current", "placeholder", False), 5: ("current", "no_candidates", True),
        6: ("current", "no_entity", False), 7: ("legacy", "reported", False), 8: ("current", "no_candidates", False),
        9: ("legacy", "reported", False), 10: ("current", "reported", False), 11: ("current", "no_candidates", False),
        12: ("current", "no_candidates", False),
    }


def test_blank_context_takes_version_loaded_by_then(spark, cases_dir):
    got = {(r.approveid, r.entityid): r.entityversion for r in jobs.entity_version_asof(spark, cases_dir).collect()}
    assert got == {(81, 8): 2}


def test_fallback_and_late_candidates(spark, cases_dir):
    # Entity 2's newest statement was loaded a month after its scenario, so the one before it is used.
    assert [tuple(r) for r in jobs.fallback_statements(spark, cases_dir).collect()] == [(21, 2, "legacy", 2001, 2002, 2)]
    late = jobs.late_statement_candidates(spark, cases_dir).collect()
    assert [tuple(r) for r in late] == [(21, 2, "legacy", 2001, 1, T(2023, 4, 1))]


def test_figures_as_of_the_cutover(spark, cases_dir):
    got = {r.pkid_: (r.versionid_, r.salesrevenues, r.totalassets) for r in jobs.financials_as_of(spark, cases_dir).collect()}
    # P1 has a newer version, but without figures.
    assert got == {
        "P1": (1, D("100.129"), D("200")), "P2": (1, D("5"), D("6")), "Q1": (1, D("1"), D("1")),
        "Q2": (1, D("-0.001"), D("12.5")), "U1": (1, D("3"), D("4")), "U2": (1, D("9"), D("9")), "V1": (1, D("1"), D("2")),
    }


def test_restated_figures_and_trend(spark, cases_dir):
    # W1 was read at version 1; version 11 came after the scenario.
    assert [tuple(r) for r in jobs.restated_figures(spark, cases_dir).collect()] == [
        (101, 10, "W1", 1, 11, D("1234.567"), D("1"), D("-1234.567"), D("1"), T(2023, 11, 1))
    ]
    trend = {(r.entityid, r.statementyear): tuple(r)[3:] for r in jobs.financial_trend(spark, cases_dir, T(2024, 6, 1)).collect()}
    assert trend == {
        (3, 2022): ("R2", D("1"), D("1"), None, None), (3, 2023): ("R1", None, None, None, None),
        (10, 2022): ("W1", D("1"), D("1"), None, None),
    }


def test_candidates_are_traced_to_their_use(spark, cases_dir):
    got = {(r.entityid, r.statementid): (r.route, r.candidate_rank, r.verdict) for r in jobs.candidate_trace(spark, cases_dir).collect()}
    assert got == {
        (1, 1001): ("legacy", 1, "used"), (1, 1002): ("legacy", 2, "not_tried"),
        (2, 2001): ("legacy", 1, "late"), (2, 2002): ("legacy", 2, "used"),
        (3, 3001): ("current", 1, "used"), (3, 3002): ("current", 2, "not_tried"),
        (4, 4001): ("current", 1, "absent"),
        (7, 7001): ("legacy", 1, "used"), (7, 7002): ("legacy", 2, "not_tried"),
        (9, 9001): ("legacy", 1, "used"), (10, 9101): ("current", 1, "used"),
    }


def test_figures_that_only_the_legacy_tables_have_are_lost(spark, cases_dir):
    got = {tuple(r) for r in jobs.legacy_retirement_check(spark, cases_dir).collect()}
    assert got == {(11, 1, "lost", 1001, None), (21, 2, "lost", 2002, None), (71, 7, "lost", 7001, None), (91, 9, "lost", 9001, None)}


def test_rerun_on_later_loads(spark, cases_dir):
    # At the end of January 2023 only entity 1's ungraded first rating had been loaded.
    got = {tuple(r) for r in jobs.rerun_differences(spark, cases_dir, earlier_run=T(2023, 1, 31)).collect()}
    assert got == {
        (1, "changed", "", "1"), (2, "added", None, "1"), (3, "added", None, "1"), (4, "added", None, "1"),
        (7, "added", None, ""), (9, "added", None, "1"), (10, "added", None, "1"),
    }
    assert jobs.rerun_differences(spark, cases_dir, earlier_run=T(2030, 1, 1)).count() == 0


def test_grade_transitions(spark, cases_dir):
    got = {tuple(r) for r in jobs.grade_transitions(spark, cases_dir, (2022, 2024)).collect()}
    assert got == {
        (2022, None, "k1", 1, 1.0, "unranked"),
        (2023, "k1", "k1", 3, 1.0, "same"), (2023, "k10", "k10", 1, 1.0, "same"), (2023, None, None, 1, 1.0, "same"),
        (2024, "k1", "k1", 3, 0.75, "same"), (2024, "k1", None, 1, 0.25, "unranked"),
        (2024, "k10", "k10", 2, 1.0, "same"), (2024, None, None, 5, 1.0, "same"),
    }


@pytest.mark.parametrize("since", [T(2022, 3, 1), T(2023, 3, 31), T(2024, 5, 20), T(2030, 1, 1)])
def test_refreshed_report_equals_a_full_run(spark, cases_dir, scratch_dir, since):
    rows = jobs.snapshot_refresh(spark, cases_dir, since=since, out_dir=scratch_dir).collect()
    full = jobs.rating_snapshot(spark, cases_dir).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, full))
    redone = {int(r.entityid) for r in rows if r.redone}
    assert {r.entityid for r in jobs.rerun_differences(spark, cases_dir, earlier_run=since).collect()} <= redone
    # Entity 1 has a new scenario in 2025, though it is approved after the report date.
    assert redone == {2022: {1, 2, 3, 4, 7, 9, 10}, 2023: {1, 2, 3, 4, 7, 9, 10}, 2024: {1, 4}, 2030: set()}[since.year]


def test_survival_counts_open_ratings_as_long_as_they_are_observed(spark):
    # Made-up ratings: entity 1 goes from good to bad after two months, entity 2 stays good, entity 3 improves.
    scenario = [
        (entity, n, None, T(*day), T(*day), None, "FA_FIN", "2", *FLAGS)
        for n, (entity, day) in enumerate([("1", (2024, 1, 31)), ("1", (2024, 3, 1)), ("2", (2024, 2, 1)), ("3", (2024, 4, 1)), ("3", (2024, 4, 2))])
    ]
    rating = [(0, "good"), (1, "bad"), (2, "good"), (3, "bad"), (4, "good"), (4, "none")]
    frame = lambda name, rows: spark.createDataFrame(rows, {**TABLE_SCHEMAS, **SHARED_SCHEMAS}[name])
    ranks = frame("grade_rank", [("good", 1), ("bad", 2), ("none", None)])
    got = grade_survival(frame("scenario", scenario), frame("rating", rating), ranks, dt.date(2024, 4, 30))
    assert sorted(map(tuple, got.collect())) == [
        ("bad", 0, 2, 0, 1.0), ("bad", 1, 1, 0, 1.0),
        ("good", 0, 3, 0, 1.0), ("good", 1, 2, 0, 1.0), ("good", 2, 2, 1, 0.5),
    ]
