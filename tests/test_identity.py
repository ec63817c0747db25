"""Groups of borrowers and nearly equal tax numbers, against plain versions. All codes are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from pitrating.operators.components import connected_components
from pitrating.plans.identity import borrower_groups, close_numbers, entity_codes, linked_entities, mistyped_tax_numbers
from pitrating.plans.params import ReportParams
from pitrating.plans.snapshot import Snapshot
from pitrating.sources.warehouse import TABLE_SCHEMAS, Warehouse


def plain_components(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        for node in joined:
            group[node] = joined
    return {node: min(members) for node, members in group.items()}


def graphs():
    rng = random.Random(4)
    order = rng.sample(range(1000), 300)
    return {
        "a long chain in random order": list(zip(order, order[1:])),
        "a hub": [(500, n) for n in range(400)] + [(n, n + 1000) for n in range(0, 400, 7)],
        "many small groups": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
        "odd links": [(1, 1), (None, 2), (3, None), (4, 5), (5, 4), (4, 5), (-7, 5), (2**62, 8)],
        "none": [],
    }


@pytest.mark.parametrize("name", graphs())
def test_components_match_merging_sets(spark, name):
    links = graphs()[name]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == plain_components(links)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))


def test_close_numbers_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    numbers = {"".join(rng.choice("12é\U0001f600") for _ in range(rng.randrange(1, 7))) for _ in range(300)} | {"", "A", "a", "ab", "ba"}
    got = close_numbers(spark.createDataFrame([(n,) for n in numbers], "number string")).collect()
    expected = {(a, b) for a, b in combinations(sorted(numbers - {""}, key=str.encode), 2) if one_apart(a, b)}
    assert sorted(map(tuple, got)) == sorted(expected)


LEGACY = [
    # entityid, version, loaded, cdicode, gc18
    (1, 1, None, "C1", "111"), (1, 2, None, "C9 ", None), (2, 1, None, "c9", "222"), (3, 1, None, "\tC3", "222 "),
    (4, 1, None, "222", " "), (5, 1, None, "none", "333"), (6, 1, None, "NONE", "334"), (7, 1, None, "None", "3334"),
]
CURRENT = [("007", 1, "C7", "111x"), ("N/A", 1, "C1", "111"), (" 4", 2, None, "")]


def entities(spark):
    return (
        spark.createDataFrame(LEGACY, TABLE_SCHEMAS["entity_legacy"]),
        spark.createDataFrame(CURRENT, TABLE_SCHEMAS["entity_current"]),
    )


def test_placeholders_link_no_borrowers(spark):
    codes = entity_codes(*entities(spark))
    links = lambda most: {(r.entityid, r.first) for r in linked_entities(codes, most).collect() if r.entityid != r.first}
    # Entity 1 and 2 share a customer code, 2 and 3 a tax number; the tax number of 3 is only a customer code of 4.
    assert links(2) == {(2, 1), (3, 2)}
    assert links(3) == {(2, 1), (3, 2), (6, 5), (7, 5)}


def test_every_entity_is_in_one_group(spark):
    legacy, current = entities(spark)
    frames = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    warehouse = Warehouse.from_frames(spark, **{**frames, "entity_legacy": legacy, "entity_current": current})
    snapshot = Snapshot(warehouse, ReportParams(dt.date(2025, 6, 30), dt.date(2025, 7, 1)))
    rows = {r.entityid: (r.group_id, r.group_size, r.grade, r.totalassets, r.group_assets) for r in borrower_groups(snapshot, 2).collect()}
    nothing = (None, None, None)
    assert rows == {**{n: (1, 3, *nothing) for n in (1, 2, 3)}, **{n: (n, 1, *nothing) for n in (4, 5, 6, 7)}}


def test_mistyped_numbers_name_the_smaller_entity_first(spark):
    got = {tuple(r) for r in mistyped_tax_numbers(*entities(spark)).collect()}
    assert got == {(1, "111", 7, "111x"), (5, "333", 6, "334"), (5, "333", 7, "3334"), (6, "334", 7, "3334")}
