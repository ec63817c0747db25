"""Which borrowers belong together: shared and nearly equal identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.parsing import to_long, trimmed
from pitrating.operators.components import connected_components
from pitrating.plans.selection import latest_grade_as_of
from pitrating.plans.snapshot import Snapshot


def entity_codes(entity_legacy: DataFrame, entity_current: DataFrame) -> DataFrame:
    """Every entity row of both generations with an integer id: entityid, cdicode, gc18 (trimmed text)."""
    codes = [trimmed(c).alias(c) for c in ("cdicode", "gc18")]
    current = entity_current.select(to_long("entityid").alias("entityid"), *codes)
    return entity_legacy.select("entityid", *codes).union(current).filter("entityid is not null")


def linked_entities(codes: DataFrame, most_holders: int) -> DataFrame:
    """Links from each entity to the smallest one with the same code of the same kind.

    A code that more than ``most_holders`` entities hold is a placeholder and links none.
    The links of a code form a star, so they are as many as its holders.
    """
    kinds = F.explode(F.create_map(*(x for kind in ("cdicode", "gc18") for x in (F.lit(kind), F.lower(kind))))).alias("kind", "code")
    held = codes.select("entityid", kinds).filter("code != ''").distinct()
    holders = held.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("holders"), F.min("entityid").alias("first"))
    shared = holders.filter(F.col("holders").between(2, most_holders))
    return held.join(shared, ["kind", "code"]).select("entityid", "first")


def borrower_groups(snapshot: Snapshot, most_holders: int) -> DataFrame:
    """Groups of entities that share a tax number or customer code, directly or through others.

    One row per entity of the entity tables, also when it is alone, with its grade and
    its largest total assets in the report, and the sum of those over its group.
    """
    warehouse, params = snapshot.warehouse, snapshot.params
    codes = entity_codes(warehouse.entity_legacy, warehouse.entity_current)
    groups = connected_components(linked_entities(codes, most_holders), "entityid", "first")
    grades = latest_grade_as_of(warehouse, params.report_date).select("entityid", "grade")
    assets = snapshot.first_available.groupBy("entityid").agg(F.max("totalassets").alias("totalassets"))
    entities = (
        codes.select("entityid").distinct()
        .join(groups.select(F.col("node").alias("entityid"), F.col("component").alias("group_id")), "entityid", "left")
        .withColumn("group_id", F.coalesce("group_id", "entityid"))
        .join(grades, "entityid", "left")
        .join(assets, "entityid", "left")
    )
    totals = entities.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.sum("totalassets").cast("decimal(28,3)").alias("group_assets")
    )
    return entities.join(totals, "group_id").select(
        "entityid", "group_id", "group_size", "grade", "totalassets", "group_assets"
    )


def close_numbers(numbers: DataFrame) -> DataFrame:
    """Pairs of distinct texts ``number``, none of them empty, that differ by one replaced, removed or inserted character.

    Each text is put under what is left when one of its characters is removed. Texts
    that differ in one place meet under the same rest and place, and a text with a
    character more meets the shorter one itself. So only texts that are close ever meet.
    """
    numbers = numbers.filter("number != ''")
    cut = numbers.select("number", F.explode(F.sequence(F.lit(1), F.length("number"))).alias("place"))
    rest = F.concat(F.expr("substring(number, 1, place - 1)"), F.expr("substring(number, place + 1)"))
    cut = cut.select("number", "place", rest.alias("rest"))
    other = cut.select(F.col("number").alias("other"), "place", "rest")
    replaced = cut.join(other, ["place", "rest"]).filter("number < other").select("number", "other")
    shorter = numbers.select(F.col("number").alias("other"), F.col("number").alias("rest"))
    inserted = cut.select("number", "rest").distinct().join(shorter, "rest")
    return replaced.union(inserted.select(F.least("number", "other"), F.greatest("number", "other"))).distinct()


def mistyped_tax_numbers(entity_legacy: DataFrame, entity_current: DataFrame) -> DataFrame:
    """Pairs of entities with tax numbers that differ by one character, the smaller entity first."""
    held = entity_codes(entity_legacy, entity_current).select("entityid", F.col("gc18").alias("number"))
    held = held.filter("number != ''").distinct()
    pairs = close_numbers(held.select("number").distinct())
    first = held.select(F.col("entityid").alias("a"), "number")
    second = held.select(F.col("entityid").alias("b"), F.col("number").alias("other"))
    both = pairs.join(first, "number").join(second, "other").filter("a != b")
    swap = F.col("a") > F.col("b")
    return both.select(
        F.least("a", "b").alias("entity_a"),
        F.when(swap, F.col("other")).otherwise(F.col("number")).alias("number_a"),
        F.greatest("a", "b").alias("entity_b"),
        F.when(swap, F.col("number")).otherwise(F.col("other")).alias("number_b"),
    )
