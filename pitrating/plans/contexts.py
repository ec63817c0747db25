"""Decoding scenario contexts and resolving the entity version they point at.

A scenario names its entity version in its packed context. Blank contexts
name none; for those the version is the one last loaded at or before the
scenario's load time (a backward as-of join on the entity). The version then
selects the customer code and tax number reported for the entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.context import (
    entity_version,
    financial_id,
    has_bad_statement_id,
    is_blank,
    statement_ids,
)
from pitrating.functions.parsing import to_long
from pitrating.operators.temporal import asof_join, latest_per_key


def decode_contexts(scenario: DataFrame) -> DataFrame:
    """Each scenario row with its financial id, entity version and blank flag."""
    ctx = F.col("financialcontext")
    return scenario.select(
        "approveid",
        "financialcontext",
        financial_id(ctx).alias("financialid"),
        entity_version(ctx).alias("entityversion"),
        is_blank(ctx).alias("blank"),
    )


def statement_refs(scenario: DataFrame) -> DataFrame:
    """One row per distinct (approveid, financialid, statementid) a context references.

    Lists are de-duplicated inside the row before they are exploded, so long
    contexts that repeat their list do not multiply rows.
    """
    ctx = F.col("financialcontext")
    return (
        scenario.select(
            "approveid",
            financial_id(ctx).alias("financialid"),
            F.explode(statement_ids(ctx)).alias("statementid"),
        )
        .distinct()
    )


def is_malformed(ctx_col: str = "financialcontext"):
    """True when a non-blank context cannot be decoded in full."""
    ctx = F.col(ctx_col)
    return ~is_blank(ctx) & (
        (financial_id(ctx) == 0) | (entity_version(ctx) == 0) | (F.size(statement_ids(ctx)) == 0)
    )


def malformed_contexts(scenario: DataFrame) -> DataFrame:
    """One row per (approveid, reason) for contexts that do not decode in full.

    Reasons: blank, no_financial_id, no_entity_version, bad_statement_id,
    no_statement_ids.
    """
    ctx = F.col("financialcontext")
    blank = is_blank(ctx)
    bad = has_bad_statement_id(ctx)
    reasons = F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & (financial_id(ctx) == 0), F.lit("no_financial_id")),
        F.when(~blank & (entity_version(ctx) == 0), F.lit("no_entity_version")),
        F.when(bad, F.lit("bad_statement_id")),
        F.when(~blank & ~bad & (F.size(statement_ids(ctx)) == 0), F.lit("no_statement_ids")),
    )
    return (
        scenario.select("approveid", "financialcontext", F.explode(F.array_compact(reasons)).alias("reason"))
        .distinct()
    )


def with_entity_version(rows: DataFrame, entity_legacy: DataFrame, bucket_days: int = 365) -> DataFrame:
    """Add ``entityversion`` to rows carrying entityid (integer), context and load time.

    Decoded from the context; for blank contexts the version of the entity
    last loaded at or before the row's load time (ties to the larger version),
    0 when none was.
    """
    blank = is_blank("financialcontext")
    decoded = rows.filter(~blank).withColumn("entityversion", entity_version("financialcontext"))
    versions = entity_legacy.select(
        "entityid",
        F.col("sourcepopulateddate_").alias("loaded"),
        F.col("versionid_").alias("version"),
    )
    looked_up = asof_join(
        rows.filter(blank),
        versions,
        by=["entityid"],
        left_time="sourcepopulateddate_",
        right_time="loaded",
        right_order=["version"],
        prefix="_asof_",
        bucket_days=bucket_days,
    )
    looked_up = looked_up.withColumn("entityversion", F.coalesce("_asof_version", F.lit(0))).drop(
        "_asof_loaded", "_asof_version"
    )
    return decoded.unionByName(looked_up)


def conformed_scenario_keys(scenario: DataFrame) -> DataFrame:
    """Distinct (approveid, integer entity, context, load time) of scenario rows with an integer entity."""
    return (
        scenario.select(
            "approveid",
            to_long("entityid").alias("entityid"),
            "financialcontext",
            "sourcepopulateddate_",
        )
        .filter(F.col("entityid").isNotNull())
        .distinct()
    )


def entity_version_asof(scenario: DataFrame, entity_legacy: DataFrame, bucket_days: int = 365) -> DataFrame:
    """For blank-context scenarios, the entity version loaded last by the scenario's load time."""
    blank_rows = conformed_scenario_keys(scenario).filter(is_blank("financialcontext"))
    resolved = with_entity_version(blank_rows, entity_legacy, bucket_days)
    return resolved.groupBy("approveid", "entityid").agg(F.max("entityversion").alias("entityversion"))


def attach_identifiers(rows: DataFrame, entity_legacy: DataFrame) -> DataFrame:
    """Inner-join rows (approveid, entityid, entityversion) to their entity version's codes.

    Adds ``cdi`` and ``afm`` (the smallest cdicode, then gc18, NULL last, when a
    version was recorded more than once); rows whose version is 0 or absent are
    dropped. ``rows`` must hold one row per (approveid, entityid). The entity
    table is joined first and the choice made among the joined rows, so the
    table is shuffled once.
    """
    ids = entity_legacy.select(
        F.col("entityid").alias("_entity"),
        F.col("versionid_").alias("_version"),
        F.col("cdicode").alias("cdi"),
        F.col("gc18").alias("afm"),
    )
    joined = (
        rows.filter(F.col("entityversion") != 0)
        .join(ids, (F.col("entityid") == F.col("_entity")) & (F.col("entityversion") == F.col("_version")), "inner")
        .drop("_entity", "_version")
    )
    return latest_per_key(joined, ["approveid", "entityid"], [F.asc_nulls_last("cdi"), F.asc_nulls_last("afm")])


def entity_identifiers(scenario: DataFrame, entity_legacy: DataFrame, bucket_days: int = 365) -> DataFrame:
    """Per distinct (approveid, entity) the resolved entity version with its codes."""
    keys = conformed_scenario_keys(scenario)
    versions = with_entity_version(keys, entity_legacy, bucket_days).select("approveid", "entityid", "entityversion")
    versions = versions.groupBy("approveid", "entityid").agg(F.max("entityversion").alias("entityversion"))
    return attach_identifiers(versions, entity_legacy).select("approveid", "entityid", "entityversion", "cdi", "afm")
