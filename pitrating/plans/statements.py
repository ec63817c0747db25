"""Statement candidates: which statements a scenario references and in which order they are tried.

Candidates come from the legacy statement table whatever the scenario's
route, are dated by their latest statement date over all versions, and are
tried newest first with undated statements ahead of dated ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitrating.functions.parsing import to_long
from pitrating.operators.temporal import latest_per_key, ntz
from pitrating.plans.contexts import statement_refs

STATEMENT_COLUMNS = [
    "pkid_", "versionid_", "entityid", "financialid", "statementid",
    "statementdatekey_", "statementyear", "sourcepopulateddate_",
]

# Of several current versions of a statement row loaded at the same time, the one largest in these counts.
VERSION_ORDER = ("versionid_", "salesrevenues", "totalassets", "entityid", "financialid", "statementid", "statementyear")


def statement_recency(statement_legacy: DataFrame) -> DataFrame:
    """Per (financialid, statementid) the latest statement date and fiscal year over all versions."""
    return (
        statement_legacy.filter(F.col("financialid").isNotNull() & F.col("statementid").isNotNull())
        .groupBy("financialid", "statementid")
        .agg(
            F.max("statementdatekey_").alias("statementdatekey"),
            F.max("statementyear").alias("statementyear"),
        )
    )


def rank_candidates(dated: DataFrame, scenario: list[str]) -> DataFrame:
    """Dated references numbered 1, 2, ... in trial order for each ``scenario`` key.

    Order: undated first, then later dates first, equal dates by larger statement id.
    """
    order = Window.partitionBy(*scenario).orderBy(F.desc_nulls_first("statementdatekey"), F.desc("statementid"))
    return dated.withColumn("candidate_rank", F.row_number().over(order)).select(
        *scenario, "financialid", "statementid", "statementdatekey", "statementyear", "candidate_rank"
    )


def ranked_statements(scenario: DataFrame, statement_legacy: DataFrame) -> DataFrame:
    """Every scenario's candidate statements with their trial rank."""
    dated = statement_refs(scenario).join(statement_recency(statement_legacy), ["financialid", "statementid"])
    return rank_candidates(dated, ["approveid"])


def referenced_statements(scenario: DataFrame, statement_legacy: DataFrame) -> DataFrame:
    """Per reference every distinct legacy statement row with its financial and statement id.

    Joined first and de-duplicated after, so the statement table is shuffled once
    (for the join) and only referenced rows reach the de-duplication.
    """
    return (
        statement_refs(scenario)
        .join(statement_legacy.select(*STATEMENT_COLUMNS), ["financialid", "statementid"], "inner")
        .select("approveid", *STATEMENT_COLUMNS)
        .distinct()
    )


def newest_statement(scenario: DataFrame, statement_legacy: DataFrame) -> DataFrame:
    """Per approval the statement tried first, or 0 without candidates."""
    first = ranked_statements(scenario, statement_legacy).filter(F.col("candidate_rank") == 1).select(
        "approveid", F.col("statementid").alias("newest_statementid")
    )
    return (
        scenario.select("approveid").distinct()
        .join(first, "approveid", "left")
        .select("approveid", F.coalesce("newest_statementid", F.lit(0)).alias("newest_statementid"))
    )


def newest_statement_year(scenario: DataFrame, statement_legacy: DataFrame) -> DataFrame:
    """Fiscal year of each approval's first-tried statement (largest year over its versions)."""
    return (
        ranked_statements(scenario, statement_legacy)
        .filter((F.col("candidate_rank") == 1) & (F.col("statementid") != 0))
        .select("approveid", "financialid", "statementid", "statementyear")
    )


def orphan_statement_refs(scenario: DataFrame, statement_legacy: DataFrame) -> DataFrame:
    """References whose (financialid, statementid) names no legacy statement."""
    known = statement_legacy.select("financialid", "statementid")
    return statement_refs(scenario).join(known, ["financialid", "statementid"], "left_anti").select(
        "approveid", "financialid", "statementid"
    )


def missing_amounts(statement_legacy: DataFrame, amounts_legacy: DataFrame) -> DataFrame:
    """Legacy statement versions without a figures row (exact pkid_ text and version)."""
    return (
        statement_legacy.select("pkid_", "versionid_").distinct()
        .join(amounts_legacy.select("pkid_", "versionid_"), ["pkid_", "versionid_"], "left_anti")
    )


def statement_version_asof(scenario: DataFrame, statement_legacy: DataFrame, amounts_legacy: DataFrame) -> DataFrame:
    """Per reference and statement row, the version with figures current at the scenario's load time.

    Candidates are joined to statement versions on (financialid, statementid);
    each pairing is bounded by the version history of one statement row.
    """
    loads = scenario.select("approveid", F.col("sourcepopulateddate_").alias("scenario_load")).filter(
        F.col("scenario_load").isNotNull()
    ).distinct()
    with_figures = statement_legacy.select(
        "pkid_", "versionid_", "financialid", "statementid", "sourcepopulateddate_"
    ).join(amounts_legacy.select("pkid_", "versionid_").distinct(), ["pkid_", "versionid_"], "left_semi")
    pairs = (
        statement_refs(scenario)
        .join(loads, "approveid")
        .join(with_figures, ["financialid", "statementid"])
        .filter(F.col("sourcepopulateddate_") <= F.col("scenario_load"))
    )
    return latest_per_key(
        pairs,
        ["approveid", "statementid", "pkid_"],
        [F.desc("sourcepopulateddate_"), F.desc("versionid_")],
    ).select("approveid", "statementid", "pkid_", "versionid_", "sourcepopulateddate_")


def financials_as_of(statement_legacy: DataFrame, amounts_legacy: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per statement row its latest version with figures loaded by ``as_of``.

    One top-1 per pkid_ over statement rows joined with all their figures
    rows: the version order comes first, the figures order last, so the pick
    equals choosing the version and then its largest figures.
    """
    rows = statement_legacy.filter(F.col("sourcepopulateddate_") <= ntz(as_of)).join(
        amounts_legacy.select("pkid_", "versionid_", "salesrevenues", "totalassets"), ["pkid_", "versionid_"], "inner"
    )
    return latest_per_key(
        rows,
        ["pkid_"],
        [
            F.desc("sourcepopulateddate_"),
            F.desc("versionid_"),
            F.desc_nulls_last("entityid"),
            F.desc_nulls_last("financialid"),
            F.desc_nulls_last("statementid"),
            F.desc_nulls_last("statementyear"),
            F.desc_nulls_last("salesrevenues"),
            F.desc_nulls_last("totalassets"),
        ],
    ).select(
        "pkid_", "versionid_", "entityid", "financialid", "statementid", "statementyear",
        "sourcepopulateddate_", "salesrevenues", "totalassets",
    )


def statement_year_gaps(statement_legacy: DataFrame) -> DataFrame:
    """Financial spreads whose statements skip fiscal years.

    One row per gap: two consecutive fiscal years present in a spread with
    ``missing_years`` years absent between them. A fallback to an older
    statement across such a gap jumps more than one year. Years are made
    distinct per spread before the window, so a window group holds at most
    one row per calendar year however many statements and versions exist.
    """
    years = (
        statement_legacy.filter(F.col("financialid").isNotNull() & F.col("statementyear").isNotNull())
        .select("financialid", "statementyear")
        .distinct()
    )
    order = Window.partitionBy("financialid").orderBy("statementyear")
    return (
        years.withColumn("year_after", F.lead("statementyear").over(order))
        .filter(F.col("year_after") - F.col("statementyear") > 1)
        .select(
            "financialid",
            F.col("statementyear").alias("year_before"),
            "year_after",
            (F.col("year_after") - F.col("statementyear") - 1).alias("missing_years"),
        )
    )


def financial_trend(statement_current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Yearly sales and total assets per entity and spread as known at ``as_of``, with growth on the year before.

    Growth is NULL where the year before is missing or its figure is not
    positive. The year before is the row just before in the spread, so one window
    finds it; a spread has at most one row per year by then.
    """
    known = latest_per_key(
        statement_current.filter(F.col("sourcepopulateddate_") <= ntz(as_of)),
        ["pkid_"],
        [F.desc("sourcepopulateddate_"), *map(F.desc_nulls_last, VERSION_ORDER)],
    ).withColumn("entityid", to_long("entityid"))
    spread = ["entityid", "financialid"]
    yearly = latest_per_key(
        known.dropna(subset=[*spread, "statementyear"]),
        [*spread, "statementyear"],
        [F.desc_nulls_last("statementid"), F.asc("pkid_")],
    )
    before = Window.partitionBy(*spread).orderBy("statementyear")
    follows = F.lag("statementyear").over(before) == F.col("statementyear") - 1

    def growth(figure: str) -> Column:
        earlier = F.lag(figure).over(before)
        return F.when(follows & (earlier > 0), F.col(figure).cast("double") / earlier.cast("double") - 1)

    return yearly.select(
        *spread, "statementyear", "pkid_", "salesrevenues", "totalassets",
        growth("salesrevenues").alias("sales_growth"), growth("totalassets").alias("assets_growth"),
    )
