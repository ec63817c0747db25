"""The point-in-time rating report as one lazy DataFrame plan.

For report date D the report holds, per entity, its latest approved scenario
up to D; the entity version named by the scenario's context (or loaded last
before it) with that version's identifiers, else no row; the scenario's
candidate statements tried newest first against the legacy or the current
tables, chosen by approval time; every row of the first candidate with
figures loaded by the scenario's load time; else one placeholder row when it
had candidates and nothing when it had none.

``Snapshot`` exposes each step as a DataFrame. They share sub-plans, so a
job that uses several of them reads each table once per distinct sub-plan
and Spark reuses identical exchanges. Python only builds the plan; no row
passes through the driver.

The few steps that many others build on (the selected and resolved
scenarios, the statement rows they refer to and the chosen matches) are checkpointed
to the shared checkpoint folder. They hold one row per entity or per entity
and candidate, a small fraction of the statement tables; materialising them
keeps every later plan small and cuts lineage, so a lost executor does not
send the job back to the raw scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.context import financial_id, statement_ids
from pitrating.functions.formatting import (
    day_month_year,
    expire_review,
    figure_time,
    normalize_grade,
    placeholder_time,
    truncated_amount,
)
from pitrating.functions.parsing import to_long
from pitrating.operators.ranking import first_available, number_rows
from pitrating.operators.temporal import latest_per_key, ntz, route_by_cutover
from pitrating.plans.contexts import attach_identifiers, is_malformed, with_entity_version
from pitrating.plans.params import CURRENT, FINANCIAL_MODEL, LEGACY, ReportParams
from pitrating.plans.selection import approved_scenarios, latest_scenario_per_entity
from pitrating.plans.statements import rank_candidates
from pitrating.session import ensure_checkpoint_dir
from pitrating.sources.warehouse import Warehouse

REPORT_COLUMNS = [
    "cdi", "afm", "grade", "approveddate", "nextreviewdate", "ratingmodelname",
    "fiscalyear", "salesrevenues", "totalassets", "entityid",
]

MATCH_COLUMNS = [
    "approveid", "statementid", "candidate_rank", "pkid_", "versionid_", "statementyear",
    "salesrevenues", "totalassets", "nextreviewdate",
]

# An approval id alone does not name a scenario: two entities can share one.
SCENARIO_KEY = ["approveid", "entityid"]

FIGURES, PLACEHOLDER, NON_FINANCIAL = "figures", "placeholder", "non_financial"


def numbered_report(rows: DataFrame) -> DataFrame:
    """Rows shaped like ``Snapshot.union`` with ``row_no``, their place in the report."""
    return number_rows(
        rows,
        [
            (F.col("kind") != FIGURES).asc(),
            F.col("_entity_no").asc(),
            F.col("pkid_").asc_nulls_last(),
            F.col("kind").asc(),
        ],
    )


class Snapshot:
    """Every step of one report run, as lazily built DataFrames."""

    def __init__(
        self,
        warehouse: Warehouse,
        params: ReportParams,
        materialize: bool = True,
        selected: DataFrame | None = None,
    ):
        """``selected`` replaces the selection for D (rows shaped like
        ``latest_scenario_per_entity``); several report dates then share one
        run of every later step."""
        self.warehouse = warehouse
        self.params = params
        self.materialize = materialize
        self._given_selection = selected

    def _stage(self, frame: DataFrame) -> DataFrame:
        """Checkpoint a step that later steps share (see the module notes)."""
        if not self.materialize:
            return frame
        ensure_checkpoint_dir(self.warehouse.spark)
        return frame.checkpoint(eager=True)

    # -- selection ------------------------------------------------------------------

    @cached_property
    def selected(self) -> DataFrame:
        """Latest approved scenario per entity up to D with model in M, with its route."""
        p = self.params
        chosen = self._given_selection
        if chosen is None:
            chosen = latest_scenario_per_entity(self.warehouse, p.report_date, p.models)
        return self._stage(chosen.withColumn("route", route_by_cutover("approveddate", p.cutover)))

    @cached_property
    def resolved(self) -> DataFrame:
        """Selected scenarios whose entity version has a legacy entity row, with its codes."""
        versions = with_entity_version(
            self.selected, self.warehouse.entity_legacy, self.params.version_bucket_days
        )
        return self._stage(
            attach_identifiers(versions, self.warehouse.entity_legacy).withColumn(
                "financialid", financial_id("financialcontext")
            )
        )

    @cached_property
    def financial(self) -> DataFrame:
        """Resolved scenarios of the financial model: the ones whose statements are tried."""
        return self.resolved.filter(F.col("modelid") == FINANCIAL_MODEL)

    @cached_property
    def referenced(self) -> DataFrame:
        """Legacy statement rows that the financial scenarios refer to: the one read of that table.

        Candidates are dated by these rows and legacy figures are matched to them.
        """
        refs = self.financial.select(
            "approveid", "entityid", "financialid", F.explode(statement_ids("financialcontext")).alias("statementid")
        ).distinct()
        statements = self.warehouse.statement_legacy.select(
            "pkid_", "versionid_", F.col("entityid").alias("row_entity"), "financialid", "statementid",
            "statementdatekey_", F.col("statementyear").alias("row_year"), F.col("sourcepopulateddate_").alias("loaded"),
        )
        return self._stage(refs.join(statements, ["financialid", "statementid"]))

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate statements of the financial scenarios, ranked in trial order."""
        dated = self.referenced.groupBy(*SCENARIO_KEY, "financialid", "statementid").agg(
            F.max("statementdatekey_").alias("statementdatekey"), F.max("row_year").alias("statementyear")
        )
        return rank_candidates(dated, SCENARIO_KEY)

    def routed(self, route: str) -> DataFrame:
        """Candidates of the scenarios of one route, with what a match needs to know of the scenario."""
        scenarios = self.financial.filter(F.col("route") == route).select(
            "approveid", "entityid", "entityversion", "financialcontext", "approveddate",
            F.col("sourcepopulateddate_").alias("scenario_load"),
        )
        return self.candidates.join(scenarios, SCENARIO_KEY, "inner")

    # -- matches per route -------------------------------------------------------------

    @cached_property
    def legacy_matches(self) -> DataFrame:
        """Legacy-route candidates matched to legacy statement versions with figures.

        A match needs the statement row of the scenario's entity, financial id
        and statement id, loaded by the scenario's load time, a figures row for
        its version, and a legacy copy of the scenario that is still approved.
        Per (scenario, candidate, statement row) the version loaded last wins.
        """
        wh = self.warehouse
        cands = self.routed(LEGACY)
        copies = wh.scenario_legacy.filter(
            (F.col("isdeleted_") == F.lit(False))
            & (F.col("islatestapprovedscenario") == F.lit(True))
            & (F.col("isprimary") == F.lit(True))
            & (F.col("modelid") == FINANCIAL_MODEL)
            & (F.col("approvalstatus") == "2")
        ).select("entityid", "financialcontext", "approveddate", F.col("nextreviewdate").alias("copy_review"))
        copy_review = (
            cands.select("approveid", "entityid", "financialcontext", "approveddate").distinct()
            .join(copies, ["entityid", "financialcontext", "approveddate"], "inner")
            .groupBy("approveid", "entityid")
            .agg(F.max("copy_review").alias("nextreviewdate"))
        )
        statements = self.referenced.filter(F.col("loaded").isNotNull()).drop("financialid", "statementdatekey_")
        amounts = wh.amounts_legacy.select("pkid_", "versionid_", "salesrevenues", "totalassets")
        matches = (
            cands.drop("statementyear")
            .join(statements, [*SCENARIO_KEY, "statementid"], "inner")
            .filter((F.col("loaded") <= F.col("scenario_load")) & (to_long("row_entity") == F.col("entityid")))
            .join(amounts, ["pkid_", "versionid_"], "inner")
            .join(copy_review, ["approveid", "entityid"], "inner")
        )
        # Latest version first; among its figures rows the largest sales, then assets.
        best = latest_per_key(
            matches,
            ["approveid", "entityid", "statementid", "pkid_"],
            [
                F.desc("loaded"), F.desc("versionid_"), F.desc_nulls_last("salesrevenues"),
                F.desc_nulls_last("totalassets"), F.desc_nulls_last("row_year"),
            ],
        )
        return best.select(
            "approveid", "entityid", F.lit(LEGACY).alias("route"), "statementid", "candidate_rank", "pkid_",
            "versionid_", F.col("row_year").alias("statementyear"), "salesrevenues", "totalassets", "nextreviewdate",
        )

    @cached_property
    def current_matches(self) -> DataFrame:
        """Current-route candidates matched to current statement versions."""
        return self.matches_in_current_tables(CURRENT)

    def matches_in_current_tables(self, route: str) -> DataFrame:
        """Candidates of one route matched to current statement versions (figures inline).

        A match needs the statement row of the scenario's entity, financial id
        and statement id loaded by the scenario's load time, and a current
        entity row for the scenario's entity version. The review date is the
        latest of the approved scenario rows with the same entity, context and
        approval time.
        """
        wh = self.warehouse
        current_entities = (
            wh.entity_current.select(to_long("entityid").alias("entityid"), F.col("versionid_").alias("entityversion"))
            .filter(F.col("entityid").isNotNull())
            .distinct()
        )
        cands = self.routed(route).join(current_entities, ["entityid", "entityversion"], "left_semi")
        approved = approved_scenarios(wh.scenario).select(
            to_long("entityid").alias("entityid"), "financialcontext", "approveddate",
            F.col("nextreviewdate").alias("copy_review"),
        )
        copy_review = (
            cands.select("approveid", "entityid", "financialcontext", "approveddate").distinct()
            .join(approved, ["entityid", "financialcontext", "approveddate"], "inner")
            .groupBy("approveid", "entityid")
            .agg(F.max("copy_review").alias("nextreviewdate"))
        )
        statements = wh.statement_current.select(
            "pkid_", "versionid_", F.col("entityid").alias("row_entity"), "financialid", "statementid",
            F.col("statementyear").alias("row_year"), "salesrevenues", "totalassets",
            F.col("sourcepopulateddate_").alias("loaded"),
        ).filter(F.col("loaded").isNotNull())
        matches = (
            cands.drop("statementyear")
            .join(statements, ["financialid", "statementid"], "inner")
            .filter((F.col("loaded") <= F.col("scenario_load")) & (to_long("row_entity") == F.col("entityid")))
            .join(copy_review, ["approveid", "entityid"], "inner")
        )
        best = latest_per_key(
            matches,
            ["approveid", "entityid", "statementid", "pkid_"],
            [
                F.desc("loaded"), F.desc("versionid_"), F.desc_nulls_last("salesrevenues"),
                F.desc_nulls_last("totalassets"), F.desc_nulls_last("row_year"),
            ],
        )
        return best.select(
            "approveid", "entityid", F.lit(CURRENT).alias("route"), "statementid", "candidate_rank", "pkid_",
            "versionid_", F.col("row_year").alias("statementyear"), "salesrevenues", "totalassets", "nextreviewdate",
        )

    @cached_property
    def first_available(self) -> DataFrame:
        """Per scenario every match of the best-ranked candidate that has any."""
        return self._stage(
            first_available(
                self.legacy_matches.unionByName(self.current_matches), ["approveid", "entityid"], "candidate_rank"
            )
        )

    @cached_property
    def fallbacks(self) -> DataFrame:
        """Reported scenarios whose figures came from a candidate other than the first."""
        used = self.first_available.select("approveid", "entityid", "route", "statementid", "candidate_rank").distinct()
        newest = self.candidates.filter(F.col("candidate_rank") == 1).select(
            *SCENARIO_KEY, F.col("statementid").alias("newest_statementid")
        )
        return used.filter(F.col("candidate_rank") > 1).join(newest, SCENARIO_KEY, "inner").select(
            "approveid", "entityid", "route", "newest_statementid",
            F.col("statementid").alias("used_statementid"), F.col("candidate_rank").alias("used_rank"),
        )

    @cached_property
    def late_candidates(self) -> DataFrame:
        """Candidates whose every version in the routed table was loaded after the scenario."""

        current = self.routed(CURRENT).select(*SCENARIO_KEY, "financialid", "statementid").join(
            self.warehouse.statement_current.select(
                "financialid", "statementid", F.col("entityid").alias("row_entity"),
                F.col("sourcepopulateddate_").alias("loaded"),
            ),
            ["financialid", "statementid"],
        )
        late = []
        for route, rows in ((LEGACY, self.referenced), (CURRENT, current)):
            loads = rows.filter(to_long("row_entity") == F.col("entityid")).groupBy(*SCENARIO_KEY, "statementid")
            first = loads.agg(F.min("loaded").alias("first_load"))
            late.append(self.routed(route).join(first, [*SCENARIO_KEY, "statementid"]).withColumn("route", F.lit(route)))
        return (
            late[0].unionByName(late[1])
            .filter(F.col("first_load") > F.col("scenario_load"))
            .select("approveid", "entityid", "route", "statementid", "candidate_rank", "first_load")
        )

    def restated(self, as_of: dt.datetime) -> DataFrame:
        """Reported rows whose figures were revised after the rating, as known at ``as_of``.

        The newest later version of each reported row is compared with what was reported.
        """
        reported = self.first_available.join(
            self.selected.select(*SCENARIO_KEY, F.col("sourcepopulateddate_").alias("scenario_load")), SCENARIO_KEY
        )
        versions = self.warehouse.statement_current.select(
            "pkid_", F.col("entityid").alias("row_entity"), F.col("versionid_").alias("revised_version"),
            F.col("salesrevenues").alias("revised_sales"), F.col("totalassets").alias("revised_assets"),
            F.col("sourcepopulateddate_").alias("revised_at"),
        ).filter(F.col("revised_at") <= ntz(as_of))
        later = reported.join(versions, "pkid_").filter(
            (F.col("revised_at") > F.col("scenario_load")) & (to_long("row_entity") == F.col("entityid"))
        )
        newest = latest_per_key(
            later,
            [*SCENARIO_KEY, "pkid_"],
            [
                F.desc("revised_at"), F.desc_nulls_last("revised_version"), F.desc_nulls_last("revised_sales"),
                F.desc_nulls_last("revised_assets"),
            ],
        )
        same = F.col("salesrevenues").eqNullSafe(F.col("revised_sales")) & F.col("totalassets").eqNullSafe(
            F.col("revised_assets")
        )
        return newest.filter(~same).select(
            *SCENARIO_KEY, "pkid_", F.col("versionid_").alias("reported_version"), "revised_version",
            F.col("salesrevenues").alias("reported_sales"), "revised_sales",
            F.col("totalassets").alias("reported_assets"), "revised_assets", "revised_at",
        )

    # -- report rows ---------------------------------------------------------------------

    @cached_property
    def projection(self) -> DataFrame:
        """The figure rows as report text, with pkid_ kept for ordering."""
        wh = self.warehouse
        current_ids = wh.entity_current.select(
            to_long("entityid").alias("_entity"), F.col("versionid_").alias("_version"),
            F.col("cdicode").alias("current_cdi"), F.col("gc18").alias("current_afm"),
        )
        scenario = self.financial.select(
            "approveid", "entityid", "entityversion", "cdi", "afm", "grade_label", "approveddate"
        )
        # Current-route rows take the current entity codes: joined first, then the
        # smallest code chosen per report row (a version may be recorded twice).
        joined = self.first_available.join(scenario, ["approveid", "entityid"], "inner").join(
            current_ids,
            (F.col("route") == CURRENT)
            & (F.col("entityid") == F.col("_entity"))
            & (F.col("entityversion") == F.col("_version")),
            "left",
        )
        rows = latest_per_key(
            joined,
            ["approveid", "entityid", "pkid_"],
            [F.asc_nulls_last("current_cdi"), F.asc_nulls_last("current_afm")],
        )
        legacy = F.col("route") == LEGACY
        return rows.select(
            F.when(legacy, F.col("cdi")).otherwise(F.col("current_cdi")).alias("cdi"),
            F.when(legacy, F.col("afm")).otherwise(F.col("current_afm")).alias("afm"),
            normalize_grade("grade_label").alias("grade"),
            figure_time("approveddate").alias("approveddate"),
            expire_review("nextreviewdate", self.params.today).alias("nextreviewdate"),
            F.lit(FINANCIAL_MODEL).alias("ratingmodelname"),
            F.col("statementyear").cast("string").alias("fiscalyear"),
            truncated_amount("salesrevenues").alias("salesrevenues"),
            truncated_amount("totalassets").alias("totalassets"),
            F.col("entityid").cast("string").alias("entityid"),
            "pkid_",
            F.col("entityid").alias("_entity_no"),
            F.col("approveid").alias("_approveid"),
        )

    @cached_property
    def placeholders(self) -> DataFrame:
        """One figure-less row per financial scenario with candidates but no match."""
        with_candidates = self.financial.join(self.candidates.select(*SCENARIO_KEY), SCENARIO_KEY, "left_semi")
        missing = with_candidates.join(
            self.first_available.select("approveid", "entityid"), ["approveid", "entityid"], "left_anti"
        )
        return missing.select(
            F.coalesce("cdi", F.lit("")).alias("cdi"),
            F.coalesce("afm", F.lit("")).alias("afm"),
            normalize_grade("grade_label").alias("grade"),
            placeholder_time("approveddate").alias("approveddate"),
            expire_review("nextreviewdate", self.params.today).alias("nextreviewdate"),
            F.lit(FINANCIAL_MODEL).alias("ratingmodelname"),
            F.lit(None).cast("string").alias("fiscalyear"),
            F.lit(None).cast("string").alias("salesrevenues"),
            F.lit(None).cast("string").alias("totalassets"),
            F.col("entityid").cast("string").alias("entityid"),
            F.col("entityid").alias("_entity_no"),
            F.col("approveid").alias("_approveid"),
        )

    @cached_property
    def non_financial(self) -> DataFrame:
        """One figure-less row per resolved scenario of a model other than the financial one."""
        return self.resolved.filter(F.col("modelid") != FINANCIAL_MODEL).select(
            F.coalesce("cdi", F.lit("")).alias("cdi"),
            F.coalesce("afm", F.lit("")).alias("afm"),
            normalize_grade("grade_label").alias("grade"),
            day_month_year("approveddate").alias("approveddate"),
            expire_review("nextreviewdate", self.params.today).alias("nextreviewdate"),
            F.col("modelid").alias("ratingmodelname"),
            F.lit(None).cast("string").alias("fiscalyear"),
            F.lit(None).cast("string").alias("salesrevenues"),
            F.lit(None).cast("string").alias("totalassets"),
            F.col("entityid").cast("string").alias("entityid"),
            F.col("entityid").alias("_entity_no"),
            F.col("approveid").alias("_approveid"),
        )

    @cached_property
    def union(self) -> DataFrame:
        """Figure, placeholder and non-financial rows; nothing is de-duplicated."""
        return (
            self.projection.withColumn("kind", F.lit(FIGURES))
            .unionByName(self.placeholders.withColumn("kind", F.lit(PLACEHOLDER)), allowMissingColumns=True)
            .unionByName(self.non_financial.withColumn("kind", F.lit(NON_FINANCIAL)), allowMissingColumns=True)
        )

    @cached_property
    def ordered(self) -> DataFrame:
        """The report rows numbered in report order.

        Figure rows first by entity number then pkid_; the other rows after,
        by entity number.
        """
        return numbered_report(self.union).select(*REPORT_COLUMNS, "row_no")

    # -- run summary -----------------------------------------------------------------

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per selected scenario with what happened to it."""
        resolved = self.resolved.select("approveid", "entityid", F.lit(True).alias("_resolved"))
        with_candidates = self.candidates.select(*SCENARIO_KEY).distinct().withColumn("_candidates", F.lit(True))
        reported = (
            self.first_available.select("approveid", "entityid").distinct().withColumn("_reported", F.lit(True))
        )
        rows = (
            self.selected.join(resolved, ["approveid", "entityid"], "left")
            .join(with_candidates, SCENARIO_KEY, "left")
            .join(reported, ["approveid", "entityid"], "left")
        )
        outcome = (
            F.when(F.col("_resolved").isNull(), F.lit("no_entity"))
            .when(F.col("modelid") != FINANCIAL_MODEL, F.lit("non_financial"))
            .when(F.col("_candidates").isNull(), F.lit("no_candidates"))
            .when(F.col("_reported").isNotNull(), F.lit("reported"))
            .otherwise(F.lit("placeholder"))
        )
        return rows.select(
            "entityid", "approveid", "route", outcome.alias("outcome"), is_malformed().alias("malformed")
        )

    @cached_property
    def outcome_summary(self) -> DataFrame:
        """Number of selected scenarios, and of malformed ones, per route and outcome."""
        return self.outcomes.groupBy("route", "outcome").agg(
            F.count(F.lit(1)).alias("scenarios"),
            F.sum(F.col("malformed").cast("bigint")).alias("malformed"),
        )
