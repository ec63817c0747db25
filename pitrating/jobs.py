"""Named jobs: each takes ``(spark, warehouse_dir)`` plus keyword parameters.

``warehouse_dir`` holds one Parquet table per name (``<name>.parquet``). Each
job returns a DataFrame that finishes its work when the caller collects or
writes it. The report jobs first compute the steps that others share, and keep
them in the checkpoint folder. Where a job's purpose is to write (exports,
landing, backfill, streams), it writes under the session's shared folder
(``spark.checkpoint.dir``) unless an output folder is given, and returns what
it wrote, read back.

Default parameters: report date 2025-06-30, today 2025-07-01, model list
('FA_FIN',), cut-over 2023-10-10 00:00:00; comparisons run from 2024-06-30 to
2025-06-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitrating.plans import analysis, audit, contexts, events, figures, formats, identity, quality, selection, statements
from pitrating.plans.backfill import backfill
from pitrating.plans.params import CUTOVER, DEFAULT_MODELS, ReportParams
from pitrating.plans.refresh import snapshot_refresh as refresh_snapshot
from pitrating.plans.snapshot import MATCH_COLUMNS, REPORT_COLUMNS, Snapshot
from pitrating.session import new_output_dir
from pitrating.sources.landing import land_tables
from pitrating.sources.report_file import read_report, write_report, write_summary
from pitrating.sources.warehouse import Warehouse, check_files, read_table, scan_counts
from pitrating.streaming.latest_grade import latest_grade_stream as streaming_latest_grade
from pitrating.streaming.latest_grade import ratings_without_grade as streaming_missing_ratings
from pitrating.streaming.statement_versions import statement_version_stream as streaming_statement_versions

DEFAULT_REPORT_DATE = dt.date(2025, 6, 30)
DEFAULT_TODAY = dt.date(2025, 7, 1)
DEFAULT_EARLIER_DATE = dt.date(2024, 6, 30)
RESTATED_BY = dt.datetime(2026, 6, 30)
EARLIER_RUN = dt.datetime(2025, 7, 1)
# Cohorts of the grade transitions: the first and last year whose end is compared with the next.
COHORT_YEARS = (2019, 2024)
# Logarithms of figures further from the median of their peers than this many median distances are outliers.
OUTLIER_LIMIT = 6.0
# The order of events that users are followed through, and the time they have for it.
EVENT_STEPS = ("signup", "view", "click", "purchase")
STEPS_WITHIN = dt.timedelta(days=1)
# Days after which an approved scenario without a rating is overdue.
MAX_DAYS = 30
# A code that more entities share is taken for a placeholder.
MOST_HOLDERS = 5
# A model list wider than the financial model, so other models get figure-less rows.
WIDER_MODELS = ("FA_FIN", "QL_SME", "FA_RE")


def _warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


def _snapshot(
    spark: SparkSession,
    warehouse_dir: str,
    report_date: dt.date,
    today: dt.date,
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> Snapshot:
    return Snapshot(_warehouse(spark, warehouse_dir), ReportParams(report_date, today, models))


# -- selection --------------------------------------------------------------------------


def approved_scenarios(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scenario rows that count as approved for the financial model."""
    return selection.approved_scenarios(_warehouse(spark, warehouse_dir).scenario)


def report_date_cutoff(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Scenario rows approved on or before the report date."""
    return selection.report_date_cutoff(_warehouse(spark, warehouse_dir).scenario, report_date)


def cutover_routing(spark: SparkSession, warehouse_dir: str, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Each scenario's table generation by approval time."""
    return selection.cutover_routing(_warehouse(spark, warehouse_dir).scenario, cutover)


def grade_lookup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every scenario with its rating rows' raw grade labels."""
    wh = _warehouse(spark, warehouse_dir)
    return selection.grade_lookup(wh.scenario, wh.rating, wh.rating_scale)


def latest_scenario_per_entity(
    spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Per entity the latest approved financial scenario up to the report date."""
    return selection.latest_scenario_per_entity(_warehouse(spark, warehouse_dir), report_date)


def normalize_grades(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The rating scale with each label's normalised grade."""
    return selection.normalize_grades(_warehouse(spark, warehouse_dir).rating_scale)


def latest_grade_as_of(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per entity the latest approved grade up to the report date."""
    return selection.latest_grade_as_of(_warehouse(spark, warehouse_dir), report_date)


def review_calendar(
    spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Entities per month of their next review after the report date, by route and grade."""
    return selection.review_calendar(_warehouse(spark, warehouse_dir), report_date)


def grade_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each entity's approved grades with the report dates they are valid for."""
    return selection.grade_history(_warehouse(spark, warehouse_dir))


def grade_changes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approvals that changed an entity's grade, with the grade before and after."""
    return selection.grade_changes(_warehouse(spark, warehouse_dir))


def conform_types(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The scenario table with integer ids, boolean flags and review dates."""
    return selection.conform_types(_warehouse(spark, warehouse_dir).scenario)


def reviews_due(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Entities whose latest rating is due or overdue for review today."""
    return selection.reviews_due(_warehouse(spark, warehouse_dir), report_date, today)


# -- contexts and candidates ------------------------------------------------------------------


def decode_contexts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each scenario's financial id, entity version and blank flag."""
    return contexts.decode_contexts(_warehouse(spark, warehouse_dir).scenario)


def explode_statement_refs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per statement a scenario's context references."""
    return contexts.statement_refs(_warehouse(spark, warehouse_dir).scenario)


def malformed_contexts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Contexts that do not decode in full, with each reason."""
    return contexts.malformed_contexts(_warehouse(spark, warehouse_dir).scenario)


def entity_version_asof(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Entity version loaded last by each blank-context scenario's load time."""
    wh = _warehouse(spark, warehouse_dir)
    return contexts.entity_version_asof(wh.scenario, wh.entity_legacy)


def entity_identifiers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each scenario's resolved entity version with its customer code and tax number."""
    wh = _warehouse(spark, warehouse_dir)
    return contexts.entity_identifiers(wh.scenario, wh.entity_legacy)


def referenced_statements(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Legacy statement rows that scenarios reference, over all versions."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.referenced_statements(wh.scenario, wh.statement_legacy)


def statement_recency(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Latest statement date of each legacy statement over its versions."""
    return statements.statement_recency(_warehouse(spark, warehouse_dir).statement_legacy).drop("statementyear")


def ranked_statements(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each scenario's candidate statements in trial order."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.ranked_statements(wh.scenario, wh.statement_legacy).drop("statementyear")


def newest_statement(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each scenario's first-tried statement, 0 without candidates."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.newest_statement(wh.scenario, wh.statement_legacy)


def newest_statement_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fiscal year of each scenario's first-tried statement."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.newest_statement_year(wh.scenario, wh.statement_legacy)


def statement_year_gaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Financial spreads whose statements skip fiscal years, one row per gap."""
    return statements.statement_year_gaps(_warehouse(spark, warehouse_dir).statement_legacy)


def orphan_statement_refs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Statement references that match no legacy statement."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.orphan_statement_refs(wh.scenario, wh.statement_legacy)


def missing_amounts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Legacy statement versions without figures."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.missing_amounts(wh.statement_legacy, wh.amounts_legacy)


def statement_version_asof(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per reference and statement row, the version with figures current at the scenario's load."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.statement_version_asof(wh.scenario, wh.statement_legacy, wh.amounts_legacy)


def financials_as_of(spark: SparkSession, warehouse_dir: str, as_of: dt.datetime = CUTOVER) -> DataFrame:
    """Per legacy statement row, its latest version with figures loaded by ``as_of``."""
    wh = _warehouse(spark, warehouse_dir)
    return statements.financials_as_of(wh.statement_legacy, wh.amounts_legacy, as_of)


# -- the snapshot and its steps ----------------------------------------------------------------


def legacy_financials(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Legacy statement matches of the selected legacy-route scenarios."""
    return _snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY).legacy_matches.select(*MATCH_COLUMNS)


def current_financials(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Current statement matches of the selected current-route scenarios."""
    return _snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY).current_matches.select(*MATCH_COLUMNS)


def first_available_statement(
    spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Per selected scenario all matches of its best-ranked candidate with any."""
    return _snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY).first_available


def fallback_statements(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Reported scenarios whose figures came from an older statement than the newest."""
    return _snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY).fallbacks


def late_statement_candidates(
    spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Candidates a selected scenario could not use because every version came later."""
    return _snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY).late_candidates


def placeholder_rows(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Figure-less report rows for scenarios whose candidates had no usable figures."""
    return _snapshot(spark, warehouse_dir, report_date, today).placeholders.select(*REPORT_COLUMNS)


def non_financial_rows(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = WIDER_MODELS,
) -> DataFrame:
    """Figure-less report rows for selected scenarios of non-financial models."""
    return _snapshot(spark, warehouse_dir, report_date, today, models).non_financial.select(*REPORT_COLUMNS)


def report_projection(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """The matched statement rows as report text, with pkid_."""
    return _snapshot(spark, warehouse_dir, report_date, today).projection.select(*REPORT_COLUMNS, "pkid_")


def report_union(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> DataFrame:
    """Figure, placeholder and non-financial rows with their kind."""
    return _snapshot(spark, warehouse_dir, report_date, today, models).union.select(*REPORT_COLUMNS, "pkid_", "kind")


def report_order(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> DataFrame:
    """The report rows numbered in report order."""
    return _snapshot(spark, warehouse_dir, report_date, today, models).ordered


def rating_snapshot(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS, out_dir: str | None = None,
) -> DataFrame:
    """The point-in-time rating report for the report date, numbered in report order.

    With ``out_dir`` the report is also written there as ``report_<yyyyMMdd>``,
    replacing an earlier one for the date (header-only when empty).
    """
    ordered = _snapshot(spark, warehouse_dir, report_date, today, models).ordered
    if out_dir is not None:
        write_report(spark, ordered, out_dir, report_date)
    return ordered


def scenario_outcomes(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS, out_dir: str | None = None,
) -> DataFrame:
    """What happened to each selected scenario in the report.

    With ``out_dir`` the run summary (scenarios per route and outcome) is also
    written there as ``summary_<yyyyMMdd>``.
    """
    snapshot = _snapshot(spark, warehouse_dir, report_date, today, models)
    if out_dir is not None:
        write_summary(spark, snapshot.outcome_summary, out_dir, report_date)
    return snapshot.outcomes


def outcome_summary(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS,
) -> DataFrame:
    """Number of selected scenarios per route and outcome."""
    return _snapshot(spark, warehouse_dir, report_date, today, models).outcome_summary


def snapshot_diff(
    spark: SparkSession, warehouse_dir: str,
    before: dt.date = DEFAULT_EARLIER_DATE, after: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Entities added, removed, regraded or unchanged between two report dates."""
    return analysis.snapshot_diff(_warehouse(spark, warehouse_dir), before, after, today)


def grade_migration(
    spark: SparkSession, warehouse_dir: str,
    before: dt.date = DEFAULT_EARLIER_DATE, after: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Entities per (grade before, grade after) between two report dates."""
    return analysis.grade_migration(_warehouse(spark, warehouse_dir), before, after, today)


def grade_distribution(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Reported entities and report rows per grade."""
    return analysis.grade_distribution(_snapshot(spark, warehouse_dir, report_date, today))


def restated_figures(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY, as_of: dt.datetime = RESTATED_BY,
) -> DataFrame:
    """Reported figures that were revised after the rating and by ``as_of``."""
    return _snapshot(spark, warehouse_dir, report_date, today).restated(as_of)


def rerun_differences(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY, earlier_run: dt.datetime = EARLIER_RUN,
) -> DataFrame:
    """Entities whose report rows differ between a run at ``earlier_run`` and a run on all rows."""
    return audit.rerun_differences(_warehouse(spark, warehouse_dir), ReportParams(report_date, today), earlier_run)


def legacy_retirement_check(
    spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Whether legacy-route borrowers would report other figures from the current tables."""
    return audit.legacy_retirement_check(_snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY))


def candidate_trace(spark: SparkSession, warehouse_dir: str, report_date: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """What became of every candidate statement of the selected scenarios, and why."""
    return audit.candidate_trace(_snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY))


def grade_transitions(spark: SparkSession, warehouse_dir: str, years: tuple[int, int] = COHORT_YEARS) -> DataFrame:
    """Share of entities that moved from one grade to another within a year, per cohort year."""
    wh = _warehouse(spark, warehouse_dir)
    return analysis.grade_transitions(wh.scenario, wh.rating, read_table(spark, warehouse_dir, "grade_rank"), *years)


def grade_survival(spark: SparkSession, warehouse_dir: str, end: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Share of ratings not yet downgraded after n months, per grade, as observed until ``end``."""
    wh = _warehouse(spark, warehouse_dir)
    return analysis.grade_survival(wh.scenario, wh.rating, read_table(spark, warehouse_dir, "grade_rank"), end)


def borrower_groups(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, most_holders: int = MOST_HOLDERS,
) -> DataFrame:
    """Entities that share identifiers as groups, with each one's grade and the group's total assets."""
    return identity.borrower_groups(_snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY), most_holders)


def mistyped_tax_numbers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Pairs of entities whose tax numbers differ by one character."""
    wh = _warehouse(spark, warehouse_dir)
    return identity.mistyped_tax_numbers(wh.entity_legacy, wh.entity_current)


def financial_trend(spark: SparkSession, warehouse_dir: str, as_of: dt.datetime = CUTOVER) -> DataFrame:
    """Yearly figures per entity and spread as known at ``as_of``, with growth on the year before."""
    return statements.financial_trend(_warehouse(spark, warehouse_dir).statement_current, as_of)


def figure_periods(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Yearly figures per entity and spread with the load period in which they were the known ones."""
    return figures.figure_periods(_warehouse(spark, warehouse_dir).statement_current)


def figure_outliers(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, as_of: dt.datetime = RESTATED_BY, limit: float = OUTLIER_LIMIT,
) -> DataFrame:
    """Figures far from those of entities with the same grade in the same fiscal year."""
    return figures.figure_outliers(_warehouse(spark, warehouse_dir), report_date, as_of, limit)


def rerating_worklist(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, as_of: dt.datetime = RESTATED_BY,
) -> DataFrame:
    """Ratings whose borrower has figures for a later fiscal year by ``as_of``, and how far those moved."""
    return figures.rerating_worklist(_snapshot(spark, warehouse_dir, report_date, DEFAULT_TODAY), as_of)


# -- formatting -------------------------------------------------------------------------------


def format_amounts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current statement figures truncated to two decimals, as text."""
    return formats.format_amounts(_warehouse(spark, warehouse_dir).statement_current)


def format_amounts_compat(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current statement figures printed as older reports did."""
    return formats.format_amounts_compat(_warehouse(spark, warehouse_dir).statement_current)


def format_approval_times(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approval times in each report row style."""
    return formats.format_approval_times(_warehouse(spark, warehouse_dir).scenario)


def expire_review_dates(spark: SparkSession, warehouse_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Next-review dates as report text for today."""
    return formats.expire_review_dates(_warehouse(spark, warehouse_dir).scenario, today)


# -- data quality ------------------------------------------------------------------------------


def conform_rejects(
    spark: SparkSession, warehouse_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine rows whose text entity id is not an integer; their count per table and id text."""
    quarantine_dir = quarantine_dir or new_output_dir(spark, "conform_rejects")
    return quality.quarantine_rejects(_warehouse(spark, warehouse_dir), quarantine_dir)


def cutover_figure_diff(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Statement versions whose figures differ between the generations."""
    wh = _warehouse(spark, warehouse_dir)
    return quality.cutover_figure_diff(wh.amounts_legacy, wh.statement_current)


def current_only_statements(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Statements only the current generation knows."""
    wh = _warehouse(spark, warehouse_dir)
    return quality.current_only_statements(wh.statement_legacy, wh.statement_current)


def scenario_copy_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scenarios up to the cut-over without a legacy copy."""
    wh = _warehouse(spark, warehouse_dir)
    return quality.scenario_copy_check(wh.scenario, wh.scenario_legacy)


def conflicting_entity_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Entity versions recorded with different identifiers."""
    return quality.conflicting_entity_versions(_warehouse(spark, warehouse_dir).entity_legacy)


def entity_version_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Entity versions as validity intervals."""
    return quality.entity_version_history(_warehouse(spark, warehouse_dir).entity_legacy)


def warehouse_scan(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows read per table, with declared schemas checked."""
    check_files(spark, warehouse_dir)
    return scan_counts(_warehouse(spark, warehouse_dir))


# -- events -----------------------------------------------------------------------------------


def latest_event_per_user(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each user's most recent event."""
    return events.latest_event_per_user(read_table(spark, warehouse_dir, "events"))


def event_asof_last_purchase(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each event with the same user's last purchase at or before it."""
    return events.event_asof_last_purchase(read_table(spark, warehouse_dir, "events"))


def event_sequences(
    spark: SparkSession, warehouse_dir: str,
    steps: tuple[str, ...] = EVENT_STEPS, within: dt.timedelta = STEPS_WITHIN,
) -> DataFrame:
    """How far each user gets through ``steps`` in order and in time, and where the others stop."""
    return events.event_sequences(read_table(spark, warehouse_dir, "events"), steps, within)


# -- jobs that write -----------------------------------------------------------------------------

BACKFILL_DATES = (
    dt.date(2023, 12, 31),
    dt.date(2024, 6, 30),
    dt.date(2024, 12, 31),
    dt.date(2025, 6, 30),
    dt.date(2025, 12, 31),
)


def report_csv_export(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the report as ``report_<yyyyMMdd>`` ';'-delimited text and return it read back."""
    out_dir = out_dir or new_output_dir(spark, "report_csv_export")
    write_report(spark, _snapshot(spark, warehouse_dir, report_date, today).ordered, out_dir, report_date)
    return read_report(spark, out_dir, report_date)


def warehouse_landing(spark: SparkSession, warehouse_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Copy the nine tables to a folder of the same layout; rows read and written per table."""
    return land_tables(spark, warehouse_dir, lake_dir or new_output_dir(spark, "warehouse_landing"))


def statement_consolidation(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both generations of statements as one history with figures; return it read back."""
    out_dir = out_dir or new_output_dir(spark, "statement_consolidation")
    return figures.statement_consolidation(_warehouse(spark, warehouse_dir), out_dir)


def snapshot_backfill(
    spark: SparkSession, warehouse_dir: str,
    report_dates: tuple[dt.date, ...] = BACKFILL_DATES, today: dt.date = DEFAULT_TODAY,
    models: tuple[str, ...] = DEFAULT_MODELS, out_dir: str | None = None,
) -> DataFrame:
    """The report of each listed date, written per date and resumable; all rows with their date."""
    out_dir = out_dir or new_output_dir(spark, "snapshot_backfill")
    return backfill(spark, _warehouse(spark, warehouse_dir), list(report_dates), today, models, out_dir)


def snapshot_refresh(
    spark: SparkSession, warehouse_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE, today: dt.date = DEFAULT_TODAY,
    since: dt.datetime = EARLIER_RUN, out_dir: str | None = None,
) -> DataFrame:
    """The report of a run at ``since``, stored and then brought up to date for the entities that new rows touch."""
    folder = f"{(out_dir or new_output_dir(spark, 'snapshot_refresh')).rstrip('/')}/stored_{report_date:%Y%m%d}"
    return refresh_snapshot(_warehouse(spark, warehouse_dir), ReportParams(report_date, today), since, folder)


def latest_grade_stream(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream scenarios and ratings into each entity's latest grade; return it."""
    return streaming_latest_grade(spark, warehouse_dir, out_dir or new_output_dir(spark, "latest_grade_stream"))


def ratings_without_grade(
    spark: SparkSession, warehouse_dir: str, max_days: int = MAX_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Stream scenarios and ratings; return the approved scenarios that wait for a rating for too long."""
    out_dir = out_dir or new_output_dir(spark, "ratings_without_grade")
    return streaming_missing_ratings(spark, warehouse_dir, out_dir, max_days)


def statement_version_stream(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream current statement versions into the current version of each row; return it."""
    return streaming_statement_versions(
        spark, warehouse_dir, out_dir or new_output_dir(spark, "statement_version_stream")
    )
