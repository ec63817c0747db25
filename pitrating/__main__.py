"""Command line: write the rating report for one or more report dates.

    spark-submit --py-files pitrating.zip pitrating/__main__.py \\
        --warehouse /data/warehouse --out /data/reports \\
        --report-date 2025-06-30 [--report-date 2025-12-31 ...] [--today 2025-07-01] \\
        [--model FA_FIN --model QL_SME]

With one report date the report is computed and written as
``<out>/report_<yyyyMMdd>``, replacing an earlier one for that date, with
its run summary (scenarios per route and outcome) as
``<out>/summary_<yyyyMMdd>``. With
several dates the resumable backfill runs: dates already written are skipped.
Any error ends the run with a non-zero exit status; nothing reports success
unless the report was committed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pitrating.plans.backfill import backfill
from pitrating.plans.params import DEFAULT_MODELS, ReportParams
from pitrating.plans.snapshot import Snapshot
from pitrating.session import build_session
from pitrating.sources.report_file import write_report, write_summary
from pitrating.sources.warehouse import Warehouse


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitrating", description=__doc__.splitlines()[0])
    parser.add_argument("--warehouse", required=True, help="folder with one <table>.parquet per table")
    parser.add_argument("--out", required=True, help="folder the reports are written to")
    parser.add_argument("--report-date", type=_date, action="append", required=True)
    parser.add_argument("--today", type=_date, default=dt.date.today(), help="day review dates expire against")
    parser.add_argument("--model", action="append", help="rating models to report (default FA_FIN)")
    args = parser.parse_args(argv)

    spark = build_session()
    models = tuple(args.model or DEFAULT_MODELS)
    warehouse = Warehouse(spark, args.warehouse)
    dates = sorted(set(args.report_date))
    if len(dates) == 1:
        snapshot = Snapshot(warehouse, ReportParams(dates[0], args.today, models))
        rows = write_report(spark, snapshot.ordered, args.out, dates[0])
        write_summary(spark, snapshot.outcome_summary, args.out, dates[0])
        print(f"report {dates[0]:%Y%m%d}: {rows} rows")
    else:
        written = backfill(spark, warehouse, dates, args.today, models, args.out)
        for row in written.groupBy("report_date").count().orderBy("report_date").collect():
            print(f"report {row['report_date']:%Y%m%d}: {row['count']} rows")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
