"""Command line: ``python -m starhouse load|gold|table|reports --warehouse FOLDER ...``."""

from __future__ import annotations

import argparse
import datetime as dt

from .config import spark_session
from .plans import loads


def main(arguments: list[str] | None = None) -> int:
    """Run one load or the reports and print what was stored; returns the exit code."""
    parser = argparse.ArgumentParser(prog="starhouse", description="Load the sales warehouse or store its reports.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in (("load", "refresh silver and gold from the raw extracts"),
                       ("table", "reload one silver table from its raw extract"),
                       ("gold", "rebuild gold from stored silver; publish it if its keys are sound"),
                       ("reports", "store every KPI report")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--warehouse", required=True, help="folder of the warehouse")
        if name in ("load", "table"):
            job.add_argument("--raw", required=True, help="folder of the raw extracts")
            job.add_argument("--as-of", type=dt.date.fromisoformat, help="birth dates after this day are dropped")
        if name == "table":
            job.add_argument("name", choices=list(loads.SILVER_BUILDS))
    args = parser.parse_args(arguments)

    spark = spark_session()
    if args.job == "reports":
        statuses = loads.kpi_reports(spark, args.warehouse)
        for report, status in statuses:
            print(report, status)
        return int(any(status != "ok" for _, status in statuses))
    if args.job == "gold":
        result = loads.checked_gold_load(spark, args.warehouse)
        result.show(truncate=False)
        return int(not result.first()["published"])
    if args.job == "table":
        result = loads.single_table_reload(spark, args.raw, args.warehouse, args.name, as_of=args.as_of)
    else:
        result = loads.full_load(spark, args.raw, args.warehouse, as_of=args.as_of)
    result.to_df(spark).show(truncate=False)
    return int(bool(result.violations))


if __name__ == "__main__":
    raise SystemExit(main())
