"""Run the daily refresh, or one of its stages, as a Spark application.

    spark-submit --py-files tillwise.zip -m tillwise all --source /landing/today
    python -m tillwise all --source /landing/today --quarantine
    python -m tillwise all --csv /exports/today --headings headings.json

Each stage can also be scheduled by itself and works from what the one before it stored:

    python -m tillwise load --source /landing/today --quarantine
    python -m tillwise mart
    python -m tillwise publish --jdbc-url jdbc:postgresql://host/db --jdbc-table store_mart

One month of stored sales can be replaced by a corrected export of its receipt lines:

    python -m tillwise all --source /landing/today --quarantine --keep-lines
    python -m tillwise month --month 2024-03 --source /exports/receipt_lines_2024_03.parquet

Stages: ``load`` (model tables with constraint checks), ``mart`` (gated store mart, of the loaded
tables or with --source of the raw ones), ``publish`` (the stored mart to the serving table) and
``all`` (the three in order, stopping at the first failure). Output lands under
``<spark.checkpoint.dir>/tillwise``; the session must name that folder on a cluster. A database user
and password are read from JDBC_USER and JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys
from pathlib import Path

from tillwise.model import RAW_SCHEMAS
from tillwise.plans import backfill, refresh
from tillwise.session import session
from tillwise.sources.layout import DateRangeError
from tillwise.sources.run_lock import RunInProgress
from tillwise.sources.serving import JdbcTarget


def _database(args: argparse.Namespace) -> JdbcTarget | None:
    if not args.jdbc_url:
        return None
    given = {"driver": args.jdbc_driver, "user": os.environ.get("JDBC_USER"), "password": os.environ.get("JDBC_PASSWORD")}
    return JdbcTarget(args.jdbc_url, args.jdbc_table, {name: value for name, value in given.items() if value}, args.jdbc_create_options)


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillwise", description="Retail store-mart refresh on Spark")
    parser.add_argument("stage", choices=[*refresh.STAGES, "all", "month"], nargs="?", default="all")
    parser.add_argument("--source", help="folder holding the raw <table>.parquet landings; with 'month' the Parquet export of its receipt lines")
    parser.add_argument("--csv", help="with 'load' and 'all': folder holding <table>.csv exports of the model tables instead")
    parser.add_argument("--headings", help='with --csv: JSON file of {"table": {"column": "heading in the export"}}')
    parser.add_argument("--quarantine", action="store_true", help="with 'load' and 'all': set aside rows that break a constraint and go on")
    parser.add_argument("--keep-lines", action="store_true", help="with 'all' and --quarantine: keep the receipt lines, so that months can be replaced later")
    parser.add_argument("--month", type=lambda text: dt.datetime.strptime(text, "%Y-%m").date(), help="with 'month': the month to replace, as YYYY-MM")
    parser.add_argument("--jdbc-url", help="also publish to this database")
    parser.add_argument("--jdbc-table", default="store_mart")
    parser.add_argument("--jdbc-driver", help="class name of the JDBC driver")
    parser.add_argument("--jdbc-create-options", default="", help="put behind CREATE TABLE if the database table is absent, such as its engine and sort order")
    args = parser.parse_args(argv)
    if (args.csv or args.quarantine) and args.stage not in ("load", "all"):
        parser.error("--csv and --quarantine go with the stages 'load' and 'all'")
    if args.csv and (args.source or args.quarantine):
        parser.error("--csv goes with neither --source nor --quarantine")
    if args.keep_lines and not (args.stage == "all" and args.quarantine):
        parser.error("--keep-lines goes with 'all' and --quarantine")
    if (args.stage == "month") != bool(args.month) or args.month and not args.source:
        parser.error("'month' needs --month and --source")
    if args.stage in ("load", "all") and not (args.source or args.csv):
        parser.error("--source or --csv is required")
    return args


def main(argv: list[str] | None = None) -> int:
    args = _arguments(argv)
    spark = session(f"tillwise-{args.stage}")
    database = _database(args)
    headings = json.loads(Path(args.headings).read_text("utf-8")) if args.headings else None
    try:
        if args.stage == "load" and args.quarantine:
            tables = refresh.load_with_quarantine(spark, args.source)
            print("\n".join(f"{name} loaded to {folder}" for name, folder in tables.items()))
        elif args.stage == "load":
            if args.csv:
                result = refresh.load_tables(spark, refresh.csv_tables(spark, args.csv, headings))
            else:
                result = refresh.reload_sources(spark, args.source)
            result.report.show(truncate=False)
            return 0 if result.passed else 1
        elif args.stage == "mart":
            mart = refresh.materialize_mart(spark, args.source) if args.source else refresh.mart_of_loaded_tables(spark)
            print(f"mart stored: {mart.count()} rows")
        elif args.stage == "publish":
            print(f"serving table published: {refresh.publish_stored_mart(spark, database=database).count()} rows")
        elif args.stage == "month":
            export = spark.read.schema(RAW_SCHEMAS[refresh.LINES]).parquet(args.source)
            print(f"serving table published: {backfill.replace_month(spark, args.month, export, database=database).count()} rows")
        elif args.csv:
            print(f"serving table published: {refresh.refresh_from_csv(spark, args.csv, headings, database=database).count()} rows")
        elif args.quarantine:
            print(f"serving table published: {refresh.refresh_with_quarantine(spark, args.source, database=database, keep_lines=args.keep_lines).count()} rows")
        else:
            refresh.full_refresh(spark, args.source, database=database).show(100, truncate=False)
        return 0
    except refresh.CheckFailed as failed:
        print(str(failed), file=sys.stderr)
        failed.report.show(100, truncate=False)
        return 1
    except (RunInProgress, LookupError, DateRangeError) as refused:
        print(str(refused), file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
