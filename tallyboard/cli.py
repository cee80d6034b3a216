"""Command-line interface for refreshing reports and running SQL files or built-in queries."""

import argparse
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tallyboard.catalog import discover_queries
from tallyboard.jobs.extract import extract_sales, read_database_sales
from tallyboard.jobs.monthly_base import refresh_incrementally
from tallyboard.jobs.refresh import refresh_reports
from tallyboard.operators.periods import RANKING_LAG
from tallyboard.session import build_session
from tallyboard.sources.folders import publish_table
from tallyboard.sources.jdbc import PASSWORD_VARIABLE, read_jdbc
from tallyboard.sources.snapshots import TIMESTAMP_FORMAT
from tallyboard.sources.statements import run_sql

_MAX_DISPLAY_ROWS = 50
_URL_HELP = f"JDBC URL; the password is read from {PASSWORD_VARIABLE}"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. See ``--help`` for the list."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Recurring sales reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh = subparsers.add_parser(
        "refresh", help="save the deck's datasets as a stamped run"
    )
    refresh.add_argument(
        "source", help=f"Parquet path of the fact table, or {_URL_HELP}"
    )
    refresh.add_argument("output", help="folder that holds the runs")
    refresh.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    refresh.add_argument(
        "--lag", type=int, default=RANKING_LAG, help="months left out of rankings"
    )
    refresh.add_argument(
        "--region-labels", choices=["territory", "country"], default="territory"
    )
    refresh.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    refresh.add_argument(
        "--summary", help="lasting folder; with it, only new loads are read"
    )
    refresh.set_defaults(run=_run_refresh)

    extract = subparsers.add_parser(
        "extract", help="copy the fact table out of a database"
    )
    extract.add_argument("url", help=_URL_HELP)
    extract.add_argument("output", help="Parquet folder to write")
    extract.set_defaults(run=_run_extract)

    for subparser in (refresh, extract):
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--table", default="sales", help="the database's fact table"
        )
        source_group.add_argument(
            "--query", help="SQL, in the database's dialect, that gives the facts"
        )
        source_group.add_argument(
            "--query-file", dest="query", type=_read_text_file, metavar="FILE"
        )
        subparser.add_argument("--connections", type=int, default=8)

    sql = subparsers.add_parser("sql", help="run the report in a SQL file")
    sql.add_argument("file")
    sql.add_argument(
        "tables", nargs="*", type=_parse_table_binding, metavar="name=path"
    )
    sql.add_argument("--url", help=f"let a database run it, not Spark: {_URL_HELP}")
    sql.set_defaults(run=_run_sql_command)

    for subparser in (refresh, extract, sql):
        subparser.add_argument("--user", help="the database user")

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.set_defaults(run=_query)

    for subparser in (sql, query):
        subparser.add_argument(
            "--output", help="Parquet folder for the result; default: show it"
        )
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _parse_table_binding(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"expected name=path, not {text!r}")
    return name, path


def _read_text_file(path: str) -> str:
    return Path(path).read_text(encoding="utf-8-sig")


def _build_jdbc_options(args: argparse.Namespace) -> dict[str, Any]:
    source_options = (
        {"table": args.table} if args.query is None else {"query": args.query}
    )
    return {**source_options, "user": args.user, "connections": args.connections}


def _run_refresh(args: argparse.Namespace) -> None:
    spark = build_session()
    source = args.source
    run_time = args.run_time or datetime.now()
    options = {
        "region_labels": args.region_labels,
        "lag": args.lag,
        "format": args.format,
    }
    if source.startswith("jdbc:"):
        source = read_database_sales(spark, source, **_build_jdbc_options(args))
    if args.summary:
        order_lines = (
            source if isinstance(source, DataFrame) else spark.read.parquet(source)
        )
        refresh_incrementally(
            order_lines, args.summary, args.output, run_time, **options
        )
    else:
        refresh_reports(spark, source, args.output, run_time, **options)
    print(f"Saved run {run_time.strftime(TIMESTAMP_FORMAT)} in {args.output}")


def _run_extract(args: argparse.Namespace) -> None:
    extracted_sales = extract_sales(
        build_session(), args.url, args.output, **_build_jdbc_options(args)
    )
    print(f"Saved {extracted_sales.count()} rows in {args.output}")


def _run_sql_command(args: argparse.Namespace) -> None:
    spark = build_session()
    if args.url and args.tables:
        raise SystemExit(
            "A database cannot see Parquet tables; give either --url or name=path"
        )
    if args.url:
        result = read_jdbc(
            spark, args.url, query=_read_text_file(args.file), user=args.user
        )
    else:
        tables = {name: spark.read.parquet(path) for name, path in args.tables}
        result = run_sql(spark, args.file, path=True, **tables)
    _write_or_show(result, args.output)


def _query(args: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[args.name](build_session(), args.data_dir), args.output
    )


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        publish_table(df, output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
