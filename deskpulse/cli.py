"""Command-line interface to build a warehouse, refresh its downstream outputs and query it."""

import argparse
import sys
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans.build import BuildResult, build_warehouse
from deskpulse.plans.erasure import erase_users
from deskpulse.plans.ingest import open_exports
from deskpulse.plans.panels import refresh_dashboard
from deskpulse.plans.quarantine import build_with_quarantine
from deskpulse.plans.workbook import run_workbook
from deskpulse.session import get_session
from deskpulse.settings import Settings
from deskpulse.sources.releases import Releases
from deskpulse.sources.scratch import materialize
from deskpulse.sources.warehouse import Warehouse


def _show_tables(tables: Mapping[str, DataFrame], n_rows: int) -> None:
    for name, table in tables.items():
        print(name)
        table.show(n_rows, truncate=60)


def _report_build(result: BuildResult, n_rows: int) -> int:
    _show_tables({"build": result.summary(), **result.reports}, n_rows)
    return result.exit_status


def _settings_from_args(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> int:
    roster = spark.read.parquet(args.roster)
    result = build_warehouse(
        spark,
        args.conversations,
        args.events,
        roster,
        args.warehouse,
        _settings_from_args(args),
    )
    return _report_build(result, args.rows)


def _run_release(spark: SparkSession, args: argparse.Namespace) -> int:
    raw = {
        name: materialize(df)
        for name, df in open_exports(spark, args.conversations, args.events).items()
    }
    releases = Releases(spark, args.warehouse)
    result = build_with_quarantine(
        releases, raw, spark.read.parquet(args.roster), _settings_from_args(args)
    )
    if result.exit_status == 0:
        print(f"published {releases.current().root}")
    return _report_build(result, args.rows)


def _run_workbook(spark: SparkSession, args: argparse.Namespace) -> int:
    raw = open_exports(spark, args.conversations, args.events)
    roster = spark.read.parquet(args.roster)
    _show_tables(
        run_workbook(
            Warehouse(spark, args.warehouse),
            raw,
            roster,
            _settings_from_args(args),
            args.tag,
        ),
        args.rows,
    )
    return 0


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    _show_tables(refresh_dashboard(Warehouse(spark, args.warehouse)), args.rows)
    return 0


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    audit_log = erase_users(
        warehouse,
        spark.read.parquet(args.users),
        warehouse.read("dim_agents"),
        args.request,
    )
    _show_tables(
        {
            "receipt": audit_log.groupBy("table_name", "action")
            .sum("n_rows")
            .orderBy("table_name", "action")
        },
        args.rows,
    )
    return 0


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    _show_tables({"result": Warehouse(spark, args.warehouse).sql(args.text)}, args.rows)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    base_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of each result to print"
    )

    export_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    export_parser.add_argument(
        "--conversations",
        required=True,
        help="CSV export of conversations: file, folder or glob",
    )
    export_parser.add_argument(
        "--events", required=True, help="CSV export of conversation events"
    )
    export_parser.add_argument(
        "--roster", required=True, help="Parquet table of the support team"
    )
    export_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="first day of the daily agent fact"
    )
    export_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="its last day; today by default"
    )
    export_parser.add_argument(
        "--core-agents",
        type=lambda ids: tuple(ids.split(",")),
        help="ids the roster must hold",
    )
    export_parser.add_argument(
        "--min-conversations",
        type=int,
        help="fewer conversations than this fail the checks",
    )

    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, parent: argparse.ArgumentParser, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "build",
        _run_build,
        export_parser,
        "rebuild all tables; exit with 1 if a check fails",
    )
    add_command(
        "release",
        _run_release,
        export_parser,
        "set bad rows aside, build in a new folder, publish if the checks pass",
    )
    add_command(
        "dashboard",
        _run_dashboard,
        base_parser,
        "refresh the six dashboard panels from the stored marts",
    )
    workbook_parser = add_command(
        "workbook",
        _run_workbook,
        export_parser,
        "build the models and store every result of the study",
    )
    workbook_parser.add_argument(
        "--tag", default="billing", help="the topic whose share is measured"
    )
    erase_parser = add_command(
        "erase",
        _run_erase,
        base_parser,
        "delete former customers from the stored tables",
    )
    erase_parser.add_argument(
        "--users",
        required=True,
        help="Parquet table with the user_id of everyone to erase",
    )
    erase_parser.add_argument(
        "--request",
        required=True,
        help="a name for this erasure, under which it can be repeated",
    )
    add_command(
        "sql", _run_sql, base_parser, "answer SQL that names stored models"
    ).add_argument("text")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for failed checks and 2 for missing input."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(SparkSession.getActiveSession() or get_session(), args)
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return 2
