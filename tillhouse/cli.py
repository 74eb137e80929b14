"""Commands that seed the source tables, refresh the warehouse, and write the dashboard's extracts."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.plans import ingest, publishing
from tillhouse.plans.refresh import TASKS, Refresh, TaskFailed
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an enforced gate failed, and 2 if a task or an input did."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(
            Warehouse(build_session(), args.warehouse, args.prefix).attach(), args
        )
    except (TaskFailed, FileNotFoundError) as error:
        log.error("%s", error)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(function) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        sub.add_argument("warehouse", help="root folder of the warehouse")
        sub.add_argument(
            "--prefix",
            default="",
            help="prefix of the warehouse's schema names in the catalog",
        )
        sub.set_defaults(command=function)
        return sub

    seed = command(_seed)
    seed.add_argument(
        "--sales", required=True, help="file or folder of sales CSV files"
    )
    seed.add_argument(
        "--stores", required=True, help="file or folder of store CSV files"
    )
    seed.add_argument(
        "--jdbc", help="also fill the source tables of the database at this address"
    )

    refresh = command(_refresh)
    source = refresh.add_mutually_exclusive_group()
    source.add_argument(
        "--parquet",
        help="extract from this folder of Parquet tables, not from the seeded tables",
    )
    source.add_argument(
        "--jdbc",
        help="extract from the database at this address, not from the seeded tables",
    )
    refresh.add_argument(
        "--task",
        action="append",
        default=[],
        choices=TASKS,
        help="run only this task (repeatable)",
    )
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that have already succeeded",
    )
    refresh.add_argument(
        "--report-only", action="store_true", help="record failed gates but go on"
    )
    refresh.add_argument(
        "--retry-delay",
        type=float,
        default=Refresh.retry_delay,
        help="seconds before a retry",
    )

    dashboard = command(_dashboard)
    dashboard.add_argument(
        "--jdbc",
        help="also replace the reporting tables in the schema marts of this database",
    )
    return parser


def _seed(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load CSV hand-over files into the source tables."""
    ingest.seed(warehouse.source, args.sales, args.stores).show()
    if args.jdbc:
        ingest.overwrite_database_sources(
            Database(warehouse.spark, args.jdbc),
            ingest.read_seeded_sources(warehouse.source),
        )
    return 0


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the refresh from the source tables to the published marts."""
    refresh = Refresh(
        warehouse,
        lambda: _load_sources(warehouse, args),
        not args.report_only,
        retry_delay=args.retry_delay,
    )
    outcomes = refresh.run(*args.task, resume=args.resume)
    outcomes.show()
    return 0 if outcomes.filter("status = 'failed'").isEmpty() else 1


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Write the extracts that the dashboard reads."""
    publishing.write_dashboard_extracts(warehouse)
    publishing.write_forecast_slices(warehouse)
    if args.jdbc:
        publishing.export_marts(warehouse.marts, Database(warehouse.spark, args.jdbc))
    print(f"Extracts written to {warehouse.dashboard}")
    return 0


def _load_sources(
    warehouse: Warehouse, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if args.parquet:
        return ingest.parquet_sources(warehouse.spark, args.parquet)
    if args.jdbc:
        return ingest.read_database_sources(Database(warehouse.spark, args.jdbc))
    return ingest.read_seeded_sources(warehouse.source)
