"""Demand analytics and replenishment planning for store and SKU series."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.catalog import queries
from stockflow.errors import ConfigurationError, StockflowError
from stockflow.jobs.analysis import run_analysis
from stockflow.jobs.etl import run_etl
from stockflow.jobs.incremental import apply_delivery
from stockflow.jobs.planning import run_order_planning
from stockflow.session import get_session
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.files import naming_unreadable_files, write_table
from stockflow.sources.stored_table import find_orphan_folders

FORMATS = ("csv", "parquet")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(queries().items()):
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    try:
        with naming_unreadable_files():
            if (result := options.run(get_session(), options)) is not None:
                result.show(options.show, truncate=False)
    except StockflowError as error:
        print(f"stockflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_etl_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_etl(
        spark,
        options.raw_folder,
        options.curated_folder,
        _settings(options),
        options.format,
    )


def _run_analysis_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    folders = (options.curated_folder, options.report_folder)
    formats = (options.curated_format, options.format)
    return run_analysis(
        spark, *folders, _settings(options), *formats, limits_folder=options.limits
    )


def _run_plan_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_order_planning(
        spark,
        options.raw_folder,
        options.plan_folder,
        _settings(options),
        options.format,
    )


def _run_delivery_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    folders = options.delivery_folder, options.master_folder, options.table_folder
    return apply_delivery(
        spark, options.id, *folders, _settings(options), options.export
    )


def _print_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in find_orphan_folders(spark, options.table_folder):
        print(folder)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = queries()[options.name]
    arg_spec = inspect.getfullargspec(query)
    query_args = [spark, options.raw_folder, *([options.keep] if options.keep else [])]
    if len(query_args) > len(arg_spec.args):
        raise ConfigurationError(
            f"{options.name} stores nothing that --keep could hold"
        )
    if options.settings and "settings" not in arg_spec.kwonlyargs:
        raise ConfigurationError(f"no setting affects {options.name}")
    result = (
        query(*query_args, settings=_settings(options))
        if options.settings
        else query(*query_args)
    )
    return (
        write_table(result, options.output, options.format)
        if options.output
        else result
    )


def _settings(options: argparse.Namespace) -> Settings:
    return Settings.from_file(options.settings) if options.settings else DEFAULTS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockflow", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows of the result to print",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser(
        "load", help="turn the six raw feeds into the three curated tables"
    )
    load.add_argument("raw_folder")
    load.add_argument("curated_folder")
    load.add_argument(
        "--format", choices=FORMATS, default="csv", help="of the curated tables"
    )
    load.set_defaults(run=_run_etl_command)

    analyze = commands.add_parser(
        "analyze", help="write every report from the curated tables"
    )
    analyze.add_argument("curated_folder")
    analyze.add_argument("report_folder")
    analyze.add_argument("--curated-format", choices=FORMATS, default="csv")
    analyze.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the reports"
    )
    analyze.add_argument(
        "--limits",
        metavar="FOLDER",
        help="raw products and planning settings that limit orders",
    )
    analyze.set_defaults(run=_run_analysis_command)

    plan = commands.add_parser(
        "plan", help="turn the raw feeds into today's orders, under the order limits"
    )
    plan.add_argument("raw_folder")
    plan.add_argument("plan_folder")
    plan.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the plan"
    )
    plan.set_defaults(run=_run_plan_command)

    deliver = commands.add_parser(
        "deliver",
        help="merge one delivery of sales and snapshots into the stored facts",
    )
    deliver.add_argument(
        "id", help="names the delivery; one that was applied before is ignored"
    )
    deliver.add_argument("delivery_folder")
    deliver.add_argument("master_folder", help="holds the calendar and the products")
    deliver.add_argument("table_folder")
    deliver.add_argument(
        "--export",
        metavar="FOLDER",
        help="also write both facts in full to this folder",
    )
    deliver.set_defaults(run=_run_delivery_command)

    unused = commands.add_parser(
        "unused", help="list the old versions of stored tables, which may be deleted"
    )
    unused.add_argument("table_folder", help="as given to deliver or to --keep")
    unused.set_defaults(run=_print_unused_folders)

    query = commands.add_parser("query", help="run one query on the raw feeds")
    query.add_argument("name", choices=sorted(queries()), metavar="name")
    query.add_argument("raw_folder")
    query.add_argument(
        "--output",
        help="a folder to write the result to, replacing an earlier table there",
    )
    query.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the output"
    )
    query.add_argument(
        "--keep",
        metavar="FOLDER",
        help="for what the query stores: stream state, a model, rejects",
    )
    query.set_defaults(run=_run_query_command)

    for command in (load, analyze, plan, deliver, query):
        command.add_argument(
            "--settings",
            metavar="FILE",
            help="a TOML file with the business parameters to change",
        )

    commands.add_parser("list", help="name and describe the queries")
    return parser
