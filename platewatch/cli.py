"""Command-line interface. Run with ``python -m platewatch <command>`` or through ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Sequence
from datetime import date

from platewatch import commands
from platewatch.catalog import discover_queries, discover_streaming_queries
from platewatch.functions.outcomes import OUTCOMES
from platewatch.plans.cleaning import CleaningRules
from platewatch.plans.reports import MIN_INSPECTIONS, TOP_TYPES
from platewatch.plans.scope import Scope
from platewatch.session import build_session
from platewatch.sources.database import DatabaseTable
from platewatch.sources.remote import RequestPolicy

_TABLE_HELP = (
    "the folder of a table that a job has published, instead of the data folder's"
)


def _add_job_output_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", required=True, help="the folder that the job keeps its tables in"
    )


def _add_result_output_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )


def _add_table_source_args(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group()
    source.add_argument("--table", help=_TABLE_HELP)
    source.add_argument(
        "--jdbc-url",
        help="a database to read the inspections from, which every executor can reach",
    )


def _add_database_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--jdbc-table",
        "--into",
        default=DatabaseTable.name,
        help="the name of the database table",
    )
    options.add_argument(
        "--user",
        help=f"the password is read from {commands.DATABASE_PASSWORD_VARIABLE}",
    )
    options.add_argument(
        "--connections",
        type=int,
        default=DatabaseTable.connections,
        help="to use at once",
    )
    options.add_argument(
        "--native-lists",
        action="store_true",
        help="the database has lists as arrays, not as JSON",
    )


def _add_rate_limit_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--rate",
        type=float,
        default=RequestPolicy.requests_per_second,
        help="requests per second",
    )


def _add_geocode_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--geocode",
        action="store_true",
        help=f"ask the service in {commands.GEOCODER_URL_VARIABLE}",
    )


def _add_catalog_view_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--view", help="a catalog view to point at the new version of the table"
    )


def _add_feed_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--url",
        action="append",
        help="a live endpoint; repeat it in a fixed order for several",
    )
    options.add_argument(
        "--page-size",
        type=int,
        help=f"records per request ({commands.LIVE_PAGE_SIZE} if live)",
    )
    options.add_argument(
        "--fresh-start", action="store_true", help="set the landed pages aside first"
    )
    options.add_argument(
        "--reopen",
        action=BooleanOptionalAction,
        help="ask finished feeds again (default: if live)",
    )


def _add_cleaning_rule_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--state", default=CleaningRules.state, help="the state to keep"
    )
    options.add_argument(
        "--city-threshold",
        type=float,
        default=CleaningRules.city_threshold,
        help="up to 100",
    )


def _add_scope_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--after",
        type=date.fromisoformat,
        help=f"count later days only (default: {Scope.after})",
    )
    options.add_argument("--zip", help="count one ZIP only, written as it is stored")


def _add_extract_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--max-records", type=int, help="stop a feed once it has landed this many"
    )


def _add_clean_args(options: ArgumentParser) -> None:
    raw_source = options.add_mutually_exclusive_group()
    raw_source.add_argument(
        "--landing", help="read the raw records from this landing folder"
    )
    raw_source.add_argument(
        "--json-arrays", help="read the raw records from these JSON array files"
    )
    options.add_argument(
        "--indent",
        type=int,
        default=2,
        help="of the JSON records, at which files are split",
    )
    options.add_argument(
        "--fill-zips", action="store_true", help="look missing ZIPs up by address first"
    )


def _add_load_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--csv", required=True, help="an export, or CSV files with a header"
    )
    options.add_argument(
        "--merge",
        action="store_true",
        help="keep the inspections that the files do not have",
    )
    options.add_argument(
        "--compact",
        action="store_true",
        help="after merging, rewrite the table without layers",
    )


def _add_refresh_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--require-complete", action="store_true", help="fail if a feed breaks off"
    )


def _copy(options: ArgumentParser) -> None:
    options.add_argument("--table", help=_TABLE_HELP)
    options.add_argument(
        "--jdbc-url", required=True, help="a database that every executor can reach"
    )


def _add_dashboard_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--outcomes",
        nargs="*",
        default=OUTCOMES,
        help="the results that the yearly chart counts",
    )
    options.add_argument(
        "--min-inspections",
        type=int,
        default=MIN_INSPECTIONS,
        help="the fewest to be ranked",
    )
    options.add_argument(
        "--top-types",
        type=int,
        default=TOP_TYPES,
        help="inspection types to list, from 3 to 20",
    )
    options.add_argument(
        "--lowest-first", action="store_true", help="show the lowest fail rates"
    )


def _add_sql_args(options: ArgumentParser) -> None:
    options.add_argument("text", help="the statement, with parameters written as :name")
    options.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter",
    )


def _add_query_args(options: ArgumentParser) -> None:
    options.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )


def _add_stream_args(options: ArgumentParser) -> None:
    options.add_argument(
        "name",
        choices=discover_streaming_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )


# Maps each subcommand to its handler and the functions that add its arguments.
_COMMANDS = {
    "extract": (
        commands.extract_feeds,
        [_add_job_output_args, _add_feed_args, _add_rate_limit_args, _add_extract_args],
    ),
    "clean": (
        commands.clean_records,
        [
            _add_job_output_args,
            _add_cleaning_rule_args,
            _add_geocode_args,
            _add_rate_limit_args,
            _add_clean_args,
        ],
    ),
    "load": (
        commands.load_csv,
        [_add_job_output_args, _add_catalog_view_args, _add_load_args],
    ),
    "refresh": (
        commands.refresh_table,
        [
            _add_job_output_args,
            _add_catalog_view_args,
            _add_feed_args,
            _add_rate_limit_args,
            _add_geocode_args,
            _add_cleaning_rule_args,
            _add_refresh_args,
        ],
    ),
    "copy": (commands.copy_to_database, [_copy, _add_database_args]),
    "dashboard": (
        commands.store_dashboard,
        [
            _add_job_output_args,
            _add_table_source_args,
            _add_database_args,
            _add_scope_args,
            _add_dashboard_args,
        ],
    ),
    "sql": (
        commands.run_statement,
        [
            _add_result_output_args,
            _add_table_source_args,
            _add_database_args,
            _add_sql_args,
        ],
    ),
    "query": (
        commands.run_query,
        [_add_result_output_args, _add_scope_args, _add_query_args],
    ),
    "stream": (commands.advance_stream, [_add_job_output_args, _add_stream_args]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="platewatch", description="Food inspection data on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    _add_query_args(
        subparsers.add_parser("describe", help="Tell what a ready-made query returns.")
    )
    for name, (handler, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data",
            default=".",
            help="the folder of input tables (default: the current one)",
        )
        for add_args in option_groups:
            add_args(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<33}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "describe":
        query = discover_queries()[args.name]
        print(f"{query.__module__}.{args.name}\n\n{inspect.getdoc(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        args.run(build_session(), args)
