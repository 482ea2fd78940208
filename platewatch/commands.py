"""CLI subcommand handlers. Each handler's docstring is also its help text."""

from __future__ import annotations

import inspect
import os
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from platewatch.catalog import discover_queries, discover_streaming_queries
from platewatch.operators.enrichment import fill_zips
from platewatch.plans.cleaning import (
    SOURCE_ORDER,
    CleaningRules,
    read_cleaning_lookups,
    run_cleaning,
)
from platewatch.plans.dashboard import refresh_dashboard
from platewatch.plans.extract import RECORDED_PAGE_SIZE, download, read_recorded_feeds
from platewatch.plans.geocoding import GEOCODER_POLICY
from platewatch.plans.interchange import run_sql
from platewatch.plans.load import accept_handoff, load
from platewatch.plans.refresh import FEED_ORDER, refresh
from platewatch.plans.reports import sort_by_rank
from platewatch.plans.scope import Scope
from platewatch.schemas import PRIMARY_KEY, MAX_LENGTHS
from platewatch.sources.csv_files import read_csv_records
from platewatch.sources.database import DatabaseTable
from platewatch.sources.feeds import HttpPages, PageSource
from platewatch.sources.geocoder import GeoJsonGeocoder
from platewatch.sources.json_arrays import read_json_arrays
from platewatch.sources.landing import LandingZone
from platewatch.sources.remote import RequestPolicy
from platewatch.sources.stored import StoredTable, read_inspections
from platewatch.sources.tables import read_published, read_raw, read_table

# Read secrets from environment variables, because CLI arguments are visible in process lists and Spark logs.
GEOCODER_URL_VARIABLE = "PLATEWATCH_GEOCODER_URL"
DATABASE_PASSWORD_VARIABLE = "PLATEWATCH_DATABASE_PASSWORD"

LIVE_PAGE_SIZE = 1000


def extract_feeds(spark: SparkSession, args: Namespace) -> None:
    """Download paginated feeds into the landing zone OUTPUT, resuming any previous download."""
    source, page_size = _build_page_source(spark, args)
    landing = LandingZone(spark, args.output)
    feeds = download(
        source,
        landing,
        page_size,
        max_records=args.max_records,
        fresh_start=args.fresh_start,
        reopen=_should_reopen(args),
    )
    feeds.show()


def clean_records(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records and write a table, a CSV export and reports under OUTPUT."""
    geocoding = {
        "geocoder": _build_geocoder(args),
        "policy": _policy(args, GEOCODER_POLICY),
    }
    if args.landing:
        raw = LandingZone(spark, args.landing).records()
        order_by = FEED_ORDER
    elif args.json_arrays:
        raw = read_json_arrays(spark, args.json_arrays, indent=args.indent)
        order_by = ("file", "position")
    else:
        raw = read_raw(spark, args.data)
        order_by = SOURCE_ORDER
    if args.fill_zips:
        raw = fill_zips(raw, read_table(spark, args.data, "address_zips"))
    cleaned = run_cleaning(
        raw,
        *read_cleaning_lookups(spark, args.data),
        args.output,
        _rules(args),
        order_by,
        **geocoding,
    )
    print(f"Cleaned {cleaned.count()} inspections")


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into the table OUTPUT/inspections, with rejected records in OUTPUT/quarantine."""
    table, quarantine = (
        StoredTable(spark, f"{args.output}/{name}")
        for name in ("inspections", "quarantine")
    )
    records = read_csv_records(spark, args.csv)
    if args.merge and table.exists():
        loaded = table.upsert(accept_handoff(records, quarantine), PRIMARY_KEY)
        if args.compact:
            table.replace(table.read())
    else:
        loaded = load(records, table, quarantine)
    if args.view:
        table.expose_as(args.view)
    print(
        f"Loaded {loaded.count()} inspections and rejected {quarantine.read().count()}"
    )


def refresh_table(spark: SparkSession, args: Namespace) -> None:
    """Download, clean and publish in one run; the table is OUTPUT/inspections."""
    geocoder = _build_geocoder(args)
    source, page_size = _build_page_source(spark, args)
    inspections = refresh(
        source,
        *read_cleaning_lookups(spark, args.data),
        args.output,
        page_size,
        _rules(args),
        fresh_start=args.fresh_start,
        reopen=_should_reopen(args),
        require_complete=args.require_complete,
        geocoder=geocoder,
        geocoder_policy=_policy(args, GEOCODER_POLICY),
    )
    if args.view:
        StoredTable(spark, f"{args.output}/inspections").expose_as(args.view)
    print(f"Published {inspections.count()} inspections")


def copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Atomically overwrite a database table with the published inspections, provided they fit its columns."""
    table = _build_database_table(spark, args)
    inspections = _read_stored_inspections(spark, args)
    table.reload(inspections)
    print(f"Copied {inspections.count()} inspections into {table.name}")


def store_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard reports under OUTPUT and show the top of the ranking."""
    tables = refresh_dashboard(
        _read_input_inspections(spark, args),
        read_table(spark, args.data, "zip_centroids"),
        args.output,
        _resolve_scope(args),
        outcomes=args.outcomes,
        min_inspections=args.min_inspections,
        top_types=args.top_types,
    )
    sort_by_rank(tables["ranking"], args.lowest_first).show(truncate=40)


def run_statement(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the published table, available under the name inspections."""
    _write_or_show(
        run_sql(_read_input_inspections(spark, args), args.text, dict(args.bind)),
        args.output,
    )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against the data directory."""
    query = discover_queries()[args.name]
    scope_param = inspect.signature(query).parameters.get("scope")
    if not scope_param and (args.after or args.zip):
        raise SystemExit(
            f"{args.name} covers its whole input, and takes neither --after nor --zip"
        )
    query_kwargs = (
        {"scope": _resolve_scope(args, scope_param.default)} if scope_param else {}
    )
    _write_or_show(query(spark, args.data, **query_kwargs), args.output)


def advance_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a streaming query's tables under OUTPUT with the files added since its last run."""
    discover_streaming_queries()[args.name](spark, args.data, output=args.output).show(
        truncate=40
    )


def _build_page_source(spark: SparkSession, args: Namespace) -> tuple[PageSource, int]:
    if not args.url:
        return (
            read_recorded_feeds(spark, args.data),
            args.page_size or RECORDED_PAGE_SIZE,
        )
    endpoints = spark.createDataFrame(
        list(enumerate(args.url, start=1)), "feed_id bigint, url string"
    )
    return HttpPages(endpoints, _policy(args)), args.page_size or LIVE_PAGE_SIZE


def _should_reopen(args: Namespace) -> bool:
    """Return whether to poll completed feeds again. Defaults to live feeds only, since recorded feeds cannot grow."""
    return bool(args.url) if args.reopen is None else args.reopen


def _resolve_scope(args: Namespace, default: Scope = Scope()) -> Scope:
    return Scope(args.after or default.after, args.zip or default.zip)


def _policy(args: Namespace, default: RequestPolicy = RequestPolicy()) -> RequestPolicy:
    return replace(default, requests_per_second=args.rate)


def _build_geocoder(args: Namespace) -> GeoJsonGeocoder | None:
    if args.geocode and GEOCODER_URL_VARIABLE not in os.environ:
        raise SystemExit(
            f"--geocode needs the service's URL, with {{query}} in it, in {GEOCODER_URL_VARIABLE}"
        )
    return GeoJsonGeocoder(os.environ[GEOCODER_URL_VARIABLE]) if args.geocode else None


def _rules(args: Namespace) -> CleaningRules:
    return CleaningRules(state=args.state, city_threshold=args.city_threshold)


def _build_database_table(spark: SparkSession, args: Namespace) -> DatabaseTable:
    credentials = {
        "user": args.user,
        "password": os.environ.get(DATABASE_PASSWORD_VARIABLE),
    }
    options = {name: value for name, value in credentials.items() if value}
    return DatabaseTable(
        spark,
        args.jdbc_url,
        args.jdbc_table,
        options,
        args.connections,
        args.native_lists,
        MAX_LENGTHS,
    )


def _read_stored_inspections(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_inspections(spark, args.table)
        if args.table
        else read_published(spark, args.data)
    )


def _read_input_inspections(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        _build_database_table(spark, args).read()
        if args.jdbc_url
        else _read_stored_inspections(spark, args)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)
