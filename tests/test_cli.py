"""End-to-end CLI tests, from feed extraction to the dashboard."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from platewatch.catalog import discover_queries
from platewatch.cli import main
from platewatch.commands import GEOCODER_URL_VARIABLE
from platewatch.plans.refresh_sql import REFRESHED_INSPECTIONS
from platewatch.plans.reports_sql import RESULT_DISTRIBUTION
from platewatch.sources.geocoder import GeoJsonGeocoder
from platewatch.sources.stored import StoredTable
from platewatch.streaming.ingest import DeduplicationJob
from tests.stated_queries import REFERENCE_QUERIES
from tests.support import (
    assert_same_rows,
    published,
    make_published_rows,
    raw,
    make_raw_rows,
    run_duckdb,
    collect_sorted_tuples,
    write_data_folder,
)


def test_pipeline_stages_run_in_sequence(spark, sample_dir, tmp_path, capsys):
    landing, cleaned, loaded, dashboard = (
        f"{tmp_path}/{name}" for name in ("landing", "cleaned", "loaded", "reports")
    )
    main(["extract", "--data", sample_dir, "--output", landing])
    main(["clean", "--data", sample_dir, "--landing", landing, "--output", cleaned])
    main(["load", "--csv", f"{cleaned}/csv", "--output", loaded])
    main(
        [
            "dashboard",
            "--data",
            sample_dir,
            "--table",
            f"{loaded}/inspections",
            "--output",
            dashboard,
        ]
    )

    expected = run_duckdb(sample_dir, REFRESHED_INSPECTIONS)
    non_string_cols = [
        "inspection_id",
        "license_",
        "inspection_date",
        "latitude",
        "violations_list",
        "violation_num_list",
    ]
    assert_same_rows(
        StoredTable(spark, f"{loaded}/inspections").read().select(*non_string_cols),
        expected.select(non_string_cols),
    )
    assert f"Loaded {expected.num_rows} inspections" in capsys.readouterr().out


def test_refreshed_table_is_queryable_with_sql(spark, sample_dir, tmp_path):
    main(
        [
            "refresh",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--view",
            "refreshed",
        ]
    )
    assert_same_rows(
        spark.table("refreshed"), run_duckdb(sample_dir, REFRESHED_INSPECTIONS)
    )
    sql_args = [
        "sql",
        "SELECT inspection_id FROM inspections WHERE results = :result",
        "--bind",
        "result",
        "Fail",
    ]
    main(
        [
            *sql_args,
            "--table",
            f"{tmp_path}/inspections",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    expected = run_duckdb(
        sample_dir,
        f"SELECT inspection_id FROM ({REFRESHED_INSPECTIONS}) WHERE results = 'Fail'",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), expected)


def test_catalog_queries_are_listed_and_run_by_name(
    spark, sample_dir, tmp_path, capsys
):
    assert set(REFERENCE_QUERIES) <= set(discover_queries().values())
    main(["list"])
    assert "report_result_distribution" in capsys.readouterr().out
    main(["describe", "report_result_distribution"])
    assert "percentages add up to 100" in " ".join(capsys.readouterr().out.split())
    main(
        [
            "query",
            "report_result_distribution",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answer"),
        run_duckdb(sample_dir, RESULT_DISTRIBUTION),
    )


def test_only_scoped_queries_accept_scope_options(spark, tmp_path):
    rows = make_published_rows(
        [{}, {"zip": "9914"}, {"zip": "9914", "inspection_date": date(2015, 1, 1)}]
    )
    options = [
        "--data",
        write_data_folder(tmp_path, {"published_inspections": rows}),
        "--after",
        "2016-01-01",
    ]
    main(
        [
            "query",
            "report_inspections_by_year",
            *options,
            "--zip",
            "9914",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        (2020, 1)
    ]
    with pytest.raises(SystemExit, match="takes neither"):
        main(["query", "zip_filter_options", *options])


def test_clean_command_geocodes_missing_coordinates(spark, tmp_path, monkeypatch):
    # Stub the geocoding service with a synthetic response.
    response_body = '{"features": [{"geometry": {"coordinates": [-89, 41]}}]}'
    geocoder_factory = partial(
        GeoJsonGeocoder,
        get=lambda url: (500, None) if "DOWN" in url else (200, response_body),
    )
    monkeypatch.setenv(GEOCODER_URL_VARIABLE, "https://geocoder.test/{query}")
    monkeypatch.setattr("platewatch.commands.GeoJsonGeocoder", geocoder_factory)
    records = make_raw_rows(
        [{}, {"latitude": None}, {"latitude": None, "address": "DOWN"}]
    )
    data_dir = write_data_folder(
        tmp_path, {"raw_inspections": records, "city_vocabulary": [(1, "Velmora")]}
    )
    main(
        [
            "clean",
            "--geocode",
            "--rate",
            "1e6",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    cleaned, failed = (
        StoredTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("cleaned", "failed_addresses")
    )
    assert collect_sorted_tuples(cleaned, "latitude", "coordinate_source") == [
        (None, "missing"),
        (40.5, "own"),
        (41.0, "live"),
    ]
    assert collect_sorted_tuples(failed) == [("DOWN, Velmora, IL 69401", 1, 3)]


def test_clean_command_fills_missing_zips(spark, tmp_path):
    tables = {
        "raw_inspections": make_raw_rows(
            [{"zip": None}, {"zip": None, "address": "2 TEST ST"}]
        ),
        "city_vocabulary": [(1, "Velmora")],
        "address_zips": [("1 test st", "09914")],
    }
    main(
        [
            "clean",
            "--fill-zips",
            "--data",
            write_data_folder(tmp_path, tables),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/out/cleaned").read(), "inspection_id", "zip"
    ) == [(1, "9914")]


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    for source_seq in (1, 2):
        raw(spark, {"source_seq": source_seq}).write.mode("append").parquet(
            f"{tmp_path}/raw_inspections.parquet"
        )
        main(
            [
                "stream",
                "stream_dedupe_first_copy",
                "--data",
                str(tmp_path),
                "--output",
                f"{tmp_path}/job",
            ]
        )
    assert collect_sorted_tuples(
        DeduplicationJob(spark, f"{tmp_path}/job").result(), "source_seq", "copies"
    ) == [(1, 2)]


def test_missing_geocoder_url_exits_before_download(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(GEOCODER_URL_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=GEOCODER_URL_VARIABLE):
        main(["refresh", "--geocode", "--output", str(tmp_path)])
