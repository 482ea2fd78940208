"""Tests for downloading, resuming and refreshing feeds, using fake endpoints with no network access."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from platewatch import commands
from platewatch.cli import main
from platewatch.plans.cleaning import read_cleaning_lookups
from platewatch.plans.extract import download, read_recorded_feeds
from platewatch.plans.refresh import IncompleteDownloadError, refresh
from platewatch.plans.refresh_sql import REFRESHED_INSPECTIONS
from platewatch.sources import remote
from platewatch.sources.feeds import HttpPages, RecordedPageSource
from platewatch.sources.landing import LandingZone, LandingError
from platewatch.sources.remote import RateLimiter, RequestPolicy
from platewatch.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    make_df,
    published,
    run_duckdb,
    table,
    collect_sorted_tuples,
)

FAST_POLICY = RequestPolicy(
    tasks=2, requests_per_second=1e6, attempts=3, backoff_seconds=0
)


class FakeEndpoint:
    """Serves ``records`` sequential records and logs each request. ``faults`` maps offsets to initial responses."""

    def __init__(self, log: Path, records: int, faults: dict[int, list] | None = None):
        self.log = log
        self.records = records
        self.faults = faults or {}
        log.write_text("")

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        query = parse_qs(urlsplit(url).query)
        assert query["$order"] == ["id"]
        limit = int(query["$limit"][0])
        offset = int(query["$offset"][0])
        pending_faults = self.faults.get(offset, [])[self.offsets().count(offset) :]
        with self.log.open("a") as log:
            log.write(f"{offset}\n")
        page = [
            {"inspection_id": str(n), "note": {"b": n}}
            for n in range(offset, min(offset + limit, self.records))
        ]
        return (
            pending_faults[0] if pending_faults else (200, json.dumps(page, indent=1))
        )

    def offsets(self) -> list[int]:
        return sorted(map(int, self.log.read_text().split()))

    def source(self, spark) -> HttpPages:
        endpoints = make_df(
            spark,
            "feed_id bigint, url string",
            [(1, "https://feed.test/rows?$order=id")],
        )
        return HttpPages(endpoints, FAST_POLICY, self)


class TaskFailingEndpoint(FakeEndpoint):
    """Fails the first attempt of each Spark task after its request has been served."""

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        response = super().__call__(url)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("crash made up for the test")
        return response


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


def assert_first_records_landed(landing: LandingZone, count: int) -> None:
    assert collect_sorted_tuples(landing.records(), "position", "inspection_id") == [
        (i, str(i)) for i in range(count)
    ]


@pytest.mark.parametrize("records", [0, 30, 65])
def test_download_paginates_until_partial_or_empty_page(
    spark, tmp_path, landing, records
):
    status = download(
        FakeEndpoint(tmp_path / "log", records).source(spark), landing, 10
    )
    assert collect_sorted_tuples(status) == [(1, records, records, "finished")]
    assert_first_records_landed(landing, records)


def test_response_body_cannot_inject_page_metadata(spark, landing):
    now = datetime(2020, 1, 1, tzinfo=timezone.utc)
    bodies = ['[{"zip":"forged"}],"feed_id":99', '[{"zip":"good"}]']
    responses = table(
        spark,
        "feed_pages",
        [(i, 1, 0, now, 200, body) for i, body in enumerate(bodies)],
    )
    download(RecordedPageSource(responses), landing, 10)
    assert collect_sorted_tuples(landing.records(), "feed_id", "zip") == [(1, "good")]


def test_task_stops_fetching_at_end_of_feed(spark, tmp_path):
    endpoint = FakeEndpoint(tmp_path / "log", 25)
    endpoint.source(spark).fetch(
        make_df(
            spark, "feed_id bigint, first_offset bigint, pages bigint", [(1, 0, 4096)]
        ),
        10,
    )
    assert (
        endpoint.offsets()[:3] == [0, 10, 20]
        and len(endpoint.offsets()) <= 2 + FAST_POLICY.tasks
    )


def test_landed_files_preserve_unknown_fields(spark, tmp_path, landing):
    download(FakeEndpoint(tmp_path / "log", 1).source(spark), landing, 10)
    (line,) = [
        line
        for path in (tmp_path / "landing").glob("*/part-*")
        for line in path.read_text().splitlines()
    ]
    assert json.loads(line)["records"] == [{"inspection_id": "0", "note": {"b": 0}}]


def test_capped_download_resumes_without_refetching_landed_pages(
    spark, tmp_path, landing
):
    endpoint = FakeEndpoint(tmp_path / "log", 25)
    source = endpoint.source(spark)
    assert collect_sorted_tuples(download(source, landing, 10, max_records=15)) == [
        (1, 20, 20, "capped")
    ]
    assert collect_sorted_tuples(download(source, landing, 10)) == [
        (1, 5, 25, "finished")
    ]
    assert collect_sorted_tuples(download(source, landing, 10)) == [
        (1, 0, 25, "finished")
    ]
    assert endpoint.offsets() == [0, 10, 20]
    assert_first_records_landed(landing, 25)


def test_reopening_finished_feed_fetches_new_records(spark, tmp_path, landing):
    download(FakeEndpoint(tmp_path / "log", 5).source(spark), landing, 10)
    updated_source = FakeEndpoint(tmp_path / "log", 18).source(spark)
    assert collect_sorted_tuples(
        download(updated_source, landing, 10, reopen=True)
    ) == [(1, 13, 18, "finished")]
    assert_first_records_landed(landing, 18)


def test_extract_command_reopens_live_feed_unless_disabled(
    spark, tmp_path, landing, monkeypatch
):
    command = [
        "extract",
        "--url",
        "https://feed.test/rows?$order=id",
        "--rate",
        "1e6",
        "--output",
        landing.folder.root,
    ]
    for records, flags, expected_count in [
        (3, [], 3),
        (5, ["--no-reopen"], 3),
        (5, [], 5),
    ]:
        monkeypatch.setattr(
            commands,
            "HttpPages",
            partial(HttpPages, get=FakeEndpoint(tmp_path / "log", records)),
        )
        main([*command, *flags])
        assert_first_records_landed(landing, expected_count)


def test_request_policy_rejects_zero_rate():
    with pytest.raises(ValueError, match="must all be positive"):
        RequestPolicy(requests_per_second=0)


def test_retries_transient_errors_and_reports_persistent_errors(
    spark, tmp_path, landing, caplog
):
    faults = {
        0: [(None, None), (200, '[{"cut')],
        10: [(503, None)] * 3,
        20: [(404, None)],
    }
    endpoint = FakeEndpoint(tmp_path / "log", 25, faults)
    assert collect_sorted_tuples(download(endpoint.source(spark), landing, 10)) == [
        (1, 10, 10, "failed_page")
    ]
    assert endpoint.offsets() == [0, 0, 0, 10, 10, 10, 20]
    assert "1 of 1 feeds ended on a failed page" in caplog.text
    assert collect_sorted_tuples(landing.status.read(), "feed_id", "state") == [
        (1, "failed_page")
    ]
    download(endpoint.source(spark), landing, 10)
    assert_first_records_landed(landing, 25)


def test_task_retries_do_not_duplicate_pages(spark, tmp_path, landing):
    endpoint = TaskFailingEndpoint(tmp_path / "log", 15)
    assert collect_sorted_tuples(download(endpoint.source(spark), landing, 10)) == [
        (1, 15, 15, "finished")
    ]
    assert endpoint.offsets().count(0) == 2
    assert_first_records_landed(landing, 15)


def test_interrupted_write_is_not_committed(spark, tmp_path, landing):
    source = FakeEndpoint(tmp_path / "log", 15).source(spark)
    download(source, landing, 10, max_records=1)
    with pytest.raises(KeyboardInterrupt), landing.folder.commit() as path:
        Path(path).mkdir()
        Path(path, "part-0.txt").write_text('{"feed_id":1,"page_offset":10,"rec')
        raise KeyboardInterrupt
    download(source, landing, 10)
    assert_first_records_landed(landing, 15)


@pytest.mark.parametrize(
    ("content", "problem"),
    [('{"feed_id":1,"page_off', "cannot be read"), (None, "repeated pages")],
)
def test_corrupt_landing_zone_raises_and_fresh_start_recovers(
    spark, tmp_path, landing, content, problem
):
    source = FakeEndpoint(tmp_path / "log", 5).source(spark)
    download(source, landing, 10)
    commit_dir = Path(landing.folder.current())
    (commit_dir / "stray.txt").write_text(
        content or "".join(path.read_text() for path in commit_dir.glob("part-*"))
    )
    with pytest.raises(LandingError, match=problem):
        download(source, landing, 10)
    download(source, landing, 10, fresh_start=True)
    assert_first_records_landed(landing, 5)


def test_requests_are_rate_limited_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(
        remote,
        "time",
        type("Clock", (), {"monotonic": lambda: sum(delays), "sleep": delays.append}),
    )
    rate_limiter = RateLimiter(
        RequestPolicy(tasks=4, requests_per_second=8, attempts=4, backoff_seconds=1)
    )
    next(rate_limiter.attempts())
    assert list(rate_limiter.attempts()) == [0, 1, 2, 3]
    assert delays == [0.5, 1, 2, 4]


def test_refresh_replaces_table_only_on_success(spark, tmp_path, awkward_dir):
    source = read_recorded_feeds(spark, awkward_dir)
    lookups = read_cleaning_lookups(spark, awkward_dir)
    output = str(tmp_path)
    table = StoredTable(spark, f"{output}/inspections")
    table.replace(published(spark, {"inspection_id": -99}))

    with pytest.raises(IncompleteDownloadError):
        refresh(source, *lookups, output, 10, require_complete=True)
    assert collect_sorted_tuples(table.read(), "inspection_id") == [(-99,)]

    refresh(source, *lookups, output, 10)
    assert_same_rows(table.read(), run_duckdb(awkward_dir, REFRESHED_INSPECTIONS))
    assert set(
        collect_sorted_tuples(
            LandingZone(spark, f"{output}/landing").status.read(), "added"
        )
    ) == {(0,)}
    assert set(
        collect_sorted_tuples(
            StoredTable(spark, f"{output}/quarantine").read(), "reason"
        )
    ) == {("length_dba_name",)}
