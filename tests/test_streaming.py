"""Test that streaming jobs converge to the batch result despite out-of-order data and crashes between steps."""

from __future__ import annotations

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewatch.plans.cleaning import read_cleaning_lookups
from platewatch.plans.cleaning_sql import CLEANED_INSPECTIONS
from platewatch.schemas import PUBLISHED_COLUMNS
from platewatch.sources.stored import MergedTable, read_inspections
from platewatch.sources.tables import read_table, stream_table
from platewatch.streaming import histories_sql, ingest_sql, summaries_sql
from platewatch.streaming.histories import EpisodesJob, OpenFailuresJob
from platewatch.streaming.ingest import DeduplicationJob, PageLandingJob, PublishingJob
from platewatch.streaming.summaries import (
    FeedQualityJob,
    LiveFailRatesJob,
    LiveZipMapJob,
    WeeklyOutcomesJob,
)
from tests.support import (
    assert_same_rows,
    published,
    raw,
    run_duckdb,
    table,
    collect_sorted_tuples,
)

JOBS = {
    PageLandingJob: ("feed_pages", ingest_sql.PAGE_ATTEMPTS),
    DeduplicationJob: ("raw_inspections", ingest_sql.DEDUPLICATED_STREAM_RECORDS),
    PublishingJob: ("raw_inspections", CLEANED_INSPECTIONS),
    FeedQualityJob: ("raw_inspections", summaries_sql.DAILY_QUALITY),
    WeeklyOutcomesJob: ("raw_inspections", summaries_sql.WEEKLY_OUTCOMES),
    LiveFailRatesJob: ("published_inspections", summaries_sql.FAIL_RATES),
    LiveZipMapJob: ("published_inspections", summaries_sql.YEARLY_ZIP_MAP),
    OpenFailuresJob: ("published_inspections", histories_sql.OPEN_FAILURES),
    EpisodesJob: ("published_inspections", histories_sql.EPISODES),
}


def inject_crash_before_checkpoint(job):
    """Patch the job to fail after writing a batch to its tables but before committing it to the checkpoint."""
    original_absorb = job.absorb

    def write_then_crash(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    job.absorb = write_then_crash
    return job


@pytest.mark.parametrize("job_class", JOBS)
def test_stream_matches_batch_despite_reordering_restarts_and_replays(
    spark, awkward_dir, tmp_path, job_class
):
    table_name, sql = JOBS[job_class]
    job_args = {
        PageLandingJob: [10],
        PublishingJob: read_cleaning_lookups(spark, awkward_dir),
        LiveZipMapJob: [read_table(spark, awkward_dir, "zip_centroids")],
    }.get(job_class, [])
    rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    stream = stream_table(spark, str(tmp_path), table_name)

    def write_part_and_create_job(part: int):
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))),
            input_dir / f"{part}.parquet",
        )
        return job_class(spark, str(tmp_path / "job"), *job_args)

    write_part_and_create_job(0).catch_up(stream)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        inject_crash_before_checkpoint(write_part_and_create_job(1)).catch_up(stream)
    assert_same_rows(
        write_part_and_create_job(2).catch_up(stream), run_duckdb(awkward_dir, sql)
    )


def run_batch(job, batch_id: int, batch_df):
    job.absorb(job.prepare(batch_df), batch_id)
    return job.result()


def visit(inspection_id: int, inspection_date: date, results: str) -> dict:
    return {
        "inspection_id": inspection_id,
        "inspection_date": inspection_date,
        "results": results,
    }


def test_late_inspection_merges_two_episodes(spark, tmp_path):
    job = EpisodesJob(spark, str(tmp_path))
    start = date(2020, 1, 1)
    end = date(2020, 1, 31)
    assert (
        run_batch(
            job, 0, published(spark, visit(1, start, "Fail"), visit(2, end, "Pass"))
        ).count()
        == 2
    )
    assert collect_sorted_tuples(
        run_batch(job, 1, published(spark, visit(3, date(2020, 1, 2), "Fail")))
    ) == [(500, start, end, 3, 2)]


def test_late_pass_closes_only_earlier_failures(spark, tmp_path):
    job = OpenFailuresJob(spark, str(tmp_path))
    dates = [date(2020, 1, day) for day in (1, 2, 3)]
    run_batch(
        job, 0, published(spark, visit(1, dates[0], "Fail"), visit(3, dates[2], "Fail"))
    )
    assert collect_sorted_tuples(
        run_batch(job, 1, published(spark, visit(2, dates[1], "Pass")))
    ) == [(500, 1, 3, dates[2], dates[2])]
    assert (
        collect_sorted_tuples(
            run_batch(
                job, 2, published(spark, visit(4, dates[2], "Pass w/ Conditions"))
            )
        )
        == []
    )


def test_late_invalid_duplicate_with_lower_seq_retracts_published_record(
    spark, awkward_dir, tmp_path
):
    job = PublishingJob(
        spark, str(tmp_path), *read_cleaning_lookups(spark, awkward_dir)
    )
    assert run_batch(job, 0, raw(spark, {"source_seq": 5})).count() == 1
    assert (
        run_batch(job, 1, raw(spark, {"source_seq": 2, "license_": "0"})).count() == 0
    )


def test_published_table_includes_all_batches_and_excludes_rejected_records(
    spark, awkward_dir, tmp_path
):
    job = PublishingJob(
        spark, str(tmp_path), *read_cleaning_lookups(spark, awkward_dir)
    )
    run_batch(job, 0, raw(spark, {}, {}))
    run_batch(
        job, 1, raw(spark, {"inspection_id": "3"}, {"inspection_id": "4", "zip": None})
    )
    inspections = read_inspections(spark, f"{tmp_path}/table")
    assert (
        inspections.columns,
        collect_sorted_tuples(inspections, "inspection_id"),
    ) == (list(PUBLISHED_COLUMNS), [(1,), (2,), (3,)])


def test_only_failing_licenses_are_stored_and_full_compaction_drops_tombstones(
    spark, tmp_path
):
    job = OpenFailuresJob(spark, str(tmp_path))
    backing_table = MergedTable(spark, f"{tmp_path}/table", lambda layers: layers)
    outcomes = [
        (1, "Fail"),
        (2, "Fail"),
        (1, "Pass"),
        (1, "Pass"),
        (3, "Pass"),
        (4, "Pass"),
        (5, "Pass"),
        (6, "Pass"),
    ]
    for batch_id, (license_, results) in enumerate(outcomes):
        run_batch(
            job,
            batch_id,
            published(
                spark,
                {**visit(batch_id, date(2020, 1, 1), results), "license_": license_},
            ),
        )
        if batch_id == 6:
            assert collect_sorted_tuples(
                backing_table.layers(), "license_", "open_failures"
            ) == [(1, 0), (1, 1), (2, 1)]
            assert collect_sorted_tuples(job.table.read(), "license_") == [(2,)]
    assert (
        collect_sorted_tuples(backing_table.layers(), "license_")
        == collect_sorted_tuples(job.table.read(), "license_")
        == [(2,)]
    )


def test_late_empty_page_permanently_supersedes_landed_records(spark, tmp_path):
    job = PageLandingJob(spark, str(tmp_path), page_size=10)
    now = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for batch_id in range(9):
        response_id, body = (0, "[]") if batch_id == 1 else (20 - batch_id, "[{}]")
        job.absorb(
            table(spark, "feed_pages", [(response_id, 1, 0, now, 200, body)]), batch_id
        )
        assert job.records.read().count() == (batch_id == 0)


def test_late_records_are_written_unchanged_to_side_output(spark, tmp_path):
    arrival_times = [
        datetime(2020, 4, 3, 23, 59, tzinfo=timezone.utc),
        datetime(2020, 4, 4, tzinfo=timezone.utc),
    ]
    job = WeeklyOutcomesJob(spark, str(tmp_path))
    raw_df = raw(spark, *({"received_at": ts} for ts in arrival_times))
    assert collect_sorted_tuples(run_batch(job, 0, raw_df)) == [
        (date(2020, 3, 2), 1, 0, 1, 0)
    ]
    assert_same_rows(job.late.read(), raw_df.where("source_seq = 2"))


def test_earlier_response_supersedes_landed_records(spark, tmp_path):
    job = PageLandingJob(spark, str(tmp_path), page_size=10)
    now = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for batch_id, (response_id, body) in enumerate(
        [(9, '[{"a":1},{"a":2}]'), (5, '[{"b":3}]')]
    ):
        run_batch(
            job,
            batch_id,
            table(spark, "feed_pages", [(response_id, 1, 0, now, 200, body)]),
        )
    assert collect_sorted_tuples(
        job.landed_records(), "feed_id", "page_offset", "place", "record"
    ) == [(1, 0, 0, '{"b":3}')]
    assert collect_sorted_tuples(
        run_batch(job, 2, table(spark, "feed_pages", [(2, 1, 0, now, 200, "[]")]))
    ) == [(1, 0, 3, 0, 2, 0)]
