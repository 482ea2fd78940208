"""Test that writes to published tables are atomic and never delete existing files."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platewatch.schemas import PUBLISHED_COLUMNS
from platewatch.sources.commits import CommitFolder, TableKindError
from platewatch.sources.folders import HadoopFolder
from platewatch.sources.stored import (
    MergedTable,
    StoredTable,
    TableSet,
    YearlyTable,
    read_inspections,
)
from platewatch.sources.workspace import get_shared_folder
from tests.support import make_df, published, make_session, collect_sorted_tuples


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    id_or_error = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("boom"))
    return spark.range(0, 8, 1, 4).select(id_or_error.alias("id"))


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="boom"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert collect_sorted_tuples(table.replace(spark.range(1))) == [(0,)]


def test_reader_keeps_snapshot_and_superseded_versions_are_retained(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    old_df = table.replace(spark.range(2))
    old_path = table.folder.current()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (collect_sorted_tuples(old_df), collect_sorted_tuples(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert table.folder.superseded() == [old_path]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(spark, "id int, reason string", []), partition_by=["reason"])
    assert (table.read().dtypes, table.read().count()) == (
        [("id", "int"), ("reason", "string")],
        0,
    )


def test_folder_listing_handles_special_characters_in_path(spark, tmp_path):
    folder = HadoopFolder(spark, f"{tmp_path}/a, b/食堂 100%")
    assert folder.names() == HadoopFolder(spark, str(tmp_path)).names() == []
    for name in ("1.x", "2,y"):
        folder.create_empty(name)
    assert sorted(folder.names()) == ["1.x", "2,y"]


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another writer"), CommitFolder(
        spark, str(tmp_path)
    ).replace():
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))


def test_table_set_replace_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="boom"):
        tables.replace({"a": spark.range(5), "b": make_failing_df(spark)})
    assert [df.count() for df in tables.read("a", "b").values()] == [1, 1]


def test_replace_year_leaves_other_partitions_unchanged(spark, tmp_path):
    table = YearlyTable(spark, str(tmp_path))
    dates = [None, date(2022, 5, 1), date(2023, 5, 1), date(2024, 5, 1)]
    table.replace(published(spark, *({"inspection_date": day} for day in dates)))
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    updates_df = published(
        spark,
        {"inspection_id": 9, "inspection_date": dates[3]},
        {"inspection_date": dates[1], "zip": "1"},
    )
    table.replace_year(updates_df, 2024)
    table.replace_year(updates_df, 2024)
    table.replace_year(updates_df, 2023)

    expected = [(1, 0, "69401"), (2, 2022, "69401"), (9, 2024, "69401")]
    assert (
        collect_sorted_tuples(table.read(), "inspection_id", "year", "zip") == expected
    )
    assert {path: path.stat().st_mtime_ns for path in file_mtimes} == file_mtimes


def test_large_year_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    YearlyTable(session, str(tmp_path)).replace(published(session, *[{}] * 200))
    assert len(list(tmp_path.glob("*/year=2020/*.parquet"))) >= 4


def test_date_filter_prunes_earlier_year_partitions(spark, tmp_path):
    table = YearlyTable(spark, str(tmp_path))
    dates = [date(year, 5, day) for year in (2022, 2023) for day in (1, 2)]
    table.replace(published(spark, *({"inspection_date": day} for day in dates)))
    for path in tmp_path.glob("*/year=2022/*.parquet"):
        path.write_text("corrupted for the test")
    assert collect_sorted_tuples(
        table.read(after=date(2023, 5, 1)), "inspection_id"
    ) == [(4,)]


def test_merge_is_idempotent_and_compacts_layers(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    for batch_id in [*range(17), 3, 16]:
        table.merge(make_df(spark, "key int, n bigint", [(batch_id % 2, 1)]), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 9), (1, 8)]
    assert len(table.folder.live()) == 3
    assert all(Path(path).exists() for path in table.folder.superseded())


def test_upserts_are_compacted_and_visible_in_view(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    expected = dict.fromkeys(range(4), -1)
    table.replace(make_df(spark, "id int, batch int", expected.items()))
    for batch_id in range(10):
        expected |= (changes := {batch_id % 3: batch_id, 10 + batch_id: batch_id})
        table.upsert(
            make_df(spark, "id int, batch int", changes.items()).select("batch", "id"),
            "id",
        )
    table.expose_as("layered")
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.table("layered"))
        == sorted(expected.items())
    )
    assert len(table.folder.live()) == 4
    with pytest.raises(ValueError, match="another key"):
        table.upsert(table.read(), "batch")


@pytest.mark.parametrize("reasons", [[None, "too long", None], ["too long"], []])
def test_validated_rows_are_split_between_table_and_quarantine(
    spark, tmp_path, reasons
):
    table, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("table", "quarantine")
    )
    table.replace_checked(
        make_df(spark, "id int, reason string", enumerate(reasons)), quarantine
    )
    assert collect_sorted_tuples(table.read()) == [
        (row_id,) for row_id, reason in enumerate(reasons) if not reason
    ]
    assert collect_sorted_tuples(quarantine.read()) == [
        (row_id, reason) for row_id, reason in enumerate(reasons) if reason
    ]


def test_read_returns_full_table_or_raises_on_table_kind_mismatch(spark, tmp_path):
    yearly = YearlyTable(spark, f"{tmp_path}/yearly")
    df = published(spark, {}, {"inspection_date": date(2024, 5, 1)})
    yearly.replace(df)
    yearly.replace_year(df, 2024)
    assert collect_sorted_tuples(
        read_inspections(spark, yearly.folder.root)
    ) == collect_sorted_tuples(df, *PUBLISHED_COLUMNS)
    with pytest.raises(TableKindError, match="yearly"):
        StoredTable(spark, yearly.folder.root).read()
    MergedTable(spark, f"{tmp_path}/merged", lambda layers: layers).merge(df, 0)
    with pytest.raises(TableKindError, match="merged"):
        read_inspections(spark, f"{tmp_path}/merged")


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session_stub(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session_stub({}))
