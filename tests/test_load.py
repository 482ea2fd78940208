"""Loading, gating and merging into stored tables. The broken records are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewatch.operators.changes import upsert
from platewatch.plans.publishing import (
    merge_inspections,
    report_counts,
    update_report_counts,
)
from platewatch.schemas import PUBLISHED_COLUMNS
from platewatch.session import BROADCAST_BYTES_CONF
from platewatch.sources.stored import StoredTable
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    published,
    make_session,
    get_shuffled_columns,
    table,
    collect_sorted_tuples,
)


def record(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in PUBLISHED_COLUMNS)


RECORDS = [
    record(inspection_id="1", state="ILL"),
    record(
        inspection_id="1",
        dba_name="NA",
        license_="20.0",
        violation_num_list="\"['07', '7']\"",
    ),
    record(inspection_id="1.0", dba_name="LATER COPY"),
    record(
        inspection_id="2", dba_name='"TWO\nLINES, ""QUOTED"""', violation_num_list="nan"
    ),
    record(inspection_id="3", violations_list="['cut"),
    record(inspection_id="4") + ",extra",
    record(),
]


@pytest.fixture
def stored(spark, tmp_path):
    """Return an inspections table seeded with one row, plus empty quarantine and report tables."""
    tables = [
        StoredTable(spark, str(tmp_path / name))
        for name in ("inspections", "quarantine", "report")
    ]
    tables[0].replace(published(spark, {"inspection_id": 99}))
    return tables


def test_merge_upserts_entire_rows_and_is_idempotent(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    target.replace(published(spark, {}, {}))
    batch = published(
        spark, {"inspection_id": 2, "results": None}, {"inspection_id": 3}
    )
    merged = merge_inspections(target, batch)
    expected = [(1, "Pass", "kept"), (2, None, "replaced"), (3, "Pass", "inserted")]
    assert (
        collect_sorted_tuples(merged, "inspection_id", "results", "origin") == expected
    )
    assert_same_rows(
        merge_inspections(target, batch).drop("origin"), merged.drop("origin")
    )


def test_merge_is_atomic_and_writes_only_batch_rows(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    target.replace(published(spark, *[{}] * 50))
    with pytest.raises(Exception, match="boom"):
        merge_inspections(
            target,
            published(spark, {}).withColumn(
                "zip", F.raise_error("boom").cast("string")
            ),
        )
    merge_inspections(target, published(spark, {"inspection_id": 7, "results": "Fail"}))
    assert [
        spark.read.parquet(commit.path).count() for commit in target.folder.history()
    ] == [50, 1]
    assert target.read().columns == list(PUBLISHED_COLUMNS)
    assert collect_sorted_tuples(target.read().groupBy("results").count()) == [
        ("Fail", 1),
        ("Pass", 49),
    ]


def test_merge_above_broadcast_threshold_does_not_shuffle_violation_text(
    spark, tmp_path
):
    session = make_session(spark, {**LARGE_DATA_CONF, BROADCAST_BYTES_CONF: "2000"})
    existing_ids = range(600)
    batch_ids = [i for i in range(300, 900) if i % 7]
    target = StoredTable(session, str(tmp_path))
    target.replace(
        published(session, *({"inspection_id": i} for i in existing_ids)).repartition(3)
    )
    batch = published(
        session, *({"inspection_id": i, "results": "Fail"} for i in batch_ids)
    ).repartition(2)

    merged = merge_inspections(target, batch)

    assert [
        columns for columns in get_shuffled_columns(merged) if "violations" in columns
    ] == []
    unchanged = [(i, "Pass", "kept") for i in existing_ids if i not in batch_ids]
    upserted = [
        (i, "Fail", "replaced" if i in existing_ids else "inserted") for i in batch_ids
    ]
    assert collect_sorted_tuples(
        merged, "inspection_id", "results", "origin"
    ) == sorted(unchanged + upserted)
    assert_same_rows(merged.drop("origin"), target.read())


@pytest.mark.parametrize(
    ("old", "new"), [([1, 1, 2], [1, 3]), ([1, 2, 2, None], [1, 1, 3, None])]
)
def test_merge_matches_dataframe_upsert_for_duplicate_and_null_ids(
    any_scale, tmp_path, old, new
):
    existing, batch = (
        published(any_scale, *({"inspection_id": i} for i in ids)) for ids in (old, new)
    )
    target = StoredTable(any_scale, str(tmp_path))
    target.replace(existing)
    assert_same_rows(
        merge_inspections(target, batch), upsert(existing, batch, "inspection_id")
    )


def test_update_report_counts_is_idempotent_and_drops_empty_groups(spark, tmp_path):
    existing = published(spark, {"results": "Fail"}, {})
    counts = StoredTable(spark, str(tmp_path))
    counts.replace(report_counts(existing))
    batch = published(
        spark,
        {"inspection_id": 1},
        {"inspection_id": 3},
        {"inspection_id": 4, "zip": None},
    )
    for _ in range(2):
        update_report_counts(counts, existing, batch, "monday")
        assert collect_sorted_tuples(counts.read()) == [("69401", 2020, "Pass", 3)]
