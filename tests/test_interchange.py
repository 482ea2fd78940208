"""JSON array files, CSV, databases and SQL. The damaged files and hostile text are made up for the tests."""

from __future__ import annotations

import csv
import json
from pathlib import Path
from random import Random

import pytest
from platewatch.plans.scope import Scope
from platewatch.schemas import MAX_LENGTHS
from platewatch.sources.database import ConstraintError, DatabaseTable, get_jdbc_url
from platewatch.sources.json_arrays import (
    CorruptFileError,
    read_json_arrays,
    write_json_arrays,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    published,
    make_session,
    collect_sorted_tuples,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}
RECORDS = [
    {"id": str(n), "text": 'a\n  {"b"},\n]', "more": [{"x": n}]} if n % 5 else {}
    for n in range(41)
]


def test_written_files_are_valid_json_arrays(any_scale, tmp_path):
    rows = [("a", 3, None), ("a", 1, "x\n"), ("b", 2, "食"), ("a", 2, "")]
    write_json_arrays(
        make_df(any_scale, "name string, seq int, text string", rows),
        str(tmp_path / "out"),
        "name",
        "seq",
    )
    files = {
        path.parent.name: json.loads(path.read_text())
        for path in tmp_path.glob("out/*/part-*")
    }
    assert files == {
        "name=a": [{"text": "x\n"}, {"text": ""}, {}],
        "name=b": [{"text": "食"}],
    }


def test_large_file_is_sorted_across_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "platewatch.sources.json_arrays.work_folder",
        lambda *_: str(tmp_path / "shared"),
    )
    records = spark.range(2000).selectExpr("'a b/%' AS name", "-id AS seq", "id")
    write_json_arrays(records, str(tmp_path / "out put"), "name", "seq")
    (file,) = tmp_path.glob("out put/*/part-*")
    assert json.loads(file.read_text()) == [{"id": i} for i in reversed(range(2000))]
    assert len(list((tmp_path / "shared").rglob("part-*.txt"))) == 8


@pytest.mark.parametrize(
    ("indent", "line_end"), [(2, "\n"), (2, "\r\n"), (4, "\n"), (None, "\n")]
)
def test_record_positions_are_preserved_across_input_splits(
    spark, tmp_path, indent, line_end
):
    (tmp_path / "full.json").write_text(
        json.dumps(RECORDS, indent=indent) + "\n", newline=line_end
    )
    (tmp_path / "none.json").write_text("[]")
    records = read_json_arrays(
        make_session(spark, SMALL_SPLITS_CONF),
        str(tmp_path),
        {"id": "string", "text": "string"},
    )
    expected = [
        (position, record.get("id"), record.get("text"))
        for position, record in enumerate(RECORDS)
    ]
    assert collect_sorted_tuples(records, "position", "id", "text") == expected


@pytest.mark.parametrize(
    "content",
    [
        "",
        "[",
        "{}",
        '[\n  {"id": "1"},\n  {"id',
        '[\n  {"id": "1"},',
        "[\n  {}\n  {}\n]",
        "[\n  {}\n]\n  {}\n]",
        "[1]",
    ],
)
def test_corrupt_file_raises_error(spark, tmp_path, content):
    (tmp_path / "good.json").write_text(json.dumps(RECORDS, indent=2))
    (tmp_path / "bad.json").write_text(content)
    with pytest.raises(CorruptFileError, match="bad.json|1 of 2 files"):
        read_json_arrays(spark, str(tmp_path))


def test_interrupted_append_resumes_without_duplicates(spark):
    df = published(
        spark, *({"dba_name": ["", None, "x" * 40_000][i % 3]} for i in range(30))
    )
    table = DatabaseTable(spark, get_jdbc_url(spark), connections=2)
    table.recreate()
    table.append(published(spark, {"inspection_id": -1}))
    table.recreate()
    table.append(df.where("inspection_id <= 10"))
    table.append(df.select(*reversed(df.columns)))
    assert_same_rows(table.read(), df)
    assert table.query("SELECT COUNT(*) AS n FROM inspections").first()[0] == 30


def test_append_rejects_conflicting_row_for_existing_id(spark):
    table = DatabaseTable(spark, get_jdbc_url(spark), connections=1)
    table.recreate()
    table.append(published(spark, {"results": None}))
    with pytest.raises(ConstraintError, match=r"ids \[1\]"):
        table.append(published(spark, {"results": "Fail"}))


def test_max_lengths_are_enforced_and_scope_filters_match_exactly(spark):
    table = DatabaseTable(
        spark, get_jdbc_url(spark), connections=1, max_lengths=MAX_LENGTHS
    )
    df = published(
        spark,
        {"violations": "x" * 40_000},
        {"zip": "69401 "},
        {"zip": None, "state": ""},
        {"zip": "'--"},
    )
    table.reload(df)
    with pytest.raises(ConstraintError, match="length_state"):
        table.reload(published(spark, {"state": "ILL"}))
    assert_same_rows(table.read(), df)
    type_query = "SELECT CAST(columndatatype AS VARCHAR(40)) AS t FROM sys.syscolumns WHERE columnname = 'zip'"
    assert collect_sorted_tuples(table.query(type_query)) == [("VARCHAR(10)",)]
    for zip_code, ids in [("69401", [(1,)]), ("'--", [(4,)])]:
        filtered = table.read().where(Scope(zip=zip_code).condition())
        assert collect_sorted_tuples(
            filtered, "inspection_id"
        ) == ids and "EqualTo(zip," in get_physical_plan(filtered)


def test_reload_is_atomic(spark):
    table = DatabaseTable(spark, get_jdbc_url(spark), connections=1)
    df = published(spark, {}, {"zip": None})
    table.reload(published(spark, {"inspection_id": -1}))
    with pytest.raises(Exception, match="duplicate key"):
        table.reload(published(spark, {"inspection_id": 5}, {"inspection_id": 5}))
    assert collect_sorted_tuples(table.read(), "inspection_id") == [(-1,)]

    table.reload(df)
    assert_same_rows(table.read(), df)
    assert collect_sorted_tuples(
        table.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("INSPECTIONS",)]
