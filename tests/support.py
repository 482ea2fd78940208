"""Test helpers for building small inputs and comparing results regardless of row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.schemas import TABLE_COLUMNS, to_ddl
from platewatch.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF

# Force small test data through the large-data code paths: disable size-based broadcasts and treat any
# key with a few dozen rows as a hot key.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_KEY_ROWS_CONF: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Default values for a synthetic business, as a raw record that passes cleaning and as a published inspection.
_BUSINESS_DEFAULTS = {
    "dba_name": "TEST KITCHEN",
    "facility_type": "Restaurant",
    "risk": "Risk 1 (High)",
    "address": "1 TEST ST",
    "city": "Velmora",
    "state": "IL",
    "zip": "69401",
    "inspection_type": "Canvass",
    "results": "Pass",
}
_RAW_RECORD_DEFAULTS = {
    **_BUSINESS_DEFAULTS,
    "received_at": datetime(2020, 3, 5, tzinfo=timezone.utc),
    "license_": "500",
    "inspection_date": "2020-03-04T00:00:00.000",
    "latitude": "40.5",
    "longitude": "-89.5",
}
_INSPECTION_DEFAULTS = {
    **_BUSINESS_DEFAULTS,
    "license_": 500,
    "inspection_date": date(2020, 3, 4),
    "latitude": 40.5,
    "longitude": -89.5,
    "facility_type_clean": "restaurant",
    "violations_list": [""],
    "violation_num_list": [],
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, to_ddl(TABLE_COLUMNS[name]), rows)


def make_raw_rows(overrides: Iterable[Mapping]) -> list[dict]:
    """Build one raw record per mapping by overriding valid defaults. IDs start at 1."""
    return [
        {**_RAW_RECORD_DEFAULTS, "source_seq": n, "inspection_id": str(n), **row}
        for n, row in enumerate(overrides, start=1)
    ]


def make_published_rows(overrides: Iterable[Mapping]) -> list[dict]:
    """Build one published inspection per mapping by overriding the defaults. IDs start at 1."""
    return [
        {**_INSPECTION_DEFAULTS, "inspection_id": n, **row}
        for n, row in enumerate(overrides, start=1)
    ]


def raw(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, "raw_inspections", make_raw_rows(overrides))


def published(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, "published_inspections", make_published_rows(overrides))


def write_data_folder(
    folder: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write every input table to ``folder`` as Parquet. Tables omitted from ``tables`` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(to_ddl(columns), tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate ``expression`` for each input string, supplied in a column named ``text``."""
    return [
        row[0]
        for row in make_df(spark, "text string", [(text,) for text in texts])
        .select(expression)
        .collect()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def make_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a separate session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def reference_lcs_length(a: str, b: str) -> int:
    """Compute the length of the longest common subsequence using dynamic programming."""
    prev_row = [0] * (len(b) + 1)
    for char_a in a:
        row = [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[-1])
            )
        prev_row = row
    return prev_row[-1]


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    for actual_row, expected_row in zip(_rows(actual_table), _rows(expected_table)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert actual_table.num_rows == expected_table.num_rows


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{format_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _rows(arrow_table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in arrow_table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            (
                [sort_key(item) for item in value]
                if isinstance(value, (list, tuple))
                else value
            ),
        )

    return sorted(rows, key=sort_key)


def _is_close(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
