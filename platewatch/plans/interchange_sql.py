"""DuckDB reference queries for the expected result of each round trip through an external system."""

from platewatch.functions import duckdb_sql as sql
from platewatch.schemas import PUBLISHED_COLUMNS, SOURCE_FIELDS

_TEXT_COLUMNS = [
    name for name, data_type in PUBLISHED_COLUMNS.items() if data_type == "string"
]

ONE_ZIP_IN_SCOPE = (
    f"SELECT * FROM published_inspections WHERE {sql.IN_SCOPE} AND zip = '69466'"
)

RECORDS_BY_MONTH = f"""
SELECT strftime({sql.utc_date("received_at")}, '%Y-%m') AS file_month,
       row_number() OVER (PARTITION BY file_month ORDER BY source_seq) - 1 AS position, {sql.comma_separated(SOURCE_FIELDS)}
FROM raw_inspections
"""

INSPECTIONS_WITHOUT_EMPTY_TEXT = f"""
SELECT * REPLACE ({sql.comma_separated(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM published_inspections
"""

ALL_INSPECTIONS = "SELECT * FROM published_inspections"
