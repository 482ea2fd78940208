"""DuckDB SQL equivalents of the load job."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.cleaning_sql import CLEANED_INSPECTIONS
from platewatch.schemas import MAX_LENGTHS, PUBLISHED_COLUMNS

_LIST_ITEM_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""


def _parse_list_literal(expr: str) -> str:
    """Build SQL that parses a Python list literal and unescapes its items, yielding null for malformed input."""
    return rf"""
    CASE WHEN regexp_full_match({expr}, '\[({_LIST_ITEM_PATTERN}(, ?{_LIST_ITEM_PATTERN})*)?\]') THEN
        list_transform(regexp_extract_all({expr}, '{_LIST_ITEM_PATTERN}'), lambda item: coalesce(array_to_string(
            list_transform(regexp_extract_all(item[2:-2], '\\x..|\\u....|\\.|[^\\]+'), lambda piece: CASE
                WHEN piece[1] <> '\' THEN piece
                WHEN piece[2] IN ('x', 'u') THEN chr(CAST('0x' || piece[3:] AS INTEGER))
                ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9))
            END), ''), ''))
    END"""


def _count_constraint_violations(relation: str, *extra_queries: str) -> str:
    """Build SQL that counts the rows of ``relation`` violating each primary key and length constraint."""
    count_queries = [
        f"SELECT 'key_missing' AS rule, count(*) AS violations FROM {relation} WHERE id IS NULL",
        f"SELECT 'key_repeated', count(*) FROM {relation} "
        f"WHERE id IN (SELECT id FROM {relation} GROUP BY id HAVING count(*) > 1)",
        *(
            f"SELECT 'length_{name}', count(*) FROM {relation} WHERE length({name}) > {limit}"
            for name, limit in MAX_LENGTHS.items()
        ),
    ]
    return " UNION ALL ".join([*count_queries, *extra_queries])


_CODE_ITEMS = _parse_list_literal(
    "coalesce(nullif(sent.violation_num_list, 'nan'), '[]')"
)
_PARSED = {
    "inspection_id": sql.parse_integer("sent.inspection_id"),
    "license_": sql.parse_integer("sent.license_"),
    "inspection_date": sql.parse_date("sent.inspection_date"),
    "latitude": sql.parse_double("sent.latitude"),
    "longitude": sql.parse_double("sent.longitude"),
    "violations_list": _parse_list_literal("coalesce(sent.violations_list, '[]')"),
    "violation_num_list": f"list_transform({_CODE_ITEMS}, lambda code: try_cast({sql.parse_integer('code')} AS INT))",
}

WITHIN_MAX_LENGTHS = " AND ".join(
    f"coalesce(length({name}), 0) <= {limit}" for name, limit in MAX_LENGTHS.items()
)

HANDOFF_FIELDS = f"""
SELECT record_no, len(fields) = 19 AS well_formed,
       {sql.comma_separated(f"nullif(fields[{position}], '') AS {name}" for position, name in enumerate(PUBLISHED_COLUMNS, start=1))}
FROM (
    SELECT record_no, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM handoff_records
)
"""

VALIDATED_HANDOFF = f"""
WITH typed AS (
    SELECT * REPLACE ({sql.comma_separated(f"{parse_expr} AS {name}" for name, parse_expr in _PARSED.items())}), sent AS texts
    FROM ({HANDOFF_FIELDS}) sent
), checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'field_count'
        WHEN inspection_id IS NULL THEN 'key_missing'
        {" ".join(f"WHEN texts.{name} IS NOT NULL AND {name} IS NULL THEN 'bad_{name}'" for name in _PARSED)}
        WHEN list_count(violation_num_list) < len(violation_num_list) THEN 'bad_violation_num_list'
        {" ".join(f"WHEN length({name}) > {limit} THEN 'length_{name}'" for name, limit in MAX_LENGTHS.items())}
    END AS fault
    FROM typed
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER copies > 1 THEN 'key_repeated' END) AS reason
FROM checked WINDOW copies AS (PARTITION BY inspection_id, fault ORDER BY record_no)
"""

LOADED_INSPECTIONS = f"SELECT {sql.comma_separated(PUBLISHED_COLUMNS)} FROM ({VALIDATED_HANDOFF}) WHERE reason IS NULL"

REJECTED_RECORDS = (
    f"SELECT record_no, reason FROM ({VALIDATED_HANDOFF}) WHERE reason IS NOT NULL"
)

HANDOFF_CONSTRAINT_VIOLATIONS = f"""
WITH fields AS ({HANDOFF_FIELDS}),
checked AS (SELECT *, {sql.parse_integer("inspection_id")} AS id FROM fields WHERE well_formed)
SELECT *, max(violations) OVER () = 0 AS accepted
FROM ({_count_constraint_violations("checked", "SELECT 'field_count', count(*) FROM fields WHERE NOT well_formed")})
"""

CLEANED_CONSTRAINT_VIOLATIONS = f"""
WITH checked AS MATERIALIZED (SELECT *, inspection_id AS id FROM ({CLEANED_INSPECTIONS}))
{_count_constraint_violations("checked")}
"""
