"""DuckDB SQL equivalents of the data profiles and audits."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.extract_sql import VALID_RESPONSES
from platewatch.schemas import SOURCE_FIELDS, TABLE_COLUMNS

_COMPARED_FIELDS = sorted(SOURCE_FIELDS[1:])

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS total_rows,
           count({name}) AS non_null, count(*) - count({name}) AS "nulls"
    FROM {table}
    """
    for table in ("raw_inspections", "published_inspections")
    for name, data_type in TABLE_COLUMNS[table].items()
)

RANKED_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS records,
       CASE WHEN value IS NOT NULL THEN rank() OVER (PARTITION BY column_name, value IS NULL ORDER BY records DESC) END
           AS frequency_rank
FROM (
    SELECT unnest(['city', 'risk', 'results', 'inspection_type']) AS column_name,
           unnest([{sql.upper("city")}, risk, results, inspection_type]) AS value
    FROM raw_inspections
)
GROUP BY column_name, value
"""

FEED_FIELDS = f"""
WITH taken AS (SELECT unnest(records) AS record FROM ({VALID_RESPONSES})), fields AS (
    SELECT field, lower(json_type(record, '$."' || field || '"')) AS stored_as,
           CASE WHEN stored_as = 'varchar' THEN 'string' WHEN stored_as IN ('bigint', 'ubigint', 'double') THEN 'number'
                ELSE stored_as END AS kind
    FROM (SELECT record, unnest(json_keys(record)) AS field FROM taken)
)
SELECT field, count(*) AS present, count(*) FILTER (kind <> 'null') AS non_null,
       (SELECT count(*) FROM taken) AS total_records, list(DISTINCT kind ORDER BY kind) AS json_types,
       field IN {SOURCE_FIELDS} AS kept
FROM fields GROUP BY field
"""

FIRST_RECORDS = f"SELECT source_seq, {sql.comma_separated(SOURCE_FIELDS)} FROM raw_inspections ORDER BY source_seq LIMIT 5"

DUPLICATE_CONFLICTS = f"""
SELECT id AS inspection_id, count(*) AS copies, count(DISTINCT [{sql.comma_separated(_COMPARED_FIELDS)}]) AS versions,
       min(source_seq) AS first_seq, max(source_seq) AS last_seq,
       {sql.all_matching_labels({name: f"count(DISTINCT [{name}]) > 1" for name in _COMPARED_FIELDS})} AS differing_fields,
       first(results ORDER BY source_seq) AS first_results, last(results ORDER BY source_seq) AS last_results
FROM (SELECT *, {sql.parse_integer("inspection_id")} AS id FROM raw_inspections)
WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
"""

UNEXPLAINED_FAILURES = f"""
SELECT count(*) AS failed, count(*) FILTER (coalesce({sql.strip("violations")}, '') = '') AS without_violations,
       count(*) FILTER (len(violation_num_list) = 0) AS without_codes
FROM published_inspections WHERE results = 'Fail'
"""
