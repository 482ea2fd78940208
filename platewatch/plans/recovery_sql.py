"""DuckDB SQL equivalent of license recovery, joining each record to all its candidates."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.licenses_sql import VISITS

RECOVERED_LICENSES = f"""
WITH records AS (
    SELECT source_seq, nullif({sql.normalized_name_key("address")}, '') AS place,
           nullif({sql.normalized_name_key("coalesce(aka_name, dba_name)")}, '') AS name,
           {sql.parse_timestamp_date("inspection_date")} AS day
    FROM raw_inspections WHERE coalesce({sql.parse_integer("license_")}, 0) = 0
), known AS (
    SELECT inspection_id, license_, inspection_date, {sql.normalized_name_key("address")} AS place,
           {sql.normalized_name_key("dba_name")} AS entry
    FROM {VISITS} WHERE license_ <> 0 AND entry <> ''
), matches AS (
    SELECT *, {sql.similarity("name", "entry")} AS score
    FROM (SELECT DISTINCT place, name, entry FROM records JOIN known USING (place)
          WHERE 200 * least(length(name), length(entry)) >= 80 * (length(name) + length(entry)))
    WHERE score >= 80
), candidates AS (
    SELECT source_seq, inspection_id, license_, score, CAST(abs(day - inspection_date) AS INTEGER) AS days_apart
    FROM records JOIN matches USING (place, name) JOIN known USING (place, entry)
), counts AS (
    SELECT source_seq, count(DISTINCT license_) AS licenses FROM candidates GROUP BY source_seq
), nearest AS (
    SELECT * FROM candidates WHERE days_apart IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY days_apart, inspection_id) = 1
)
SELECT source_seq, coalesce(licenses, 0) AS candidate_licenses, inspection_id AS matched_id, license_, score, days_apart
FROM records LEFT JOIN counts USING (source_seq) LEFT JOIN nearest USING (source_seq)
"""
