"""DuckDB SQL queries for violation analytics."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.licenses_sql import LICENSE_HISTORY_WINDOW, VISITS

EXPLODED_VIOLATION_ITEMS = f"""
SELECT *, {sql.item_code("item")} AS code, split_part(item, ' - Comments:', 1) AS heading,
       CASE WHEN contains(item, ' - Comments:') THEN item[length(heading) + 13:] END AS remark
FROM (
    SELECT inspection_id, inspection_date, results, unnest(violations_list) AS item,
           CAST(generate_subscripts(violations_list, 1) AS INTEGER) AS item_no
    FROM published_inspections
)
"""

CODE_SETS = f"SELECT inspection_id, {sql.CODE_SET} AS cited FROM published_inspections WHERE len(cited) > 0"

PARSED_VIOLATION_ITEMS = f"""
SELECT inspection_id, item_no, code,
       nullif({sql.strip("if(code IS NULL, heading, regexp_replace(heading, '^[0-9]+[.]?', ''))")}, '') AS title,
       nullif({sql.strip("remark")}, '') AS comment
FROM ({EXPLODED_VIOLATION_ITEMS}) WHERE {sql.strip("item")} <> ''
"""

CODE_TITLE_HISTORY = f"""
SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_date DESC NULLS LAST, citations DESC, title) = 1
              AS is_current
FROM (
    SELECT code, {sql.strip("heading[instr(heading, '.') + 1:]")} AS title, count(*) AS citations,
           min(inspection_date) AS first_date, max(inspection_date) AS last_date
    FROM ({EXPLODED_VIOLATION_ITEMS}) WHERE code IS NOT NULL AND regexp_matches(item, '^[0-9]+[.]') AND title <> '' GROUP BY ALL
)
"""

CODE_RANKING = f"""
WITH scoped AS (SELECT * FROM published_inspections WHERE {sql.IN_SCOPE})
SELECT code, count(*) AS citations, count(DISTINCT inspection_id) AS inspections, count(DISTINCT license_) AS licenses,
       inspections / (SELECT count(*) FROM scoped) AS share,
       count(DISTINCT inspection_id) FILTER ({sql.IS_FAILURE}) / inspections AS fail_rate,
       rank() OVER (ORDER BY inspections DESC) AS rank
FROM (SELECT *, unnest(violation_num_list) AS code FROM scoped) WHERE code IS NOT NULL GROUP BY code
"""

TOP_CODES_BY_FACILITY = f"""
WITH scoped AS (
    SELECT facility_type_clean, {sql.CODE_SET} AS cited, count(*) OVER (PARTITION BY facility_type_clean) AS total
    FROM published_inspections WHERE {sql.IN_SCOPE} AND facility_type_clean IS NOT NULL
)
SELECT facility_type_clean, code, count(*) AS inspections, inspections / total AS share,
       CAST(row_number() OVER (PARTITION BY facility_type_clean ORDER BY inspections DESC, code) AS INTEGER) AS position
FROM (SELECT *, unnest(cited) AS code FROM scoped) GROUP BY facility_type_clean, code, total QUALIFY position <= 5
"""

CODE_COOCCURRENCE = f"""
WITH code_sets AS ({CODE_SETS}), mentions AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS citing
    FROM (SELECT inspection_id, unnest(cited) AS code FROM code_sets)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.citing AS with_a, b.citing AS with_b,
       together * (SELECT count(*) FROM code_sets) / (with_a * with_b) AS lift
FROM mentions a JOIN mentions b USING (inspection_id) WHERE a.code < b.code GROUP BY 1, 2, 4, 5
"""

FREQUENT_CODE_SETS = f"""
WITH RECURSIVE code_sets AS ({CODE_SETS}), total AS (SELECT count(*) AS n FROM code_sets),
frequent (items, inspections) AS (
    SELECT CAST([] AS INTEGER[]), n FROM total
    UNION ALL
    SELECT list_append(items, code), count(*)
    FROM (SELECT items, unnest(cited) AS code FROM frequent JOIN code_sets ON list_has_all(cited, items))
    WHERE len(items) = 0 OR code > items[-1]
    GROUP BY 1 HAVING count(*) >= 10 AND count(*) * 200 >= (SELECT n FROM total)
)
SELECT array_to_string(items, ',') AS codes, CAST(len(items) AS INTEGER) AS set_size, inspections,
       inspections / n AS support
FROM frequent, total WHERE len(items) > 0
"""

REPEAT_VIOLATIONS = f"""
WITH pairs AS (
    SELECT inspection_id, license_, lag(inspection_id) OVER history AS previous_id,
           CAST(inspection_date - lag(inspection_date) OVER history AS INTEGER) AS days_between,
           {sql.CODE_SET} AS cited, lag(cited) OVER history AS earlier
    FROM {VISITS} WINDOW history AS ({LICENSE_HISTORY_WINDOW})
)
SELECT * EXCLUDE (cited, earlier),
       list_filter(cited, lambda code: list_contains(earlier, code)) AS repeated_codes,
       list_filter(cited, lambda code: NOT list_contains(earlier, code)) AS new_codes,
       list_filter(earlier, lambda code: NOT list_contains(cited, code)) AS cleared_codes
FROM pairs WHERE list_has_any(cited, earlier)
"""

COMMENT_TERMS = f"""
SELECT lower(word) AS term, count(*) AS occurrences, count(DISTINCT inspection_id) AS inspections,
       count(DISTINCT inspection_id) FILTER (failed) AS failures, failures / inspections AS fail_rate
FROM (
    SELECT inspection_id, {sql.IS_FAILURE} AS failed, unnest(regexp_extract_all(remark, '[A-Za-z]{{3,}}')) AS word
    FROM ({EXPLODED_VIOLATION_ITEMS})
)
GROUP BY term HAVING inspections >= 5
"""
