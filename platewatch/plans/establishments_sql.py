"""DuckDB reference queries for name variants, license successions and establishment resolution."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.licenses_sql import VISITS

NAME_VARIANTS = f"""
WITH names AS (
    SELECT license_, {sql.name_key("dba_name")} AS name, count(*) AS inspections
    FROM published_inspections WHERE license_ IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT license_, a.name AS name_a, b.name AS name_b, {sql.similarity("a.name", "b.name")} AS score,
       a.inspections AS inspections_a, b.inspections AS inspections_b
FROM names a JOIN names b USING (license_) WHERE a.name < b.name AND score >= 80
"""

SUCCESSIONS = f"""
WITH tenancies AS (
    SELECT {sql.normalized_name_key("address")} AS place, zip, license_, min(inspection_date) AS first_date,
           max(inspection_date) AS last_date, last({sql.IS_FAILURE} ORDER BY inspection_date, inspection_id) AS failed
    FROM {VISITS} WHERE zip IS NOT NULL AND place <> '' GROUP BY ALL
)
SELECT place AS address, zip, license_, first_date, last_date, lag(license_) OVER tenants AS previous_license,
       CAST(first_date - lag(last_date) OVER tenants AS INTEGER) AS gap_days,
       lag(failed) OVER tenants AS previous_ended_failing
FROM tenancies WINDOW tenants AS (PARTITION BY place, zip ORDER BY first_date, license_)
QUALIFY previous_license IS NOT NULL
"""

ESTABLISHMENTS = f"""
WITH RECURSIVE keyed AS (
    SELECT inspection_id, nullif(license_, 0) AS license,
           nullif({sql.normalized_name_key("dba_name")}, '') || chr(9) || nullif({sql.normalized_name_key("address")}, '')
               || chr(9) || CASE WHEN {sql.strip("zip")} <> '' THEN zip END AS place,
           coalesce('license ' || license, place, 'row ' || inspection_id) AS node
    FROM published_inspections
), links AS (
    SELECT node AS a, place AS b FROM keyed WHERE place IS NOT NULL
    UNION SELECT place, node FROM keyed WHERE place IS NOT NULL
), reached (node, other) AS (
    SELECT DISTINCT node, node FROM keyed
    UNION SELECT node, b FROM reached JOIN links ON a = other
)
SELECT inspection_id, min(inspection_id) OVER whole AS establishment_id, count(*) OVER whole AS inspections,
       count(DISTINCT license) OVER whole AS licenses
FROM keyed JOIN (SELECT node, min(other) AS component FROM reached GROUP BY node) USING (node)
WINDOW whole AS (PARTITION BY component)
"""
