"""DuckDB reference queries for the fail rate breakdowns."""

from platewatch.functions import duckdb_sql as sql

WORST_BUSINESSES_PER_ZIP = f"""
SELECT *, {sql.rounded_rate("fail", "total")} AS fail_rate,
       CAST(row_number() OVER (PARTITION BY zip ORDER BY fail_rate DESC, dba_name) AS INTEGER) AS position
FROM (
    SELECT zip, dba_name, count(*) AS total, {sql.FAILURES} AS fail FROM published_inspections
    WHERE {sql.IN_SCOPE} AND zip IS NOT NULL AND dba_name IS NOT NULL GROUP BY ALL
)
WHERE total >= 5 QUALIFY position <= 10
"""

YEARLY_CATEGORY_RATES = f"""
WITH rates AS (
    SELECT {sql.FACILITY_CATEGORY} AS facility_category, CAST(year(inspection_date) AS INTEGER) AS year,
           count(*) AS total, {sql.FAILURES} AS fail, fail / total AS fail_rate
    FROM published_inspections WHERE {sql.IN_SCOPE} GROUP BY 1, 2
)
SELECT rates.*, earlier.fail_rate AS previous_fail_rate
FROM rates LEFT JOIN rates earlier
    ON earlier.facility_category = rates.facility_category AND earlier.year = rates.year - 1
"""

ROLLING_ZIP_RATES = f"""
WITH active AS (
    SELECT zip, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS total, {sql.FAILURES} AS fail
    FROM published_inspections WHERE zip IS NOT NULL AND inspection_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT zip, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM active GROUP BY zip
)
SELECT zip, month, coalesce(total, 0) AS inspections, coalesce(fail, 0) AS failures,
       CAST(sum(inspections) OVER twelve AS BIGINT) AS inspections_12m,
       CAST(sum(failures) OVER twelve AS BIGINT) AS failures_12m,
       failures_12m / nullif(inspections_12m, 0) AS fail_rate_12m
FROM calendar LEFT JOIN active USING (zip, month)
WINDOW twelve AS (PARTITION BY zip ORDER BY month ROWS 11 PRECEDING)
"""

BRANCH_RATES = f"""
SELECT *, fail / total AS fail_rate, count(*) OVER chain AS branches,
       (sum(fail) OVER chain - fail) / nullif(sum(total) OVER chain - total, 0) AS others_fail_rate,
       median(fail / total) OVER chain AS median_branch_rate
FROM (
    SELECT dba_name, license_, count(*) AS total, {sql.FAILURES} AS fail FROM published_inspections
    WHERE {sql.IN_SCOPE} AND dba_name IS NOT NULL AND license_ IS NOT NULL GROUP BY ALL
)
WINDOW chain AS (PARTITION BY dba_name) QUALIFY branches >= 3
"""
