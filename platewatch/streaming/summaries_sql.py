"""DuckDB reference queries for the expected results of the streaming aggregations once all input is processed."""

from platewatch.functions import duckdb_sql as sql

FAIL_RATES = f"""
SELECT dba_name, count(*) AS total, {sql.FAILURES} AS fail, {sql.rounded_rate("fail", "total")} AS fail_rate,
       max(inspection_date) AS last_date
FROM published_inspections WHERE {sql.IN_SCOPE} AND dba_name IS NOT NULL GROUP BY dba_name HAVING total >= 5
"""

YEARLY_ZIP_MAP = f"""
SELECT counts.*, {sql.rounded_percent("passes", "total_inspections")} AS pass_pct, latitude, longitude
FROM (
    SELECT {sql.PADDED_ZIP} AS zip, CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS total_inspections,
           count(*) FILTER (results = 'Pass') AS passes
    FROM published_inspections WHERE {sql.IN_SCOPE} AND results IS NOT NULL GROUP BY 1, 2
) counts JOIN zip_centroids USING (zip)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DAILY_QUALITY = f"""
SELECT {sql.utc_date("received_at")} AS received_day, count(*) AS records,
       count(*) - count({sql.parse_integer("inspection_id")}) AS bad_ids,
       count(*) - count({sql.parse_timestamp_date("inspection_date")}) AS bad_dates,
       count(*) - count(inspection_type || license_ || facility_type || risk || zip) AS missing_required,
       count(*) FILTER (state IS DISTINCT FROM 'IL') AS other_state,
       count(*) - count({sql.parse_double("latitude")} + {sql.parse_double("longitude")}) AS missing_coordinates
FROM raw_inspections GROUP BY 1
"""

WEEKLY_OUTCOMES = f"""
SELECT CAST(date_trunc('week', inspected) AS DATE) AS week_start,
       count(*) FILTER (delay <= 30) AS on_time, count(*) FILTER (delay <= 30 AND failed) AS on_time_failures,
       count(*) FILTER (delay > 30) AS late, count(*) FILTER (delay > 30 AND failed) AS late_failures
FROM (
    SELECT {sql.parse_timestamp_date("inspection_date")} AS inspected, {sql.utc_date("received_at")} - inspected AS delay,
           {sql.IS_FAILURE} AS failed
    FROM raw_inspections
)
WHERE inspected IS NOT NULL GROUP BY 1
"""
