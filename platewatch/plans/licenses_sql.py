"""DuckDB SQL equivalents of the license history plans, using windows partitioned by license."""

from platewatch.functions import duckdb_sql as sql

VISITS = "(SELECT * FROM published_inspections WHERE license_ IS NOT NULL AND inspection_date IS NOT NULL)"
LICENSE_HISTORY_WINDOW = "PARTITION BY license_ ORDER BY inspection_date, inspection_id"

FOLLOW_UPS = f"""
SELECT inspection_id, license_, inspection_date, lead(inspection_id) OVER history AS next_id,
       lead(results) OVER history AS next_results,
       CAST(lead(inspection_date) OVER history - inspection_date AS INTEGER) AS days_to_next,
       first_value(if(passed, inspection_id, NULL) IGNORE NULLS) OVER later AS pass_id,
       CAST(min(if(passed, inspection_date, NULL)) OVER later - inspection_date AS INTEGER) AS days_to_pass
FROM (SELECT *, {sql.IS_PASS} AS passed FROM {VISITS})
WINDOW history AS ({LICENSE_HISTORY_WINDOW}), later AS ({LICENSE_HISTORY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY {sql.IS_FAILURE}
"""

STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({LICENSE_HISTORY_WINDOW}) AS number, count(*) OVER (PARTITION BY license_) AS visits,
           count(*) FILTER (NOT {sql.IS_FAILURE}) OVER ({LICENSE_HISTORY_WINDOW}) AS run
    FROM {VISITS}
)
SELECT license_, arg_min(inspection_id, number) AS first_id, arg_max(inspection_id, number) AS last_id,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date, count(*) AS failures,
       bool_or(number = visits) AS ongoing
FROM numbered WHERE {sql.IS_FAILURE} GROUP BY license_, run HAVING failures >= 2
"""

TRANSITIONS = f"""
WITH steps AS (
    SELECT {sql.match_key("results")} AS to_result, lag(to_result) OVER ({LICENSE_HISTORY_WINDOW}) AS from_result,
           inspection_date - lag(inspection_date) OVER ({LICENSE_HISTORY_WINDOW}) AS days
    FROM {VISITS} WHERE results IS NOT NULL
)
SELECT from_result, to_result, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_result) AS probability, avg(days) AS mean_days
FROM steps WHERE from_result IS NOT NULL GROUP BY from_result, to_result
"""

SURVIVAL_CURVES = f"""
WITH numbered AS (
    SELECT *, {sql.IS_PASS} AS passes, {sql.IS_FAILURE} AS fails,
           {sql.FAILURES} OVER ({LICENSE_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_failures
    FROM {VISITS}
), spells AS (
    SELECT first(risk ORDER BY inspection_date, inspection_id) FILTER (passes) AS risk, bool_or(fails) AS ended,
           CAST(max(inspection_date) - min(inspection_date) FILTER (passes) AS INTEGER) AS days
    FROM numbered GROUP BY license_, earlier_failures
), lengths AS (
    SELECT risk, days, CAST(sum(count(*)) OVER (PARTITION BY risk ORDER BY days DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (ended) AS failed, count(*) FILTER (NOT ended) AS censored
    FROM spells WHERE risk IS NOT NULL GROUP BY risk, days
)
SELECT *, product((at_risk - failed) / at_risk) OVER (PARTITION BY risk ORDER BY days) AS survival FROM lengths
"""

ATTRIBUTE_HISTORY = f"""
WITH changes AS (
    SELECT license_, inspection_date, inspection_id,
           [{sql.name_key("dba_name")}, {sql.name_key("address")}, {sql.name_key("risk")}] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER ({LICENSE_HISTORY_WINDOW}) AS changed
    FROM {VISITS}
), runs AS (
    SELECT license_, version, tracked, min(inspection_date) AS valid_from, count(*) AS inspections
    FROM (SELECT *, count(*) FILTER (changed) OVER ({LICENSE_HISTORY_WINDOW}) AS version FROM changes) GROUP BY ALL
)
SELECT license_, version, tracked[1] AS dba_name, tracked[2] AS address, tracked[3] AS risk, valid_from,
       lead(valid_from) OVER (PARTITION BY license_ ORDER BY version) AS valid_to, inspections
FROM runs
"""

LICENSE_REGISTER = f"""
SELECT license_, inspection_id AS last_id, inspection_date AS last_date, dba_name, address, zip, risk, results,
       min(inspection_date) OVER license AS first_date, count(*) OVER license AS inspections,
       {sql.FAILURES} OVER license AS failures, CAST(DATE '2025-05-01' - inspection_date AS INTEGER) AS days_since
FROM {VISITS} WHERE inspection_date <= DATE '2025-05-01'
WINDOW license AS (PARTITION BY license_) QUALIFY row_number() OVER ({LICENSE_HISTORY_WINDOW}) = inspections
"""
