"""DuckDB reference queries for the exact values that the sketches approximate."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.licenses_sql import LICENSE_HISTORY_WINDOW, VISITS

EXACT_LICENSE_TOTALS = f"""
SELECT zip, year(inspection_date) AS year, count(*) AS inspections, count(DISTINCT license_) AS licenses
FROM published_inspections WHERE {sql.IN_SCOPE} AND zip IS NOT NULL AND license_ IS NOT NULL
GROUP BY CUBE (zip, year) HAVING count(*) > 0
"""

RECORDS_PER_NAME = f"""
SELECT {sql.BUSINESS_NAME} AS name, count(*) AS records FROM raw_inspections WHERE name IS NOT NULL GROUP BY name
"""

GAPS_PER_RISK = f"""
WITH steps AS (
    SELECT lag(risk) OVER ({LICENSE_HISTORY_WINDOW}) AS earlier_risk, inspection_date - lag(inspection_date) OVER ({LICENSE_HISTORY_WINDOW}) AS gap
    FROM {VISITS}
)
SELECT earlier_risk, list(gap) AS gaps FROM steps WHERE earlier_risk IS NOT NULL GROUP BY earlier_risk
"""
