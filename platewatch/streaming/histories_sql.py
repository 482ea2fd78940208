"""DuckDB reference queries for the expected results of the license history streams once all input is processed."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.licenses_sql import FOLLOW_UPS, LICENSE_HISTORY_WINDOW, VISITS

OPEN_FAILURES = f"""
SELECT license_, count(*) AS open_failures, first(inspection_id ORDER BY inspection_date, inspection_id) AS first_id,
       min(inspection_date) AS open_since, max(inspection_date) AS last_failed
FROM ({FOLLOW_UPS}) WHERE pass_id IS NULL GROUP BY license_
"""

EPISODES = f"""
WITH pauses AS (SELECT *, inspection_date - lag(inspection_date) OVER ({LICENSE_HISTORY_WINDOW}) AS pause FROM {VISITS})
SELECT license_, min(inspection_date) AS first_date, max(inspection_date) AS last_date, count(*) AS visits,
       {sql.FAILURES} AS failures
FROM (SELECT *, count(*) FILTER (pause >= 30) OVER ({LICENSE_HISTORY_WINDOW}) AS episode FROM pauses)
GROUP BY license_, episode
"""
