"""DuckDB SQL equivalents of the dashboard queries served from the loaded hand-off records."""

from platewatch.plans.dashboard_sql import OVERVIEW
from platewatch.plans.load_sql import LOADED_INSPECTIONS

OVERVIEW_PER_ZIP_FILTER = f"""
WITH served AS MATERIALIZED ({LOADED_INSPECTIONS})
SELECT 'All' AS zip_filter, * FROM (WITH published_inspections AS (FROM served) FROM ({OVERVIEW}))
UNION ALL
SELECT '69466', * FROM (WITH published_inspections AS (FROM served WHERE zip = '69466') FROM ({OVERVIEW}))
"""
