"""DuckDB reference queries for the dashboard's stored and precomputed results."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans import reports_sql

OVERVIEW = f"""
SELECT 'map' AS report, {sql.PADDED_ZIP} AS label, count(*) AS inspections,
       count(*) FILTER (results = 'Pass') / count(*) AS share
FROM published_inspections WHERE {sql.IN_SCOPE} AND results IS NOT NULL GROUP BY label
HAVING label IN (SELECT zip FROM zip_centroids WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
UNION ALL SELECT 'year', CAST(year AS VARCHAR), inspections, NULL FROM ({reports_sql.INSPECTIONS_BY_YEAR})
UNION ALL SELECT 'ranking', dba_name, total, fail / total FROM ({reports_sql.FAIL_RATE_RANKING})
UNION ALL SELECT 'results', result, inspections, percent / 100 FROM ({reports_sql.RESULT_DISTRIBUTION})
UNION ALL SELECT 'types', inspection_type, inspections, NULL FROM ({reports_sql.TOP_INSPECTION_TYPES})
"""

SELECTED_INSPECTIONS = """
SELECT f.* EXCLUDE (zip), i.*
FROM dashboard_filters f JOIN published_inspections i ON inspection_date > after_date AND f.zip IN ('All', i.zip)
"""

CHARTS_PER_FILTER = f"""
WITH selected AS ({SELECTED_INSPECTIONS})
SELECT filter_id, 'year' AS chart, CAST(year(inspection_date) AS VARCHAR) AS label, count(*) AS inspections
FROM selected WHERE list_contains(outcomes, results) GROUP BY ALL
UNION ALL
SELECT filter_id, 'results', results, count(*) FROM selected WHERE results IS NOT NULL GROUP BY ALL
UNION ALL
SELECT filter_id, 'types', label, count(*)
FROM (SELECT filter_id, top_n, {sql.strip("inspection_type")} AS label FROM selected WHERE inspection_type IS NOT NULL)
GROUP BY filter_id, top_n, label
QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, label) <= top_n
"""

RANKINGS_PER_FILTER = f"""
SELECT filter_id, dba_name, total, fail, {sql.rounded_rate("fail", "total")} AS fail_rate,
       rank() OVER (PARTITION BY filter_id ORDER BY if(sort_order = 'Lowest', fail_rate, -fail_rate)) AS rank
FROM (
    SELECT filter_id, sort_order, min_inspections, dba_name, count(*) AS total, {sql.FAILURES} AS fail
    FROM ({SELECTED_INSPECTIONS}) WHERE dba_name IS NOT NULL GROUP BY ALL
)
WHERE total >= min_inspections
"""

COUNT_CUBE = f"""
SELECT CAST(grouping(zip, year, results) AS INTEGER) AS level, zip, year, results,
       count(*) AS inspections, count(DISTINCT license_) AS licenses
FROM (SELECT *, CAST(year(inspection_date) AS INTEGER) AS year FROM published_inspections WHERE {sql.IN_SCOPE})
GROUP BY CUBE (zip, year, results) HAVING count(*) > 0
"""
