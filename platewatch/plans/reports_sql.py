"""DuckDB SQL equivalents of the dashboard reports."""

from platewatch.functions import duckdb_sql as sql


def _percent(condition: str) -> str:
    return sql.rounded_percent(f"count(*) FILTER ({condition})", "count(*)")


ZIP_RESULT_PERCENTAGES = f"""
SELECT {sql.PADDED_ZIP} AS zip, count(*) AS total_inspections,
       {_percent("results = 'Pass'")} AS pass_pct,
       {_percent("results = 'Fail'")} AS fail_pct,
       {_percent("results = 'Pass w/ Conditions'")} AS conditions_pct,
       {_percent("results = 'Not Ready'")} AS not_ready_pct,
       {_percent("results = 'No Entry'")} AS no_entry_pct,
       {_percent("NOT " + sql.IS_OUTCOME)} AS other_pct
FROM published_inspections WHERE {sql.IN_SCOPE} AND zip IS NOT NULL AND results IS NOT NULL GROUP BY 1
"""

ZIP_RESULT_MAP = f"""
SELECT * FROM ({ZIP_RESULT_PERCENTAGES}) JOIN zip_centroids USING (zip)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

ZIP_RESULT_CELLS = f"""
WITH taken AS (
    SELECT {sql.PADDED_ZIP} AS zip, results AS result FROM published_inspections
    WHERE {sql.IN_SCOPE} AND zip IS NOT NULL AND results IS NOT NULL
)
SELECT zip, result, coalesce(cell, 0) AS inspections, total_inspections,
       {sql.rounded_percent("inspections", "total_inspections")} AS percent
FROM (SELECT zip, count(*) AS total_inspections FROM taken GROUP BY zip)
CROSS JOIN (SELECT DISTINCT result FROM taken)
LEFT JOIN (SELECT zip, result, count(*) AS cell FROM taken GROUP BY ALL) USING (zip, result)
"""

INSPECTIONS_BY_YEAR = f"""
SELECT CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS inspections
FROM published_inspections WHERE {sql.IN_SCOPE} AND {sql.IS_OUTCOME} GROUP BY ALL
"""

BUSINESS_FAIL_COUNTS = f"""
SELECT dba_name, count(*) AS total, {sql.FAILURES} AS fail
FROM published_inspections WHERE {sql.IN_SCOPE} AND dba_name IS NOT NULL GROUP BY dba_name
"""

FAIL_RATE_RANKING = f"""
SELECT *, {sql.rounded_rate("fail", "total")} AS fail_rate,
       rank() OVER (ORDER BY fail_rate DESC) AS rank_highest, rank() OVER (ORDER BY fail_rate) AS rank_lowest
FROM ({BUSINESS_FAIL_COUNTS}) WHERE total >= 5
"""

BUSINESSES_BY_THRESHOLD = f"""
SELECT total AS min_inspections, count(*) AS businesses_at,
       CAST(sum(count(*)) OVER (ORDER BY total DESC) AS BIGINT) AS businesses_kept, max(total) OVER () AS max_total
FROM ({BUSINESS_FAIL_COUNTS}) GROUP BY total
"""

RESULT_DISTRIBUTION = f"""
SELECT results AS result, count(*) AS inspections, 100 * count(*) / sum(count(*)) OVER () AS percent
FROM published_inspections WHERE {sql.IN_SCOPE} AND results IS NOT NULL GROUP BY results
"""

TOP_INSPECTION_TYPES = f"""
SELECT *, CAST(row_number() OVER (ORDER BY inspections DESC, inspection_type) AS INTEGER) AS position
FROM (
    SELECT {sql.strip("inspection_type")} AS inspection_type, count(*) AS inspections
    FROM published_inspections WHERE {sql.IN_SCOPE} AND inspection_type IS NOT NULL GROUP BY 1
)
QUALIFY position <= 10
"""

ZIP_OPTIONS = """
SELECT zip, CAST(row_number() OVER (ORDER BY zip) AS INTEGER) AS position
FROM published_inspections WHERE zip IS NOT NULL GROUP BY zip
"""
