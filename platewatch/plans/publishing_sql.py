"""DuckDB SQL equivalents of the jobs that incrementally update the published table."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.cleaning_sql import CLEANED_INSPECTIONS
from platewatch.plans.load_sql import LOADED_INSPECTIONS
from platewatch.schemas import PUBLISHED_COLUMNS

_CHANGED_COLUMNS = sql.all_matching_labels(
    {name: f"stored.{name} IS DISTINCT FROM batch.{name}" for name in PUBLISHED_COLUMNS}
)

YEAR_PARTITIONS = """
SELECT CAST(coalesce(year(inspection_date), 0) AS INTEGER) AS year, count(*) AS inspections,
       count(DISTINCT license_) AS licenses, CAST(sum(len(violation_num_list)) AS BIGINT) AS violation_codes,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM published_inspections GROUP BY ALL
"""

MERGED_INSPECTIONS = f"""
WITH batch AS MATERIALIZED ({CLEANED_INSPECTIONS})
SELECT *, CASE WHEN inspection_id IN (SELECT inspection_id FROM published_inspections) THEN 'replaced'
               ELSE 'inserted' END AS origin
FROM batch
UNION ALL
SELECT *, 'kept' FROM published_inspections ANTI JOIN batch USING (inspection_id)
"""

HANDOFF_DIFFERENCES = f"""
SELECT inspection_id,
       CASE WHEN stored.inspection_id IS NULL THEN 'added' WHEN batch.inspection_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN {_CHANGED_COLUMNS} ELSE [] END AS changed_columns,
       stored.results AS old_results, batch.results AS new_results
FROM published_inspections stored FULL JOIN ({LOADED_INSPECTIONS}) batch USING (inspection_id)
WHERE len({_CHANGED_COLUMNS}) > 0
"""

COUNTS_BEFORE_AND_AFTER = f"""
WITH batch AS MATERIALIZED ({LOADED_INSPECTIONS}), versions AS (
    SELECT 'before' AS version, * FROM published_inspections
    UNION ALL SELECT 'after', * FROM published_inspections ANTI JOIN batch USING (inspection_id)
    UNION ALL SELECT 'after', * FROM batch
)
SELECT zip, CAST(year(inspection_date) AS INTEGER) AS year, results,
       count(*) FILTER (version = 'before') AS before_count, count(*) FILTER (version = 'after') AS after_count
FROM versions WHERE zip IS NOT NULL AND inspection_date IS NOT NULL AND results IS NOT NULL GROUP BY ALL
"""
