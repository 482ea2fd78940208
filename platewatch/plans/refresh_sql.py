"""DuckDB SQL equivalent of the full refresh pipeline."""

from platewatch.plans.cleaning_sql import cleaned
from platewatch.plans.extract_sql import LANDED_RECORDS
from platewatch.plans.load_sql import WITHIN_MAX_LENGTHS

REFRESHED_INSPECTIONS = f"""
WITH landed AS MATERIALIZED ({LANDED_RECORDS})
SELECT * FROM ({cleaned("landed", "feed_id, position")}) WHERE {WITHIN_MAX_LENGTHS}
"""
