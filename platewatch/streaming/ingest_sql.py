"""DuckDB reference queries for the expected results of streaming ingestion once all input is processed."""

from platewatch.plans.cleaning_sql import DEDUPLICATED_RECORDS
from platewatch.plans.extract_sql import ANSWERED_PAGES, VALID_RESPONSES

PAGE_ATTEMPTS = f"""
WITH attempts AS (
    SELECT feed_id, page_offset, count(*) AS attempts, count(*) - count(records) AS failed_attempts
    FROM feed_pages LEFT JOIN (SELECT response_id, records FROM ({VALID_RESPONSES}) WHERE len(records) <= 10)
        USING (response_id)
    GROUP BY ALL
)
SELECT attempts.*, response_id, coalesce(len(records), 0) AS records
FROM attempts LEFT JOIN ({ANSWERED_PAGES}) USING (feed_id, page_offset)
"""

DEDUPLICATED_STREAM_RECORDS = f"""
SELECT inspection_id, source_seq, make_timestamp(epoch_us(received_at)) AS received_at, dba_name, results, violations,
       copies
FROM ({DEDUPLICATED_RECORDS}) JOIN (SELECT source_seq, received_at FROM raw_inspections) USING (source_seq)
"""
