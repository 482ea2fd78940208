"""DuckDB reference queries for the extract job."""

from platewatch.functions.duckdb_sql import comma_separated
from platewatch.schemas import SOURCE_FIELDS

VALID_RESPONSES = """
SELECT * FROM (
    SELECT response_id, feed_id, page_offset,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END
               AS records
    FROM feed_pages WHERE http_status = 200
)
WHERE len(list_filter(records, lambda record: json_type(record) IS DISTINCT FROM 'OBJECT')) = 0
"""

ANSWERED_PAGES = f"""
SELECT * FROM ({VALID_RESPONSES}) WHERE len(records) <= 10
QUALIFY row_number() OVER (PARTITION BY feed_id, page_offset ORDER BY response_id) = 1
"""

LANDED_PAGES = f"""
SELECT * FROM ({ANSWERED_PAGES}) WHERE page_offset >= 0 AND page_offset % 10 = 0
QUALIFY page_offset = coalesce(sum(len(records)) OVER (
    PARTITION BY feed_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
"""

LANDED_RECORDS = f"""
SELECT feed_id, position, {comma_separated(f"record ->> '{name}' AS {name}" for name in SOURCE_FIELDS)}
FROM (
    SELECT feed_id, page_offset + generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
    FROM ({LANDED_PAGES})
)
"""

FEED_STATES = f"""
WITH feeds AS (
    SELECT feed_id, CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS landed, bool_or(len(records) < 10) AS finished
    FROM (SELECT DISTINCT feed_id FROM feed_pages) LEFT JOIN ({LANDED_PAGES}) USING (feed_id)
    GROUP BY feed_id
)
SELECT feed_id, landed,
       CASE WHEN finished THEN 'finished'
            WHEN EXISTS (FROM feed_pages p WHERE p.feed_id = feeds.feed_id AND page_offset = landed) THEN 'failed_page'
            ELSE 'missing_page' END AS state
FROM feeds
"""

RECORDS_PER_RUN = f"""
WITH ids AS (SELECT feed_id, count(DISTINCT inspection_id) AS ids FROM ({LANDED_RECORDS}) GROUP BY feed_id)
SELECT feed_id, least(landed, 20) AS first_run, landed - first_run AS second_run, CAST(0 AS BIGINT) AS third_run,
       landed, coalesce(ids, 0) AS distinct_ids, state = 'finished' AS finished
FROM ({FEED_STATES}) LEFT JOIN ids USING (feed_id)
"""
