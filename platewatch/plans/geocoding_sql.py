"""DuckDB reference queries for the geocoding jobs."""

from platewatch.functions import duckdb_sql as sql

FILLED_COORDINATES = f"""
WITH sourced AS (
    SELECT *, features[1].coordinates AS found,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'own'
                WHEN list_count(found[1:2]) = 2 THEN 'geocoded' ELSE 'missing' END AS coordinate_source
    FROM published_inspections LEFT JOIN address_geocodes ON address_key = {sql.ADDRESS_KEY}
)
SELECT inspection_id,
       CASE coordinate_source WHEN 'own' THEN latitude WHEN 'geocoded' THEN found[2] END AS latitude,
       CASE coordinate_source WHEN 'own' THEN longitude WHEN 'geocoded' THEN found[1] END AS longitude,
       coordinate_source
FROM sourced
"""

UNRESOLVED_ADDRESSES = f"""
SELECT {sql.ADDRESS_KEY} AS address_key,
       CASE WHEN asked.address_key IS NULL THEN 'never_asked' WHEN features IS NULL THEN 'error'
            ELSE 'no_match' END AS status,
       count(*) AS inspections, max(inspection_date) AS last_date
FROM published_inspections LEFT JOIN address_geocodes asked ON asked.address_key = {sql.ADDRESS_KEY}
WHERE address IS NOT NULL AND (latitude IS NULL OR longitude IS NULL) AND coalesce(len(features), 0) = 0
GROUP BY 1, 2
"""

FIRST_VALID_RESPONSES = """
SELECT address_key, min(attempt) AS attempts, arg_min(json_array_length(answer, '$.features'), attempt) AS candidates,
       arg_min([TRY_CAST(CAST(answer -> '$.features[0].geometry.coordinates[0]' AS VARCHAR) AS DOUBLE),
                TRY_CAST(CAST(answer -> '$.features[0].geometry.coordinates[1]' AS VARCHAR) AS DOUBLE)],
               attempt) AS pair
FROM (SELECT address_key, row_number() OVER (PARTITION BY address_key ORDER BY attempt_id) AS attempt,
             CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS answer
      FROM geocoder_attempts)
WHERE attempt <= 3 AND json_type(answer, '$.features') = 'ARRAY'
GROUP BY address_key
"""

REQUESTED_ADDRESSES = f"""
SELECT address_key, status AS previous_status, inspections, CAST(coalesce(attempts, 3) AS INTEGER) AS attempts,
       CASE WHEN candidates > 0 THEN 'resolved' WHEN candidates = 0 THEN 'no_match' ELSE 'error' END AS status,
       CASE WHEN list_count(pair) = 2 THEN pair[2] END AS latitude,
       CASE WHEN list_count(pair) = 2 THEN pair[1] END AS longitude
FROM ({UNRESOLVED_ADDRESSES}) LEFT JOIN ({FIRST_VALID_RESPONSES}) USING (address_key)
"""
