"""DuckDB reference queries for the cleaning job."""

from platewatch.functions import duckdb_sql as sql
from platewatch.plans.geocoding_sql import FIRST_VALID_RESPONSES
from platewatch.plans.standardize_sql import build_city_match_query
from platewatch.schemas import PUBLISHED_COLUMNS, SOURCE_FIELDS

_FAILED_RULE = f"""CASE
    WHEN license_ IS NULL THEN 'no_license'
    WHEN {sql.parse_integer("license_")} = 0 THEN 'zero_license'
    WHEN facility_type IS NULL THEN 'no_facility'
    WHEN risk IS NULL THEN 'no_risk'
    WHEN state IS DISTINCT FROM 'IL' THEN 'other_state'
    WHEN canonical IS NULL THEN 'unknown_city'
    WHEN zip IS NULL THEN 'no_zip'
    WHEN results IN ('Out of Business', 'Business Not Located') THEN 'closed'
END"""


def build_validation_query(relation: str, order: str) -> str:
    """Build a query that adds the parsed ``id``, ``canonical`` city and drop ``reason`` to each record."""
    return f"""
    SELECT *, CASE
        WHEN inspection_type IS NULL THEN 'no_type'
        WHEN id IS NULL THEN 'bad_id'
        WHEN row_number() OVER (PARTITION BY id, inspection_type IS NULL ORDER BY {order}) > 1 THEN 'duplicate'
        ELSE {_FAILED_RULE}
    END AS reason
    FROM (SELECT *, {sql.parse_integer("inspection_id")} AS id FROM {relation})
    LEFT JOIN ({build_city_match_query(relation)}) USING (city)
    """


def cleaned(relation: str, order: str, *extra_cols: str) -> str:
    """Build a query that cleans ``relation`` and selects the published columns plus any ``extra_cols``."""
    return f"""
    WITH typed AS (
        SELECT id AS inspection_id, {sql.BUSINESS_NAME} AS dba_name, {sql.BUSINESS_NAME} AS aka_name,
               {sql.parse_integer("license_")} AS license_, facility_type, risk, address, canonical AS city, state,
               CAST({sql.parse_integer("zip")} AS VARCHAR) AS zip,
               {sql.parse_timestamp_date("inspection_date")} AS inspection_date, inspection_type, results,
               [{sql.parse_double("longitude")}, {sql.parse_double("latitude")}] AS own,
               nullif(violations, '') AS violations, {sql.FACILITY_LABEL} AS facility_type_clean,
               {sql.VIOLATION_ITEMS} AS violations_list,
               {sql.violation_codes(sql.VIOLATION_ITEMS)} AS violation_num_list
        FROM ({build_validation_query(relation, order)}) WHERE reason IS NULL
    ), placed AS (
        SELECT typed.*, features[1].coordinates[1:2] AS found,
               CASE WHEN list_count(own) = 2 THEN own WHEN list_count(found) = 2 THEN found END AS place,
               place[2] AS latitude, place[1] AS longitude
        FROM typed LEFT JOIN address_geocodes ON address_key = {sql.ADDRESS_KEY}
    )
    SELECT {sql.comma_separated([*PUBLISHED_COLUMNS, *extra_cols])} FROM placed
    """


CLEANED_INSPECTIONS = cleaned("raw_inspections", "source_seq")

GEOCODED_INSPECTIONS = f"""
WITH sourced AS (
    SELECT kept.* EXCLUDE (latitude, longitude),
           CASE WHEN list_count(own) = 2 THEN 'own' WHEN place IS NOT NULL THEN 'stored'
                WHEN coalesce(len(features), 0) = 0 AND list_count(pair) = 2 THEN 'live' ELSE 'missing'
           END AS coordinate_source,
           CASE WHEN coordinate_source = 'live' THEN pair ELSE place END AS spot,
           spot[2] AS latitude, spot[1] AS longitude
    FROM ({cleaned("raw_inspections", "source_seq", "own", "place", f"{sql.ADDRESS_KEY} AS address_key")}) kept
    LEFT JOIN address_geocodes USING (address_key) LEFT JOIN ({FIRST_VALID_RESPONSES}) USING (address_key)
)
SELECT {sql.comma_separated(PUBLISHED_COLUMNS)}, coordinate_source FROM sourced
"""

DEDUPLICATED_RECORDS = f"""
SELECT id AS inspection_id, source_seq, count(*) OVER (PARTITION BY id) AS copies, {sql.comma_separated(SOURCE_FIELDS[1:])}
FROM (SELECT *, {sql.parse_integer("inspection_id")} AS id FROM raw_inspections)
WHERE inspection_type IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_seq) = 1
"""

DROPPED_RECORDS = f"""
SELECT source_seq, inspection_id, reason FROM ({build_validation_query("raw_inspections", "source_seq")}) WHERE reason IS NOT NULL
"""

LOST_TO_DEDUPLICATION = f"""
WITH records AS ({build_validation_query("raw_inspections", "source_seq")}), valid_copies AS (
    SELECT id, min(source_seq) AS valid_seq FROM records
    WHERE reason = 'duplicate' AND {_FAILED_RULE} IS NULL GROUP BY id
)
SELECT id AS inspection_id, source_seq AS first_seq, reason, valid_seq
FROM records JOIN valid_copies USING (id) WHERE reason NOT IN ('no_type', 'duplicate')
"""

RULE_FUNNEL = f"""
WITH rules AS (
    SELECT unnest(names) AS rule, CAST(generate_subscripts(names, 1) AS INTEGER) AS step
    FROM (SELECT ['no_type', 'bad_id', 'duplicate', 'no_license', 'zero_license', 'no_facility', 'no_risk',
                  'other_state', 'unknown_city', 'no_zip', 'closed'] AS names)
), drops AS (
    SELECT step, rule, count(reason) AS dropped FROM rules LEFT JOIN ({DROPPED_RECORDS}) ON reason = rule GROUP BY ALL
), flows AS (
    SELECT *, CAST((SELECT count(*) FROM raw_inspections) - sum(dropped) OVER (ORDER BY step) AS BIGINT) AS leaving
    FROM drops
)
SELECT step, rule, leaving + dropped AS entering, dropped, leaving FROM flows
"""
