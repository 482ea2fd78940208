"""DuckDB SQL equivalents of the standalone cleaning steps."""

from platewatch.functions import duckdb_sql as sql

_PARSED = {
    "inspection_id": sql.parse_integer("raw.inspection_id"),
    "license_": sql.parse_integer("raw.license_"),
    "zip": f"CAST({sql.parse_integer('raw.zip')} AS VARCHAR)",
    "inspection_date": sql.parse_timestamp_date("raw.inspection_date"),
    "latitude": sql.parse_double("raw.latitude"),
    "longitude": sql.parse_double("raw.longitude"),
}
_PARSE_FAILED = {
    name: f"raw.{name} IS NOT NULL AND {parsed} IS NULL"
    for name, parsed in _PARSED.items()
}


def build_city_match_query(relation: str, threshold: int = 80) -> str:
    """Build a query that scores each distinct city in ``relation`` against the vocabulary and keeps the best match."""
    return f"""
    SELECT city, canonical, {sql.similarity("form", "entry")} AS score
    FROM (SELECT DISTINCT city, {sql.match_key("city")} AS form FROM {relation} WHERE city IS NOT NULL),
         (SELECT *, {sql.match_key("canonical")} AS entry FROM city_vocabulary)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY score DESC, ordinal) = 1 AND score >= {threshold}
    """


TYPED_FIELDS = f"""
SELECT source_seq, {sql.comma_separated(f"{parsed} AS {name}" for name, parsed in _PARSED.items())},
       {sql.BUSINESS_NAME} AS business_name, {sql.FACILITY_LABEL} AS facility_type_clean,
       {sql.all_matching_labels(_PARSE_FAILED)} AS failed_fields
FROM raw_inspections raw
"""

STANDARD_CITIES = f"""
SELECT source_seq, city AS raw_city, canonical AS city, score
FROM raw_inspections JOIN ({build_city_match_query("raw_inspections")}) USING (city)
"""

CITY_COUNTS = f"""
SELECT 'before' AS stage, {sql.upper("city")} AS city, count(*) AS records
FROM raw_inspections WHERE city IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'after', city, count(*) FROM ({STANDARD_CITIES}) GROUP BY ALL
"""

THRESHOLD_EFFECTS = f"""
SELECT CAST(threshold AS INTEGER) AS threshold, count(*) FILTER (score = 100) AS exactly,
       count(*) FILTER (score >= threshold AND score < 100) AS corrected,
       count(*) FILTER (score < threshold OR score IS NULL) AS dropped
FROM raw_inspections LEFT JOIN ({build_city_match_query("raw_inspections", 0)}) USING (city), range(70, 101, 5) trials(threshold)
GROUP BY ALL
"""

STANDARD_INSPECTION_TYPES = f"""
WITH spellings AS (
    SELECT inspection_type, {sql.match_key("inspection_type")} AS form, count(*) AS records
    FROM raw_inspections WHERE inspection_type IS NOT NULL GROUP BY ALL
), vocabulary AS (
    SELECT form AS entry, sum(records) AS uses FROM spellings WHERE form <> ''
    GROUP BY form HAVING uses * 500 >= (SELECT sum(records) FROM spellings)
), best AS (
    SELECT inspection_type, entry, {sql.similarity("form", "entry")} AS score FROM spellings, vocabulary
    QUALIFY row_number() OVER (PARTITION BY inspection_type ORDER BY score DESC, uses DESC, entry) = 1 AND score >= 80
)
SELECT inspection_type, records, entry AS standard_type, score FROM spellings LEFT JOIN best USING (inspection_type)
"""

FACILITY_CATEGORIES = f"""
SELECT source_seq, facility_type, {sql.FACILITY_CATEGORY} AS facility_category FROM raw_inspections
"""

VIOLATION_LISTS = f"""
SELECT source_seq, {sql.VIOLATION_ITEMS} AS violations_list,
       {sql.violation_codes(sql.VIOLATION_ITEMS)} AS violation_num_list
FROM raw_inspections
"""

FILLED_ZIPS = f"""
WITH listed AS (
    SELECT {sql.name_key("address")} AS place, min(zip) AS listed_zip, count(DISTINCT zip) AS zips
    FROM address_zips WHERE regexp_full_match(zip, '[0-9]{{5}}') AND place <> '' GROUP BY place
)
SELECT source_seq, coalesce(zip, CASE WHEN zips = 1 THEN listed_zip END) AS zip,
       CASE WHEN raw.zip IS NOT NULL THEN 'own' WHEN zips = 1 THEN 'lookup' WHEN zips > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS zip_source
FROM raw_inspections raw LEFT JOIN listed ON {sql.name_key("address")} = place
"""
