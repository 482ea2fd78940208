"""Schemas and constraints for the inspection tables. Jobs never infer schemas from text."""

from __future__ import annotations

from collections.abc import Mapping

PRIMARY_KEY = "inspection_id"

# Source fields retained by the jobs. All of them arrive as strings.
SOURCE_FIELDS = (
    "inspection_id",
    "dba_name",
    "aka_name",
    "license_",
    "facility_type",
    "risk",
    "address",
    "city",
    "state",
    "zip",
    "inspection_date",
    "inspection_type",
    "results",
    "violations",
    "latitude",
    "longitude",
)
SOURCE_COLUMNS = dict.fromkeys(SOURCE_FIELDS, "string")

# Schema of the published table, in column order.
PUBLISHED_COLUMNS = {
    "inspection_id": "bigint",
    "dba_name": "string",
    "aka_name": "string",
    "license_": "bigint",
    "facility_type": "string",
    "risk": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "inspection_date": "date",
    "inspection_type": "string",
    "results": "string",
    "latitude": "double",
    "longitude": "double",
    "violations": "string",
    "facility_type_clean": "string",
    "violations_list": "array<string>",
    "violation_num_list": "array<int>",
}

# Maximum length, in characters, of each length-constrained column in the published table.
MAX_LENGTHS = {
    "dba_name": 255,
    "aka_name": 255,
    "facility_type": 255,
    "risk": 100,
    "city": 100,
    "state": 2,
    "zip": 10,
    "inspection_type": 255,
    "results": 100,
    "facility_type_clean": 255,
}

TABLE_COLUMNS = {
    "raw_inspections": {
        "source_seq": "bigint",
        "received_at": "timestamp",
        **SOURCE_COLUMNS,
        "location": "struct<latitude:string,longitude:string>",
        **{f"computed_region_{number}": "string" for number in range(1, 6)},
    },
    "published_inspections": PUBLISHED_COLUMNS,
    "handoff_records": {"record_no": "bigint", "csv_text": "string"},
    "feed_pages": {
        "response_id": "bigint",
        "feed_id": "bigint",
        "page_offset": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "address_geocodes": {
        "address_key": "string",
        "features": "array<struct<relevance:double,coordinates:array<double>>>",
    },
    "geocoder_attempts": {
        "attempt_id": "bigint",
        "address_key": "string",
        "http_status": "int",
        "body": "string",
    },
    "address_zips": {"address": "string", "zip": "string"},
    "city_vocabulary": {"ordinal": "bigint", "canonical": "string"},
    "zip_centroids": {"zip": "string", "latitude": "double", "longitude": "double"},
    "dashboard_filters": {
        "filter_id": "bigint",
        "after_date": "date",
        "zip": "string",
        "outcomes": "array<string>",
        "sort_order": "string",
        "min_inspections": "int",
        "top_n": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
