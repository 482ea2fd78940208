"""Strict parsing of JSON record arrays from paginated feeds and landing files."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.binding import bind
from platewatch.functions.text import as_column

# The key is random so that untrusted input cannot close the envelope early or inject fields without being detected.
_SENTINEL = f"seal_{secrets.token_hex(16)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless the entire input is exactly one value of that type."""
    # Spark's parser stops after the first value, so wrap the input in an envelope to detect trailing text.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        envelope, f"{_SENTINEL} map<string, {data_type}>, corrupt string", _STRICT_JSON
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = result["corrupt"].isNull() & (
            F.map_keys(result[_SENTINEL]) == F.lit(["value", _SENTINEL])
        )
        return F.when(is_valid, result[_SENTINEL]["value"])

    return bind(parsed, unwrap_if_valid)


def parse_records(text: Column | str, record_type: str) -> Column:
    """Parse JSON into an array of ``record_type`` structs, or null unless the entire input is one array of objects."""
    return bind(
        parse_json_strict(text, f"array<{record_type}>"),
        lambda records: F.when(F.forall(records, F.isnotnull), records),
    )


def record_count(
    http_status: Column | str = "http_status", body: Column | str = "body"
) -> Column:
    """Count a response's records, returning null unless the status is 200 and the body is a valid array of objects."""
    return F.array_size(
        parse_records(
            F.when(as_column(http_status) == 200, as_column(body)), "struct<>"
        )
    )
