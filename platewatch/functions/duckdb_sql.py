"""DuckDB SQL equivalents of this package's column functions, used by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from platewatch.functions.facilities import FACILITY_RULES

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}"


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def match_key(text: str) -> str:
    return f"lower({strip(text)})"


def name_key(text: str) -> str:
    return upper(strip(text))


def normalized_name_key(text: str) -> str:
    return name_key(f"regexp_replace({text}, '{_WHITE_SPACE}', ' ', 'g')")


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    cases = comma_separated(
        f"CASE WHEN {cond} THEN '{label}' END" for label, cond in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def parse_integer(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') "
        f"THEN try_cast(trunc(try_cast(trim({text}) AS DECIMAL(38, 18))) AS BIGINT) END"
    )


def parse_double(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN try_cast(trim({text}) AS DOUBLE) END"


def parse_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE}') THEN try_cast({text} AS DATE) END"


def parse_timestamp_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE}{_TIME}') THEN try_cast(left({text}, 10) AS DATE) END"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def rounded_rate(numerator: str, denominator: str) -> str:
    return f"round_even({numerator} / {denominator} * 100, 0) / 100"


def rounded_percent(numerator: str, denominator: str) -> str:
    return f"round_even({numerator} / {denominator} * 100 * 10, 0) / 10"


def item_code(item: str) -> str:
    return f"try_cast(regexp_extract({item}, '^[0-9]+') AS INTEGER)"


def violation_codes(items: str) -> str:
    return f"list_filter(list_transform({items}, lambda item: {item_code('item')}), lambda code: code IS NOT NULL)"


def similarity(a: str, b: str) -> str:
    """Build SQL for Indel similarity using standard LCS dynamic programming, with one row per character of ``a``."""
    match_matrix = (
        f"list_transform(range(1, length({a}) + 1), lambda i: "
        f"list_transform(range(length({b}) + 1), lambda j: CAST(j > 0 AND {a}[i] = {b}[j] AS INTEGER)))"
    )
    next_row = (
        "list_transform(above, lambda kept, j: greatest(kept, "
        "list_max(list_transform(range(2, j + 1), lambda k: above[k - 1] + hits[k]))))"
    )
    initial_row = f"list_transform(range(length({b}) + 1), lambda j: 0)"
    lcs_length = f"list_reduce(list_prepend({initial_row}, {match_matrix}), lambda above, hits: {next_row})[-1]"
    return f"200 * {lcs_length} / greatest(length({a}) + length({b}), 1)"


def great_circle_m(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between two relations' ``latitude`` and ``longitude``."""
    return (
        f"2 * 6371000 * asin(sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) "
        f"+ cos(radians({a}.latitude)) * cos(radians({b}.latitude)) "
        f"* pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))"
    )


IN_SCOPE = "inspection_date > DATE '2012-01-01'"
IS_OUTCOME = (
    "results IN ('Pass', 'Fail', 'Pass w/ Conditions', 'Not Ready', 'No Entry')"
)
IS_FAILURE = f"coalesce({match_key('results')} = 'fail', false)"
IS_PASS = f"coalesce({match_key('results')} IN ('pass', 'pass w/ conditions'), false)"
FAILURES = f"count(*) FILTER ({IS_FAILURE})"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
PADDED_ZIP = "CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END"
ADDRESS_KEY = "address || ', ' || city || ', ' || state || ' ' || coalesce(zip, '')"
BUSINESS_NAME = upper("coalesce(aka_name, dba_name)")
FACILITY_LABEL = f"regexp_replace({match_key('facility_type')}, '[-_/]', ' ', 'g')"
FACILITY_CATEGORY = (
    "CASE WHEN facility_type IS NULL THEN 'unknown' {} ELSE 'other' END".format(
        " ".join(
            f"WHEN regexp_matches(lower(facility_type), '{rule}') THEN '{name}'"
            for name, rule in FACILITY_RULES
        )
    )
)
VIOLATION_ITEMS = "string_split(coalesce(violations, ''), ' | ')"
CODE_SET = "list_sort(list_distinct(violation_num_list))"
