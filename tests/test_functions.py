"""Column functions against hand-worked cases and plain Python. The junk text is made up for the tests."""

from __future__ import annotations

import json
import time
import sys
from datetime import date
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.functions import facilities, outcomes, parsing, places, text, violations
from platewatch.functions.json_pages import record_count
from platewatch.functions.similarity import common_subsequence_length, similarity
from tests.support import evaluate, make_df, make_session, reference_lcs_length


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn("text"), cases))) == cases


def test_parse_integer_truncates_toward_zero_without_precision_loss(spark):
    twelve_variants = dict.fromkeys(
        ["12", "012", " 12", "12 ", "+12", "12.7", "1.2e1", "129E-1", "12." + "9" * 50],
        12,
    )
    invalid = dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "1-2",
            "12\n",
            "１２",
            "0x1",
            "1e",
            str(2**63),
            "1e19",
            "1e" + "9" * 400,
        ]
    )
    boundary_values = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "9.007199254740993e15": 2**53 + 1,
    }
    small_values = {
        "-7.9": -7,
        "-0.4": 0,
        "0e999": 0,
        "5e-999": 0,
        "0" * 40 + "3": 3,
        "0." + "0" * 40 + "3e41": 3,
    }
    assert_maps(
        spark,
        parsing.parse_integer,
        {**twelve_variants, **invalid, **boundary_values, **small_values},
    )


def test_parse_double_accepts_only_decimal_and_scientific_notation(spark):
    invalid = dict.fromkeys([None, "", "NaN", "Infinity", "1d", "0x1p3"])
    assert_maps(
        spark, parsing.parse_double, {" -89.25 ": -89.25, "4e1": 40.0, **invalid}
    )


def test_timestamps_require_valid_date_time_and_fractional_seconds(spark):
    valid = dict.fromkeys(
        ["2020-02-29T00:00:00.0", "2020-02-29T23:59:59.999999"], date(2020, 2, 29)
    )
    invalid = ["2020-02-29", "2021-02-29T00:00:00.0", "2020-02-29T24:00:00.0"]
    invalid += ["2020-02-29T00:00:00", "0000-01-01T00:00:00.0"]
    assert_maps(spark, parsing.parse_timestamp_day, {**valid, **dict.fromkeys(invalid)})


def test_utc_date_ignores_session_time_zone(spark):
    session = make_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    cases = {
        "2020-01-01T23:59:59.999999Z": date(2020, 1, 1),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_maps(
        session, lambda column: parsing.utc_date(F.col(column).cast("timestamp")), cases
    )


def test_strip_trims_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    assert_maps(
        spark,
        text.strip,
        {f"{spaces}a b{spaces}": "a b", spaces: "", "\u200ba": "\u200ba", None: None},
    )
    assert_maps(spark, text.loose_name_key, {f"{spaces}a{spaces}ß": "A SS"})


def test_business_name_prefers_aka_name_even_if_empty(spark):
    pairs = [("Acme", "Joe's"), ("Acme", None), ("Acme", ""), (None, None)]
    names = make_df(spark, "dba_name string, aka_name string", pairs)
    assert [row[0] for row in names.select(text.business_name()).collect()] == [
        "JOE'S",
        "ACME",
        "",
        None,
    ]


def test_ascii_words_tokenizes_ascii_letter_sequences(spark):
    assert_maps(
        spark,
        text.ascii_words,
        {"Wet, WET naïve \u212aelvin at 47F": ["wet", "wet", "elvin"]},
    )


def test_facility_label_trims_before_replacing_separators(spark):
    cases = {"\tDollar Store-": "dollar store ", "A / B_c": "a   b c", None: None}
    assert_maps(spark, facilities.facility_label, cases)


def test_facility_category_uses_first_matching_rule(spark):
    cases = {
        "STEAK HOUSE": "coffee shop",
        "After School": "daycare",
        "BARBECUE": "tavern/bar",
        "Ice-Cream": "other",
    }
    assert_maps(spark, facilities.facility_category, {**cases, None: "unknown"})
    with_custom_rules = partial(
        facilities.facility_category, rules=[("grill", "steak")]
    )
    assert_maps(spark, with_custom_rules, {"Steak": "grill", "Tea": "other"})


def test_zips_are_padded_but_never_truncated(spark):
    assert_maps(
        spark,
        places.pad_zip,
        {"6010": "06010", "123456": "123456", "": "00000", None: None},
    )
    assert_maps(
        spark,
        parsing.parse_zip,
        {"06010": "6010", "06010.0": "6010", "06010-0012": None},
    )


def test_violation_items_are_split_without_trimming(spark):
    cases = {
        None: [""],
        "3. A|B": ["3. A|B"],
        "12. X |  5. Y | ": ["12. X", " 5. Y", ""],
        " | | 5": ["", "| 5"],
    }
    assert_maps(spark, violations.violation_items, cases)


def test_violation_codes_preserve_order_and_duplicates(spark):
    cases = {
        "3. A | 07. B | 07. B": [3, 7, 7],
        "none |  5. Y | 2ND | 2147483648. Z | １２. W": [2],
        "": [],
    }
    assert_maps(
        spark,
        lambda column: violations.violation_codes(violations.violation_items(column)),
        cases,
    )


def test_rate_rounding_matches_numpy(spark):
    fractions = [
        (count, total) for total in range(1, 201) for count in range(total + 1)
    ]
    rates = make_df(spark, "part int, whole int", fractions).select(
        outcomes.rounded_rate("part", "whole"),
        outcomes.rounded_percent("part", "whole"),
    )
    expected = [
        (np.round(count / total, 2), np.round(count / total * 100, 1))
        for count, total in fractions
    ]
    assert rates.collect() == expected


def test_lcs_length_matches_reference_implementation(spark):
    rng = Random(1)

    def random_string(length_bound: int) -> str:
        return "".join(rng.choices("abc é食🍜$\\\n", k=rng.randrange(length_bound)))

    pairs = [(random_string(14), random_string(14)) for _ in range(3000)] + [
        (random_string(300), random_string(300)) for _ in range(5)
    ]
    lengths = make_df(spark, "a string, b string", pairs).select(
        common_subsequence_length("a", "b")
    )
    assert [row[0] for row in lengths.collect()] == [
        reference_lcs_length(a, b) for a, b in pairs
    ]


def test_lcs_length_handles_multiword_carry_and_long_strings(spark):
    rng = Random(3)
    sizes = [(a, b) for a in (1, 61, 62, 63, 124, 125, 190) for b in (1, 62, 63, 130)]
    pairs = [
        tuple("".join(rng.choices(alphabet, k=k)) for k in pair)
        for pair in sizes
        for alphabet in ("a", "ab🍜")
    ]
    # Replace every tenth character with one that does not occur in the original name.
    name = "".join(rng.choices("abcdefgh", k=10_000))
    edited = "".join("食" if i % 10 == 0 else char for i, char in enumerate(name))
    lengths = make_df(spark, "a string, b string", [*pairs, (name, edited)]).select(
        common_subsequence_length("a", "b")
    )
    start_time = time.monotonic()
    assert [row[0] for row in lengths.collect()] == [
        *(reference_lcs_length(a, b) for a, b in pairs),
        9000,
    ]
    assert time.monotonic() - start_time < 30


def test_similarity_scores_transpositions_higher_than_levenshtein(spark):
    scores = evaluate(
        spark, similarity("text", F.lit("velmora")), ["velmroa", "velmora", "", None]
    )
    assert scores == [pytest.approx(600 / 7), 100, 0, None]


def test_record_count_requires_valid_json_array_of_objects(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "null",
            "{}",
            "[{}",
            "[{}] junk",
            "[{}][{}]",
            "[1]",
            "[null]",
            "[{'a': 1}]",
            "[{},]",
        ]
    )
    valid = {"[]": 0, ' [{}, {"a": [1], "a": 2}]\n': 2}
    assert_maps(
        spark,
        lambda column: record_count(F.lit(200), column),
        {**valid, **invalid, '[{"a": "\n"}]': None},
    )
    assert_maps(spark, lambda column: record_count(F.lit(500), column), {"[]": None})


def test_record_count_rejects_trailing_content(spark):
    suffixes = [
        ',"count":1',
        ',"feed_id":99',
        ',"value":[]',
        ',"records":[]',
        ',"complete":true}',
        '},"x":{"y":[]',
        "}}",
    ]
    assert_maps(
        spark,
        lambda column: record_count(F.lit(200), column),
        {f"[{{}}]{suffix}": None for suffix in suffixes},
    )
