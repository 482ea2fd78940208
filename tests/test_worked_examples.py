"""Test analyses on small synthetic inputs with hand-computed results: ties, nulls, same-day visits and empty months."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, datetime, timezone

import pytest
from pytest import approx

from platewatch.plans import (
    cleaning,
    establishments,
    fail_rates,
    geography,
    licenses,
    profiles,
    publishing,
    recovery,
    reports,
    standardize,
    violations,
)
from tests.support import (
    published,
    make_published_rows,
    make_raw_rows,
    collect_sorted_tuples,
    write_data_folder,
)

FAIL = {"results": "Fail"}
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


@pytest.fixture
def answer(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Return a helper that runs a query on published inspections (as overrides of the default row) and extra tables."""

    def run_query(query: Callable, *row_overrides: dict, **tables: list) -> list[tuple]:
        tables["published_inspections"] = make_published_rows(row_overrides)
        return collect_sorted_tuples(
            query(spark, write_data_folder(tmp_path_factory.mktemp("data"), tables))
        )

    return run_query


def jan(day: int) -> date:
    return date(2020, 1, day)


def on(day: int | None, results: str | None = "Pass", **overrides: object) -> dict:
    return {"inspection_date": day and jan(day), "results": results, **overrides}


def make_rows_with_failures(
    failures: int, total: int, **overrides: object
) -> list[dict]:
    return [{**FAIL, **overrides}] * failures + [overrides] * (total - failures)


def row_with_violations(*codes: int | None, **overrides: object) -> dict:
    return {"violation_num_list": list(codes), **overrides}


def row_at_location(
    latitude: float, longitude: float = 10.0, **overrides: object
) -> dict:
    return {"latitude": latitude, "longitude": longitude, **overrides}


# Inspections 1 to 7 for license 500. Two share a date, one has a null result, and the last has a null date.
HISTORY = [
    on(1, "Fail"),
    on(1, " FAIL"),
    on(5, None),
    on(9, "Pass"),
    on(10, "Fail"),
    on(20, "Fail"),
    on(None),
]


def test_follow_up_finds_next_inspection_and_next_pass(answer):
    assert answer(licenses.failed_inspection_follow_up, *HISTORY) == [
        (1, 500, jan(1), 2, " FAIL", 0, 4, 8),
        (2, 500, jan(1), 3, None, 4, 4, 8),
        (5, 500, jan(10), 6, "Fail", 10, None, None),
        (6, 500, jan(20), None, None, None, None, None),
    ]


def test_survival_intervals_end_at_failure_or_are_censored_at_last_inspection(answer):
    fails_after_4_days = [
        on(1, risk="A"),
        on(3, risk="B"),
        on(5, "Fail"),
        on(6, "Fail"),
    ]
    censored_after_2_days = [on(7, " pass W/ conditions", risk="A"), on(9, None)]
    other_rows = [
        *(on(1, license_=1, risk="A"), on(1, "Fail", license_=1)),
        *(
            on(1, "No Entry", license_=2),
            on(2, license_=2, risk="A"),
            on(6, license_=2),
        ),
        *(
            on(1, license_=3, risk=None),
            on(2, license_=3, risk="A"),
            on(3, "Fail", license_=3),
        ),
    ]
    assert answer(
        licenses.time_to_failure_curves,
        *fails_after_4_days,
        *censored_after_2_days,
        *other_rows,
    ) == [
        ("A", 0, 4, 1, 0, 3 / 4),
        ("A", 2, 3, 0, 1, 3 / 4),
        ("A", 4, 2, 1, 1, 3 / 8),
    ]


def test_recovers_missing_license_by_fuzzy_name_match_and_nearest_date(answer):
    def make_record(day: int | None, **fields: object) -> dict:
        return {
            "license_": None,
            "aka_name": "abcde",
            "inspection_date": day and f"{jan(day)}T00:00:00.0",
            **fields,
        }

    candidates = [
        on(20, dba_name="ABCDX", license_=7),
        on(10, dba_name="ABCDE", license_=8),
        on(10, dba_name="ABCDE", license_=9),
        on(15, dba_name="ABCXX", license_=10),
        on(15, dba_name="ABCDE", license_=0),
        on(None, dba_name="ABCDE", license_=11),
    ]
    records = [
        make_record(15, license_="0.0", address=" 1  test\tst"),
        make_record(10, license_="junk", aka_name=None, dba_name="ABCDE"),
        make_record(None),
        make_record(10, address="2 TEST ST"),
        make_record(10, aka_name=" ", dba_name="ABCDE"),
        make_record(10, license_="8"),
    ]
    unmatched = (None,) * 4
    assert answer(
        recovery.recover_missing_licenses,
        *candidates,
        raw_inspections=make_raw_rows(records),
    ) == [
        (1, 3, 1, 7, 80.0, 5),
        (2, 3, 2, 8, 100.0, 0),
        (3, 3, *unmatched),
        (4, 0, *unmatched),
        (5, 0, *unmatched),
    ]


def test_null_result_ends_failure_streak(answer):
    assert answer(licenses.failure_streaks, *HISTORY) == [
        (500, 1, 2, jan(1), jan(1), 2, False),
        (500, 5, 6, jan(10), jan(20), 2, True),
    ]


def test_transitions_skip_null_results(answer):
    assert answer(licenses.result_transitions, *HISTORY) == [
        ("fail", "fail", 2, 2 / 3, 5.0),
        ("fail", "pass", 1, 1 / 3, 8.0),
        ("pass", "fail", 1, 1.0, 1.0),
    ]


def test_license_register_breaks_date_ties_by_highest_id(spark):
    assert collect_sorted_tuples(
        licenses.license_register(published(spark, *HISTORY), as_of=jan(4))
    ) == [
        (
            500,
            2,
            jan(1),
            "TEST KITCHEN",
            "1 TEST ST",
            "69401",
            "Risk 1 (High)",
            " FAIL",
            jan(1),
            2,
            2,
            3,
        )
    ]


def test_reverting_to_previous_name_creates_new_version(answer):
    rows = [
        on(day, dba_name=name, risk=None)
        for day, name in [(1, "A"), (2, " a"), (2, "B"), (7, "A")]
    ]
    assert answer(licenses.license_attribute_history, *rows) == [
        (500, 1, "A", "1 TEST ST", None, jan(1), jan(2), 2),
        (500, 2, "B", "1 TEST ST", None, jan(2), jan(7), 1),
        (500, 3, "A", "1 TEST ST", None, jan(7), None, 1),
    ]


def test_address_turnover_flags_overlapping_tenancies(answer):
    rows = [
        on(1),
        on(9),
        on(9, "Fail"),
        on(5, license_=600, address=" 1  test st"),
        on(20, license_=400),
    ]
    assert answer(establishments.address_turnover, *rows) == [
        ("1 TEST ST", "69401", 400, jan(20), jan(20), 600, 15, False),
        ("1 TEST ST", "69401", 600, jan(5), jan(5), 500, -4, True),
    ]


def test_name_variants_include_similarity_of_exactly_80(answer):
    rows = [
        {"dba_name": name}
        for name in ("abcd ", "ABCD", "ABCDEF", "WXYZ", "Q" * 200, "Q" * 300, "Q" * 451)
    ]
    assert answer(
        establishments.business_name_variants,
        *rows,
        {"dba_name": "ABCDE", "license_": 1},
    ) == [
        (500, "ABCD", "ABCDEF", 80.0, 2, 1),
        (500, "Q" * 200, "Q" * 300, 80.0, 1, 1),
    ]


def test_establishments_link_transitively_by_name_and_nonzero_license(answer):
    keys = [(1, "A"), (1, "B"), (2, " b"), (0, "C"), (0, "D")]
    rows = [{"license_": license_, "dba_name": name} for license_, name in keys]
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 0)]
    assert answer(establishments.resolve_establishments, *rows) == expected


def test_equal_rounded_rates_are_ordered_by_name(answer):
    rows = [
        *make_rows_with_failures(1, 8, dba_name="B"),
        *make_rows_with_failures(2, 17, dba_name="A"),
        *make_rows_with_failures(4, 4, dba_name="TOO FEW"),
    ]
    assert answer(fail_rates.worst_businesses_per_zip, *rows) == [
        ("69401", "A", 17, 2, 0.12, 1),
        ("69401", "B", 8, 1, 0.12, 2),
    ]


def test_previous_rate_is_null_after_missing_year(answer):
    rows = [
        *make_rows_with_failures(1, 2),
        {"inspection_date": date(2021, 1, 1)},
        {"inspection_date": date(2023, 1, 1), **FAIL},
    ]
    assert answer(fail_rates.facility_category_fail_rates, *rows) == [
        ("restaurant", 2020, 2, 1, 0.5, None),
        ("restaurant", 2021, 1, 0, 0.0, 0.5),
        ("restaurant", 2023, 1, 1, 1.0, None),
    ]


def test_rolling_rate_fills_missing_months_and_is_null_for_empty_window(answer):
    assert answer(
        fail_rates.rolling_zip_fail_rate,
        on(31, "Fail"),
        {"inspection_date": date(2021, 2, 1)},
    ) == [
        ("69401", jan(1), 1, 1, 1, 1, 1.0),
        *(("69401", date(2020, month, 1), 0, 0, 1, 1, 1.0) for month in range(2, 13)),
        ("69401", date(2021, 1, 1), 0, 0, 0, 0, None),
        ("69401", date(2021, 2, 1), 1, 0, 1, 0, 0.0),
    ]


def test_median_is_interpolated_for_even_branch_count(answer):
    counts = {1: (0, 1), 2: (1, 4), 3: (1, 2), 4: (1, 1)}
    rows = [
        row
        for license_, count in counts.items()
        for row in make_rows_with_failures(*count, license_=license_)
    ]
    assert [row[1:] for row in answer(fail_rates.chain_branch_fail_rates, *rows)] == [
        (1, 1, 0, 0.0, 4, 3 / 7, 0.375),
        (2, 4, 1, 0.25, 4, 2 / 4, 0.375),
        (3, 2, 1, 0.5, 4, 2 / 6, 0.375),
        (4, 1, 1, 1.0, 4, 2 / 7, 0.375),
    ]


def test_grid_cells_round_down_and_skip_invalid_coordinates(answer):
    rows = [
        row_at_location(0.5, -0.0001, **FAIL),
        row_at_location(0.5, -0.0001, license_=None),
        row_at_location(0.0, 0.0),
        row_at_location(91.0),
    ]
    expected = [
        (cells_per_degree, cells_per_degree // 2, -1, 2, 1, 1, 0.5)
        for cells_per_degree in (16, 128, 1024)
    ]
    assert answer(geography.map_grid_fail_rates, *rows) == expected


def test_nearest_centroid_breaks_ties_by_lowest_zip(answer):
    centroids = [
        ("00002", 11.0, 10.0),
        ("00001", 11.0, 10.0),
        ("09914", 13.0, 10.0),
        ("69401", 10.0, None),
    ]
    assert answer(
        geography.nearest_zip_centroid,
        row_at_location(10.0, zip="9914"),
        row_at_location(10.0),
        zip_centroids=centroids,
    ) == [
        (1, "09914", approx(3 * METRES_PER_DEGREE), "00001", approx(METRES_PER_DEGREE)),
        (2, "69401", None, "00001", approx(METRES_PER_DEGREE)),
    ]


def test_neighbour_counts_use_latest_inspection(answer):
    neighbours = [
        row_at_location(10 + metres / METRES_PER_DEGREE, license_=metres, **FAIL)
        for metres in (249, 251)
    ]
    assert answer(
        geography.nearby_failed_businesses,
        row_at_location(10.0, **FAIL),
        row_at_location(10.0),
        *neighbours,
    ) == [
        (249, 3, 2, 1),
        (251, 4, 1, 1),
        (500, 2, 1, 1),
    ]


def test_hotspots_merge_diagonally_adjacent_cells(answer):
    cell_counts = {
        (1, 2): (3, 3),
        (2, 1): (4, 5),
        (4, 1): (3, 3),
        (3, 1): (3, 20),
        (9, 9): (2, 2),
    }
    rows = [
        row
        for (y, x), count in cell_counts.items()
        for row in make_rows_with_failures(*count, **row_at_location(y / 256, x / 256))
    ]
    assert answer(geography.failure_hotspots, *rows) == [
        (1, 2, 3, 3, 1, 2, 2, 7),
        (2, 1, 5, 4, 1, 2, 2, 7),
        (4, 1, 3, 3, 4, 1, 1, 3),
    ]


CITATIONS = [
    row_with_violations(3, 3, 7, **FAIL),
    row_with_violations(7, 3, None, license_=None),
    row_with_violations(9),
    row_with_violations(),
]


def test_tied_violation_codes_share_a_rank(answer):
    assert answer(violations.common_violations, *CITATIONS) == [
        (3, 3, 2, 1, 0.5, 0.5, 1),
        (7, 2, 2, 1, 0.5, 0.5, 1),
        (9, 1, 1, 1, 0.25, 0.0, 3),
    ]
    assert [
        row[1:] for row in answer(violations.top_violations_by_facility, *CITATIONS)
    ] == [
        (3, 2, 0.5, 1),
        (7, 2, 0.5, 2),
        (9, 1, 0.25, 3),
    ]


def test_pairs_and_itemsets_count_only_inspections_with_codes(answer):
    assert answer(violations.violation_code_pairs, *CITATIONS) == [(3, 7, 2, 2, 2, 1.5)]
    assert answer(violations.frequent_violation_sets, *CITATIONS * 5) == [
        ("3", 1, 10, 2 / 3),
        ("3,7", 2, 10, 2 / 3),
        ("7", 1, 10, 2 / 3),
    ]


def test_inspection_without_codes_resets_repeat_violations(answer):
    rows = [
        row_with_violations(3, 5),
        row_with_violations(7, 3, 3),
        row_with_violations(),
        row_with_violations(7),
    ]
    assert answer(violations.repeat_violations, *rows) == [
        (2, 500, 1, 0, [3], [7], [5])
    ]


def test_violation_items_preserve_position_and_split_on_first_comment_delimiter(answer):
    items = [
        " ",
        "07. RATS - Comments: a - Comments: b",
        " 3. X",
        "2147483648. - Comments: ",
    ]
    assert answer(violations.violation_item_table, {"violations_list": items}) == [
        (1, 2, 7, "RATS", "a - Comments: b"),
        (1, 3, None, "3. X", None),
        (1, 4, None, "2147483648.", None),
    ]


def test_current_title_is_selected_by_latest_date_then_citation_count(answer):
    items = {1: ["7. B"], 2: ["07. B - Comments: x", "7. A", "7 C"], None: ["7. D"] * 3}
    assert answer(
        violations.violation_code_titles,
        *(on(day, violations_list=items[day]) for day in items),
    ) == [
        (7, "A", 1, jan(2), jan(2), False),
        (7, "B", 2, jan(1), jan(2), True),
        (7, "D", 3, None, None, False),
    ]


def test_comment_terms_require_at_least_five_inspections(answer):
    rows = make_rows_with_failures(
        1, 4, violations_list=["1. TITLE - Comments: Rat,RAT in sink"]
    )
    fifth_row = {"violations_list": ["1. SINK - Comments:2rat"]}
    assert answer(violations.violation_comment_terms, *rows, fifth_row) == [
        ("rat", 9, 5, 1, 0.2)
    ]


def test_threshold_range_counts_businesses_at_or_above_each_threshold(answer):
    rows = [{"dba_name": name} for name in ("A", "A", "A", "B", "C", None)]
    assert answer(reports.fail_rate_threshold_range, *rows) == [
        (1, 2, 3, 3),
        (3, 1, 1, 3),
    ]


def test_zip_matrix_is_zero_filled_and_rounds_half_to_even(spark, answer):
    rows = [*make_rows_with_failures(1, 16, zip="9914"), {}, {"results": None}]
    assert answer(reports.zip_result_counts, *rows) == [
        ("09914", "Fail", 1, 16, 6.2),
        ("09914", "Pass", 15, 16, 93.8),
        ("69401", "Fail", 0, 1, 0.0),
        ("69401", "Pass", 1, 1, 100.0),
    ]
    pivot_df = reports.build_zip_result_matrix(published(spark, *rows), results=None)
    assert (pivot_df.columns, collect_sorted_tuples(pivot_df)) == (
        ["zip", "Fail", "Pass"],
        [("09914", 1, 15), ("69401", 0, 1)],
    )


def test_null_is_counted_but_not_ranked(answer):
    records = make_raw_rows(
        {"city": city} for city in ("ß", "SS", "A", "B", None, None, None)
    )
    assert [
        row[1:]
        for row in answer(profiles.profile_value_counts, raw_inspections=records)
        if row[0] == "city"
    ] == [
        (None, 3, None),
        ("A", 1, 2),
        ("B", 1, 2),
        ("SS", 2, 1),
    ]


def test_empty_strings_and_arrays_are_not_counted_as_null(answer):
    profile = {
        row[:2]: row[3:]
        for row in answer(profiles.profile_columns, {"zip": ""}, {"zip": None})
    }
    assert profile["published_inspections", "zip"] == (2, 1, 1)
    assert profile["published_inspections", "violation_num_list"] == (2, 2, 0)
    assert profile["raw_inspections", "zip"] == (0, 0, 0)


def test_preview_follows_source_order(answer):
    records = make_raw_rows({"source_seq": seq} for seq in (9, 1, 7, 3, 8, 2))
    assert [
        row[0]
        for row in answer(profiles.preview_first_records, raw_inspections=records)
    ] == [1, 2, 3, 7, 8]


def test_duplicate_audit_treats_null_vs_non_null_as_conflict(answer):
    records = make_raw_rows(
        [
            {},
            {"inspection_id": "01"},
            {"inspection_id": "1.9", "results": None, "aka_name": ""},
            {},
        ]
    )
    assert answer(profiles.audit_duplicate_conflicts, raw_inspections=records) == [
        (1, 3, 2, 1, 3, ["aka_name", "results"], "Pass", None)
    ]


def test_failure_audit_treats_blank_violations_as_missing(answer):
    rows = [
        FAIL,
        row_with_violations(3, violations="\xa0", **FAIL),
        row_with_violations(3, violations="3.", **FAIL),
        {"results": "fail"},
    ]
    assert answer(profiles.audit_fail_without_violations, *rows) == [(3, 2, 1)]


def test_feed_profile_handles_duplicate_keys_and_out_of_range_numbers(answer):
    bodies = [
        '[{"b":{"x":1,"x":2}}]',
        '[{"a":null,"a":2}]',
        '[{"a":1e999},{}]',
        r'[{"b":"true\": {","zip":"1"}]',
    ]
    pages = [
        (index, 1, 0, datetime(2020, 1, 1, tzinfo=timezone.utc), 200, body)
        for index, body in enumerate(bodies)
    ]
    assert answer(profiles.profile_feed_fields, feed_pages=pages) == [
        ("a", 2, 2, 5, ["number"], False),
        ("b", 2, 2, 5, ["object", "string"], False),
        ("zip", 1, 1, 5, ["string"], True),
    ]


def test_rare_inspection_type_matching_breaks_ties_by_frequency(answer):
    records = make_raw_rows(
        {"inspection_type": value}
        for value in ["abcdx"] * 200 + ["Abcdy "] * 400 + ["abcde", "other"]
    )
    assert answer(
        standardize.standardize_inspection_types, raw_inspections=records
    ) == [
        ("Abcdy ", 400, "abcdy", 100.0),
        ("abcde", 1, "abcdy", 80.0),
        ("abcdx", 200, "abcdx", 100.0),
        ("other", 1, None, None),
    ]


def test_transposed_letters_are_corrected_up_to_threshold_85(answer):
    records = make_raw_rows({"city": city} for city in ("VELMORA", "Velmroa", None))
    effects = answer(
        standardize.city_threshold_effects,
        raw_inspections=records,
        city_vocabulary=[(1, "Velmora")],
    )
    assert effects == [
        (cutoff, 1, cutoff <= 85, 1 + (cutoff > 85))
        for cutoff in standardize.CANDIDATE_THRESHOLDS
    ]


def test_inspection_is_recoverable_only_with_later_valid_duplicate(answer):
    id_license_pairs = [
        ("1", "0"),
        ("1", None),
        ("1", "5"),
        ("2", "5"),
        ("2", "0"),
        ("3", "0"),
    ]
    records = make_raw_rows(
        {"inspection_id": id_, "license_": license_}
        for id_, license_ in id_license_pairs
    )
    actual = answer(
        cleaning.recoverable_inspections,
        raw_inspections=records,
        city_vocabulary=[(1, "Velmora")],
    )
    assert actual == [(1, 1, "zero_license", 3)]


def test_diff_reports_rejected_record_as_removed(answer):
    def make_record(id_: int, results: str = "Pass", state: str = "IL") -> tuple:
        business_fields = f"TEST KITCHEN,,500,Restaurant,Risk 1 (High),1 TEST ST,Velmora,{state},69401"
        return (
            id_,
            f"{id_},{business_fields},2020-03-04,Canvass,{results},40.5,-89.5,,restaurant,[''],[]",
        )

    records = [
        make_record(1),
        make_record(2, results=""),
        make_record(3, state="ILL"),
        make_record(4, "Fail"),
    ]
    assert answer(
        publishing.diff_handoff_against_published, {}, {}, {}, handoff_records=records
    ) == [
        (2, "changed", ["results"], "Pass", None),
        (3, "removed", [], "Pass", None),
        (4, "added", [], None, "Fail"),
    ]
