"""Tests for the cleaning rules on hand-written records, and for the job's quarantine and funnel outputs."""

from __future__ import annotations

import pytest

from platewatch.plans.cleaning import (
    CleaningRules,
    clean,
    read_cleaning_lookups,
    run_quarantine,
)
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import read_raw
from tests.support import assert_same_rows, raw, table, collect_sorted_tuples


@pytest.fixture
def lookups(spark):
    geocode_results = [
        {"relevance": 0.1, "coordinates": [-88.0, 41.0]},
        {"relevance": 1.0, "coordinates": [0.0, 0.0]},
    ]
    return (
        table(
            spark,
            "city_vocabulary",
            enumerate(["Velmora", "Oxel Vale", "Oxel Dale", "Quarn"]),
        ),
        table(
            spark,
            "address_geocodes",
            [("1 TEST ST, Velmora, IL 9914", geocode_results)],
        ),
    )


def test_deduplicates_after_inspection_type_check_and_before_other_rules(
    spark, lookups
):
    raw_df = raw(
        spark,
        {"inspection_id": "7", "inspection_type": None},
        {"inspection_id": "7.0", "dba_name": "second copy"},
        {"inspection_id": "07", "dba_name": "third copy"},
        {"inspection_id": "8", "license_": "0"},
        {"inspection_id": "8"},
        {"inspection_id": "x"},
    )
    cleaned_df = clean(raw_df, *lookups)
    assert collect_sorted_tuples(
        cleaned_df, "inspection_id", "dba_name", "aka_name"
    ) == [(7, "SECOND COPY", "SECOND COPY")]


def test_nulls_malformed_values_and_drops_records_missing_required_fields(
    spark, lookups
):
    invalid_date = "2020-02-30T00:00:00.000"
    malformed = {
        "license_": "abc",
        "zip": "abc",
        "inspection_date": invalid_date,
        "results": None,
        "violations": "",
    }
    incomplete = [
        {column: None}
        for column in ("license_", "zip", "risk", "facility_type", "state", "city")
    ]
    cleaned_df = clean(
        raw(
            spark,
            malformed,
            *incomplete,
            {"state": "il"},
            {"results": "Business Not Located"},
        ),
        *lookups,
    )
    assert collect_sorted_tuples(
        cleaned_df, *malformed, "violations_list", "violation_num_list"
    ) == [(None, None, None, None, None, [""], [])]


def test_city_threshold_is_inclusive_and_ties_break_by_vocabulary_order(spark, lookups):
    cities = ["QUARM", "oxel gale", " VELMROA\u00a0", "VELMORAVELMORA", ""]
    cleaned_df = clean(raw(spark, *({"city": city} for city in cities)), *lookups)
    assert collect_sorted_tuples(cleaned_df, "inspection_id", "city") == [
        (1, "Quarn"),
        (2, "Oxel Vale"),
        (3, "Velmora"),
    ]


def test_partial_coordinates_are_replaced_or_nulled_as_a_pair(spark, lookups):
    raw_df = raw(
        spark,
        {"zip": "09914"},
        {"zip": "09914", "city": "VELMROA", "longitude": None},
        {"longitude": "NaN"},
    )
    assert collect_sorted_tuples(
        clean(raw_df, *lookups), "inspection_id", "latitude", "longitude"
    ) == [
        (1, 40.5, -89.5),
        (2, 41.0, -88.0),
        (3, None, None),
    ]


def test_state_and_threshold_are_configurable_and_extra_columns_are_optional(
    spark, lookups
):
    raw_df = raw(spark, {}, {"state": "IN"}, {"state": "IN", "city": "VELMROA"}).drop(
        "location", "received_at"
    )
    assert collect_sorted_tuples(
        clean(raw_df, *lookups, CleaningRules(state="IN", city_threshold=90)),
        "inspection_id",
    ) == [(2,)]


def test_every_record_is_either_published_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    raw_df, (vocabulary_df, geocodes_df) = read_raw(
        spark, awkward_dir
    ), read_cleaning_lookups(spark, awkward_dir)
    quarantined_df = run_quarantine(raw_df, vocabulary_df, str(tmp_path))
    cleaned_count = clean(raw_df, vocabulary_df, geocodes_df).count()
    funnel = collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/funnel").read(), "step", "entering", "leaving"
    )

    assert quarantined_df.count() + cleaned_count == raw_df.count() == funnel[0][1]
    assert funnel[-1][2] == cleaned_count
    assert_same_rows(
        quarantined_df.drop("reason"),
        raw_df.join(quarantined_df, "source_seq", "left_semi"),
    )
    assert any(tmp_path.glob("records/*/reason=duplicate"))
