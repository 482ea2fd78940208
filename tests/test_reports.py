"""Test the dashboard reports and their parameters against hand-computed results."""

from __future__ import annotations

import pytest

from platewatch.plans import reports
from platewatch.sources.tables import read_table
from tests.support import published, table, collect_sorted_tuples


def make_rows_with_results(name: str | None, *results: str | None) -> list[dict]:
    return [{"dba_name": name, "results": result} for result in results]


def test_ranking_normalises_results_and_counts_nulls(spark):
    inspections = published(
        spark,
        *make_rows_with_results("MIXED", "Fail", " FAIL ", "Pass", "No Entry", None),
        *make_rows_with_results("B EIGHTH", "Fail", *["Pass"] * 7),
        *make_rows_with_results("A EIGHTH", "Fail", *["Pass"] * 7),
        *make_rows_with_results("TOO FEW", *["Fail"] * 4),
        *make_rows_with_results(None, *["Fail"] * 5),
    )
    ranking = reports.rank_by_fail_rate(inspections)
    assert reports.sort_by_rank(ranking).collect() == [
        ("MIXED", 5, 2, 0.4, 1, 3),
        ("A EIGHTH", 8, 1, 0.12, 2, 1),
        ("B EIGHTH", 8, 1, 0.12, 2, 1),
    ]
    low_threshold_ranking = reports.sort_by_rank(
        reports.rank_by_fail_rate(inspections, min_inspections=4), lowest_first=True
    )
    assert [row.dba_name for row in low_threshold_ranking.collect()] == [
        "A EIGHTH",
        "B EIGHTH",
        "MIXED",
        "TOO FEW",
    ]


def test_zip_result_matrix_is_zero_filled_and_pads_zips(spark):
    inspections = published(
        spark,
        {"zip": "9914"},
        {"zip": "09914"},
        {"results": "Fail"},
        {"results": None},
        {"zip": None},
    )
    matrix = reports.build_zip_result_matrix(inspections, ["Pass", "Fail"])
    assert matrix.columns == ["zip", "Pass", "Fail"]
    assert collect_sorted_tuples(matrix) == [("09914", 2, 0), ("69401", 0, 1)]


def test_yearly_counts_include_only_selected_results(spark):
    inspections = published(spark, *make_rows_with_results("A", "Pass", "Fail", "FAIL"))
    assert collect_sorted_tuples(
        reports.count_inspections_by_year(inspections, ["Fail"])
    ) == [(2020, 1)]
    assert (
        collect_sorted_tuples(reports.count_inspections_by_year(inspections, [])) == []
    )


def test_top_inspection_types_break_ties_by_name_and_validate_limit(spark):
    inspections = published(
        spark,
        *({"inspection_type": name} for name in ["b", "\tb ", "a", "B", "c", None]),
    )
    assert collect_sorted_tuples(reports.get_top_inspection_types(inspections, 3)) == [
        ("B", 1, 2),
        ("a", 1, 3),
        ("b", 2, 1),
    ]
    with pytest.raises(ValueError, match="from 3 to 20"):
        reports.get_top_inspection_types(inspections, 21)
