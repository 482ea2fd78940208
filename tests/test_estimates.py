"""Tests that sketch-based estimates match exact results within their documented error bounds."""

from __future__ import annotations

import pytest

from platewatch.plans import estimates, estimates_sql
from tests.support import run_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(data_dir, query).to_pylist()]


def test_column_cardinalities(spark, data_dir):
    records = run_duckdb(data_dir, "FROM raw_inspections")
    profiles = estimates.approx_column_cardinalities(spark, data_dir).collect()
    assert len(profiles) == 16
    for profile in profiles:
        values = records[profile.column_name].drop_null().to_pylist()
        assert (profile.non_null, profile.max_length) == (
            len(values),
            max(map(len, values), default=None),
        )
        assert profile.distinct_values == pytest.approx(len(set(values)), rel=0.05)


def test_distinct_licenses_are_not_double_counted_in_rollups(spark, data_dir):
    exact_totals = run_exact_query(data_dir, estimates_sql.EXACT_LICENSE_TOTALS)
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_licenses(spark, data_dir).collect()
    }
    assert estimated == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05)) for row in exact_totals
    }


def test_frequent_businesses(spark, data_dir):
    counts = dict(run_exact_query(data_dir, estimates_sql.RECORDS_PER_NAME))
    total = sum(counts.values())
    rows = estimates.approx_frequent_businesses(spark, data_dir).collect()
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= {
        row.business_name for row in rows
    }
    for name, estimated_count, total_records in rows:
        assert counts[name] >= 0.004 * total
        assert (estimated_count, total_records) == (
            pytest.approx(counts[name], abs=0.001 * total),
            total,
        )


def test_gap_quantiles(any_scale, data_dir):
    gaps_by_risk = dict(run_exact_query(data_dir, estimates_sql.GAPS_PER_RISK))
    rows = estimates.approx_inspection_gap_quantiles(any_scale, data_dir).collect()
    assert {row.risk: row.gaps for row in rows} == {
        risk: len(gaps) for risk, gaps in gaps_by_risk.items()
    }
    for risk, count, *quantiles in rows:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in gaps_by_risk[risk]
            assert (
                sum(gap < quantile for gap in gaps_by_risk[risk]) / count
                <= probability + 0.005
            )
            assert (
                sum(gap <= quantile for gap in gaps_by_risk[risk]) / count
                >= probability - 0.005
            )
