"""Test the physical plan properties that determine how the jobs scale to large data."""

from __future__ import annotations

import re

from platewatch.operators.changes import diff_tables, upsert
from platewatch.plans import establishments, fail_rates, reports, violations
from platewatch.plans.cleaning import (
    clean,
    clean_and_geocode_inspections,
    read_cleaning_lookups,
)
from platewatch.plans.scope import Scope
from platewatch.sources.tables import read_published, read_raw
from tests.support import (
    get_physical_plan,
    published,
    make_raw_rows,
    get_shuffled_columns,
    write_data_folder,
)


def test_scoped_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        reports.report_inspections_by_year(spark, sample_dir, Scope(zip="69466"))
    )
    assert "GreaterThan(inspection_date,2012-01-01)" in plan
    assert "EqualTo(zip,69466)" in plan
    assert "ReadSchema: struct<zip:string,inspection_date:date,results:string>" in plan


def test_cleaning_shuffles_violations_once_after_map_side_deduplication(
    any_scale, sample_dir
):
    cleaned_df = clean(
        read_raw(any_scale, sample_dir), *read_cleaning_lookups(any_scale, sample_dir)
    )
    assert (
        sum("violations" in columns for columns in get_shuffled_columns(cleaned_df))
        == 1
    )
    assert "row_number(), 1, Partial" in get_physical_plan(cleaned_df)
    assert "computed_region" not in get_physical_plan(cleaned_df)


def test_cleaning_with_geocoding_shuffles_and_materialises_violations_once(
    any_scale, tmp_path, monkeypatch
):
    tables = {
        "raw_inspections": make_raw_rows([{}, {"latitude": None}]),
        "city_vocabulary": [(1, "Velmora")],
    }
    df_class = type(any_scale.range(0))
    written_dfs = []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )

    assert (
        clean_and_geocode_inspections(
            any_scale, write_data_folder(tmp_path, tables)
        ).count()
        == 2
    )
    assert (
        sum(
            "violations" in columns
            for df in written_dfs
            for columns in get_shuffled_columns(df)
        )
        == 1
    )
    table_and_export_types = [
        dict(df.dtypes)["violations_list"]
        for df in written_dfs
        if "violations" in df.columns
    ]
    assert table_and_export_types == ["array<string>", "string"]


def test_small_batch_upsert_does_not_shuffle(spark, sample_dir):
    assert (
        get_shuffled_columns(
            upsert(
                read_published(spark, sample_dir), published(spark, {}), "inspection_id"
            )
        )
        == []
    )


def test_diff_of_removed_rows_prunes_columns_and_does_not_shuffle(spark, sample_dir):
    diff_df = diff_tables(
        read_published(spark, sample_dir),
        published(spark, {}),
        "inspection_id",
        ["results"],
    )
    removed_df = diff_df.where("change = 'removed'")
    assert re.findall("ReadSchema: (.*)", get_physical_plan(removed_df)) == [
        "struct<inspection_id:bigint,results:string>"
    ]
    assert get_shuffled_columns(removed_df) == []


def test_comments_are_tokenised_once(spark, sample_dir):
    assert (
        get_physical_plan(violations.violation_comment_terms(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_candidate_pairs_are_deduplicated_before_name_comparison(spark, sample_dir):
    plan = get_physical_plan(establishments.business_name_variants(spark, sample_dir))
    assert plan.rindex("arrays_overlap") < plan.index("levenshtein")


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        fail_rates.worst_businesses_per_zip(spark, sample_dir)
    )


def test_ranking_reuses_exchange_to_scan_table_once(spark, sample_dir):
    ranking = reports.report_fail_rate_ranking(spark, sample_dir)
    ranking.collect()
    assert "ReusedExchange" in get_physical_plan(ranking)
