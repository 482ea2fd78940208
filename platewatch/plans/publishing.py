"""Incremental updates to the published table and its aggregate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators.changes import diff_tables, upsert
from platewatch.plans.cleaning import clean, read_cleaning_lookups, select_valid_records
from platewatch.plans.load import judge_handoff
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.stored import (
    ROW_POSITION,
    StoredTable,
    YearlyTable,
    with_row_positions,
)
from platewatch.sources.tables import read_handoff, read_published, read_raw
from platewatch.sources.workspace import work_folder

COUNT_GROUP_KEYS = ["zip", "year", "results"]


def merge_inspections(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Upsert a batch of inspections into a stored table. Only the batch is computed and written, and only once.

    Returns the merged table read from storage, with a non-persisted ``origin`` column giving each row's merge action.
    """
    existing = table.read_with_places()
    return upsert(
        existing,
        with_row_positions(table.upsert(batch, PRIMARY_KEY)),
        PRIMARY_KEY,
        ROW_POSITION,
    )


def report_counts(inspections: DataFrame) -> DataFrame:
    """Count ``inspections`` by ZIP, year and result, excluding rows where any of them is null."""
    grouped = (
        inspections.withColumn("year", F.year("inspection_date"))
        .dropna(subset=COUNT_GROUP_KEYS)
        .groupBy(*COUNT_GROUP_KEYS)
    )
    return grouped.agg(F.count("*").alias("inspections"))


def update_report_counts(
    counts_table: StoredTable, published: DataFrame, batch: DataFrame, batch_id: str
) -> DataFrame:
    """Incrementally update stored counts for a batch of upserts to ``published``, the pre-batch snapshot.

    Only the rows that the batch replaces are recounted. The update is idempotent: reapplying a batch id is a no-op.
    """
    label = f"batch-{batch_id}"
    if counts_table.folder.has(label):
        return counts_table.read()
    replaced_rows = published.join(batch.select(PRIMARY_KEY), PRIMARY_KEY, "left_semi")
    deltas = report_counts(batch).unionByName(
        report_counts(replaced_rows).withColumn("inspections", -F.col("inspections"))
    )
    updated = (
        counts_table.read()
        .unionByName(deltas)
        .groupBy(*COUNT_GROUP_KEYS)
        .agg(F.sum("inspections").alias("inspections"))
    )
    return counts_table.replace(updated.where(F.col("inspections") != 0), label=label)


def publish_partitioned_by_year(
    spark: SparkSession, data_dir: str, rewritten_year: int = 2024
) -> DataFrame:
    """Write the published table partitioned by year, overwrite one year, and summarise each partition.

    One row per year, counted from the stored files; undated inspections are in year 0. Overwriting a partition
    neither drops nor duplicates rows.
    """
    inspections = read_published(spark, data_dir)
    table = YearlyTable(spark, work_folder(spark, "yearly"))
    table.replace(inspections)
    table.replace_year(inspections, rewritten_year)
    return (
        table.read()
        .groupBy("year")
        .agg(
            F.count("*").alias("inspections"),
            F.count_distinct("license_").alias("licenses"),
            F.sum(F.array_size("violation_num_list")).alias("violation_codes"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
        )
    )


def upsert_cleaned_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw records into a stored copy of the published table, and return the result.

    A cleaned record replaces the entire row with the same id, or is inserted. No rows are deleted, and ``origin``
    gives each row's merge action.
    """
    table = StoredTable(spark, work_folder(spark, "inspections"))
    table.replace(read_published(spark, data_dir))
    return merge_inspections(
        table, clean(read_raw(spark, data_dir), *read_cleaning_lookups(spark, data_dir))
    )


def diff_handoff_against_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections that loading the hand-off records would add, remove or change, with the changed columns.

    One row per id that differs, to review a reload before it happens. A rejected record counts as absent, so its
    inspection shows as removed.
    """
    incoming = select_valid_records(judge_handoff(read_handoff(spark, data_dir)))
    return diff_tables(
        read_published(spark, data_dir), incoming, PRIMARY_KEY, shown=["results"]
    )


def maintain_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report counts, apply the hand-off records as upserts, and return each group's count before and after.

    One row per ZIP, year and result. An updated inspection moves from its old group to its new one, so the result
    matches a full recompute while aggregating only the batch and the rows it replaces.
    """
    published = read_published(spark, data_dir)
    counts_table = StoredTable(spark, work_folder(spark, "report-counts"))
    counts_before = counts_table.replace(report_counts(published))
    batch = select_valid_records(judge_handoff(read_handoff(spark, data_dir)))
    counts_after = update_report_counts(counts_table, published, batch, "handoff")
    return (
        counts_before.withColumnRenamed("inspections", "before_count")
        .join(
            counts_after.withColumnRenamed("inspections", "after_count"),
            COUNT_GROUP_KEYS,
            "full",
        )
        .fillna(0, ["before_count", "after_count"])
    )
