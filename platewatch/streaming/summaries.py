"""Streaming aggregations: fail rates, the ZIP map, weekly outcomes and data quality metrics for incoming records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure, rounded_percent
from platewatch.functions.parsing import (
    parse_double,
    parse_integer,
    parse_timestamp_day,
    utc_date,
)
from platewatch.functions.places import has_missing_coordinates, pad_zip
from platewatch.operators.enrichment import with_centroids
from platewatch.plans.cleaning import CleaningRules
from platewatch.plans.reports import MIN_INSPECTIONS, compute_fail_rates
from platewatch.plans.scope import Scope
from platewatch.sources.stored import MergedTable
from platewatch.sources.tables import read_table, stream_table
from platewatch.sources.workspace import checkpoint, work_folder
from platewatch.streaming.jobs import AggregatingJob, StreamingJob

_REQUIRED_FIELDS = ("inspection_type", "license_", "facility_type", "risk", "zip")


class LiveFailRatesJob(AggregatingJob):
    """Counts inspections and failures per business name. The result omits names below ``min_inspections``."""

    keys = ("dba_name",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scope: Scope = Scope(),
        min_inspections: int = MIN_INSPECTIONS,
    ):
        super().__init__(spark, output)
        self.scope = scope
        self.min_inspections = min_inspections

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where(self.scope.condition() & F.isnotnull("dba_name"))
            .groupBy("dba_name")
            .agg(
                F.count("*").alias("total"),
                F.count_if(is_failure()).alias("fail"),
                F.max("inspection_date").alias("last_date"),
            )
        )

    def result(self) -> DataFrame:
        fail_rates_df = compute_fail_rates(self.table.read(), self.min_inspections)
        return fail_rates_df.select(
            "dba_name", "total", "fail", "fail_rate", "last_date"
        )


class LiveZipMapJob(AggregatingJob):
    """Maintains the yearly inspection count and pass percentage for each ZIP that has a centroid."""

    keys = ("zip", "year")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centroids_df: DataFrame,
        scope: Scope = Scope(),
    ):
        super().__init__(spark, output)
        self.centroids = centroids_df
        self.scope = scope

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where(
                self.scope.condition() & F.isnotnull("zip") & F.isnotnull("results")
            )
            .groupBy(pad_zip().alias("zip"), F.year("inspection_date").alias("year"))
            .agg(
                F.count("*").alias("total_inspections"),
                F.count_if(F.col("results") == "Pass").alias("passes"),
            )
            .withColumn("pass_pct", rounded_percent("passes", "total_inspections"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint first: the state store needs the batch evaluated exactly once, but the join could evaluate it
        # twice, or not at all if there are no centroids.
        super().absorb(with_centroids(checkpoint(batch_df), self.centroids), batch_id)


class FeedQualityJob(AggregatingJob):
    """Counts raw records, and those failing each data quality check, per UTC arrival date."""

    keys = ("received_day",)

    def __init__(
        self, spark: SparkSession, output: str, rules: CleaningRules = CleaningRules()
    ):
        super().__init__(spark, output)
        self.rules = rules

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        error_checks = {
            "bad_ids": parse_integer("inspection_id").isNull(),
            "bad_dates": parse_timestamp_day("inspection_date").isNull(),
            "missing_required": reduce(or_, map(F.isnull, _REQUIRED_FIELDS)),
            "other_state": ~F.col("state").eqNullSafe(self.rules.state),
            "missing_coordinates": has_missing_coordinates(
                parse_double("latitude"), parse_double("longitude")
            ),
        }
        return stream_df.groupBy(utc_date("received_at").alias("received_day")).agg(
            F.count("*").alias("records"),
            *(F.count_if(check).alias(name) for name, check in error_checks.items()),
        )


class WeeklyOutcomesJob(StreamingJob):
    """Counts raw records and failures per inspection week, and writes late records to the ``late`` side output.

    Lateness is the number of days from a record's inspection to its receipt, so it does not depend on batching.
    """

    _COUNTS = ("on_time", "on_time_failures", "late", "late_failures")

    def __init__(
        self, spark: SparkSession, output: str, allowed_lateness_days: int = 30
    ):
        super().__init__(spark, output)
        self.days_allowed = allowed_lateness_days
        self.weeks = MergedTable(spark, f"{output}/table", self._add_up)
        self.late = MergedTable(spark, f"{output}/late", lambda df: df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn(
            "day", parse_timestamp_day("inspection_date")
        ).where(F.isnotnull("day"))
        is_late = F.datediff(utc_date("received_at"), "day") > self.days_allowed
        return dated_df.select(
            F.date_sub("day", F.weekday("day")).alias("week_start"),
            is_failure().alias("failed"),
            F.when(is_late, F.struct(*stream_df.columns)).alias("late_record"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Without a checkpoint, each use of the batch rescans all columns, though only late records need them all.
        records_df = checkpoint(batch_df)
        is_late = F.isnotnull("late_record")
        is_failed = F.col("failed")
        self.late.merge(records_df.where(is_late).select("late_record.*"), batch_id)
        conditions = zip(
            self._COUNTS, (~is_late, ~is_late & is_failed, is_late, is_late & is_failed)
        )
        flags_df = records_df.select(
            "week_start", *(cond.cast("int").alias(name) for name, cond in conditions)
        )
        self.weeks.merge(self._add_up(flags_df), batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )


def stream_fail_rate_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the published inspections as a stream, and return fail rates by business name.

    One row per name with at least five inspections in the dashboard's scope, with its rounded rate and latest date.
    """
    job = LiveFailRatesJob(spark, output or work_folder(spark, "stream-fail-rates"))
    return job.catch_up(stream_table(spark, data_dir, "published_inspections"))


def stream_zip_result_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the published inspections as a stream, and return the map's yearly totals and pass percentages.

    One row per year and padded ZIP that has a centroid. Only the exact result ``Pass`` counts as a pass.
    """
    job = LiveZipMapJob(
        spark,
        output or work_folder(spark, "stream-map"),
        read_table(spark, data_dir, "zip_centroids"),
    )
    return job.catch_up(stream_table(spark, data_dir, "published_inspections"))


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw records as a stream, and return daily counts of data quality errors.

    One row per arrival date. A record that fails several checks is counted under each of them.
    """
    job = FeedQualityJob(spark, output or work_folder(spark, "stream-quality"))
    return job.catch_up(stream_table(spark, data_dir, "raw_inspections"))


def stream_weekly_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw records as a stream, and return weekly counts of on-time and late records.

    One row per inspection week, starting on Monday. A record is late if it arrives more than 30 days after its
    inspection. Records without a valid date are ignored.
    """
    job = WeeklyOutcomesJob(spark, output or work_folder(spark, "stream-weeks"))
    return job.catch_up(stream_table(spark, data_dir, "raw_inspections"))
