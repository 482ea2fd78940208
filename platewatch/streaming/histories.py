"""Streaming views of each license's history, which late-arriving visits may revise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure, is_pass
from platewatch.operators.lookups import join_aggregate
from platewatch.plans.licenses import LICENSE_KEY, VISIT_ORDER, visits
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.stored import MergedTable
from platewatch.sources.tables import stream_table
from platewatch.sources.workspace import checkpoint, work_folder
from platewatch.streaming.jobs import StreamingJob, UpsertTable


class OpenFailuresJob(StreamingJob):
    """Maintains the table of licenses that have failed and not passed since.

    A late-arriving pass may close only some of a license's failures, so a count per license is not enough state. The
    job stores each license's latest pass and subsequent failures, and recomputes the licenses affected by each batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.evidence = MergedTable(
            spark, f"{output}/evidence", self._since_latest_pass
        )
        self.table = UpsertTable(
            spark, f"{output}/table", LICENSE_KEY, removal=F.col("open_failures") == 0
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return visits(
            stream_df.where(is_failure() | is_pass()), is_failure().alias("failed")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.evidence.merge(self._since_latest_pass(batch_df), batch_id)
        affected_df = join_aggregate(
            self.evidence.layers(),
            batch_df.select(*LICENSE_KEY).distinct(),
            LICENSE_KEY,
        )
        failure = F.when(F.col("failed"), F.struct(*VISIT_ORDER))
        licenses_df = (
            self._since_latest_pass(affected_df)
            .groupBy(*LICENSE_KEY)
            .agg(
                F.count_if("failed").alias("open_failures"),
                F.min(failure)[PRIMARY_KEY].alias("first_id"),
                F.min(failure)["inspection_date"].alias("open_since"),
                F.max(failure)["inspection_date"].alias("last_failed"),
            )
        )
        licenses_df = checkpoint(licenses_df)
        changes_df = licenses_df.where(F.col("open_failures") > 0)
        if self.table.exists():
            closed_df = licenses_df.where(F.col("open_failures") == 0).join(
                self.table.read(), LICENSE_KEY, "left_semi"
            )
            changes_df = changes_df.unionByName(closed_df)
        self.table.upsert(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _since_latest_pass(outcomes_df: DataFrame) -> DataFrame:
        sort_key = F.struct(*VISIT_ORDER)
        latest_df = (
            outcomes_df.where(~F.col("failed"))
            .groupBy(*LICENSE_KEY)
            .agg(F.max(sort_key).alias("latest_pass"))
        )
        joined_df = join_aggregate(outcomes_df, latest_df, LICENSE_KEY, "left")
        return joined_df.where(
            F.isnull("latest_pass") | (sort_key >= F.col("latest_pass"))
        ).drop("latest_pass")


class EpisodesJob(StreamingJob):
    """Sessionizes each license's visits into episodes separated by gaps of at least ``gap_days``.

    Episodes are stored as date intervals that merge when a late-arriving visit connects them. Visits are
    pre-aggregated by day, which limits even a heavily skewed license to one row per date.
    """

    def __init__(self, spark: SparkSession, output: str, gap_days: int = 30):
        super().__init__(spark, output)
        self.gap_days = gap_days
        self.table = MergedTable(spark, f"{output}/table", self._merge_spans)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return visits(stream_df, is_failure().alias("failed")).drop(PRIMARY_KEY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(
            *LICENSE_KEY, F.col("inspection_date").alias("first_date")
        ).agg(
            F.max("inspection_date").alias("last_date"),
            F.count("*").alias("visits"),
            F.count_if("failed").alias("failures"),
        )
        self.table.merge(self._merge_spans(daily_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge_spans(self, intervals_df: DataFrame) -> DataFrame:
        license_window = Window.partitionBy(*LICENSE_KEY).orderBy("first_date")
        max_previous_end = F.max("last_date").over(
            license_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "after_pause",
                F.datediff("first_date", max_previous_end) >= self.gap_days,
            )
            .withColumn("episode", F.count_if("after_pause").over(license_window))
            .groupBy(*LICENSE_KEY, "episode")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("visits").alias("visits"),
                F.sum("failures").alias("failures"),
            )
            .drop("episode")
        )


def stream_open_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the published inspections as a stream, and return the licenses that have failed and not passed since.

    One row per such license. Visits are ordered by event time, not arrival time.
    """
    job = OpenFailuresJob(spark, output or work_folder(spark, "stream-open-failures"))
    return job.catch_up(stream_table(spark, data_dir, "published_inspections"))


def stream_inspection_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the published inspections as a stream, and return each license's visits sessionized into episodes.

    One row per sequence of visits less than 30 days apart, such as a failure and its re-inspections.
    """
    job = EpisodesJob(spark, output or work_folder(spark, "stream-episodes"))
    return job.catch_up(stream_table(spark, data_dir, "published_inspections"))
