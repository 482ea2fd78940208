"""Streaming ingestion: land feed pages, deduplicate records, and clean them into the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.operators.dedupe import deduplicate_with_aggregates
from platewatch.plans.cleaning import (
    SOURCE_ORDER,
    CleaningRules,
    read_cleaning_lookups,
    deliveries,
    deduplicate_and_validate,
    select_valid_records,
)
from platewatch.plans.extract import RECORDED_PAGE_SIZE
from platewatch.plans.standardize import match_cities
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.feeds import PAGE_KEY, resolve_page_responses
from platewatch.sources.stored import MergedTable, delivery_table
from platewatch.sources.tables import stream_table
from platewatch.sources.workspace import checkpoint, work_folder
from platewatch.streaming.jobs import StreamingJob


class PageLandingJob(StreamingJob):
    """Lands each page's records once, from its first valid response, regardless of retries or duplicate responses."""

    def __init__(self, spark: SparkSession, output: str, page_size: int):
        super().__init__(spark, output)
        self.page_size = page_size
        self.attempts = MergedTable(spark, f"{output}/attempts", self._add_attempts)
        # An empty page is stored as one tombstone with a null `place`, so it can still supersede a later response.
        self.records = MergedTable(
            spark,
            f"{output}/records",
            self._keep_first_response,
            hidden=F.isnull("place"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = checkpoint(resolve_page_responses(batch_df, self.page_size, "body"))
        json_records = F.posexplode_outer(F.from_json("body", "array<string>")).alias(
            "place", "record"
        )
        self.records.merge(
            pages_df.where(F.isnotnull("body")).select(
                *PAGE_KEY, "response_id", json_records
            ),
            batch_id,
        )
        self.attempts.merge(
            pages_df.select(*PAGE_KEY, "attempts", "failed_attempts", "response_id"),
            batch_id,
        )

    def landed_records(self) -> DataFrame:
        """Return each ``record`` as a JSON string, with its feed, page offset and position in the page (``place``)."""
        return self.records.read()

    def result(self) -> DataFrame:
        record_counts_df = (
            self.landed_records().groupBy(*PAGE_KEY).agg(F.count("*").alias("records"))
        )
        return (
            self.attempts.read()
            .join(record_counts_df, PAGE_KEY, "left")
            .fillna(0, ["records"])
        )

    @staticmethod
    def _add_attempts(pages_df: DataFrame) -> DataFrame:
        return pages_df.groupBy(*PAGE_KEY).agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failed_attempts").alias("failed_attempts"),
            F.min("response_id").alias("response_id"),
        )

    @staticmethod
    def _keep_first_response(records_df: DataFrame) -> DataFrame:
        response_rank = F.rank().over(
            Window.partitionBy(*PAGE_KEY).orderBy("response_id")
        )
        return (
            records_df.withColumn("_rank", response_rank)
            .where(F.col("_rank") == 1)
            .drop("_rank")
        )


class DeduplicationJob(StreamingJob):
    """Keeps each inspection's first delivery in source order, even if it arrives last, and counts its copies."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = MergedTable(spark, f"{output}/table", self._combine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries(stream_df).select(
            PRIMARY_KEY,
            "source_seq",
            "received_at",
            "dba_name",
            "results",
            "violations",
            F.lit(1).alias("copies"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self._combine(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(records_df: DataFrame) -> DataFrame:
        return deduplicate_with_aggregates(
            records_df, [PRIMARY_KEY], "source_seq", {"copies": F.sum("copies")}
        )


class PublishingJob(StreamingJob):
    """Cleans raw records incrementally, producing the same table as the batch job run over all of them.

    A rejected first delivery is also stored, with its reason, because it must suppress all later duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        vocabulary_df: DataFrame,
        geocodes_df: DataFrame,
        rules: CleaningRules = CleaningRules(),
    ):
        super().__init__(spark, output)
        self.vocabulary = vocabulary_df
        self.geocodes = geocodes_df
        self.rules = rules
        self.table = delivery_table(spark, f"{output}/table")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        city_matches_df = match_cities(
            batch_df, self.vocabulary, self.rules.city_threshold
        )
        self.table.merge(
            deduplicate_and_validate(
                batch_df, city_matches_df, self.geocodes, self.rules, SOURCE_ORDER
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return select_valid_records(self.table.read())


def stream_land_feed_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the recorded responses as a stream, and return each page's attempt and landed record counts.

    One row per requested page. The valid response with the lowest id is the one landed, regardless of arrival
    order.
    """
    job = PageLandingJob(
        spark, output or work_folder(spark, "stream-landing"), RECORDED_PAGE_SIZE
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_pages"))


def stream_dedupe_first_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the raw records as a stream, and return each inspection's first delivery.

    One row per inspection. A duplicate is detected however late it arrives, and replaces the stored record if it is
    earlier in source order.
    """
    job = DeduplicationJob(
        spark, output or work_folder(spark, "stream-first-deliveries")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_inspections"))


def stream_clean_and_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw records as a stream, and return the published table.

    After every micro-batch, the table matches the batch cleaning job's output for all records received so far.
    """
    job = PublishingJob(
        spark,
        output or work_folder(spark, "stream-published"),
        *read_cleaning_lookups(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_inspections"))
