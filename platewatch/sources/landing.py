"""Landing zone for raw records downloaded from the feeds."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.schemas import SOURCE_COLUMNS, to_ddl
from platewatch.sources.commits import CommitFolder
from platewatch.sources.stored import StoredTable
from platewatch.sources.workspace import checkpoint

_PAGE_SCHEMA = (
    "feed_id bigint, page_offset bigint, page_size int, record_count int, "
    f"records array<struct<{to_ddl(SOURCE_COLUMNS)}>>"
)
_PAGE_HEADER = (
    '{"feed_id":%d,"page_offset":%d,"page_size":%d,"record_count":%d,"records":'
)
_READ_FAILURES = ("FAILED_READ_FILE", "MALFORMED_RECORD_IN_PARSING")


class LandingError(RuntimeError):
    """Raised when the landing zone is corrupt and a download cannot resume from it."""

    def __init__(self, path: str, problem: str):
        super().__init__(
            f"The landing folder {path} {problem}. Repair it, or download again with a fresh start."
        )


class LandingZone:
    """Stores pages as JSON Lines, one page per line, so a page is never split across files.

    Records keep their order and all their fields, including those not yet in the schema. Empty pages are stored
    too, since they mark the end of a feed. The ``status`` table reports each feed's state after the last download;
    it is informational only, and resuming relies solely on the pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = CommitFolder(spark, path, "landing")
        self.status = StoredTable(spark, f"{self.folder.root}/status")

    def append(self, pages_df: DataFrame, page_size: int) -> None:
        """Atomically append pages with ``feed_id``, ``page_offset``, ``record_count`` and a valid JSON ``body``."""
        header = F.format_string(
            _PAGE_HEADER, "feed_id", "page_offset", F.lit(page_size), "record_count"
        )
        # Stripping line breaks is safe because valid JSON only has them between tokens.
        single_line_body = F.replace(F.replace("body", F.lit("\n")), F.lit("\r"))
        with self.folder.commit("pages") as path:
            pages_df.select(F.concat(header, single_line_body, F.lit("}"))).write.text(
                path
            )

    def start_afresh(self) -> None:
        """Reset the landing zone by superseding all existing commits, without deleting their files."""
        with self.folder.replace("fresh-start") as path:
            self.spark.range(0).select(F.lit("")).write.text(path)

    def records(self) -> DataFrame:
        """Return each record's source fields, with its ``feed_id`` and zero-based ``position`` in the feed."""
        records_df = self._pages().select(
            "feed_id", "page_offset", F.posexplode("records").alias("place", "record")
        )
        return records_df.select(
            "feed_id",
            (F.col("page_offset") + F.col("place")).alias("position"),
            "record.*",
        )

    def progress(self) -> DataFrame:
        """Validate all files and return the ``landed`` record count and ``finished`` flag for each ``feed_id``."""
        is_short_page = F.col("record_count") < F.col("page_size")
        last_page_is_short = F.max_by(
            is_short_page, F.struct("page_offset", "record_count")
        )
        progress_df = (
            self._pages()
            .groupBy("feed_id")
            .agg(
                F.sum("record_count").alias("landed"),
                F.max(F.col("page_offset") + F.col("record_count")).alias("reached"),
                last_page_is_short.alias("finished"),
            )
        )
        if self.folder.history():
            try:
                progress_df = checkpoint(progress_df)
            except (PySparkException, Py4JJavaError) as error:
                if any(error_class in str(error) for error_class in _READ_FAILURES):
                    raise LandingError(self.folder.root, "cannot be read") from error
                raise
            if not progress_df.where(F.col("landed") != F.col("reached")).isEmpty():
                raise LandingError(self.folder.root, "has lost or repeated pages")
        return progress_df.drop("reached")

    def _pages(self) -> DataFrame:
        reader = self.spark.read.schema(_PAGE_SCHEMA).option("mode", "FAILFAST")
        try:
            return reader.json([commit.path for commit in self.folder.live()])
        except PySparkException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise LandingError(self.folder.root, "has lost files") from error
            raise
