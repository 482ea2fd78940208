"""Date and ZIP filters that reports apply to the published table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.tables import read_published

ALL_ZIPS = "All"


@dataclass(frozen=True)
class Scope:
    """Filter for inspections strictly after a date, optionally limited to one ZIP (matched as stored)."""

    after: date = date(2012, 1, 1)
    zip: str = ALL_ZIPS

    def condition(self) -> Column:
        """Build the filter predicate from simple comparisons that Spark can push down to files or a database."""
        date_filter = F.col("inspection_date") > self.after
        if self.zip == ALL_ZIPS:
            return date_filter
        # A database may ignore case or trailing spaces, so recheck in Spark with a predicate that is not pushed down.
        return (
            date_filter
            & (F.col("zip") == self.zip)
            & F.array_contains(F.lit([self.zip]), F.col("zip"))
        )


def read_scoped(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Read the published inspections in ``data_dir``, filtered by ``scope``."""
    return read_published(spark, data_dir).where(scope.condition())
