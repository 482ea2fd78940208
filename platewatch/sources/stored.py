"""Parquet tables published by jobs. Writes are atomic, so readers never see partial results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators.dedupe import keep_first
from platewatch.schemas import PRIMARY_KEY, PUBLISHED_COLUMNS, to_ddl
from platewatch.sources.commits import (
    Commit,
    CommitFolder,
    TableKindError,
    get_active_commits,
    get_next_commit_number,
    read_table_kind,
)
from platewatch.sources.folders import HadoopFolder

ROW_POSITION = "_place"

_ROW_POSITION_SQL = f"struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS number) AS {ROW_POSITION}"
_BUCKETS_PER_PARTITION = 16
# Number of layers that are compacted into one.
_FAN_IN = 8
_UPSERT = "upsert-"
_CHECKED = "checked"
_ACCEPTED = "reason=accepted"


def repartition_for_write(df: DataFrame, partition_col: str, row_key: str) -> DataFrame:
    """Repartition for a partitioned write, avoiding both small files and a single writer task per partition.

    Each partition is hashed into buckets by the unique ``row_key``. Spark then coalesces small buckets and splits
    large ones.
    """
    bucketed_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(row_key), F.lit(_BUCKETS_PER_PARTITION))
    )
    return bucketed_df.hint("rebalance", partition_col, "_lane").drop("_lane")


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION`` to a Parquet scan: a struct of the file path hash (``file``) and row index (``number``)."""
    return scan_df.selectExpr("*", _ROW_POSITION_SQL)


def _files(commit: Commit) -> str:
    """Return a commit's data path. A validated commit also stores its rejected rows, in sibling partitions."""
    return f"{commit.path}/{_ACCEPTED}" if commit.label == _CHECKED else commit.path


class StoredTable:
    """A table that supports full overwrites and merge-on-read upserts, stored as layers over a base version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = CommitFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.folder.history())

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to this snapshot even if the table is replaced."""
        base, *layers = self.folder.published()
        return (
            self.spark.sql(self._select([base, *layers]))
            if layers
            else self.spark.read.parquet(_files(base))
        )

    def read_with_places(self) -> DataFrame:
        """Read the current version, adding each row's ``ROW_POSITION`` in the table's files."""
        base, *layers = self.folder.published()
        if not layers:
            return with_row_positions(self.spark.read.parquet(_files(base)))
        return self.spark.sql(self._select([base, *layers], f"*, {_ROW_POSITION_SQL}"))

    def replace(
        self, df: DataFrame, *, partition_by: Sequence[str] = (), label: str = "write"
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from this table, and return the stored rows."""
        with self.folder.replace(label) as path:
            df.write.partitionBy(*partition_by).parquet(path)
            stored_df = (
                self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            )
            if partition_by and not stored_df.inputFiles():
                # An empty partitioned write creates no data files, so write one for readers to infer the schema from.
                stored_df.write.mode("append").parquet(path)
        return stored_df

    def replace_checked(
        self, validated_df: DataFrame, quarantine: StoredTable
    ) -> DataFrame:
        """Write rows once, partitioned by ``reason``. Quarantine rejected rows, then publish the accepted partition."""
        with self.folder.replace(_CHECKED) as path:
            validated_df.fillna("accepted", ["reason"]).write.partitionBy(
                "reason"
            ).parquet(path)
            stored_df = self.spark.read.schema(validated_df.schema).parquet(path)
            quarantine.replace(stored_df.where(F.col("reason") != "accepted"))
            if _ACCEPTED not in HadoopFolder(self.spark, path).names():
                stored_df.drop("reason").limit(0).write.parquet(f"{path}/{_ACCEPTED}")
        return self.spark.read.schema(validated_df.drop("reason").schema).parquet(
            f"{path}/{_ACCEPTED}"
        )

    def upsert(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Upsert a batch that is unique on ``key``, and return the stored batch.

        Only the batch is written. Readers anti-join older files against its keys, and every eighth batch compacts the
        layers into one. Once they make up much of the table, ``replace(read())`` restores read performance.
        """
        base, *layers = self.folder.published()
        if any(layer.label != _UPSERT + key for layer in layers):
            raise ValueError(
                f"Earlier batches were merged into {self.folder.root} by another key than {key}"
            )
        schema = self.spark.read.parquet(_files(base)).schema
        if len(layers) >= _FAN_IN:
            with self.folder.commit(
                _UPSERT + key, replaces_from=base.number + 1
            ) as path:
                self.spark.sql(self._select(layers)).write.parquet(path)
        with self.folder.commit(_UPSERT + key) as path:
            batch_df.select(*schema.names).to(schema).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def expose_as(self, view_name: str) -> None:
        """Create or replace a catalog view over the current version, giving SQL users a stable name."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {self._select(self.folder.published())}"
        )

    def _select(self, commits: Sequence[Commit], columns: str = "*") -> str:
        """Build SQL that unions the commits, excluding rows whose key appears in a later commit."""
        if not all(layer.label.startswith(_UPSERT) for layer in commits[1:]):
            raise TableKindError(
                f"The layers of {self.folder.root} belong to another kind of table"
            )
        sources = [
            f"parquet.`{_files(commit).replace('`', '``')}`" for commit in commits
        ]
        selects = [f"SELECT {columns} FROM {sources[-1]}"]
        key = commits[-1].label.removeprefix(_UPSERT)
        for index, older in enumerate(sources[:-1], start=1):
            newer_keys = " UNION ALL ".join(
                f"SELECT `{key}` AS _newer FROM {newer}" for newer in sources[index:]
            )
            selects.append(
                f"SELECT {columns} FROM {older} ANTI JOIN ({newer_keys}) ON `{key}` = _newer"
            )
        return " UNION ALL ".join(selects)


class TableSet:
    """A set of named tables replaced in one atomic commit, so readers never mix results from two runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = CommitFolder(spark, path, "set")

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables, all from the same version."""
        version = self.folder.current()
        return {name: self.spark.read.parquet(f"{version}/{name}") for name in names}

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables concurrently, each to its own subfolder, and return the stored tables."""
        with self.folder.replace() as version, ThreadPoolExecutor(len(tables)) as pool:
            with_session = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(with_session(df.write.parquet), f"{version}/{name}")
                for name, df in tables.items()
            ]
            for future in futures:
                future.result()
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{version}/{name}")
            for name, df in tables.items()
        }


def inspection_year() -> Column:
    """Return an inspection's partition value: its calendar year, or 0 if the date is null."""
    return F.coalesce(F.year("inspection_date"), F.lit(0))


class YearlyTable:
    """Published inspections partitioned by year. Each partition can be overwritten independently."""

    _SCHEMA = to_ddl({**PUBLISHED_COLUMNS, "year": "int"})

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = CommitFolder(spark, path, "yearly")

    def replace(self, inspections_df: DataFrame) -> None:
        """Overwrite all year partitions."""
        with self.folder.replace() as path:
            self._write(inspections_df, path)

    def replace_year(self, inspections_df: DataFrame, year: int) -> None:
        """Overwrite one year's partition with its rows in ``inspections_df``, leaving other partitions untouched."""
        if not self.folder.history():
            raise FileNotFoundError(
                f"{self.folder.root} holds no table in which to replace a year"
            )
        with self.folder.commit(label=str(year)) as path:
            self._write(inspections_df.where(inspection_year() == year), path)

    def read(self, after: date | None = None) -> DataFrame:
        """Read inspections with their ``year``. ``after`` filters to later dates and prunes earlier partitions."""
        commits = self.folder.published()
        overwrites = {int(commit.label): commit.path for commit in commits[1:]}
        unchanged_df = self._scan(commits[0].path).where(
            ~F.col("year").isin(list(overwrites))
        )
        df = reduce(
            DataFrame.unionByName, map(self._scan, overwrites.values()), unchanged_df
        )
        return (
            df.where((F.col("year") >= after.year) & (F.col("inspection_date") > after))
            if after
            else df
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(path)

    @staticmethod
    def _write(inspections_df: DataFrame, path: str) -> None:
        df = inspections_df.select(*PUBLISHED_COLUMNS, inspection_year().alias("year"))
        repartition_for_write(df, "year", PRIMARY_KEY).write.partitionBy(
            "year"
        ).parquet(path)


class MergedTable:
    """A merge-on-read table that ingests batches without a full rewrite for each one.

    ``combine`` reduces rows from several batches to the final table rows, and must be associative. Each batch is
    stored as a layer and combined with the others at read time. Compaction is tiered: every eighth batch compacts
    the last eight into one layer, every 64th the last 64, and so on. Both the layer count and the write
    amplification grow logarithmically with the number of batches.

    Rows matching ``hidden`` are tombstones: they supersede other rows and are excluded from the table. With
    ``expire``, they apply only to earlier batches and are dropped by a full compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        *,
        hidden: Column | None = None,
        expire: bool = False,
        kind: str = "merged",
    ):
        self.spark = spark
        self.folder = CommitFolder(spark, path, kind)
        self.combine = combine
        self.visible = F.lit(True) if hidden is None else ~hidden
        self.expire = expire

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has already been merged."""
        return self.folder.has(f"batch-{batch_id}")

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch whose own rows are already combined. Idempotent per batch id."""
        history = self.folder.history()
        label = f"batch-{batch_id}"
        if any(commit.label == label for commit in history):
            return
        commit_number = get_next_commit_number(history)
        span = 1
        while commit_number % (span * _FAN_IN) == 0:
            span *= _FAN_IN
        compact_from = commit_number - span + 1
        paths_to_compact = [
            commit.path
            for commit in get_active_commits(history)
            if commit.number >= compact_from
        ]
        if paths_to_compact:
            batch_df = self.combine(
                batch_df.unionByName(
                    batch_df.sparkSession.read.parquet(*paths_to_compact)
                )
            )
        if self.expire and compact_from == 1:
            batch_df = batch_df.where(self.visible)
        with self.folder.commit(
            label, replaces_from=compact_from, after=history
        ) as path:
            batch_df.write.parquet(path)

    def layers(self) -> DataFrame:
        """Read the uncombined rows of all layers, for callers that filter before combining."""
        return self.spark.read.parquet(
            *(commit.path for commit in self.folder.published())
        )

    def read(self) -> DataFrame:
        """Read the combined result of all batches merged so far."""
        paths = [commit.path for commit in self.folder.published()]
        df = self.spark.read.parquet(*paths)
        return (self.combine(df) if len(paths) > 1 else df).where(self.visible)


def delivery_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of each inspection's first delivery, in the published schema.

    A first delivery with a rejection ``reason`` acts as a tombstone that suppresses all later duplicates.
    """
    deduplicate = partial(keep_first, keys=[PRIMARY_KEY], order=["source_seq"])
    return MergedTable(
        spark, path, deduplicate, hidden=F.isnotnull("reason"), kind="deliveries"
    )


def read_inspections(spark: SparkSession, path: str) -> DataFrame:
    """Read the full published table, whichever job wrote it. Raises ``TableKindError`` for other table kinds."""
    table_factory = {"yearly": YearlyTable, "deliveries": delivery_table}.get(
        read_table_kind(spark, path), StoredTable
    )
    return table_factory(spark, path).read().select(*PUBLISHED_COLUMNS)
