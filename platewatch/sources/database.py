"""JDBC access to a copy of the published table in a relational database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.list_text import lists_as_text
from platewatch.operators.constraints import count_violations, length_rules
from platewatch.schemas import PRIMARY_KEY, PUBLISHED_COLUMNS
from platewatch.session import is_local
from platewatch.sources.tables import empty_table
from platewatch.sources.workspace import work_folder

DATABASE_URL_CONF = "spark.platewatch.jdbcUrl"

_MAX_APPEND_ATTEMPTS = 3
_MAX_ERROR_EXAMPLES = 10
_log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows would violate a table's primary key or length constraints."""


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL. In local mode, fall back to a new embedded Derby database."""
    url = spark.conf.get(DATABASE_URL_CONF, None)
    if url:
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_CONF} to a database that every executor can reach"
        )
    db_dir = spark._jvm.java.io.File(
        work_folder(spark, "database").removeprefix("file:")
    )
    db_dir.mkdirs()
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    return f"jdbc:derby:{db_dir}/data;create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the published schema and a primary key on the inspection ID.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` caps the number of tasks
    using the database concurrently. Arrays are stored as JSON strings unless ``native_lists`` is set. Columns in
    ``max_lengths`` are declared as ``VARCHAR`` of that length; other string columns are unbounded.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = "inspections"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    native_lists: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def recreate(self) -> None:
        """Drop the table if it exists, and create it empty."""
        self._create("overwrite")

    def check(self, inspections_df: DataFrame) -> None:
        """Raise ``ConstraintError`` on null or duplicate primary keys, or strings that exceed their column length."""
        counts_df = count_violations(
            inspections_df,
            PRIMARY_KEY,
            {"key_missing": F.isnull(PRIMARY_KEY), **length_rules(self.max_lengths)},
        )
        if violations := dict(counts_df.where(F.col("violations") > 0).collect()):
            raise ConstraintError(
                f"So many rows break the constraints of {self.name}: {violations}"
            )

    def reload(self, inspections_df: DataFrame) -> None:
        """Replace the table's contents with ``inspections_df``, creating the table if needed.

        Rows are loaded into a staging table and then copied over in a single transaction, so a failed load leaves
        the existing rows intact and the table keeps its indexes, grants and views. If ``max_lengths`` is set,
        length and primary key constraints are validated before anything is written.
        """
        if self.max_lengths:
            self.check(inspections_df)
        if not self._is_readable():
            self._create("errorifexists")
        staging = replace(
            self, name=f"{self.name}_{uuid.uuid4().hex[:8]}", max_lengths={}
        )
        staging._create("errorifexists")
        try:
            staging.append(inspections_df)
            columns = ", ".join(map(self._quoted, PUBLISHED_COLUMNS))
            select_list = ", ".join(map(self._staged_value, PUBLISHED_COLUMNS))
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {select_list} FROM {staging.name}"
            self._execute(f"DELETE FROM {self.name}", insert_sql)
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def append(self, inspections_df: DataFrame) -> None:
        """Append rows, matching columns by name. Raise ``ConstraintError`` if an ID exists with different values.

        Each task commits independently, so a task retried after executor loss may hit rows it already inserted.
        The primary key prevents duplicates, and the load is retried with only the missing rows.
        """
        source_df = pending_df = inspections_df.select(*PUBLISHED_COLUMNS)
        for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
            try:
                # Range-partition by key so writers do not contend for the same index pages.
                self._write(
                    pending_df.repartitionByRange(self.connections, PRIMARY_KEY),
                    "append",
                )
                return
            except (PySparkException, Py4JJavaError):
                if attempt == _MAX_APPEND_ATTEMPTS:
                    raise
                pending_df = self._lacking(source_df)
                _log.warning(
                    "Appending to %s stopped; going on with the rows it lacks",
                    self.name,
                )

    def _lacking(self, source_df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the table, after verifying that all others match their stored values."""
        row_struct = F.struct(*PUBLISHED_COLUMNS)
        target_df = self.read()
        conflicts_df = source_df.join(
            target_df.select(PRIMARY_KEY, row_struct.alias("stored")), PRIMARY_KEY
        ).where(F.col("stored") != row_struct)
        if conflicting_ids := [
            row[PRIMARY_KEY]
            for row in conflicts_df.select(PRIMARY_KEY).take(_MAX_ERROR_EXAMPLES)
        ]:
            raise ConstraintError(
                f"{self.name} already holds other rows with the ids {conflicting_ids}"
            )
        return source_df.join(target_df.select(PRIMARY_KEY), PRIMARY_KEY, "left_anti")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by primary key range."""
        key = self._quoted(PRIMARY_KEY)
        min_id, max_id = self.query(
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.name}"
        ).first()
        partition_options = {
            "partitionColumn": PRIMARY_KEY,
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        df = (
            self._reader()
            .options(
                dbtable=self.name, numPartitions=self.connections, **partition_options
            )
            .load()
        )
        if self.native_lists:
            return df
        array_columns = {
            name: dtype
            for name, dtype in PUBLISHED_COLUMNS.items()
            if dtype.startswith("array")
        }
        return df.withColumns(
            {
                name: F.from_json(name, dtype, {"mode": "FAILFAST"})
                for name, dtype in array_columns.items()
            }
        )

    def query(self, sql: str) -> DataFrame:
        """Push down a query in the database's SQL dialect. Uses a single connection, so it suits small results."""
        return self._reader().option("query", sql).load()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"fetchsize": "1000", **self.options}, url=self.url
        )

    def _is_readable(self) -> bool:
        try:
            return bool(self._reader().option("dbtable", self.name).load().columns)
        except (PySparkException, Py4JJavaError):
            return False

    def _create(self, mode: str) -> None:
        # Using a literal makes the column NOT NULL, as required for a primary key.
        empty_df = empty_table(self.spark, "published_inspections").withColumn(
            PRIMARY_KEY, F.lit(0).cast("bigint")
        )
        column_types = ", ".join(
            f"{name} VARCHAR({length})" for name, length in self.max_lengths.items()
        )
        self._write(
            empty_df,
            mode,
            **({"createTableColumnTypes": column_types} if column_types else {}),
        )
        self._execute(
            f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._quoted(PRIMARY_KEY)})"
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df if self.native_lists else lists_as_text(df)
        df.write.jdbc(self.url, self.name, mode, {**self.options, **options})

    def _staged_value(self, column: str) -> str:
        """Return the SQL expression that selects a column from the staging table.

        Some databases require a cast from unbounded text. Casts truncate silently, so the length allows for any encoding.
        """
        quoted_name = self._quoted(column)
        return (
            f"CAST({quoted_name} AS VARCHAR({4 * self.max_lengths[column]}))"
            if column in self.max_lengths
            else quoted_name
        )

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction, for operations that Spark's API does not support."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
