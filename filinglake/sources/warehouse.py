"""Read and write a warehouse of Parquet tables stored at ``root/namespace/table``.

The files are the source of truth, so a new session can resume with or without a metastore.
Writes other than ``append`` are idempotent, so a failed job can simply be rerun. Tables are only
replaced through Spark's dynamic partition overwrite, which stages the new files and commits them
once all are complete, so a failed write leaves the existing data intact.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from filinglake.functions.periods import quarter_label
from filinglake.schemas import COLUMN_TYPES, QUARTER_COLUMN, to_ddl
from filinglake.scratch import new_scratch_path
from filinglake.session import SharedSettings, create_empty_df, run_concurrently
from filinglake.sizing import MIB, STORED_BYTES_PER_PARTITION, get_max_split_bytes
from filinglake.sources.catalog import Catalog
from filinglake.sources.storage import Storage
from filinglake.sources.tables import LOAD_ID, REWRITABLE_TABLES, TYPED, Table

# Sanity limit of 1,000 years of releases. More distinct values mean the column holds bad data.
MAX_QUARTERS = 4_000

# Characters that Spark escapes as %XX in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")

# Unpartitioned tables are stored in this single partition so that dynamic overwrite applies too.
EDITION, CURRENT = "table_edition", "current"

# By default Spark sorts a task's rows by partition before writing. With concurrent writers, a task
# only buffers one row group per open file, and falls back to sorting beyond this many partitions.
OPEN_FILES_PER_TASK = 32
ROW_GROUP_BYTES = 8 * MIB
_CONCURRENT_WRITER_SETTINGS = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
)

# A default-sized input split decompresses to gigabytes of figures, too much for the fallback sort.
_SMALL_SPLIT_SETTINGS = SharedSettings(
    {"spark.sql.files.maxPartitionBytes": str(STORED_BYTES_PER_PARTITION)}
)

STATISTICS_OPTION = "parquet.column.statistics.enabled"

# Maps partition columns to the values to select. Omitted columns are not filtered.
PartitionFilter = Mapping[str, Collection[str]]


class MissingTableError(LookupError):
    """Raised when a table is read before any job has written it."""


class PartitionOverwrite(NamedTuple):
    """Replacement rows for a set of top-level partitions of a table."""

    table: Table
    rows: DataFrame
    partitions: Collection[str]


def collect_quarters(df: DataFrame) -> list[str]:
    """Collect the distinct release quarters in the DataFrame, in ascending order."""
    quarter_rows = (
        df.select(QUARTER_COLUMN)
        .distinct()
        .orderBy(QUARTER_COLUMN)
        .take(MAX_QUARTERS + 1)
    )
    if len(quarter_rows) > MAX_QUARTERS:
        raise ValueError(
            f"{QUARTER_COLUMN} has more than {MAX_QUARTERS} distinct values"
        )
    return [row[QUARTER_COLUMN] for row in quarter_rows]


class Warehouse:
    """Reads and writes the tables defined in :mod:`filinglake.sources.tables`.

    ``catalog_prefix`` is prepended to database names so that several warehouses can share a
    catalog. Warehouses with the same ``catalog_root`` instead reuse the same databases, one at a
    time. DataFrames returned by write methods are read back from the written files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_prefix: str = "",
        catalog_root: str | None = None,
    ):
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root)
        self.catalog = Catalog(
            spark, self.storage.qualified(catalog_root or root), catalog_prefix
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory with a unique catalog prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        relative_path = table.folder or table.name
        if not table.partition_by and "=" not in relative_path:
            relative_path += f"/{EDITION}={CURRENT}"
        return f"{self.root}/{table.namespace}/{relative_path}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self.storage.any_entry(self.path(table)) is not None

    def has_partitions(self, table: Table, partition_filter: PartitionFilter) -> bool:
        """Return whether any partition matching the filter exists."""
        return bool(self._folders(table, partition_filter))

    def read(self, table: Table, schema: StructType | None = None) -> DataFrame:
        """Read a table. Without ``schema``, the result includes the columns from all loads."""
        if not self.exists(table):
            raise MissingTableError(
                f"The table {table.name} has not been built in {self.root}"
            )
        return self._read(table, [self.path(table)], schema)

    def read_partitions(
        self,
        table: Table,
        partition_filter: PartitionFilter,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the partitions matching the filter without listing files in the others."""
        if paths := self._folders(table, partition_filter):
            return self._read(table, paths, schema)
        return create_empty_df(
            self.spark, _build_storage_schema(table, schema or self.read(table).schema)
        )

    def read_quarter(
        self, table: Table, year: int, quarter: int, schema: StructType | None = None
    ) -> DataFrame:
        """Read one release from a table partitioned by quarter."""
        return self.read_partitions(
            table, {QUARTER_COLUMN: [quarter_label(year, quarter)]}, schema
        )

    def read_typed(self, *kinds: str) -> list[DataFrame]:
        """Read the typed tables of the given kinds (e.g. ``"num"``, ``"pre"``) in argument order."""
        schemas = {
            kind: StructType.fromDDL(to_ddl(COLUMN_TYPES[kind])) for kind in kinds
        }
        return [self.read(TYPED[kind], schemas[kind]) for kind in kinds]

    def publish(self, table: Table, schema: StructType | None = None) -> None:
        """Register the table in the catalog, or update its existing entry."""
        schema = schema or self.read(table).schema
        self.catalog.register(table, self.path(table), schema, table.partition_by)

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            placeholder = "".join(f"/{column}=none" for column in table.partition_by)
            self._empty_folder(table, schema, self.path(table) + placeholder)

    def rebuild(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table."""
        self._replace_folders(table, df, self._folders(table, {}))
        return self.read(table, df.schema)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. Unlike the other writes, this is not idempotent."""
        df.write.mode("append").partitionBy(*table.partition_by).parquet(
            self.path(table)
        )

    def write_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the leaf partitions that have rows in ``df``."""
        self._overwrite(table, df)
        self.create(table, df.schema)

    def add_load(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Write rows to the ``load_id`` partition, so a retry overwrites instead of duplicating."""
        self.write_partitions(table, df.withColumn(LOAD_ID, lit(load_id)))
        return self.read_partitions(table, {LOAD_ID: [load_id]}, df.schema)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Overwrite the given top-level partitions, usually quarters, and keep the others.

        Listed partitions with no rows in ``df`` are truncated.
        """
        partition_filter = {table.partition_by[0]: partitions}
        self._replace_folders(table, df, self._folders(table, partition_filter))
        return self.read_partitions(table, partition_filter, df.schema)

    def rewrite(self, overwrites: Sequence[PartitionOverwrite]) -> None:
        """Like :meth:`replace`, for several tables whose new rows derive from their current data.

        All rows are staged first, so a failure during staging leaves every table unchanged.
        After a later failure, call :meth:`recover` to complete the rewrite before any other write.
        """

        def stage_rows(overwrite: PartitionOverwrite) -> None:
            overwrite.rows.write.mode("overwrite").parquet(
                self._pending(overwrite.table.name)
            )

        run_concurrently(
            self.spark, (partial(stage_rows, overwrite) for overwrite in overwrites)
        )
        manifest = {
            overwrite.table.name: sorted(overwrite.partitions)
            for overwrite in overwrites
        }
        self.storage.write_marker(self._pending("todo"), json.dumps(manifest))
        self.recover()

    def recover(self) -> None:
        """Complete the last :meth:`rewrite` if it was interrupted."""

        def commit_table(table_name: str, partitions: list[str]) -> None:
            self.replace(
                REWRITABLE_TABLES[table_name],
                self.spark.read.parquet(self._pending(table_name)),
                partitions,
            )

        if manifest := self.storage.read_marker(self._pending("todo")):
            run_concurrently(
                self.spark,
                (
                    partial(commit_table, *entry)
                    for entry in json.loads(manifest).items()
                ),
            )
            self.storage.write_marker(self._pending("todo"))

    def _pending(self, name: str) -> str:
        return f"{self.root}/_pending/{name}"

    def _read(
        self, table: Table, paths: list[str], schema: StructType | None
    ) -> DataFrame:
        reader = self.spark.read.options(
            basePath=self.path(table), mergeSchema=table.is_evolving
        )
        schema = schema or reader.parquet(*paths).schema
        return reader.schema(_build_storage_schema(table, schema)).parquet(*paths)

    def _replace_folders(self, table: Table, df: DataFrame, paths: list[str]) -> None:
        """Dynamic overwrite skips partitions that receive no rows. To detect and truncate them,
        track one existing file per partition: if it survives the write, the partition is stale.
        """
        sentinel_files = {path: self.storage.any_entry(path) for path in paths}
        self.write_partitions(table, df)
        stale_paths = [
            path
            for path, file in sentinel_files.items()
            if file and self.storage.exists(file)
        ]
        truncate = partial(self._empty_folder, table, df.schema)
        run_concurrently(self.spark, (partial(truncate, path) for path in stale_paths))

    def _overwrite(self, table: Table, df: DataFrame) -> None:
        path = self.path(table)
        partition_columns = table.partition_by
        if not partition_columns:
            path, _, partition = path.rpartition("/")
            column, value = partition.split("=")
            if column in map(str.lower, df.columns):
                raise ValueError(
                    f"The table {table.name} cannot have a column named {column}"
                )
            if not self.storage.exists(self.path(table)):
                self._write_new(table, df)
                return
            df = df.withColumn(column, lit(value))
            partition_columns = [column]
        writer = (
            _create_writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        with ExitStack() as stack:
            if table.partition_by and not table.has_long_rows:
                stack.enter_context(
                    _CONCURRENT_WRITER_SETTINGS.applied(df.sparkSession)
                )
                if get_max_split_bytes(df.sparkSession) >= STORED_BYTES_PER_PARTITION:
                    stack.enter_context(_SMALL_SPLIT_SETTINGS.applied(df.sparkSession))
                writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.partitionBy(*partition_columns).parquet(path)

    def _write_new(self, table: Table, df: DataFrame) -> None:
        """Write a new table to a staging path and move it into place once complete. This avoids
        dynamic overwrite, which copies every row to drop the partition column.
        """
        staging_path = self._pending(f"{table.name}-{uuid.uuid4().hex}")
        _create_writer(table, df).parquet(staging_path)
        self.storage.make_folder(self.path(table).rpartition("/")[0])
        self.storage.move(staging_path, self.path(table))

    def _folders(self, table: Table, partition_filter: PartitionFilter) -> list[str]:
        """List the existing leaf partition directories that match the filter."""

        def list_child_partitions(path: str, column: str) -> list[str]:
            if column not in partition_filter:
                return [f"{path}/{name}" for name in self.storage.subfolders(path)]
            candidates = sorted(
                {
                    f"{path}/{column}={_escape_partition_value(value)}"
                    for value in partition_filter[column]
                }
            )
            return list(filter(self.storage.exists, candidates))

        paths = [self.path(table)]
        for column in table.partition_by:
            paths = [
                child for path in paths for child in list_child_partitions(path, column)
            ]
        return paths

    def _empty_folder(self, table: Table, schema: StructType, path: str) -> None:
        empty_df = create_empty_df(self.spark, schema).drop(*table.partition_by)
        empty_df.write.mode("overwrite").parquet(path)


def _create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    options = {f"{STATISTICS_OPTION}#{column}": True for column in table.statistics_for}
    if table.statistics_for:
        options |= {STATISTICS_OPTION: False, "parquet.size.statistics.enabled": False}
    if table.compression:
        options["compression"] = table.compression
    return df.write.options(**options)


def _build_storage_schema(table: Table, schema: StructType) -> StructType:
    """Return the schema with partition columns last, typed as strings regardless of their values."""
    fields = [field for field in schema if field.name not in table.partition_by]
    return StructType(
        fields + [StructField(name, StringType()) for name in table.partition_by]
    )


def _escape_partition_value(value: str) -> str:
    return PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
