"""Registers warehouse directories as external tables, so that they can be queried by name."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from filinglake.schemas import to_ddl
from filinglake.sources.tables import NAMESPACES, Table


class Catalog:
    """Manages the warehouse's entries in the session catalog. Never modifies data files."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"A catalog prefix has only a-z, 0-9 and _, unlike {prefix!r}"
            )
        self._spark = spark
        self._root = root
        self._prefix = prefix

    def database(self, namespace: str) -> str:
        """Return the name of a namespace's database, creating it if needed. Case-insensitive."""
        namespace = namespace.lower()
        if namespace not in NAMESPACES:
            raise ValueError(
                f"Unknown namespace {namespace!r}; use {' or '.join(NAMESPACES)}"
            )
        name = self._prefix + namespace
        location = f"{self._root}/{namespace}"
        if not self._spark.catalog.databaseExists(name):
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
            )
        actual_location = self._spark.catalog.getDatabase(name).locationUri
        if location not in (actual_location, unquote(actual_location)):
            raise ValueError(
                f"Database {name} belongs to {actual_location}; choose another catalog prefix"
            )
        return name

    def name(self, table: Table) -> str:
        """Return the qualified name of a table."""
        return f"{self.database(table.namespace)}.{table.name}"

    def register(
        self,
        table: Table,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an external Parquet table at ``location``, or add new columns if it exists."""
        name = self.name(table)
        if self._spark.catalog.tableExists(name):
            existing_columns = self._spark.table(name).columns
            if new_fields := [
                field for field in schema if field.name not in existing_columns
            ]:
                self._spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})"
                )
            self._spark.catalog.refreshTable(name)
        else:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema.fields)}) "
                f"USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
            )
        if partition_by:
            self._spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")

    def define_view(self, namespace: str, name: str, sql: str) -> None:
        """Create or replace a non-materialized view."""
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.database(namespace)}.{name} AS {sql}"
        )

    def forget(self, table: Table) -> None:
        """Drop an external table from the catalog, leaving its data files in place."""
        name = self.name(table)
        catalog = self._spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists, and is not one of the warehouse's tables"
                )
            self._spark.sql(f"DROP TABLE {name}")


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return to_ddl({field.name: field.dataType.simpleString() for field in fields})


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
