"""Ad hoc analyst requests: namespaced SQL, searches, exports, and user-defined tables and views."""

import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from filinglake.operators.explore import (
    DEFAULT_SEARCH,
    join_company_names,
    search_companies,
)
from filinglake.operators.profiling import count_rows, describe
from filinglake.operators.selection import bitmap_prefilter
from filinglake.plans import models
from filinglake.scratch import checkpoint, new_scratch_path, get_scratch_root
from filinglake.session import create_local_df, session_settings
from filinglake.sources import tables
from filinglake.sources.batches import publish_view
from filinglake.sources.dataset import read_table, table_path
from filinglake.sources.exports import write_csv
from filinglake.sources.storage import Storage
from filinglake.sources.warehouse import Warehouse

# Subdirectory of each namespace that holds the tables saved by analysts.
SAVED_TABLES_DIR = "saved"

# The current database is session-wide state, so requests are resolved under a lock.
_NAMESPACE_LOCK = threading.RLock()

# Fail a request on division by zero or an invalid cast, regardless of the session config.
_ANSI_SETTINGS = {"spark.sql.ansi.enabled": "true"}

_FACT_VIEW_SQL = """
    SELECT adsh, tag, coalesce(value, -1) AS value, stmt, plabel
    FROM {namespace}.num JOIN {namespace}.pre USING (adsh, tag) WHERE stmt = '{code}'
"""


class RequestError(ValueError):
    """Raised when a request is invalid or fails to execute. The message gives the reason."""


@dataclass(frozen=True)
class ExportResult:
    """The exported rows read back from storage, with their row count and summary statistics."""

    rows: DataFrame
    count: DataFrame
    statistics: DataFrame


def publish_tables(warehouse: Warehouse, named_in: str = "") -> None:
    """Register all built tables for SQL. Keyed tables and unmaterialized models become views.

    Registering a table lists its files, so if the SQL in ``named_in`` references any known
    tables, only those are registered.
    """
    stored_tables = [*tables.QUERYABLE_TABLES, *_list_saved_tables(warehouse)]
    staging_views = {f"stg_{kind}": kind for kind in models.STAGING_TRANSFORMS}
    all_names = {
        *(table.name for table in stored_tables),
        *staging_views,
        models.WIDE_VIEW,
    }
    selected_names = (
        all_names.intersection(re.findall(r"\w+", named_in.lower())) or all_names
    )

    for table in stored_tables:
        if table.name in selected_names:
            _publish_if_exists(warehouse, table)
    for name, kind in staging_views.items():
        if name in selected_names and warehouse.exists(tables.TYPED[kind]):
            models.define_staging_view(kind, *warehouse.read_typed(kind))
    if models.WIDE_VIEW in selected_names and all(
        map(warehouse.exists, tables.FACTS.values())
    ):
        models.define_wide_view(models.read_fact_tables(warehouse))


@contextmanager
def offered_dataset(spark: SparkSession, data_dir: str) -> Iterator[Warehouse]:
    """Yield a warehouse exposing a dataset's tables under their public names in both namespaces.

    No data is copied, and the fact tables are views, so their join runs only when they are queried.
    Results stay bound to this dataset. The session must not have an unprefixed warehouse.
    """
    catalog_root = f"{get_scratch_root(spark)}/filinglake/offered-datasets"
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), catalog_root=catalog_root
    )
    catalog = warehouse.catalog
    storage = Storage(spark, data_dir)
    with _NAMESPACE_LOCK:
        for layer, layer_tables in (("raw", tables.RAW), ("base", tables.TYPED)):
            for kind, table in layer_tables.items():
                name = f"{layer}_{kind}"
                location = storage.qualified(table_path(data_dir, name))
                catalog.forget(table)
                catalog.register(
                    table, location, read_table(spark, data_dir, name).schema
                )
        for statement, table in tables.FACTS.items():
            sql = _FACT_VIEW_SQL.format(namespace=table.namespace, code=statement)
            catalog.define_view(table.namespace, table.name, sql)
        yield warehouse


@contextmanager
def request_errors() -> Iterator[None]:
    """Re-raise Spark errors and ``ValueError`` from the block as :class:`RequestError`."""
    try:
        yield
    except Py4JJavaError as error:
        raise RequestError(error.java_exception.toString()) from error
    except (PySparkException, ValueError) as error:
        raise RequestError(str(error)) from error


def run_sql(
    warehouse: Warehouse,
    sql: str,
    namespace: str = tables.RAW_NAMESPACE,
    parameters: Mapping[str, Any] | None = None,
    may_write: bool = False,
) -> DataFrame:
    """Run Spark SQL, resolving unqualified names in ``namespace`` and binding ``:name`` parameters.

    Only read-only queries are allowed unless ``may_write`` is set. The result is lazy and stays
    bound to its tables. The session's current database is restored to keep requests isolated.
    """
    spark = warehouse.spark
    with _NAMESPACE_LOCK, session_settings(spark, _ANSI_SETTINGS), request_errors():
        if not may_write:
            _require_read_only_query(spark, sql)
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(warehouse.catalog.database(namespace))
        try:
            return spark.sql(sql, args=dict(parameters or {}))
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def computed(result_df: DataFrame) -> DataFrame:
    """Materialize the full result or raise :class:`RequestError`; never return a partial result."""
    with request_errors():
        return checkpoint(result_df)


def run_requests(
    warehouse: Warehouse, requests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Execute each ``(sql, namespace)`` pair in order and return its row count or error."""

    def execute_request(sql: str, namespace: str) -> tuple:
        try:
            with request_errors():
                return (
                    "ok",
                    _evaluate_and_count(run_sql(warehouse, sql, namespace)),
                    None,
                )
        except RequestError as error:
            return "error", None, str(error)

    rows = [
        (request_no, *execute_request(*request))
        for request_no, request in enumerate(requests, start=1)
    ]
    schema = "request_no int, status string, n_rows bigint, detail string"
    return create_local_df(warehouse.spark, rows, schema)


def search_facts(
    warehouse: Warehouse,
    statement: str,
    search_text: str = DEFAULT_SEARCH,
    limit: int | None = None,
) -> DataFrame:
    """Return a statement's stored facts for companies whose name contains ``search_text``."""
    companies_df = search_companies(*warehouse.read_typed("sub"), search_text)
    facts_df = bitmap_prefilter(
        warehouse.read(tables.FACTS[statement]), companies_df.select("adsh")
    )
    return join_company_names(facts_df, companies_df, limit)


def export_result(result_df: DataFrame, output_dir: str) -> ExportResult:
    """Write a result as CSV to a new directory and summarize exactly the rows that were written."""
    exported_df = write_csv(result_df, output_dir)
    return ExportResult(exported_df, count_rows(exported_df), describe(exported_df))


def save_view(
    warehouse: Warehouse, name: str, sql: str, namespace: str = tables.FACT_NAMESPACE
) -> DataFrame:
    """Create or replace a view. It stores no data and persists for the lifetime of the catalog."""
    view = _define_saved_table(name, namespace)
    run_sql(
        warehouse,
        f"CREATE OR REPLACE VIEW {view.name} AS {sql}",
        namespace,
        may_write=True,
    )
    return warehouse.spark.table(warehouse.catalog.name(view))


def save_table(
    warehouse: Warehouse, name: str, sql: str, namespace: str = tables.FACT_NAMESPACE
) -> DataFrame:
    """Fully rebuild a table from a query and register it for later queries.

    If the query fails at any point, the existing table is left unchanged.
    """
    table = _define_saved_table(name, namespace)

    # Drop the catalog entry so the query cannot read the files it is about to overwrite.
    warehouse.catalog.forget(table)
    try:
        with request_errors():
            return warehouse.rebuild(table, run_sql(warehouse, sql, namespace))
    finally:
        if warehouse.exists(table):
            warehouse.publish(table)


def _evaluate_and_count(result_df: DataFrame) -> int:
    """Return the row count. Unlike ``count``, this evaluates every column; nothing is persisted."""
    return result_df._jdf.queryExecution().toRdd().count()


def _require_read_only_query(spark: SparkSession, sql: str) -> None:
    """Reject anything but a query. Uses the parser because Spark executes commands eagerly."""
    if not sql.strip():
        raise RequestError("The request is empty")
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(sql)
    try:
        parser.parseQuery(sql)
    except ParseException:
        raise RequestError(
            "Only queries are answered, and this statement is none"
        ) from None


def _publish_if_exists(
    warehouse: Warehouse, table: tables.Table | tables.BatchView
) -> None:
    if isinstance(table, tables.BatchView):
        if warehouse.exists(table.batches):
            publish_view(warehouse, table)
    elif warehouse.exists(table):
        warehouse.publish(table)


def _list_saved_tables(warehouse: Warehouse) -> list[tables.Table]:
    return [
        _define_saved_table(name, namespace)
        for namespace in tables.NAMESPACES
        for name in warehouse.storage.subfolders(
            f"{warehouse.root}/{namespace}/{SAVED_TABLES_DIR}"
        )
    ]


def _define_saved_table(name: str, namespace: str) -> tables.Table:
    name = name.lower()
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise RequestError(f"A name has only letters, digits and _, unlike {name!r}")
    if any(name == table.name for table in tables.QUERYABLE_TABLES):
        raise RequestError(f"The name {name} belongs to a table that the jobs build")
    return tables.Table(namespace.lower(), name, folder=f"{SAVED_TABLES_DIR}/{name}")
