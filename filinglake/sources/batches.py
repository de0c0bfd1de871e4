"""Tables partitioned by batch, and the SQL views that expose their current rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filinglake.session import create_empty_df
from filinglake.sources.tables import BATCH, BatchView, format_batch_partition
from filinglake.sources.warehouse import Warehouse


def reset_batches(warehouse: Warehouse, view: BatchView, rows: DataFrame) -> DataFrame:
    """Overwrite all batches with ``rows`` as batch 0 and return the stored rows."""
    return warehouse.rebuild(view.batches, _with_batch_label(view, rows, 0)).drop(BATCH)


def write_batch(
    warehouse: Warehouse, view: BatchView, rows: DataFrame, number: int
) -> DataFrame:
    """Write one batch partition, overwriting any previous attempt, and return the stored rows."""
    batch_df = _with_batch_label(view, rows, number)
    return warehouse.replace(
        view.batches, batch_df, [format_batch_partition(number)]
    ).drop(BATCH)


def next_batch_number(warehouse: Warehouse, view: BatchView) -> int:
    """Return the next batch number, starting at 1 because 0 is reserved for a full refresh."""
    partition_dirs = warehouse.storage.subfolders(warehouse.path(view.batches))
    labels = [
        partition_dir.removeprefix(f"{BATCH}=") for partition_dir in partition_dirs
    ]
    return max((int(label) for label in labels if label.isdigit()), default=0) + 1


def read_current(warehouse: Warehouse, view: BatchView) -> DataFrame:
    """Read a view's current rows. The result is empty until the first batch is written."""

    def read_batches(source: BatchView) -> DataFrame:
        if not warehouse.exists(source.batches):
            return create_empty_df(warehouse.spark, _batch_schema(source))
        return warehouse.read(source.batches, _batch_schema(source))

    source_dfs = {
        alias: read_batches(source) for alias, source in _source_views(view).items()
    }
    return warehouse.spark.sql(view.sql, **source_dfs)


def publish_view(warehouse: Warehouse, view: BatchView) -> None:
    """Register a view and its underlying tables in the catalog, for any SQL client to query."""
    sources = _source_views(view)
    for source in sources.values():
        warehouse.create(source.batches, _batch_schema(source))
        warehouse.publish(source.batches, _batch_schema(source))
    table_names = {
        alias: warehouse.catalog.name(source.batches)
        for alias, source in sources.items()
    }
    warehouse.catalog.define_view(
        view.namespace, view.name, view.sql.format(**table_names)
    )


def _source_views(view: BatchView) -> dict[str, BatchView]:
    return {"batches": view, "index": view.index} if view.index else {"batches": view}


def _batch_schema(view: BatchView) -> StructType:
    return StructType.fromDDL(f"{view.columns}, {BATCH} string")


def _with_batch_label(view: BatchView, rows: DataFrame, number: int) -> DataFrame:
    return rows.withColumn(BATCH, lit(format_batch_partition(number))).select(
        _batch_schema(view).names
    )
