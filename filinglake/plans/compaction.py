"""Compact the small files that repeated loads leave in the raw tables.

Each quarter is rewritten to a temporary directory and verified against the original before the two
are swapped. A marker file is written first, so the next run can complete an interrupted swap. The
old files are kept under ``_compaction``; expire them once no query can still be reading them.
"""

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from filinglake.plans.loading import FULL_LOAD
from filinglake.schemas import QUARTER_COLUMN
from filinglake.session import run_concurrently
from filinglake.sizing import MIB, estimate_input_bytes
from filinglake.sources.tables import LOAD_ID, RAW, Table
from filinglake.sources.warehouse import Warehouse
from filinglake.streaming.jobs import find_uncommitted_loads

TARGET_BYTES = 128 * MIB

# Load ID for compacted rows. Their ``loaded_at`` still distinguishes the original loads.
COMPACTED = "compacted"


class CompactionError(RuntimeError):
    """Raised when the rewritten rows differ from the originals, which are left in place."""


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts for one quarter of one table, before and after compaction."""

    table_name: str
    quarter: str
    files_before: int
    files_after: int


def compact_raw_tables(
    warehouse: Warehouse, target_bytes: int = TARGET_BYTES
) -> list[CompactionResult]:
    """Rewrite each quarter whose average file size is below half the target size.

    A quarter is skipped if it has no new loads since its last compaction, or if the file stream
    has not yet committed one of its loads.
    """
    existing_tables = [
        table
        for table in RAW.values()
        if warehouse.storage.exists(warehouse.path(table))
    ]
    for table in existing_tables:
        for partition in warehouse.storage.subfolders(
            _compaction_dir(warehouse, table)
        ):
            _finish_swap(warehouse, table, partition)
    tasks = [
        partial(_compact_quarter, warehouse, table, partition, target_bytes)
        for table in existing_tables
        for partition in warehouse.storage.subfolders(warehouse.path(table))
    ]
    results = run_concurrently(warehouse.spark, tasks)
    for table in existing_tables:
        warehouse.publish(table)
    return results


def _compact_quarter(
    warehouse: Warehouse, table: Table, partition: str, target_bytes: int
) -> CompactionResult:
    quarter = unquote(partition.removeprefix(f"{QUARTER_COLUMN}="))
    rows = warehouse.read_partitions(table, {QUARTER_COLUMN: [quarter]}).drop(
        *table.partition_by
    )
    n_files = len(rows.inputFiles())
    n_bytes = estimate_input_bytes(rows)
    load_dirs = warehouse.storage.subfolders(f"{warehouse.path(table)}/{partition}")
    load_ids = [unquote(load_dir.removeprefix(f"{LOAD_ID}=")) for load_dir in load_dirs]
    has_small_files = n_files > 1 and n_bytes < n_files * target_bytes / 2
    if (
        not has_small_files
        or load_ids == [COMPACTED]
        or find_uncommitted_loads(warehouse, load_ids)
    ):
        return CompactionResult(table.name, quarter, n_files, n_files)

    work_dir = f"{_compaction_dir(warehouse, table)}/{partition}"
    attempt_id = uuid4().hex
    new_path = f"{work_dir}/{attempt_id}-new"
    rows.coalesce(max(1, round(n_bytes / target_bytes))).write.parquet(new_path)
    rewritten = warehouse.spark.read.schema(rows.schema).parquet(new_path)
    if _checksum(rewritten) != _checksum(rows):
        raise CompactionError(
            f"The rewritten {quarter} of {table.name} differs from the original"
        )
    n_files_after = len(rewritten.inputFiles())
    warehouse.storage.write_marker(f"{work_dir}/_swap", attempt_id)
    warehouse.storage.move(
        f"{warehouse.path(table)}/{partition}", f"{work_dir}/{attempt_id}-old"
    )
    _finish_swap(warehouse, table, partition)
    return CompactionResult(table.name, quarter, n_files, n_files_after)


def _finish_swap(warehouse: Warehouse, table: Table, partition: str) -> None:
    """Complete a pending swap by moving the new files in, if the old ones have been moved out.

    After an interruption between the two moves, a stream may have added loads to the quarter,
    which are kept, or a full load may have replaced it, which makes the compacted rows obsolete.
    """
    storage = warehouse.storage
    work_dir = f"{_compaction_dir(warehouse, table)}/{partition}"
    if attempt_id := storage.read_marker(f"{work_dir}/_swap"):
        live_path = f"{warehouse.path(table)}/{partition}"
        new_path = f"{work_dir}/{attempt_id}-new"
        is_obsolete = storage.exists(f"{live_path}/{LOAD_ID}={FULL_LOAD}")
        if (
            storage.exists(f"{work_dir}/{attempt_id}-old")
            and storage.exists(new_path)
            and not is_obsolete
        ):
            storage.make_folder(live_path)
            storage.move(new_path, f"{live_path}/{LOAD_ID}={COMPACTED}")
        storage.write_marker(f"{work_dir}/_swap")


def _compaction_dir(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/_compaction/{table.name}"


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, hashing nulls differently from any value."""
    hash_inputs = [
        expr for name in rows.columns for expr in (rows[name].isNull(), rows[name])
    ]
    return rows.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38,0)"))
    ).first()
