"""Streaming jobs. Each takes a warehouse and a streaming DataFrame and returns the started query.

Jobs checkpoint to the warehouse and write each micro-batch to a partition named after its batch
ID. A retried batch overwrites its own output, so no rows are lost or duplicated. Watermarks are
not used because filings can arrive months late and must not be dropped.

With ``interval``, such as ``"5 minutes"``, a job runs continuously. Otherwise it processes the
available data and stops, and the next run resumes from the checkpoint. The two ``num`` jobs join
each batch to the statement lines that :func:`write_statement_lines` has written so far.
"""

from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filinglake.analytics.filings import get_latest_filings
from filinglake.functions.figures import all_not_null, has_invalid_qtrs, has_null_key
from filinglake.functions.parsing import parse
from filinglake.functions.periods import to_utc_date, truncate_to_utc_hour
from filinglake.operators.casting import is_accepted
from filinglake.operators.facts import (
    join_figures_to_lines,
    statement_lines,
    compute_statement_totals,
)
from filinglake.operators.selection import filter_by_keys
from filinglake.plans.loading import append_raw, not_yet_loaded
from filinglake.schemas import COLUMN_TYPES, QUARTER_COLUMN, STATEMENTS
from filinglake.scratch import materialize
from filinglake.session import session_settings
from filinglake.sources import tables
from filinglake.sources.batches import write_batch
from filinglake.sources.delimited import file_blocks
from filinglake.sources.folders import filter_release_files
from filinglake.sources.warehouse import Warehouse, collect_quarters

FILE_JOB = "load_files"

# A micro-batch's load ID is this prefix followed by its batch ID.
BATCH_LOAD_PREFIX = "batch-"

LINE_SCHEMA = "adsh string, tag string, stmt string, plabel string"

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def load_files(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each landed file to its raw table, skipping files already loaded by any job."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = not_yet_loaded(
            warehouse, filter_release_files(batch_df), _format_load_id(batch_id)
        )
        append_raw(warehouse, file_blocks(new_files), _format_load_id(batch_id))

    return _start_query(warehouse, FILE_JOB, files, load_batch, interval)


def find_uncommitted_loads(
    warehouse: Warehouse, load_ids: Collection[str]
) -> list[str]:
    """Return the given raw load IDs that :func:`load_files` has not committed and will retry."""
    commits_dir = f"{_checkpoint_path(warehouse, FILE_JOB)}/commits"
    return [
        load_id
        for load_id in load_ids
        if load_id.startswith(BATCH_LOAD_PREFIX)
        and not warehouse.storage.exists(
            f"{commits_dir}/{load_id.removeprefix(BATCH_LOAD_PREFIX)}"
        )
    ]


def write_statement_lines(warehouse: Warehouse, pre: DataFrame) -> None:
    """Overwrite the statement lines and filing-to-quarter index for the quarters in ``pre``."""
    quarters = collect_quarters(pre)
    lines = pre.filter(col("stmt").isin(*STATEMENTS))
    lines = lines.select(*StructType.fromDDL(LINE_SCHEMA).names, QUARTER_COLUMN)
    written_lines = warehouse.replace(tables.STATEMENT_LINES, lines, quarters)
    warehouse.replace(
        tables.LINE_QUARTERS,
        written_lines.select("adsh", QUARTER_COLUMN).distinct(),
        quarters,
    )


def read_statement_lines(warehouse: Warehouse, figures: DataFrame) -> DataFrame:
    """Read the statement lines for the filings in ``figures``, pruning quarters that have none."""
    filings = materialize(figures.select("adsh").distinct(), "batch-filings")
    filing_quarters = filter_by_keys(
        warehouse.read(tables.LINE_QUARTERS, filings.schema), filings
    )
    lines = warehouse.read(tables.STATEMENT_LINES, StructType.fromDDL(LINE_SCHEMA))
    return filter_by_keys(
        lines.filter(col(QUARTER_COLUMN).isin(*collect_quarters(filing_quarters))),
        filings,
    ).drop(QUARTER_COLUMN)


def append_facts(
    warehouse: Warehouse, num: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Join streamed figures to stored statement lines and append to the three live fact tables."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(read_statement_lines(warehouse, batch_df), "batch-lines")
        facts = join_figures_to_lines(batch_df, statement_lines(lines), QUARTER_COLUMN)
        facts_with_partition = facts.withColumn(tables.STATEMENT, col("stmt"))
        warehouse.add_load(
            tables.ALL_LIVE_FACTS, facts_with_partition, _format_load_id(batch_id)
        )
        for table in tables.LIVE_FACTS.values():
            warehouse.create(table, facts.schema)

    return _start_query(
        warehouse, tables.ALL_LIVE_FACTS.name, num, append_batch, interval
    )


def update_filing_totals(
    warehouse: Warehouse, num: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the fact count and total value per filing and statement.

    A streaming aggregation would first have to join a skewed filing's figures in a single task.
    Instead, each batch writes subtotals that the view sums, so no batch reads earlier ones.
    """

    def write_subtotals(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(read_statement_lines(warehouse, batch_df), "batch-lines")
        write_batch(
            warehouse,
            tables.FILING_TOTALS,
            compute_statement_totals(batch_df, lines),
            batch_id,
        )

    return _start_query(
        warehouse, tables.FILING_TOTALS.name, num, write_subtotals, interval
    )


def count_daily_filings(
    warehouse: Warehouse, sub: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count filings per UTC day and form, deduplicating by ``adsh`` across all batches."""
    counts = (
        sub.filter(all_not_null("accepted", "form"))
        .select("adsh", to_utc_date("accepted").alias("accepted_day"), "form", "sic")
        .dropDuplicates(["adsh"])
        .groupBy("accepted_day", "form")
        .agg(
            count("*").alias("n_filings"),
            count_if(isnull("sic")).alias("n_without_sic"),
        )
    )
    with _use_rocksdb_state_store(warehouse):
        return _start_upsert_query(warehouse, tables.DAILY_FILINGS, counts, interval)


def update_company_directory(
    warehouse: Warehouse, sub: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each company's latest filing. A late-arriving older filing never overwrites it."""
    latest_filings = get_latest_filings(sub, ["cik"], "name", "sic", "form", "period")
    with _use_rocksdb_state_store(warehouse):
        return _start_upsert_query(
            warehouse, tables.COMPANY_DIRECTORY, latest_filings, interval
        )


def monitor_rejects(
    warehouse: Warehouse, raw_num: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count the figures that fail casting or validation, per release and load hour."""
    accepted = col("accepted")
    counts = (
        raw_num.withColumn("accepted", is_accepted(COLUMN_TYPES["num"]))
        .groupBy(QUARTER_COLUMN, truncate_to_utc_hour("loaded_at").alias("load_hour"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~accepted).alias("n_rejected"),
            count_if(accepted & has_null_key()).alias("n_null_key"),
            count_if(accepted & has_invalid_qtrs(parse(col("qtrs"), "int"))).alias(
                "n_bad_qtrs"
            ),
        )
    )
    return _start_upsert_query(warehouse, tables.HOURLY_REJECTS, counts, interval)


def _format_load_id(batch_id: int) -> str:
    return f"{BATCH_LOAD_PREFIX}{batch_id}"


def _checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.root}/_streams/{job_name}"


def _use_rocksdb_state_store(warehouse: Warehouse) -> AbstractContextManager:
    """Use RocksDB to keep unbounded state off-heap, unless the session is configured otherwise."""
    spark = warehouse.spark
    state_store_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in ROCKSDB_STATE_STORE_CONF.items()
    }
    return session_settings(spark, state_store_conf)


def _start_upsert_query(
    warehouse: Warehouse,
    view: tables.BatchView,
    updates: DataFrame,
    interval: str | None,
) -> StreamingQuery:
    return _start_query(
        warehouse, view.name, updates, partial(write_batch, warehouse, view), interval
    )


def _start_query(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint_path(warehouse, job_name))
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
