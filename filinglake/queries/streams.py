"""Streaming queries. Each replays a full table in several batches, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.schemas import FACT_COLUMNS, QUARTER_COLUMN, REQUIRED_COLUMNS
from filinglake.sources import tables
from filinglake.sources.batches import read_current
from filinglake.sources.dataset import read_table, read_typed
from filinglake.sources.warehouse import Warehouse
from filinglake.streaming import jobs
from filinglake.streaming.inbox import replay

StreamingJob = Callable[[Warehouse, DataFrame], StreamingQuery]


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into its raw table exactly once and return the loaded ``pre`` rows."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_table(spark, data_dir, "landing_files"),
        partial(jobs.load_files, warehouse),
    )
    return warehouse.read(tables.RAW["pre"]).select(
        "path", QUARTER_COLUMN, *REQUIRED_COLUMNS["pre"]
    )


def stream_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the three live fact tables from the figures stream and return all their rows."""
    warehouse = _run_figures_stream(spark, data_dir, jobs.append_facts)
    return warehouse.read(tables.ALL_LIVE_FACTS).select(*FACT_COLUMNS, QUARTER_COLUMN)


def stream_filing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per filing and statement from the figures stream, including late data."""
    warehouse = _run_figures_stream(spark, data_dir, jobs.update_filing_totals)
    return read_current(warehouse, tables.FILING_TOTALS)


def stream_daily_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per day and form from the submissions stream, ignoring duplicate records."""
    sub = read_table(spark, data_dir, "base_sub")
    return _run_stream_and_read_view(
        tables.DAILY_FILINGS, sub, jobs.count_daily_filings
    )


def stream_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a directory of each company's latest filing from the submissions stream."""
    sub = read_table(spark, data_dir, "base_sub")
    return _run_stream_and_read_view(
        tables.COMPANY_DIRECTORY, sub, jobs.update_company_directory
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of raw figures that fail type casting or violate a declared check."""
    raw_num = read_table(spark, data_dir, "raw_num")
    return _run_stream_and_read_view(
        tables.HOURLY_REJECTS, raw_num, jobs.monitor_rejects
    )


def _run_figures_stream(
    spark: SparkSession, data_dir: str, job: StreamingJob
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    num, pre = read_typed(spark, data_dir, "num", "pre")
    jobs.write_statement_lines(warehouse, pre)
    replay(num.select("adsh", "tag", "value", QUARTER_COLUMN), partial(job, warehouse))
    return warehouse


def _run_stream_and_read_view(
    view: tables.BatchView, source_df: DataFrame, job: StreamingJob
) -> DataFrame:
    warehouse = Warehouse.scratch(source_df.sparkSession)
    replay(source_df, partial(job, warehouse))
    return read_current(warehouse, view)
