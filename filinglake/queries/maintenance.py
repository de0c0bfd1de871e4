"""Table maintenance queries. Each query starts from a persisted copy of the typed tables."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from filinglake.analytics import filings, tags
from filinglake.operators.facts import control_total_aggregates
from filinglake.plans import maintenance
from filinglake.plans.compaction import TARGET_BYTES, compact_raw_tables
from filinglake.plans.corrections import apply_corrections
from filinglake.plans.models import rebuild_fact_tables, read_fact_tables
from filinglake.schemas import COLUMN_TYPES, TABLE_KINDS, QUARTER_COLUMN
from filinglake.scratch import materialize
from filinglake.session import create_local_df, run_concurrently, union_all
from filinglake.sources import tables
from filinglake.sources.dataset import read_table, read_typed
from filinglake.sources.warehouse import Warehouse, collect_quarters

LOAD_NAME = "fresh-load"


def quarter_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new release into ``num`` and return each quarter's action and control totals."""
    warehouse = Warehouse.scratch(spark)
    existing_quarters = collect_quarters(
        _rebuild_typed_table(warehouse, data_dir, "num")
    )
    written_quarters = maintenance.reload_quarters(
        warehouse, read_table(spark, data_dir, "raw_num")
    )
    action = (
        when(~col(QUARTER_COLUMN).isin(*written_quarters), "kept")
        .when(col(QUARTER_COLUMN).isin(*existing_quarters), "replaced")
        .otherwise("added")
    )
    (reloaded_df,) = warehouse.read_typed("num")
    return reloaded_df.groupBy(QUARTER_COLUMN, action.alias("action")).agg(
        *control_total_aggregates()
    )


def figure_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected and new filings into the ``num`` table and return the change log."""
    warehouse = Warehouse.scratch(spark)
    _rebuild_typed_table(warehouse, data_dir, "num")
    return maintenance.merge_figures(
        warehouse, read_table(spark, data_dir, "raw_num"), LOAD_NAME
    )


def corrections_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrected and new filings through all four typed tables to the fact tables.

    Returns the fact count and total per filing and statement, before and after the corrections,
    along with the company name.
    """
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        (
            partial(_rebuild_typed_table, warehouse, data_dir, kind)
            for kind in TABLE_KINDS
        ),
    )
    rebuild_fact_tables(warehouse, *warehouse.read_typed("num", "pre"))
    key_columns = ["adsh", "stmt"]

    def compute_fact_totals(suffix: str) -> DataFrame:
        return _compute_control_totals(
            union_all(read_fact_tables(warehouse).values()), key_columns, suffix
        )

    totals_before = materialize(compute_fact_totals("before"), "before")
    raw_dfs = {kind: read_table(spark, data_dir, f"raw_{kind}") for kind in TABLE_KINDS}
    apply_corrections(warehouse, raw_dfs, LOAD_NAME)
    (sub,) = warehouse.read_typed("sub")
    return (
        totals_before.join(compute_fact_totals("after"), key_columns, "full")
        .join(
            sub.groupBy("adsh").agg(F.max("name").alias("company_name")), "adsh", "left"
        )
        .fillna(0, ["rows_before", "rows_after"])
        .select(
            *key_columns,
            "rows_before",
            "rows_after",
            "total_before",
            "total_after",
            "company_name",
        )
    )


def raw_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Write the raw tables with separate files for each load, then compact the small files.

    Returns post-compaction statistics per table and quarter, with file counts before and after.
    """
    warehouse = Warehouse.scratch(spark)
    raw_dfs = {
        kind: read_table(spark, data_dir, table.name)
        for kind, table in tables.RAW.items()
    }

    def write_partitioned_by_load(kind: str) -> None:
        load_id = unix_micros("loaded_at").cast("string")
        warehouse.write_partitions(
            tables.RAW[kind], raw_dfs[kind].withColumn(tables.LOAD_ID, load_id)
        )

    def compute_quarter_stats(kind: str) -> DataFrame:
        columns = list(map(col, COLUMN_TYPES[kind]))
        compacted_df = warehouse.read(tables.RAW[kind], raw_dfs[kind].schema)
        return compacted_df.groupBy(
            lit(tables.RAW[kind].name).alias("table_name"), QUARTER_COLUMN
        ).agg(
            count("*").alias("n_rows"),
            count_distinct("loaded_at").alias("n_loads"),
            sum(map(count, columns)).alias("n_filled"),
            sum(zeroifnull(F.sum(length(column))) for column in columns).alias(
                "n_chars"
            ),
        )

    run_concurrently(
        spark, (partial(write_partitioned_by_load, kind) for kind in TABLE_KINDS)
    )
    file_counts = create_local_df(
        spark,
        list(map(astuple, compact_raw_tables(warehouse, target_bytes))),
        f"table_name string, {QUARTER_COLUMN} string, files_before bigint, files_after bigint",
    )
    return union_all(map(compute_quarter_stats, TABLE_KINDS)).join(
        file_counts, ["table_name", QUARTER_COLUMN]
    )


def submission_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly loaded filings into the submissions table and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    maintenance.seed_submissions(warehouse, *read_typed(spark, data_dir, "sub"))
    raw_sub = read_table(spark, data_dir, "raw_sub")
    return maintenance.upsert_submissions(warehouse, raw_sub, LOAD_NAME)


def metrics_incremental_refresh(
    spark: SparkSession, data_dir: str, first_new_quarter: str = "2023q4"
) -> DataFrame:
    """Build the metrics mart from earlier releases, then incrementally refresh it with later ones.

    Returns each filing's row count and total, before and after the refresh.
    """
    warehouse = Warehouse.scratch(spark)
    num, pre = read_typed(spark, data_dir, "num", "pre")
    is_historical = col(QUARTER_COLUMN) < first_new_quarter
    initial_mart = maintenance.seed_metrics(
        warehouse, num.filter(is_historical), pre.filter(is_historical)
    )
    new_quarters_df = union_all(
        df.filter(~is_historical).select(QUARTER_COLUMN) for df in (num, pre)
    )
    refreshed_mart = maintenance.refresh_metrics(
        warehouse, num, pre, collect_quarters(new_quarters_df)
    )
    totals_before = _compute_control_totals(initial_mart, ["adsh"], "before")
    totals_after = _compute_control_totals(refreshed_mart, ["adsh"], "after")
    comparison_df = totals_before.join(totals_after, "adsh", "right")
    return comparison_df.fillna(0, ["rows_before"])


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each company's name and industry."""
    history = filings.company_history(*read_typed(spark, data_dir, "sub"))
    return Warehouse.scratch(spark).rebuild(tables.COMPANY_HISTORY, history)


def tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tag dictionary with the latest definition of each tag and version."""
    dictionary = tags.tag_dictionary(*read_typed(spark, data_dir, "tag"))
    return Warehouse.scratch(spark).rebuild(tables.TAG_DICTIONARY, dictionary)


def _rebuild_typed_table(warehouse: Warehouse, data_dir: str, kind: str) -> DataFrame:
    return warehouse.rebuild(
        tables.TYPED[kind], *read_typed(warehouse.spark, data_dir, kind)
    )


def _compute_control_totals(
    facts: DataFrame, key_columns: list[str], suffix: str
) -> DataFrame:
    return facts.groupBy(key_columns).agg(
        count("*").alias(f"rows_{suffix}"), F.sum("value").alias(f"total_{suffix}")
    )
