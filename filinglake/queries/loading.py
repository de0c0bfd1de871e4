"""Queries that ingest archives and landing files into the raw and typed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from filinglake.functions.periods import quarter_label
from filinglake.operators import audits
from filinglake.operators.casting import (
    cast_valid_rows,
    explode_rejected_fields,
    repair_rows,
)
from filinglake.operators.profiling import fill_profile
from filinglake.plans import end_to_end
from filinglake.plans.backfill import Backfill, read_progress
from filinglake.plans.loading import (
    RawLoad,
    ingest_quarter,
    land_archives,
    load_raw,
    quarantine_rejects,
    type_tables,
)
from filinglake.schemas import (
    COLUMN_TYPES,
    FILE_NAMES,
    TABLE_KINDS,
    QUARTER_COLUMN,
    REQUIRED_COLUMNS,
)
from filinglake.session import run_concurrently, union_all
from filinglake.sources import archives, delimited, tables
from filinglake.sources.dataset import read_table
from filinglake.sources.warehouse import Warehouse, collect_quarters


def archives_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from archives to validated facts and marts; return the percent-of-total mart."""
    archives_df = read_table(spark, data_dir, "quarter_archives")
    return end_to_end.run_pipeline(Warehouse.scratch(spark), archives_df).metrics


def quarter_ingest(
    spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4
) -> DataFrame:
    """Ingest one quarter's archives and profile the completeness of each column in the headers."""
    archives_df = read_table(spark, data_dir, "quarter_archives")
    load_result = ingest_quarter(Warehouse.scratch(spark), archives_df, year, quarter)
    return union_all(
        fill_profile(
            load_result.rows[kind],
            {name: delimited.stored_name(name) for name in names},
        ).select(_table_name_column(kind), "*")
        for kind, names in load_result.header_names.items()
    )


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files and count files, rows, filings and tags per quarter and table."""
    load_result = load_raw(
        Warehouse.scratch(spark), _read_landing_blocks(spark, data_dir)
    )
    group_keys = [QUARTER_COLUMN, "table_name"]
    counts_df = (
        union_all(_select_identifiers(load_result, kind) for kind in TABLE_KINDS)
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("adsh").alias("n_filings"),
            count_distinct("tag").alias("n_tags"),
        )
    )
    table_name_cases = (
        when(col("file_name") == FILE_NAMES[kind], _table_name_column(kind))
        for kind in TABLE_KINDS
    )
    grouped_files = load_result.log.withColumn(
        "table_name", coalesce(*table_name_cases)
    ).groupBy(group_keys)
    return (
        grouped_files.agg(count("*").alias("n_files"))
        .join(counts_df, group_keys, "left")
        .fillna(0)
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill interrupted during its last quarter, then resume it.

    Returns archive and row counts per quarter and table, and the run that finished each.
    """
    warehouse = Warehouse.scratch(spark)
    archives_df = read_table(spark, data_dir, "quarter_archives")
    interrupted_backfill = Backfill(warehouse, archives_df)
    quarters = interrupted_backfill.land(interrupted_backfill.start())
    interrupted_backfill.load(quarters[:-1])
    interrupted_backfill.finish(quarters[:-1])
    interrupted_backfill.load(quarters[-1:], kinds=["num"])
    Backfill(warehouse, archives_df).run()

    quarter_schema = archives_df.select(QUARTER_COLUMN).schema
    stored_df = union_all(
        warehouse.read(table, quarter_schema).select(
            QUARTER_COLUMN, _table_name_column(kind)
        )
        for kind, table in tables.RAW.items()
    )
    return (
        read_progress(warehouse)
        .filter(col("event") == "finished")
        .withColumn("table_name", explode(array(*map(_table_name_column, TABLE_KINDS))))
        .join(stored_df.groupBy(stored_df.columns).count(), stored_df.columns, "left")
        .select(
            *stored_df.columns,
            "n_archives",
            zeroifnull("count").alias("n_rows"),
            col("run_no").alias("finished_in_run"),
        )
    )


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbered data lines of every valid archive. Invalid archives are reported."""
    archives_df = read_table(spark, data_dir, "quarter_archives")
    landing_result = land_archives(
        Warehouse.scratch(spark), archives_df, collect_quarters(archives_df)
    )
    blocks_df = landing_result.blocks.withColumnRenamed("file_name", "member")
    return delimited.records(blocks_df, "path", QUARTER_COLUMN, "member", "header")


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloaded archives are corrupt, incomplete or duplicated."""
    return archives.validate_archives(read_table(spark, data_dir, "quarter_archives"))


def tsv_scan(spark: SparkSession, data_dir: str, kind: str = "num") -> DataFrame:
    """Read all landing files of one kind into one table of strings, regardless of column layout."""
    raw_df = delimited.raw_rows(_read_landing_blocks(spark, data_dir), kind)
    return raw_df.select("path", *REQUIRED_COLUMNS[kind])


def tsv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ragged rows that the loader pads or truncates, with any dropped text."""
    return delimited.ragged_records(_read_landing_blocks(spark, data_dir))


def tsv_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in which the loader replaces invalid UTF-8, with their original bytes."""
    return delimited.misencoded_records(_read_landing_blocks(spark, data_dir))


def tsv_empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fields that load as null per landing file and required column, to detect a broken feed."""
    return delimited.null_counts(_read_landing_blocks(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each landing file and how many of them the loader has to repair."""
    counts_df = delimited.file_counts(_read_landing_blocks(spark, data_dir))
    return counts_df.drop(QUARTER_COLUMN, "landed_at", "header")


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the columns required by the models."""
    return delimited.validate_headers(_read_landing_blocks(spark, data_dir))


def typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four raw tables, quarantine invalid rows and return the stored ``num`` table."""
    raw_dfs = {kind: read_table(spark, data_dir, f"raw_{kind}") for kind in TABLE_KINDS}
    return type_tables(Warehouse.scratch(spark), raw_dfs)["num"].accepted


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail casting and return one row per invalid field."""
    warehouse = Warehouse.scratch(spark)

    def quarantine_and_list_fields(kind: str) -> DataFrame:
        table_name = tables.RAW[kind].name
        rejected_df = quarantine_rejects(
            warehouse, read_table(spark, data_dir, table_name), kind
        )
        return explode_rejected_fields(rejected_df, table_name)

    kinds_to_cast = ("num", "pre", "sub")
    return union_all(
        run_concurrently(
            spark, (partial(quarantine_and_list_fields, kind) for kind in kinds_to_cast)
        )
    )


def repair_rejects(spark: SparkSession, data_dir: str, kind: str = "num") -> DataFrame:
    """Normalize invalid fields in quarantined rows where safe; cast and return the recovered rows."""
    raw_df = read_table(spark, data_dir, f"raw_{kind}")
    column_types = COLUMN_TYPES[kind]
    rejected_df = quarantine_rejects(Warehouse.scratch(spark), raw_df, kind)
    return cast_valid_rows(
        repair_rows(rejected_df, column_types), column_types, QUARTER_COLUMN
    )


def quarter_write(
    spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4
) -> DataFrame:
    """Write ``pre`` partitioned by quarter, overwrite one partition and count rows per quarter."""
    warehouse = Warehouse.scratch(spark)
    table = tables.TYPED["pre"]
    pre = read_table(spark, data_dir, "base_pre")
    partition_value = quarter_label(year, quarter)
    warehouse.write_partitions(table, pre)
    warehouse.replace(
        table, pre.filter(col(QUARTER_COLUMN) == partition_value), [partition_value]
    )
    return (
        warehouse.read(table, pre.schema)
        .groupBy(QUARTER_COLUMN)
        .agg(count("*").alias("n_rows"))
    )


def quarter_scan(
    spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4
) -> DataFrame:
    """Write ``num`` partitioned by quarter and read one partition back."""
    warehouse = Warehouse.scratch(spark)
    table = tables.TYPED["num"]
    num = read_table(spark, data_dir, "base_num")
    warehouse.write_partitions(table, num)
    return warehouse.read_quarter(table, year, quarter, num.schema)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile typed ``num`` with a fresh raw load, counting missing and extra rows per quarter."""
    raw_df, typed_df = (
        read_table(spark, data_dir, name) for name in ("raw_num", "base_num")
    )
    return audits.verify_load(raw_df, typed_df, "num", collect_quarters(raw_df))


def _read_landing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.file_blocks(read_table(spark, data_dir, "landing_files"))


def _table_name_column(kind: str) -> Column:
    return lit(tables.RAW[kind].name).alias("table_name")


def _select_identifiers(load_result: RawLoad, kind: str) -> DataFrame:
    df = load_result.rows[kind]
    missing_cols = {
        name: lit(None).cast("string") for name in {"adsh", "tag"} - set(df.columns)
    }
    return df.withColumns(missing_cols).select(
        QUARTER_COLUMN, _table_name_column(kind), "adsh", "tag"
    )
