"""Queries for the staging views, fact tables and marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from filinglake.analytics.statements import denormalized_facts
from filinglake.functions.periods import quarter_label
from filinglake.operators import facts, marts
from filinglake.operators.validation import PUBLISHED
from filinglake.plans import models
from filinglake.schemas import AMOUNT_TYPE, QUARTER_COLUMN, STATEMENTS
from filinglake.session import union_all
from filinglake.sources import tables
from filinglake.sources.dataset import read_typed
from filinglake.sources.warehouse import Warehouse


def stg_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures staging view. Null values become -1 and null footnotes ``nan``."""
    return models.define_staging_view("num", *read_typed(spark, data_dir, "num"))


def stg_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of statement lines, which record where filings present each tag."""
    return models.define_staging_view("pre", *read_typed(spark, data_dir, "pre"))


def stg_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of filings and their companies."""
    return models.define_staging_view("sub", *read_typed(spark, data_dir, "sub"))


def fact_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table that joins figures to balance-sheet lines on filing and tag."""
    return _build_fact_table(Warehouse.scratch(spark), data_dir, "BS")


def fact_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table that joins figures to income-statement lines on filing and tag."""
    return _build_fact_table(Warehouse.scratch(spark), data_dir, "IS")


def fact_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table that joins figures to cash-flow lines on filing and tag."""
    return _build_fact_table(Warehouse.scratch(spark), data_dir, "CF")


def facts_by_quarter(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    quarter: int = 4,
    statements: tuple[str, ...] = STATEMENTS,
) -> DataFrame:
    """Return facts whose figure and statement line both belong to the given quarterly release."""
    num, pre = read_typed(spark, data_dir, "num", "pre")
    return facts.build_quarter_facts(num, pre, quarter_label(year, quarter), statements)


def facts_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized fact table, which includes company, period, unit and tag label."""
    denormalized_df = denormalized_facts(
        *read_typed(spark, data_dir, "num", "pre", "sub", "tag")
    )
    return Warehouse.scratch(spark).rebuild(tables.FACTS_DENORMALIZED, denormalized_df)


def filing_total(
    spark: SparkSession, data_dir: str, statement: str = "BS"
) -> DataFrame:
    """Return a statement's facts, each with its filing's total for that statement."""
    return marts.with_filing_total(
        _build_fact_table(Warehouse.scratch(spark), data_dir, statement)
    )


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the balance-sheet facts, then the mart of each fact's share of its filing total."""
    warehouse = Warehouse.scratch(spark)
    return models.rebuild_metrics_mart(
        warehouse, _build_fact_table(warehouse, data_dir, "BS")
    )


def top_balance_sheet_lines(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return each filing's ``n`` largest balance-sheet facts with their percentage of its total."""
    num, pre = read_typed(spark, data_dir, "num", "pre")
    return marts.get_top_facts(facts.build_statement_facts(num, pre, ["BS"]), n)


def statements_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact tables, then the wide mart that joins each filing's three statements."""
    warehouse = Warehouse.scratch(spark)
    fact_tables = models.rebuild_fact_tables(
        warehouse, *read_typed(spark, data_dir, "num", "pre")
    )
    return models.rebuild_wide_mart(warehouse, fact_tables)


def wide_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's join fan-out in the wide mart without building the fact rows."""
    return marts.compute_wide_fanout(
        facts.compute_statement_totals(*read_typed(spark, data_dir, "num", "pre"))
    )


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the staging and fact models.

    Returns each model's control totals and its numbers of checks run and violated.
    """
    typed_dfs = read_typed(spark, data_dir, "num", "pre", "sub")
    build_result = models.build_and_test(Warehouse.scratch(spark), *typed_dfs)
    null_value = lit(None).cast(AMOUNT_TYPE).alias("value")
    control_totals = (
        union_all(
            df.select(
                lit(name).alias("model"),
                "adsh",
                "value" if "value" in df.columns else null_value,
            )
            for name, df in build_result.models.items()
        )
        .groupBy("model")
        .agg(*facts.control_total_aggregates())
    )
    check_counts = build_result.report.groupBy(col("table_name").alias("model")).agg(
        count("*").cast("int").alias("n_checks"),
        count_if(col("status") != "pass").cast("int").alias("n_violated"),
    )
    return (
        check_counts.join(control_totals, "model", "left")
        .select(*control_totals.columns, "n_checks", "n_violated")
        .fillna(0, ["n_rows", "n_filings"])
    )


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid figures, publish the rest, and return counts per quarter and outcome."""
    num, pre, sub = read_typed(spark, data_dir, "num", "pre", "sub")
    publish_result = models.publish_validated(Warehouse.scratch(spark), num, pre, sub)
    key_columns = [QUARTER_COLUMN, "outcome"]
    n_figures = count("*").alias("n_figures")
    published_outcome = lit(PUBLISHED).alias("outcome")
    quarantined_counts = publish_result.quarantined.groupBy(key_columns).agg(n_figures)

    # Every figure is either quarantined or published, so derive published counts by subtraction.
    published_counts = (
        num.groupBy(QUARTER_COLUMN)
        .agg(n_figures)
        .union(quarantined_counts.select(QUARTER_COLUMN, -col("n_figures")))
        .groupBy(QUARTER_COLUMN, published_outcome)
        .agg(F.sum("n_figures").alias("n_figures"))
        .filter(col("n_figures") > 0)
    )
    fact_totals = publish_result.facts.groupBy(QUARTER_COLUMN, published_outcome).agg(
        count("*").alias("n_facts"), F.sum("value").alias("sum_value")
    )
    return (
        quarantined_counts.unionByName(published_counts)
        .join(fact_totals, key_columns, "left")
        .fillna(0, ["n_facts"])
    )


def _build_fact_table(warehouse: Warehouse, data_dir: str, statement: str) -> DataFrame:
    staged_num = stg_num(warehouse.spark, data_dir)
    staged_pre = stg_pre(warehouse.spark, data_dir)
    return models.rebuild_fact_table(warehouse, staged_num, staged_pre, statement)
