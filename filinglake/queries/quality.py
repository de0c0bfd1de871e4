"""Declared data quality checks and additional audits. Most return no rows for valid data."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.analytics.filings import filing_gaps
from filinglake.analytics.fundamentals import scale_jumps
from filinglake.operators import audits, checks
from filinglake.operators.facts import compute_statement_totals
from filinglake.operators.profiling import profile_columns, release_drift
from filinglake.plans.models import STAGING_TRANSFORMS, build_and_test
from filinglake.schemas import FACT_TABLE_NAMES, TABLE_KINDS
from filinglake.session import union_all
from filinglake.sources.dataset import read_table, read_typed
from filinglake.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared checks on the staging views and fact tables, and persist the report."""
    typed_dfs = read_typed(spark, data_dir, "num", "pre", "sub")
    return build_and_test(Warehouse.scratch(spark), *typed_dfs).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows that violate a not-null check, once per null column."""
    violations = checks.iter_violations(
        checks.NotNull, _build_staging_models(spark, data_dir)
    )
    return union_all(violations, fill_missing=True).select(
        "table_name", "column_name", "adsh", "tag"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accession numbers that violate a uniqueness check, with their row counts."""
    models = _build_staging_models(spark, data_dir)
    totals = compute_statement_totals(
        *read_typed(spark, data_dir, "num", "pre"), ["BS"]
    )
    models[FACT_TABLE_NAMES["BS"]] = totals.withColumnRenamed(
        "n_facts", checks.ROW_COUNT_COLUMN
    )
    return union_all(checks.iter_violations(checks.Unique, models)).drop("column_name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return figure durations (``qtrs``) outside zero to four quarters, with their row counts."""
    violations = checks.iter_violations(
        checks.AcceptedValues, _build_staging_models(spark, data_dir)
    )
    return union_all(violations).select("value", "n_rows")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accession number of every figure that has no matching submission."""
    violations = checks.iter_violations(
        checks.References, _build_staging_models(spark, data_dir)
    )
    return union_all(violations).select("adsh")


def check_figure_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate figure keys, flagging those with conflicting values."""
    return audits.repeated_figures(*read_typed(spark, data_dir, "num"))


def check_tag_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that are referenced by figures or statement lines but have no definition."""
    return audits.undefined_tags(*read_typed(spark, data_dir, "num", "pre", "tag"))


def check_presentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each filing's figures included in or excluded from the facts, and unmatched lines."""
    return audits.presentation_coverage(*read_typed(spark, data_dir, "num", "pre"))


def check_accounting_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance sheets and cash-flow statements that do not reconcile."""
    return audits.broken_identities(*read_typed(spark, data_dir, "num"))


def check_scale_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors: total assets changing 100x or more between consecutive filings."""
    return scale_jumps(*read_typed(spark, data_dir, "num", "sub"))


def check_filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each company's quarterly reports, with counts of recoverable figures."""
    return filing_gaps(*read_typed(spark, data_dir, "num", "sub"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and maximum string length per typed-table column."""
    return profile_columns(_read_typed_tables(spark, data_dir))


def check_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null rate per release, flagging drift from the previous release."""
    return release_drift(_read_typed_tables(spark, data_dir))


def _read_typed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"base_{kind}": read_table(spark, data_dir, f"base_{kind}")
        for kind in TABLE_KINDS
    }


def _build_staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"stg_{kind}": transform(*read_typed(spark, data_dir, kind))
        for kind, transform in STAGING_TRANSFORMS.items()
    }
