"""Fundamental analysis queries over the typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.analytics import (
    filings,
    fundamentals,
    industries,
    statements,
    tags,
    trends,
)
from filinglake.sources.dataset import read_typed


def current_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current filing, after amendments, for each company, period and report type."""
    return filings.current_filings(*read_typed(spark, data_dir, "sub"))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures that each amendment added, removed or changed."""
    return filings.amendment_changes(*read_typed(spark, data_dir, "num", "sub"))


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filing lag after period end and how many reports arrive in a later release."""
    return filings.filing_timeliness(*read_typed(spark, data_dir, "sub"))


def coregistrant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into corporate families: connected components linked by joint filings."""
    return filings.corporate_families(*read_typed(spark, data_dir, "sub"))


def statement_as_presented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's three statements by line item, with current and comparative amounts."""
    return statements.statements_as_presented(
        *read_typed(spark, data_dir, "num", "pre", "sub")
    )


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express balance-sheet figures as a percentage of assets, and income figures of revenue."""
    return statements.common_size_statements(*read_typed(spark, data_dir, "num", "pre"))


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concentration by business line, region or holding, including the largest segment."""
    return statements.segment_concentration(*read_typed(spark, data_dir, "num"))


def filing_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key figures of each annual and quarterly report, pivoted into columns."""
    return fundamentals.filing_fundamentals(*read_typed(spark, data_dir, "num", "sub"))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity, leverage, margin and return ratios for every annual report."""
    return fundamentals.financial_ratios(*read_typed(spark, data_dir, "num", "sub"))


def point_in_time_assets(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 31),
    last_month: date = date(2023, 12, 31),
) -> DataFrame:
    """Return point-in-time assets and equity as of each month end, for backtesting."""
    num, sub = read_typed(spark, data_dir, "num", "sub")
    return fundamentals.known_at_month_ends(num, sub, first_month, last_month)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth of quarterly and annual revenue, as most recently reported."""
    return trends.revenue_growth(*read_typed(spark, data_dir, "num", "sub"))


def quarterly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive single-quarter cash flows from reported year-to-date amounts."""
    return trends.quarterly_cash_flow(*read_typed(spark, data_dir, "num", "sub"))


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month (TTM) revenue per company and quarter."""
    return trends.trailing_revenue(*read_typed(spark, data_dir, "num", "sub"))


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return figures whose latest reported value differs from the originally reported value."""
    return trends.restated_figures(*read_typed(spark, data_dir, "num", "sub"))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that reported a loss in at least three consecutive periodic reports."""
    return trends.loss_streaks(*read_typed(spark, data_dir, "num", "sub"))


def industry_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's annual net margin with its industry median, and rank it."""
    return industries.industry_benchmarks(*read_typed(spark, data_dir, "num", "sub"))


def industry_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by revenue for each industry and year."""
    return industries.industry_leaders(*read_typed(spark, data_dir, "num", "sub"))


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual assets, revenue and income by industry, by sector and for the whole market."""
    return industries.industry_rollup(*read_typed(spark, data_dir, "num", "sub"))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's usage frequency and most common label per statement."""
    return tags.tag_usage(*read_typed(spark, data_dir, "pre", "sub"))
