"""Industry peer comparisons, based on each company's latest annual report per fiscal year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, floor, grouping, when

from filinglake.analytics.filings import get_latest_filings
from filinglake.analytics.fundamentals import ANNUAL_FORM, with_key_metrics
from filinglake.functions.arithmetic import ratio
from filinglake.functions.figures import all_not_null
from filinglake.operators.ordering import top_n_per_group
from filinglake.operators.quantiles import (
    interpolated_quantile,
    compute_cumulative_counts,
)
from filinglake.operators.skew import salted_join
from filinglake.scratch import materialize

PEER_GROUP_KEY = ["sic", "fy"]


def sic_to_sector(sic: Column) -> Column:
    """Map a SIC code to its sector by floor-dividing by 1000."""
    return floor(sic / 1000).cast("int")


def industry_benchmarks(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return each company's net margin, industry median and industry rank. Ties share a rank."""
    margins = materialize(
        _get_annual_reports(num, sub, "revenues", "net_income")
        .filter(all_not_null("sic", "net_income") & (col("revenues") > 0))
        .select(
            "cik", "fy", "sic", ratio("net_income", "revenues").alias("net_margin")
        ),
        "margins",
    )
    cumulative_counts = compute_cumulative_counts(margins, PEER_GROUP_KEY, "net_margin")
    medians = cumulative_counts.groupBy(PEER_GROUP_KEY).agg(
        interpolated_quantile("net_margin", 0.5).alias("industry_median")
    )
    margins_with_counts = salted_join(
        margins, cumulative_counts, [*PEER_GROUP_KEY, "net_margin"]
    )
    return salted_join(
        margins_with_counts, medians, PEER_GROUP_KEY, skewed_like=margins
    ).select(
        *margins.columns,
        col("total").alias("n_peers"),
        "industry_median",
        (col("total") - col("running") + 1).alias("margin_rank"),
    )


def industry_leaders(num: DataFrame, sub: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` companies by revenue per industry and year, with their market share."""
    company_revenues = _get_annual_reports(num, sub, "revenues").filter(
        col("sic").isNotNull() & (col("revenues") > 0)
    )
    market_totals = company_revenues.groupBy(PEER_GROUP_KEY).agg(
        F.sum("revenues").alias("market")
    )
    sort_order = [desc("revenues"), asc("cik")]
    return (
        top_n_per_group(company_revenues, PEER_GROUP_KEY, sort_order, n, "revenue_rank")
        .join(market_totals, PEER_GROUP_KEY)
        .select(
            *PEER_GROUP_KEY,
            "revenue_rank",
            "cik",
            col("name").alias("company_name"),
            "revenues",
            ratio("revenues", "market").alias("market_share"),
        )
    )


def industry_rollup(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Roll up yearly totals by industry, sector and market. A null ``sic`` forms its own group."""
    metrics = ("assets", "revenues", "net_income")
    level = (
        when(grouping("sector") == 1, "market")
        .when(grouping("sic") == 1, "sector")
        .otherwise("industry")
    )
    group_cols = ["fy", "sector", "sic"]
    total_cols = [f"total_{name}" for name in metrics]
    return (
        _get_annual_reports(num, sub, *metrics)
        .withColumn("sector", sic_to_sector(col("sic")))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("n_companies"),
            *(
                F.sum(name).alias(total)
                for name, total in zip(metrics, total_cols, strict=True)
            ),
        )
        .select("level", *group_cols, "n_companies", *total_cols)
    )


def _get_annual_reports(num: DataFrame, sub: DataFrame, *metrics: str) -> DataFrame:
    annual_filings = sub.filter(col("form") == ANNUAL_FORM)
    reports = get_latest_filings(
        annual_filings, ["cik", "fy"], "form", "period", "sic", "name"
    )
    return with_key_metrics(reports, num, *metrics)
