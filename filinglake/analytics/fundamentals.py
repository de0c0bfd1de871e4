"""Key financial metrics per filing, and analytics derived from them.

A filing's metric for a tag is the maximum consolidated USD value at the filing's own period end
for the requested duration. Missing metrics are null, never the placeholder used in staging.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    coalesce,
    col,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    posexplode,
    struct,
    when,
)

from filinglake.analytics.filings import FILING_ORDER, get_distinct_filings
from filinglake.functions.arithmetic import ratio
from filinglake.functions.figures import (
    all_not_null,
    max_value_where,
    is_consolidated_usd_fact,
)
from filinglake.operators.ordering import with_lag

ANNUAL_FORM, QUARTERLY_FORM = "10-K", "10-Q"
PERIODIC_FORMS = (ANNUAL_FORM, QUARTERLY_FORM)

# Tags for the key metrics. Balances are point-in-time values; flows cover a quarter or a year.
BALANCE_TAGS = {
    "assets": "Assets",
    "current_assets": "AssetsCurrent",
    "cash": "Cash",
    "liabilities": "Liabilities",
    "current_liabilities": "LiabilitiesCurrent",
    "equity": "Equity",
}
FLOW_TAGS = {
    "revenues": "Revenues",
    "cost_of_revenue": "CostOfRevenue",
    "net_income": "NetIncome",
    "operating_cash_flow": "OperatingCashFlow",
}


def periods_per_year() -> Column:
    """Return the factor that annualizes a report's flow metrics, based on its ``form``."""
    return when(col("form") == ANNUAL_FORM, 1).otherwise(4)


def with_key_metrics(filings: DataFrame, num: DataFrame, *metrics: str) -> DataFrame:
    """Add the given metrics to deduplicated filings that have ``adsh``, ``period`` and ``form``.

    Flow metrics cover the year for annual reports and the quarter otherwise. Facts are pivoted
    before the join, so both sides have one row per join key.
    """
    tags = {name: BALANCE_TAGS.get(name) or FLOW_TAGS[name] for name in metrics}
    agg_exprs = [
        max_value_where((col("tag") == tag) & (col("qtrs") == qtrs)).alias(
            f"{name}_{qtrs}"
        )
        for name, tag in tags.items()
        for qtrs in ((0,) if name in BALANCE_TAGS else (1, 4))
    ]
    facts = num.filter(is_consolidated_usd_fact(*tags.values()))
    pivoted = facts.groupBy("adsh", col("ddate").alias("period")).agg(*agg_exprs)

    def get_metric_col(name: str) -> Column:
        if name in BALANCE_TAGS:
            return col(f"{name}_0")
        is_annual = col("form") == ANNUAL_FORM
        return when(is_annual, col(f"{name}_4")).otherwise(col(f"{name}_1"))

    metric_cols = [get_metric_col(name).alias(name) for name in metrics]
    return filings.join(pivoted, ["adsh", "period"], "left").select(
        *filings.columns, *metric_cols
    )


def filing_fundamentals(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return one row per annual or quarterly report, with its key metrics as columns."""
    periodic_filings = sub.filter(col("form").isin(*PERIODIC_FORMS))
    reports = get_distinct_filings(periodic_filings, "cik", "name", "form", "period")
    metrics = ("assets", "liabilities", "equity", "cash", "revenues", "net_income")
    return with_key_metrics(reports, num, *metrics).withColumnRenamed(
        "name", "company_name"
    )


def financial_ratios(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute liquidity, leverage, margins and returns per annual report as unrounded fractions."""
    annual_filings = sub.filter(col("form") == ANNUAL_FORM)
    reports = get_distinct_filings(annual_filings, "cik", "fy", "form", "period")
    balance_metrics = (
        "assets",
        "current_assets",
        "liabilities",
        "current_liabilities",
        "equity",
    )
    return with_key_metrics(reports, num, *balance_metrics, *FLOW_TAGS).select(
        "adsh",
        "cik",
        "fy",
        ratio("current_assets", "current_liabilities").alias("current_ratio"),
        ratio("liabilities", "equity").alias("debt_to_equity"),
        ratio(col("revenues") - col("cost_of_revenue"), "revenues").alias(
            "gross_margin"
        ),
        ratio("net_income", "revenues").alias("net_margin"),
        ratio("net_income", "assets").alias("return_on_assets"),
        ratio("operating_cash_flow", "net_income").alias("cash_conversion"),
    )


def scale_jumps(num: DataFrame, sub: DataFrame, factor: int = 100) -> DataFrame:
    """Find filings whose total assets rose or fell at least ``factor``-fold from the prior filing.

    This usually means that one of the company's two filings reported amounts in thousands.
    """
    filings = get_distinct_filings(
        sub.filter(all_not_null("cik", "period")), "cik", "period", "accepted"
    )
    filing_assets = with_key_metrics(filings, num, "assets").filter(col("assets") > 0)
    assets = col("assets")
    previous_assets = col("previous.assets")
    return (
        with_lag(filing_assets, ["cik"], ["period", *FILING_ORDER], ["adsh", "assets"])
        .filter(
            (assets >= previous_assets * factor) | (assets * factor <= previous_assets)
        )
        .select(
            "adsh",
            "cik",
            "period",
            assets,
            col("previous.adsh").alias("previous_adsh"),
            previous_assets.alias("previous_assets"),
            ratio(assets, previous_assets).alias("ratio"),
        )
    )


def known_at_month_ends(
    num: DataFrame, sub: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return point-in-time assets and equity per company and month end, without look-ahead bias.

    Each month end uses the latest-period filing available by then, with no staleness limit. This
    gives as-of join semantics without a join: filings are aggregated to one per company and month,
    then forward-filled until the next one.
    """
    start_date = last_day(lit(first_month))
    end_date = last_day(lit(last_month))
    eligible_submissions = sub.filter(
        all_not_null("cik", "period") & (col("filed") <= end_date)
    )
    filings = get_distinct_filings(eligible_submissions, "cik", "period", "filed")
    month_window = Window.partitionBy("cik").orderBy("month_end")
    n_months = months_between(
        coalesce(
            lead("month_end").over(month_window), last_day(add_months(end_date, 1))
        ),
        col("month_end"),
    )
    return (
        with_key_metrics(filings, num, "assets", "equity")
        .filter(col("assets").isNotNull())
        .groupBy("cik", greatest(last_day("filed"), start_date).alias("month_end"))
        .agg(F.max(struct("period", "filed", "adsh", "assets", "equity")).alias("best"))
        .withColumns(
            {"best": F.max("best").over(month_window), "n_months": n_months.cast("int")}
        )
        .select("cik", "month_end", posexplode(array_repeat("best", "n_months")))
        .withColumn("as_of", last_day(add_months("month_end", "pos")))
        .select("cik", "as_of", "col.adsh", "col.period", "col.assets", "col.equity")
    )
