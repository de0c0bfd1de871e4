"""Company time series: growth, quarterly flows, trailing revenue, restatements and loss streaks.

Facts are first aggregated to one per company and date. Each company's window partition is then
bounded by the number of calendar dates, regardless of its filing volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    last_day,
    lead,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from filinglake.analytics.filings import (
    FILING_ORDER,
    get_latest_filings,
    join_filer_info,
)
from filinglake.analytics.fundamentals import (
    FLOW_TAGS,
    PERIODIC_FORMS,
    with_key_metrics,
)
from filinglake.functions.arithmetic import ratio
from filinglake.functions.figures import (
    all_not_null,
    max_value_where,
    is_consolidated,
    is_consolidated_usd_fact,
)
from filinglake.functions.periods import month_index
from filinglake.schemas import TOTAL
from filinglake.sizing import estimate_task_count

CASH_FLOW_TAGS = ("OperatingCashFlow", "InvestingCashFlow", "FinancingCashFlow")

FACTS_PER_TASK = 400_000


def get_latest_reported_values(
    num: DataFrame, sub: DataFrame, tags: Sequence[str], durations: Sequence[int]
) -> DataFrame:
    """Return the most recently filed ``value`` per company, tag, ``period_end`` and duration.
    Comparatives are included, so restatements take effect. Dates are normalized to month end.
    """
    facts = num.filter(
        is_consolidated_usd_fact(*tags) & col("qtrs").isin(*durations)
    ).select("adsh", "tag", last_day("ddate").alias("period_end"), "qtrs", "value")
    return (
        join_filer_info(facts, sub)
        .groupBy("cik", "tag", "period_end", "qtrs")
        .agg(F.max(struct(*FILING_ORDER, "value"))["value"].alias("value"))
    )


def revenue_growth(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute year-over-year growth in quarterly and annual revenues."""
    revenues = col("revenues")
    prior = col("prior_revenues")
    return (
        get_latest_reported_values(num, sub, [FLOW_TAGS["revenues"]], [1, 4])
        .select("cik", "period_end", "qtrs", col("value").alias("revenues"))
        .withColumn(
            "prior_revenues", F.max(revenues).over(_month_lag_window(12, "cik", "qtrs"))
        )
        .withColumn("growth", when(prior > 0, ratio(revenues - prior, prior)))
    )


def quarterly_cash_flow(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Derive single-quarter cash flows by differencing consecutive year-to-date amounts."""
    year_start = month_index("period_end") - 3 * col("qtrs")
    lagged_ytd = F.max("value").over(_month_lag_window(3, "cik", "tag", year_start))
    prior_ytd = when(col("qtrs") == 1, 0).otherwise(lagged_ytd)
    return (
        get_latest_reported_values(num, sub, CASH_FLOW_TAGS, [1, 2, 3, 4])
        .withColumn("quarter_value", (col("value") - prior_ytd).cast(TOTAL))
        .withColumnRenamed("value", "year_to_date")
    )


def trailing_revenue(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute quarterly and trailing twelve-month (TTM) revenues for each quarter.

    Annual reports omit Q4, so it is ``derived`` as the full year minus the first nine months.
    """

    def get_revenue(qtrs: int) -> Column:
        return max_value_where(col("qtrs") == qtrs)

    derived_q4 = col("year") - F.max("nine_months").over(_month_lag_window(3, "cik"))
    quarterly = col("quarter_revenues")
    ttm = sum(
        (F.max(quarterly).over(_month_lag_window(n, "cik")) for n in (3, 6, 9)),
        start=quarterly,
    )
    return (
        get_latest_reported_values(num, sub, [FLOW_TAGS["revenues"]], [1, 3, 4])
        .groupBy("cik", "period_end")
        .agg(
            get_revenue(1).alias("quarter"),
            get_revenue(3).alias("nine_months"),
            get_revenue(4).alias("year"),
        )
        .withColumn("quarter_revenues", coalesce("quarter", derived_q4))
        .filter(quarterly.isNotNull())
        .select(
            "cik",
            "period_end",
            quarterly.cast(TOTAL),
            col("quarter").isNull().alias("derived"),
            ttm.cast(TOTAL).alias("trailing_revenues"),
        )
    )


def restated_figures(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Find consolidated facts whose latest reported value differs from the original.

    Each fact appears in few filings, so map-side aggregation would use memory without shrinking
    the shuffle. Rows are repartitioned by fact key first, with partitions scaled to the row count.
    """
    n_partitions = estimate_task_count(num.sparkSession, num.count(), FACTS_PER_TASK)
    fact_key = ["tag", "ddate", "qtrs", "uom"]
    valid_facts = num.filter(is_consolidated() & all_not_null(*fact_key, "value"))
    version = struct(*FILING_ORDER, "value")
    original = col("original_value")
    latest = col("latest_value")
    return (
        join_filer_info(valid_facts.select("adsh", *fact_key, "value"), sub)
        .repartition(n_partitions, "cik", *fact_key)
        .groupBy("cik", *fact_key, *FILING_ORDER)
        .agg(F.max("value").alias("value"))
        .groupBy("cik", *fact_key)
        .agg(
            F.min(version)["adsh"].alias("original_adsh"),
            F.min(version)["value"].alias("original_value"),
            F.max(version)["adsh"].alias("latest_adsh"),
            F.max(version)["value"].alias("latest_value"),
            (F.max(version)["value"] - F.min(version)["value"])
            .cast(TOTAL)
            .alias("difference"),
            count("*").alias("n_filings"),
        )
        .filter(original != latest)
    )


def loss_streaks(num: DataFrame, sub: DataFrame, min_reports: int = 3) -> DataFrame:
    """Find net loss streaks in reports three months apart; ``ongoing`` if no later report exists."""
    periodic_filings = sub.filter(col("form").isin(*PERIODIC_FORMS))
    reports = get_latest_filings(periodic_filings, ["cik", "period"], "form")
    window = Window.partitionBy("cik").orderBy("period")
    is_loss = col("net_income") < 0
    month = month_index("period")
    continues_streak = lag(is_loss).over(window) & (
        month - lag(month).over(window) == 3
    )
    return (
        with_key_metrics(reports, num, "net_income")
        .withColumn("starts_streak", when(continues_streak, 0).otherwise(1))
        .withColumn("is_last", lead("period").over(window).isNull())
        .filter(is_loss)
        .withColumn("streak", F.sum("starts_streak").over(window))
        .groupBy("cik", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("n_reports"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("n_reports") >= min_reports)
        .drop("streak")
    )


def _month_lag_window(months: int, *partition_cols: Column | str) -> WindowSpec:
    """Return a range window over the row, if any, whose period ends exactly ``months`` earlier."""
    month_window = Window.partitionBy(*partition_cols).orderBy(
        month_index("period_end")
    )
    return month_window.rangeBetween(-months, -months)
