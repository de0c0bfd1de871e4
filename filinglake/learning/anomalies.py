"""Rank filings by anomaly score, relative to their industry and the company's own history.

Each filing is described by a few signals. A signal's baseline is its median and spread among
comparable filings, both of which are robust to outliers. The anomaly score is the Euclidean norm
of a filing's robust z-scores, and the signal that deviates most is reported as the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log10,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from filinglake.analytics.filings import base_form, get_distinct_filings
from filinglake.analytics.fundamentals import periods_per_year, with_key_metrics
from filinglake.functions.arithmetic import as_double, ratio
from filinglake.functions.figures import is_consolidated
from filinglake.operators.audits import presentation_coverage
from filinglake.operators.ordering import with_running_sum
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN
from filinglake.scratch import materialize

# Lower bound on each signal's spread, so that negligible differences never yield large z-scores.
MIN_SPREADS = {
    "size": 0.25,
    "leverage": 0.05,
    "turnover": 0.05,
    "margin": 0.05,
    "cash_share": 0.02,
    "imbalance": 0.005,
    "n_figures": 0.1,
    "unpresented_share": 0.05,
    "size_against_history": 0.1,
    "leverage_against_history": 0.05,
    "margin_against_history": 0.05,
}
TRACKED_SIGNALS = ("size", "leverage", "margin")

NON_CURRENCY_UNITS = ("shares", "pure")

# Minimum sample sizes for a reliable company or industry baseline.
MIN_COMPANY_FILINGS = 3
MIN_INDUSTRY_FILINGS = 30

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563
SKETCH_ACCURACY = 1_000


def anomaly_scores(num: DataFrame, pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Return one row per filing with ``anomaly_score``, ``main_reason``, its signed
    ``main_deviation``, and ``review_rank``, the rank by descending score within the release.
    """
    signals_df = materialize(_compute_filing_signals(num, pre, sub), "filing-signals")
    filings = _with_company_deviations(signals_df)
    deviations = array_compact(array(*map(_robust_z_score, MIN_SPREADS)))
    sum_squares = aggregate(
        "deviations", lit(0.0), lambda acc, z: acc + z["size"] * z["size"]
    )
    max_deviation = array_max("deviations")
    scored = (
        _with_peer_quantiles(filings, signals_df)
        .withColumn("deviations", deviations)
        .select(
            "adsh",
            "cik",
            "sic",
            "form",
            QUARTER_COLUMN,
            sqrt(sum_squares).alias("anomaly_score"),
            max_deviation["signal"].alias("main_reason"),
            max_deviation["deviation"].alias("main_deviation"),
        )
    )
    rank_input = scored.withColumns(
        {"worst_first": -col("anomaly_score"), "one": lit(1)}
    )
    ranked = with_running_sum(
        rank_input, [QUARTER_COLUMN], ["worst_first", "adsh"], "one"
    )
    return ranked.select(*scored.columns, col("running").alias("review_rank"))


def _compute_filing_signals(
    num: DataFrame, pre: DataFrame, sub: DataFrame
) -> DataFrame:
    """Compute the signals that depend on a single filing. Amendments use their base form."""
    filings = get_distinct_filings(sub, "cik", "sic", "form", "period", QUARTER_COLUMN)
    base_form_df = filings.withColumns(
        {"filed_as": col("form"), "form": base_form("form")}
    )
    metrics = ("assets", "liabilities", "equity", "cash", "revenues", "net_income")
    imbalance = col("assets") - col("liabilities") - col("equity")
    signals = {
        "size": col("size"),
        "leverage": _signed_log(ratio("liabilities", "assets")),
        "turnover": _signed_log(ratio("revenues", "assets") * periods_per_year()),
        "margin": _signed_log(ratio("net_income", "revenues")),
        "cash_share": _signed_log(ratio("cash", "assets")),
        "imbalance": _signed_log(ratio(imbalance, "assets")),
        "n_figures": log10(zeroifnull("n_figures") + 1),
        "unpresented_share": ratio("n_unpresented", "n_figures"),
    }
    return (
        with_key_metrics(base_form_df, num, *metrics)
        .join(presentation_coverage(num, pre), "adsh", "left")
        .join(_compute_amount_magnitudes(num), "adsh", "left")
        .withColumns({**signals, "form": col("filed_as")})
        .select(*filings.columns, *signals)
    )


def _compute_amount_magnitudes(num: DataFrame) -> DataFrame:
    """Compute the mean log10 magnitude of each filing's amounts, across all tags and currencies."""
    is_amount = (
        is_consolidated() & ~col("uom").isin(*NON_CURRENCY_UNITS) & (col("value") != 0)
    )
    magnitude = log10(F.abs(as_double("value")))
    return (
        num.filter(is_amount)
        .groupBy("adsh")
        .agg(F.round(avg(magnitude), 6).alias("size"))
    )


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p: nearly linear around zero and logarithmic far from it."""
    return signum(value) * log1p(F.abs(value))


def _with_company_deviations(filings: DataFrame) -> DataFrame:
    """Add each tracked signal's deviation from the company's own median.

    Comparing with the median flags only the outlier itself, not the filing that follows it.
    """
    medians = [
        when(
            count(name) >= MIN_COMPANY_FILINGS,
            percentile_approx(name, 0.5, SKETCH_ACCURACY),
        ).alias(name)
        for name in TRACKED_SIGNALS
    ]
    filings_with_cik = filings.filter(col("cik").isNotNull())
    baselines = filings_with_cik.groupBy("cik").agg(struct(*medians).alias("usual"))
    deviations = {
        f"{name}_against_history": col(name) - col("usual")[name]
        for name in TRACKED_SIGNALS
    }
    return (
        salted_join(filings, baselines, ["cik"], "left")
        .withColumns(deviations)
        .drop("usual")
    )


def _with_peer_quantiles(filings: DataFrame, skew_reference: DataFrame) -> DataFrame:
    """Add each signal's p10, p50 and p90 for the filing's ``industry`` and the whole ``market``."""

    def signal_quantiles(min_filings: int) -> Column:
        return struct(
            *(
                when(
                    count(name) >= min_filings,
                    percentile_approx(name, [0.1, 0.5, 0.9], SKETCH_ACCURACY),
                ).alias(name)
                for name in MIN_SPREADS
            )
        )

    industries = filings.groupBy("sic").agg(
        signal_quantiles(MIN_INDUSTRY_FILINGS).alias("industry")
    )
    market = filings.agg(signal_quantiles(1)).scalar()
    joined = salted_join(
        filings, industries, ["sic"], "left", skewed_like=skew_reference
    )
    return joined.withColumn("market", market)


def _robust_z_score(signal: str) -> Column:
    """Return a struct of the absolute z-score, signal name and signed z-score; null if missing."""
    quantiles = coalesce(col("industry")[signal], col("market")[signal])
    spread = greatest(
        (quantiles[2] - quantiles[0]) / INTERDECILE_RANGE_SIGMAS,
        lit(MIN_SPREADS[signal]),
    )
    z_score = (col(signal) - quantiles[1]) / spread
    details = struct(
        F.abs(z_score).alias("size"),
        lit(signal).alias("signal"),
        z_score.alias("deviation"),
    )
    return when(col(signal).isNotNull(), details)
