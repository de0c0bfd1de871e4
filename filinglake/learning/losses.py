"""Predict the probability that a periodic report shows a loss, from the company's prior reports."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    row_number,
    tanh,
    when,
    zeroifnull,
)

from filinglake.analytics.filings import get_distinct_filings
from filinglake.analytics.fundamentals import (
    ANNUAL_FORM,
    PERIODIC_FORMS,
    periods_per_year,
    with_key_metrics,
)
from filinglake.functions.arithmetic import ratio
from filinglake.functions.figures import all_not_null
from filinglake.operators.ordering import with_running_sum
from filinglake.operators.skew import salted_join
from filinglake.scratch import materialize

RECENT_FILING_DAYS = 4
REGULARIZATION = 0.01


def build_loss_examples(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Build the ``is_loss`` label and ``features`` for each periodic report that has net income.

    To avoid leakage, all features except the form type use only reports filed on earlier dates.
    """
    periodic = sub.filter(
        col("form").isin(*PERIODIC_FORMS) & all_not_null("cik", "filed")
    )
    filings = get_distinct_filings(periodic, "cik", "form", "period", "filed")
    reports = materialize(
        with_key_metrics(
            filings, num, "net_income", "revenues", "assets", "liabilities"
        )
        .filter(col("net_income").isNotNull())
        .withColumn("is_loss", col("net_income") < 0),
        "reports",
    )
    is_annual = (col("form") == ANNUAL_FORM).cast("double")
    return salted_join(
        reports, _compute_history_features(reports), ["cik", "filed"]
    ).select(
        "adsh",
        "cik",
        "filed",
        "is_loss",
        array_append("record", is_annual).alias("features"),
    )


def predict_losses(num: DataFrame, sub: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression to the reports filed before ``cutoff``, and score all others."""
    examples = materialize(build_loss_examples(num, sub), "examples")
    train_df = examples.filter(col("filed") < cutoff).select(
        array_to_vector("features").alias("features"),
        col("is_loss").cast("double").alias("label"),
    )
    n_examples, n_losses = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_losses < n_examples:
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-4).fit(
            train_df
        )
        terms = (
            col("features")[i] * weight for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, start=lit(model.intercept))))
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((n_losses + 1) / (n_examples + 2))
    test_df = examples.filter(col("filed") >= cutoff)
    return test_df.select(
        "adsh", "cik", "is_loss", probability.alias("loss_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the report count, loss count, ROC AUC and Brier score.

    AUC is the fraction of (loss, profit) pairs ranked correctly, with ties counting as half.
    """
    error = col("loss_probability") - col("is_loss").cast("double")
    score_counts = predictions.groupBy(col("loss_probability").alias("level")).agg(
        count_if("is_loss").alias("losses"),
        count_if(~col("is_loss")).alias("profits"),
        F.sum(error * error).alias("squared_error"),
    )
    scored = score_counts.withColumn("is_scored", col("level").isNotNull())
    ranked = with_running_sum(scored, ["is_scored"], ["level"], "profits")
    profits_below = col("running") - col("profits") / 2
    n_losses = F.sum("losses")
    n_profits = F.sum("profits")
    return ranked.agg(
        zeroifnull(n_losses + n_profits).alias("n_reports"),
        zeroifnull(n_losses).alias("n_losses"),
        ratio(ratio(F.sum(col("losses") * profits_below), n_losses), n_profits).alias(
            "roc_auc"
        ),
        ratio(F.sum("squared_error"), n_losses + n_profits).alias("brier_score"),
    )


def _compute_history_features(reports: DataFrame) -> DataFrame:
    """Compute lagged features (``record``) per company and filing date; missing averages are zero.

    Reports are averaged per day first, so each window partition has at most one row per day.
    """
    signals = {
        "loss": when(col("is_loss"), 1.0).otherwise(-1.0),
        "margin": _squash_ratio(ratio("net_income", "revenues"), typical=0.2),
        "return": _squash_ratio(
            ratio("net_income", "assets") * periods_per_year(), typical=0.2
        ),
        "leverage": _squash_ratio(ratio("liabilities", "assets") - 0.5, typical=1.0),
    }
    daily_signals = reports.groupBy("cik", "filed").agg(
        *(avg(signal).alias(name) for name, signal in signals.items())
    )
    company_window = Window.partitionBy("cik").orderBy("filed")
    lookbacks = [
        company_window.rowsBetween(start, -1)
        for start in (-1, -RECENT_FILING_DAYS, Window.unboundedPreceding)
    ]
    averages = [
        zeroifnull(avg(name).over(window)) for name in signals for window in lookbacks
    ]
    is_first = (row_number().over(company_window) == 1).cast("double")
    return daily_signals.select(
        "cik", "filed", array(*averages, is_first).alias("record")
    )


def _squash_ratio(value: Column, typical: float) -> Column:
    """Map a ratio into (-1, 1) with tanh, so that a single outlier cannot dominate an average."""
    return tanh(value / typical)
