"""A positive-unlabelled (PU) text quality classifier, trained without negative examples.

Each text maps to one cell of a fixed grid of binned surface features. Spark counts unlabelled and
trusted documents per cell. These counts are sufficient for training, so no sampling is needed. The
class prior is estimated as in Garg et al., "Mixture Proportion Estimation and PU Learning"
(2021), and the model minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator" (2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, get, lit

from filinglake.llm.measurements import share
from filinglake.llm.texts import counts_to_offsets

# Each feature is a ratio of two metrics: (numerator, denominator, bin edges). The grid has 110,592
# cells, which bounds the number of rows collected to the driver.
FEATURES = (
    ("n_symbols", "n_words", (0.02, 0.1, 0.5)),
    ("n_capitals", "word_chars", (0.1, 0.25, 0.5)),
    ("n_repeat_words", "n_words", (0.2, 0.5, 0.8)),
    ("n_stutters", "n_words", (0.1, 0.25, 0.5)),
    ("word_chars", "n_words", (3, 8, 12)),
    ("n_words", "n_lines", (3, 10, 200)),
    ("n_exclamations", "n_words", (0.05, 0.5)),
    ("n_dup_lines", "n_lines", (0.1, 0.4)),
    ("n_digits", "word_chars", (0.05, 0.3)),
)

TRAINING_STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

# The estimated prior is an upper bound with probability of about 1 - CONFIDENCE_DELTA.
CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per feature bin, summed to give the log-odds of good quality."""

    prior: float
    weights: tuple[tuple[float, ...], ...]

    def score(self, metrics_df: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] computed from text metrics, including for null and empty texts.

        All rows and columns are preserved, including duplicates. An existing ``score`` is replaced.
        """
        terms = (
            get(lit(list(bin_weights)), bin_)
            for bin_weights, bin_ in zip(self.weights, _bucketize_features())
        )
        return metrics_df.withColumn("score", 1 / (1 + exp(-sum(terms))))


def fit_quality_model(
    unlabelled_df: DataFrame, positive_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit the model on the text metrics of an unlabelled corpus and of trusted positives.

    Both come from :func:`filinglake.llm.measurements.with_text_metrics` and may overlap. ``prior``,
    the fraction of good texts in the corpus, is estimated if omitted. Rows are not deduplicated.
    If either input is empty, training is skipped and every score is 0.5.
    """
    cell = array(*_bucketize_features()).alias("cell")
    counts = (
        unlabelled_df.select(cell, lit(False).alias("trusted"))
        .union(positive_df.select(cell, lit(True)))
        .groupBy("cell")
        .agg(count_if("trusted"), count_if(~col("trusted")))
        .collect()
    )
    offsets = counts_to_offsets([len(edges) + 1 for *_, edges in FEATURES])
    weights = np.zeros(offsets[-1])
    if any(row[1] for row in counts) and any(row[2] for row in counts):
        cells, positive, unlabelled = map(np.array, zip(*sorted(counts)))
        design = np.zeros((len(cells), len(weights)))
        np.put_along_axis(design, cells + offsets[:-1], 1, axis=1)
        prior = estimate_prior(design, positive, unlabelled) if prior is None else prior
        weights = minimise_risk(design, positive, unlabelled, prior)
    feature_weights = tuple(
        tuple(bin_weights.tolist()) for bin_weights in np.split(weights, offsets[1:-1])
    )
    return QualityModel(0.5 if prior is None else prior, feature_weights)


def estimate_prior(
    design: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive mass in the top-scoring cells."""
    p = positive / positive.sum()
    u = unlabelled / unlabelled.sum()
    margins = design @ _optimize_adam(design, lambda probs: (p + u) * probs - p)
    order = np.argsort(-margins)
    cum_p = np.cumsum(p[order])
    cum_u = np.cumsum(u[order])
    error_bound = sum(
        np.sqrt(np.log(4 / CONFIDENCE_DELTA) / (2 * n.sum()))
        for n in (positive, unlabelled)
    )
    cutoff = np.argmax(cum_p / (cum_u + error_bound))
    return float(min(1, cum_u[cutoff] / cum_p[cutoff]))


def minimise_risk(
    design: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss.

    The negative-class risk is the unlabelled risk minus the positives' contribution. A value below
    zero indicates overfitting, in which case the step performs gradient ascent on that term.
    """
    positive_mass = prior * positive / positive.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass

    def margin_gradient(probs: np.ndarray) -> np.ndarray:
        if -negative_mass @ np.log1p(-probs) < 0:
            return -negative_mass * probs
        return positive_mass * (probs - 1) + negative_mass * probs

    return _optimize_adam(design, margin_gradient)


def _optimize_adam(
    design: np.ndarray, margin_gradient: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Adam. ``margin_gradient`` maps cell probabilities to the loss gradient in each margin."""
    weights, first_moment, second_moment = np.zeros((3, design.shape[1]))
    for step in range(1, TRAINING_STEPS + 1):
        probs = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = margin_gradient(probs) @ design + WEIGHT_DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * direction
    return weights


def _bucketize_features() -> list[Column]:
    return [
        sum((share(numerator, denominator) >= edge).cast("int") for edge in edges)
        for numerator, denominator, edges in FEATURES
    ]
