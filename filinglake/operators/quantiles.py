"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. This module counts
the values, ranks them with a distributed running sum, and keeps only those at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from filinglake.operators.ordering import with_running_sum

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct non-null values with their cumulative row count (``running``)
    and the group's non-null row count (``total``).
    """
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    return with_running_sum(counts, keys, [column], "count").drop("count")


def interpolated_quantile(column: str, fraction: float) -> Column:
    """Return an aggregate over :func:`compute_cumulative_counts` that linearly interpolates the
    value at zero-based position ``fraction * (n - 1)``.
    """
    position = (col("total") - 1) * fraction
    lower = _value_at(column, floor(position))
    upper = _value_at(column, ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)


def discrete_quantile(column: str, fraction: float) -> Column:
    """Return an aggregate over :func:`compute_cumulative_counts` that selects the smallest value
    whose cumulative share of rows is at least ``fraction``.
    """
    return _value_at(column, ceil(col("total") * fraction) - 1)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, with a column per interpolated quantile."""
    quantiles = [
        interpolated_quantile(column, p).alias(name) for name, p in fractions.items()
    ]
    return compute_cumulative_counts(df, keys, column).groupBy(*keys).agg(*quantiles)


def _value_at(column: str, position: Column) -> Column:
    return F.min(when(col("running") > position, col(column)))
