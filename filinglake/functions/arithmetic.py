"""Null-safe division of amounts.

Amounts are summed as decimals for exactness but divided as doubles, because Spark keeps only six
decimal places when dividing two high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def as_double(column: Column | str) -> Column:
    """Cast a column, given by name or as an expression, to double."""
    return (col(column) if isinstance(column, str) else column).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if either input is null or the denominator is zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`ratio` multiplied by 100."""
    return ratio(numerator, denominator) * 100
