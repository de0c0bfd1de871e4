"""Expressions on reported figures. The predicates can be pushed down to Parquet scans."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from filinglake.schemas import ACCEPTED_QTRS


def all_not_null(*column_names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def is_consolidated() -> Column:
    """Check whether a figure covers the whole filer rather than a segment or a co-registrant."""
    return col("segments").isNull() & col("coreg").isNull()


def is_consolidated_usd_fact(*tags: str) -> Column:
    """Check whether a figure is a dated, non-null, consolidated USD amount for one of ``tags``."""
    is_usd = col("uom") == "USD"
    return (
        col("tag").isin(*tags)
        & is_usd
        & is_consolidated()
        & all_not_null("ddate", "value")
    )


def has_null_key() -> Column:
    """Check whether ``adsh`` or ``tag`` is null, which excludes the row from the fact tables."""
    return ~all_not_null("adsh", "tag")


def has_invalid_qtrs(qtrs: Column) -> Column:
    """Check whether a duration is non-null and not in ``ACCEPTED_QTRS``."""
    return qtrs.isNotNull() & ~qtrs.isin(*ACCEPTED_QTRS)


def max_value_where(condition: Column) -> Column:
    """Aggregate to the maximum ``value`` among the rows that match a condition.

    Taking the maximum deduplicates figures that are repeated or have conflicting values.
    """
    return F.max(when(condition, col("value")))
