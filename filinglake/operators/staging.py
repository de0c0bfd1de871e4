"""Staging layer: select the columns that the models read, without adding or removing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from filinglake.schemas import AMOUNT_TYPE, REQUIRED_COLUMNS

# Defaults for nulls. Downstream, the default amount is an ordinary number and counts in totals.
NULL_VALUE_DEFAULT = -1
NULL_FOOTNOTE_DEFAULT = "nan"


def stage_figures(num: DataFrame) -> DataFrame:
    """Build ``stg_num``: reported figures, with defaults for null values and footnotes."""
    filled_columns = {
        "value": staged_value(),
        "footnote": coalesce("footnote", lit(NULL_FOOTNOTE_DEFAULT)),
    }
    return num.withColumns(filled_columns).select(*REQUIRED_COLUMNS["num"])


def stage_lines(pre: DataFrame) -> DataFrame:
    """Build ``stg_pre``: the statement lines on which filings present their tags."""
    return pre.select(*REQUIRED_COLUMNS["pre"])


def stage_filings(sub: DataFrame) -> DataFrame:
    """Build ``stg_sub``: filings and their companies."""
    return sub.select(*REQUIRED_COLUMNS["sub"])


def staged_value() -> Column:
    """Return the ``value`` column with nulls replaced by ``NULL_VALUE_DEFAULT``."""
    return coalesce("value", lit(NULL_VALUE_DEFAULT).cast(AMOUNT_TYPE))
