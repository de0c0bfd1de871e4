"""Pre-publish validation: each figure is either rejected with a reason or used to build facts.

A figure is valid if it has non-null keys and an accepted duration, and its filing has a submission
with a company and an industry. Nearly all are valid, so neither the valid nor the invalid path
joins every figure to the submissions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, when

from filinglake.functions.figures import all_not_null, has_invalid_qtrs, has_null_key
from filinglake.operators.facts import join_figures_to_lines, statement_lines
from filinglake.operators.selection import bitmap_prefilter
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN

PUBLISHED = "published"


def faulty_filings(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return filings in ``num`` with a missing or incomplete submission, labelled by ``outcome``."""
    submissions = sub.groupBy("adsh").agg(
        bool_and(all_not_null("cik", "sic")).alias("is_complete")
    )
    is_complete = col("is_complete")
    outcome = when(is_complete.isNull(), "no_submission").otherwise(
        "incomplete_submission"
    )
    return (
        num.select("adsh")
        .distinct()
        .join(submissions, "adsh", "left")
        .filter(~is_complete.eqNullSafe(True))
        .select("adsh", outcome.alias("outcome"))
    )


def find_invalid_figures(num: DataFrame, invalid_filings: DataFrame) -> DataFrame:
    """Return the rejected figures unchanged, with the first failure reason in ``outcome``."""
    checked = num.withColumn("outcome", _row_failure_reason())
    candidates = bitmap_prefilter(
        num.filter(_row_failure_reason().isNull()), invalid_filings.select("adsh")
    )
    return checked.dropna(subset="outcome").unionByName(
        salted_join(candidates, invalid_filings, ["adsh"])
    )


def build_valid_facts(
    num: DataFrame, pre: DataFrame, invalid_filings: DataFrame
) -> DataFrame:
    """Build facts from the valid figures. Invalid filings are excluded by dropping their lines."""
    lines = salted_join(
        statement_lines(pre), invalid_filings.select("adsh"), ["adsh"], "left_anti"
    )
    return join_figures_to_lines(
        num.filter(_row_failure_reason().isNull()), lines, QUARTER_COLUMN
    )


def _row_failure_reason() -> Column:
    return when(has_null_key(), "null_key").when(
        has_invalid_qtrs(col("qtrs")), "bad_qtrs"
    )
