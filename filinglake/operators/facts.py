"""Build statement facts by joining each figure to every statement line that presents its tag.

The join key is filing and tag only. The join ignores the tag version and drops date, unit and
segment, so rows fan out and may be duplicates. This is by definition; nothing is deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, desc

from filinglake.operators.skew import salted_grid_join, salted_join
from filinglake.operators.staging import staged_value
from filinglake.schemas import QUARTER_COLUMN, STATEMENTS
from filinglake.sizing import is_small

FACT_JOIN_KEYS = ["adsh", "tag"]

# Large enough for a full standard taxonomy, whose tags cover nearly all figures.
MAX_BROADCAST_TAGS = 50_000

# Below this input size, shuffling is faster than finding the most frequent tags.
PREFILTER_MIN_TASKS = 4


def statement_lines(
    pre: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Return the lines of the given statements. Codes are case-sensitive: ``bs`` is not ``BS``."""
    if unknown := [code for code in statements if code not in STATEMENTS]:
        raise ValueError(f"No facts for statements {unknown}; choose from {STATEMENTS}")
    return pre.filter(col("stmt").isin(*statements)).select(
        *FACT_JOIN_KEYS, "stmt", "plabel"
    )


def prefilter_figures(
    num: DataFrame, pre: DataFrame, statements: Sequence[str]
) -> DataFrame:
    """Return a superset of the figures presented on the given statements.

    Most tags belong to a single statement. The most frequent tags that never appear on these
    statements are broadcast, and their figures are dropped before the shuffle. Custom tags are too
    rare to matter.
    """
    if set(statements) == set(STATEMENTS) or is_small(num, PREFILTER_MIN_TASKS):
        return num
    n_shown = count_if(col("stmt").isin(*statements)).alias("n_shown")
    tag_counts = pre.groupBy("tag").agg(count("*").alias("n_lines"), n_shown)
    excluded_tags = (
        tag_counts.filter("n_shown = 0")
        .orderBy(desc("n_lines"), "tag")
        .limit(MAX_BROADCAST_TAGS)
    )
    return num.join(broadcast(excluded_tags.select("tag")), "tag", "left_anti")


def join_figures_to_lines(
    num: DataFrame,
    lines: DataFrame,
    *extra_columns: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join figures to statement lines on filing and tag.

    Returns ``adsh``, ``tag``, ``value``, the other columns of ``lines``, and ``extra_columns`` from
    ``num``. There are far fewer lines than facts, so join filing or tag attributes to ``lines``
    first. If ``num`` is expensive to compute, pass ``skewed_like`` to sample for hot keys instead.
    """
    figures = num.select(*FACT_JOIN_KEYS, staged_value().alias("value"), *extra_columns)
    line_columns = [name for name in lines.columns if name not in FACT_JOIN_KEYS]
    joined = salted_grid_join(figures, lines, FACT_JOIN_KEYS, left_like=skewed_like)
    return joined.select(*FACT_JOIN_KEYS, "value", *line_columns, *extra_columns)


def build_statement_facts(
    num: DataFrame, pre: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Build the facts for the given statements from typed or staged tables in a single join."""
    lines = statement_lines(pre, statements)
    return join_figures_to_lines(
        prefilter_figures(num, pre, statements), lines, skewed_like=num
    )


def build_quarter_facts(
    num: DataFrame, pre: DataFrame, quarter: str, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Build the facts whose figure and line are both in the given release, such as ``2023q4``."""
    in_release = col(QUARTER_COLUMN) == quarter
    return build_statement_facts(
        num.filter(in_release), pre.filter(in_release), statements
    )


def compute_statement_totals(
    num: DataFrame, pre: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Compute ``n_facts``, ``total_value`` and ``last_quarter`` per filing and statement.

    ``last_quarter`` is the latest release that contributed a figure. The facts are never built:
    figures are pre-aggregated to one subtotal per filing, tag and release before the shuffle, and
    each line then counts its tag's subtotals once.
    """
    subtotals = num.groupBy(*FACT_JOIN_KEYS, QUARTER_COLUMN).agg(
        count("*").alias("n_figures"), F.sum(staged_value()).alias("subtotal")
    )
    lines = statement_lines(pre, statements).drop("plabel")
    return (
        salted_join(lines, subtotals, FACT_JOIN_KEYS)
        .groupBy("adsh", "stmt")
        .agg(
            F.sum("n_figures").alias("n_facts"),
            F.sum("subtotal").alias("total_value"),
            F.max(QUARTER_COLUMN).alias("last_quarter"),
        )
    )


def control_total_aggregates() -> list[Column]:
    """Return control total aggregates for figures or facts: row count, filing count, value sum."""
    return [
        count("*").alias("n_rows"),
        count_distinct("adsh").alias("n_filings"),
        F.sum("value").alias("sum_value"),
    ]
