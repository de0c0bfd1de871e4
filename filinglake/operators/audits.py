"""Domain-specific audits of keys, tag definitions, presentation, accounting rules and loads.

Where possible, audits aggregate to one row per key before joining, so that hot keys do not skew
the join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from filinglake.functions.figures import all_not_null, max_value_where, is_consolidated
from filinglake.operators.casting import cast_valid_rows, is_accepted
from filinglake.operators.selection import filter_by_keys
from filinglake.operators.skew import salted_join
from filinglake.schemas import (
    COLUMN_TYPES,
    FIGURE_KEY,
    QUARTER_COLUMN,
    STATEMENTS,
    TOTAL,
)
from filinglake.scratch import materialize

# Rule name -> (tag of the reported total, component tags that must sum to it).
ACCOUNTING_RULES = {
    "balance": ("Assets", ("Liabilities", "Equity")),
    "cash_flow": (
        "CashChange",
        ("OperatingCashFlow", "InvestingCashFlow", "FinancingCashFlow"),
    ),
}


def repeated_figures(num: DataFrame) -> DataFrame:
    """Find duplicate figure keys, setting ``conflict`` where their values differ.

    Nearly all keys are unique. Counting key hashes filters those out far more cheaply than
    grouping by eight columns, so the exact comparison only runs on the remaining candidates.
    """
    hashed_df = num.select(
        *FIGURE_KEY, "value", xxhash64(*FIGURE_KEY).alias("key_hash")
    )
    duplicate_hashes = (
        hashed_df.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        filter_by_keys(hashed_df, materialize(duplicate_hashes, "repeated-keys"))
        .groupBy(*FIGURE_KEY, "value")
        .count()
        .groupBy(*FIGURE_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("n_rows") > 1)
        .withColumn("conflict", col("n_values") > 1)
    )


def undefined_tags(num: DataFrame, pre: DataFrame, tag: DataFrame) -> DataFrame:
    """Find used tags with no definition, setting ``tag_known`` if another version has one."""
    keys = ["tag", "version"]
    usages = _union_with_source_flag(num.select(keys), pre.select(keys)).filter(
        all_not_null(*keys)
    )
    usage_counts = usages.groupBy(keys).agg(
        count_if("is_first").alias("n_num_rows"),
        count_if(~col("is_first")).alias("n_pre_rows"),
    )
    undefined_df = usage_counts.join(tag.select(keys).distinct(), keys, "left_anti")
    known_tags = tag.select("tag", lit(True).alias("tag_known")).distinct()
    flagged_df = salted_join(
        undefined_df, known_tags, ["tag"], "left", skewed_like=usages
    )
    return flagged_df.fillna({"tag_known": False})


def presentation_coverage(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Count, per filing, the figures that are included in a fact table, presented elsewhere or not
    presented at all, and the presentation lines with no matching figure.
    """
    tag_counts = (
        _union_with_source_flag(
            num.select("adsh", "tag"), pre.select("adsh", "tag", "stmt")
        )
        .filter(col("adsh").isNotNull())
        .groupBy("adsh", "tag")
        .agg(
            count_if("is_first").alias("figures"),
            count_if(~col("is_first")).alias("lines"),
            count_if(col("stmt").isin(*STATEMENTS)).alias("fact_lines"),
        )
    )
    is_matched = col("tag").isNotNull() & (col("figures") > 0) & (col("lines") > 0)
    has_fact_lines = col("fact_lines") > 0
    return tag_counts.groupBy("adsh").agg(
        F.sum("figures").alias("n_figures"),
        _sum_where(is_matched & has_fact_lines, "figures").alias("n_in_facts"),
        _sum_where(is_matched & ~has_fact_lines, "figures").alias("n_elsewhere"),
        _sum_where(~is_matched, "figures").alias("n_unpresented"),
        _sum_where(~is_matched, "lines").alias("n_empty_lines"),
    )


def broken_identities(num: DataFrame) -> DataFrame:
    """Find consolidated statements that violate an accounting rule, with zero tolerance.

    A rule applies only where all its tags are reported. Duplicate figures use the maximum value.
    """
    group_keys = ["adsh", "ddate", "qtrs", "uom"]
    tags = [
        tag
        for total, components in ACCOUNTING_RULES.values()
        for tag in (total, *components)
    ]
    amounts = [max_value_where(col("tag") == tag).alias(tag) for tag in tags]
    rule_structs = [
        struct(
            lit(name).alias("rule_name"),
            col(total).alias("reported"),
            reduce(add, map(col, components)).cast(TOTAL).alias("computed"),
        )
        for name, (total, components) in ACCOUNTING_RULES.items()
    ]
    return (
        num.filter(
            is_consolidated()
            & all_not_null(*group_keys, "value")
            & col("tag").isin(tags)
        )
        .groupBy(group_keys)
        .agg(*amounts)
        .select(*group_keys, inline(array(*rule_structs)))
        .filter(col("reported") != col("computed"))
        .withColumn("difference", (col("reported") - col("computed")).cast(TOTAL))
    )


def reconcile(
    source_df: DataFrame, loaded_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compare two tables as multisets with null-safe equality, shuffling their rows only once.

    For each ``group_keys`` group, returns the row count of each side, the number of source rows
    ``missing`` from the loaded table, and the number of ``extra`` rows in the loaded table.
    """
    row_counts = (
        _union_with_source_flag(source_df, loaded_df.select(source_df.columns))
        .groupBy(source_df.columns)
        .agg(
            count_if("is_first").alias("sent"), count_if(~col("is_first")).alias("kept")
        )
    )
    count_diff = col("sent") - col("kept")
    return row_counts.groupBy(*group_keys).agg(
        F.sum("sent").alias("source_rows"),
        F.sum("kept").alias("loaded_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("extra"),
    )


def verify_load(
    raw_df: DataFrame, typed_df: DataFrame, kind: str, quarters: Sequence[str]
) -> DataFrame:
    """:func:`reconcile` a typed table against the given quarters of a raw load, and count the
    rejected raw rows. Other quarters are not read.
    """
    types = COLUMN_TYPES[kind]
    in_quarters = col(QUARTER_COLUMN).isin(*quarters)
    raw_df = raw_df.filter(in_quarters)
    rejected_counts = raw_df.groupBy(QUARTER_COLUMN).agg(
        count_if(~is_accepted(types)).alias("rejected_rows")
    )
    diff_df = reconcile(
        cast_valid_rows(raw_df, types, QUARTER_COLUMN),
        typed_df.filter(in_quarters),
        [QUARTER_COLUMN],
    )
    return (
        rejected_counts.join(diff_df, QUARTER_COLUMN, "left")
        .select(
            QUARTER_COLUMN,
            "source_rows",
            "rejected_rows",
            "loaded_rows",
            "missing",
            "extra",
        )
        .fillna(0)
    )


def _union_with_source_flag(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return first_df.withColumn("is_first", lit(True)).unionByName(
        second_df.withColumn("is_first", lit(False)), allowMissingColumns=True
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
