"""Tag definitions and usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lower,
    size,
    struct,
    trim,
)

from filinglake.analytics.filings import get_distinct_filings
from filinglake.functions.figures import all_not_null
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN, STATEMENTS

DEFINITION_COLUMNS = ("custom", "datatype", "iord", "crdr", "tlabel", "doc")


def tag_dictionary(tag: DataFrame) -> DataFrame:
    """Return the latest definition per tag and version, with its release range and count."""
    latest = F.max(struct(QUARTER_COLUMN, *DEFINITION_COLUMNS))
    releases = collect_set(QUARTER_COLUMN)
    return tag.groupBy("tag", "version").agg(
        *(latest[name].alias(name) for name in DEFINITION_COLUMNS),
        array_min(releases).alias("first_quarter"),
        array_max(releases).alias("last_quarter"),
        size(releases).cast("bigint").alias("n_quarters"),
    )


def get_latest_labels(tag: DataFrame) -> DataFrame:
    """Return the ``tlabel`` of :func:`tag_dictionary` without reading the large ``doc`` column."""
    label = F.max(struct(QUARTER_COLUMN, "tlabel"))["tlabel"]
    return tag.groupBy("tag", "version").agg(label.alias("tlabel"))


def tag_usage(pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Return filing and company counts and the most common label for each statement and tag.

    Labels are lowercased and trimmed before comparison, and each filing counts once per label.
    """
    group_cols = ["stmt", "tag"]
    lines = pre.filter(col("stmt").isin(*STATEMENTS) & all_not_null("adsh", "tag"))
    usages = lines.select(
        *group_cols, "adsh", (col("version") == col("adsh")).alias("is_custom")
    )
    usage_counts = (
        salted_join(usages, get_distinct_filings(sub, "cik"), ["adsh"], "left")
        .groupBy(*group_cols, "cik", "adsh")
        .agg(bool_or("is_custom").alias("is_custom"))
        .groupBy(group_cols)
        .agg(
            count("*").alias("n_filings"),
            count_distinct("cik").alias("n_companies"),
            count_if("is_custom").alias("n_custom_filings"),
        )
    )
    most_common_label = F.min(struct(-col("votes"), "label"))["label"]
    label_stats = (
        lines.withColumn("label", trim(lower("plabel")))
        .filter(col("label") != "")
        .groupBy(*group_cols, "label")
        .agg(count_distinct("adsh").alias("votes"))
        .groupBy(group_cols)
        .agg(count("*").alias("n_labels"), most_common_label.alias("common_label"))
    )
    return usage_counts.join(label_stats, group_cols, "left").fillna({"n_labels": 0})
