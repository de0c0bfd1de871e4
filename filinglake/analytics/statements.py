"""Financial statement views: denormalized, as presented, common-size, by segment and nested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
    struct,
    substring_index,
    when,
)

from filinglake.analytics.filings import get_distinct_filings
from filinglake.analytics.tags import get_latest_labels
from filinglake.functions.arithmetic import percentage, ratio
from filinglake.functions.figures import all_not_null, max_value_where, is_consolidated
from filinglake.operators.facts import FACT_JOIN_KEYS, statement_lines
from filinglake.operators.skew import salted_grid_join, salted_join
from filinglake.schemas import QUARTER_COLUMN, STATEMENTS

# Unlike FACT_JOIN_KEYS, this join key matches a fact to a line only if the tag version matches too.
VERSIONED_KEY = ["adsh", "tag", "version"]

MEASURE_COLUMNS = ["ddate", "qtrs", "uom"]

# The tag used as the denominator in each common-size statement.
BASE_TAGS = {"BS": "Assets", "IS": "Revenues"}

SINGLE_SEGMENT_PATTERN = r"\A[^=;]+=[^=;]+;\z"


def denormalized_facts(
    num: DataFrame, pre: DataFrame, sub: DataFrame, tag: DataFrame
) -> DataFrame:
    """Return facts with their company, period, unit and tag label. Missing values stay null.

    Company and label are joined to the statement lines first, so the facts are shuffled only once.
    """
    lines = pre.filter(
        col("stmt").isin(*STATEMENTS) & all_not_null(*VERSIONED_KEY)
    ).select(*VERSIONED_KEY, "stmt", "plabel")
    filings = get_distinct_filings(sub, "cik", "name", "sic", "form", "period")
    labelled_lines = salted_join(
        lines, get_latest_labels(tag), ["tag", "version"], "left"
    )
    enriched_lines = salted_join(
        labelled_lines, filings, ["adsh"], "left", skewed_like=lines
    )
    fact_cols = [*MEASURE_COLUMNS, "segments", "coreg", "value"]
    facts = num.select(*VERSIONED_KEY, *fact_cols)
    filing_cols = ["cik", col("name").alias("company_name"), "sic", "form", "period"]
    return salted_grid_join(
        facts, enriched_lines, VERSIONED_KEY, right_like=lines
    ).select("adsh", *filing_cols, "stmt", "tag", "tlabel", "plabel", *fact_cols)


def statements_as_presented(
    num: DataFrame, pre: DataFrame, sub: DataFrame
) -> DataFrame:
    """Return each distinct statement line with its current and prior-period amounts.

    The current amount is the consolidated period-end fact with the shortest duration, with ties
    broken by unit. The prior amount has the same duration and unit. Both are null for headings.
    """
    periods = get_distinct_filings(sub.filter(col("period").isNotNull()), "period")
    facts = num.filter(
        is_consolidated() & all_not_null(*VERSIONED_KEY, *MEASURE_COLUMNS, "value")
    ).select(*VERSIONED_KEY, *MEASURE_COLUMNS, "value")
    ddate, period = col("ddate"), col("period")
    prior = F.max(when(ddate < period, struct("ddate", "value")))
    amount_cols = ["qtrs", "uom", "value", "prior_ddate", "prior_value"]
    line_amounts = (
        salted_join(facts, periods, ["adsh"])
        .groupBy(*VERSIONED_KEY, "qtrs", "uom")
        .agg(
            max_value_where(ddate == period).alias("value"),
            prior["ddate"].alias("prior_ddate"),
            prior["value"].alias("prior_value"),
        )
        .filter(col("value").isNotNull())
        .groupBy(*VERSIONED_KEY)
        .agg(F.min(struct(*amount_cols)).alias("amounts"))
    )
    all_lines = pre.filter(col("stmt").isin(*STATEMENTS)).select(
        "adsh", "stmt", "report", "line", "tag", "version", "plabel"
    )
    lines = salted_join(
        all_lines, periods.select("adsh"), ["adsh"], "left_semi"
    ).distinct()
    enriched_lines = salted_join(
        lines, line_amounts, VERSIONED_KEY, "left", skewed_like=all_lines
    )
    return enriched_lines.select(*all_lines.columns, "amounts.*")


def common_size_statements(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Express balance sheet facts as a percentage of total assets, and income facts of revenues.

    The denominator is the filing's consolidated value for the same date, duration and unit.
    """
    context_key = ["adsh", *MEASURE_COLUMNS]
    facts = num.filter(
        all_not_null(*context_key, "tag", "value") & col("coreg").isNull()
    ).select(*context_key, "tag", "segments", "value")
    statement_tags = statement_lines(pre, list(BASE_TAGS)).drop("plabel").distinct()
    base_values = (
        facts.filter(col("segments").isNull() & col("tag").isin(*BASE_TAGS.values()))
        .groupBy(*context_key)
        .agg(
            *(
                max_value_where(col("tag") == tag).alias(stmt)
                for stmt, tag in BASE_TAGS.items()
            )
        )
    )
    denominator = coalesce(
        *(when(col("stmt") == stmt, col(stmt)) for stmt in BASE_TAGS)
    )
    statement_facts = salted_join(facts, statement_tags, FACT_JOIN_KEYS)
    return (
        salted_join(
            statement_facts, base_values, context_key, "left", skewed_like=facts
        )
        .withColumn("base_value", denominator)
        .select(
            "adsh", "stmt", "tag", *MEASURE_COLUMNS, "segments", "value", "base_value"
        )
        .withColumn("percentage", percentage("value", "base_value"))
    )


def segment_concentration(num: DataFrame) -> DataFrame:
    """Return the member count, total and largest member for each fact segmented on one axis."""
    group_cols = ["adsh", "tag", *MEASURE_COLUMNS]
    is_single_axis = col("segments").rlike(SINGLE_SEGMENT_PATTERN)
    axis = substring_index("segments", "=", 1)
    member = substring_index(substring_index("segments", ";", 1), "=", -1)
    top_member = F.min(struct(-col("amount"), "member"))["member"]
    return (
        num.filter(
            col("coreg").isNull() & all_not_null(*group_cols, "value") & is_single_axis
        )
        .groupBy(*group_cols, axis.alias("axis"), member.alias("member"))
        .agg(F.max("value").alias("amount"))
        .groupBy(*group_cols, "axis")
        .agg(
            count("*").alias("n_members"),
            F.sum("amount").alias("segment_total"),
            top_member.alias("top_member"),
            F.max("amount").alias("top_value"),
        )
        .withColumn("top_share", ratio("top_value", "segment_total"))
    )


def filing_documents(num: DataFrame, pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Return one nested row per filing, with the sorted consolidated facts of its three statements.

    Very large filings consist mostly of segment facts and duplicate rows. Neither is collected
    into the array, so document size is bounded by the line items on the primary statements.
    """
    fact_cols = ["tag", *MEASURE_COLUMNS, "value"]
    facts = num.filter(is_consolidated() & all_not_null(*fact_cols)).select(
        "adsh", *fact_cols
    )
    statement_tags = statement_lines(pre).drop("plabel").distinct()
    nested_facts = (
        salted_join(facts, statement_tags, FACT_JOIN_KEYS)
        .groupBy("adsh")
        .agg(sort_array(collect_set(struct("stmt", *fact_cols))).alias("figures"))
    )
    return (
        get_distinct_filings(sub, "cik", "name", "form", "period", QUARTER_COLUMN)
        .join(nested_facts, "adsh", "left")
        .withColumn("figures", coalesce("figures", array()))
    )
