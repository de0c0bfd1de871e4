"""Filing and filer analytics: amendments, company history, corporate families and timeliness.

Submissions with the same accession number are treated as duplicates and counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    explode_outer,
    floor,
    lag,
    percentile,
    regexp_replace,
    split,
    struct,
    when,
)

from filinglake.functions.figures import all_not_null, max_value_where, is_consolidated
from filinglake.functions.periods import calendar_quarter, month_index
from filinglake.operators.components import find_connected_components
from filinglake.operators.ordering import with_lag, with_running_sum
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN

# Filings are ordered by acceptance timestamp (nulls first), then by accession number.
FILING_ORDER = ("accepted", "adsh")

AMENDMENT_SUFFIX = "/A"

# Annual and quarterly report forms, including their amendments.
REPORT_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")

MONTHS_PER_QUARTER = 3

# An original filing and its amendments share this key, as versions of the same report.
REPORT_KEY = ("cik", "period", "base_form")


def base_form(form: Column | str) -> Column:
    """Return the form type without its amendment suffix."""
    return regexp_replace(form, rf"{AMENDMENT_SUFFIX}\z", "")


def get_distinct_filings(sub: DataFrame, *columns: str) -> DataFrame:
    """Select ``adsh`` and the given columns, deduplicated on ``adsh``."""
    return sub.select("adsh", *columns).dropDuplicates(["adsh"])


def get_latest_filings(sub: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the latest filing per non-null combination of ``keys``, with the given columns."""
    return (
        sub.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max(struct(*FILING_ORDER, *columns)).alias("latest"))
        .select(*keys, "latest.*")
    )


def join_filer_info(facts: DataFrame, sub: DataFrame) -> DataFrame:
    """Add ``cik`` and ``accepted`` to facts, dropping rows with no matching company."""
    filings = get_distinct_filings(
        sub.filter(col("cik").isNotNull()), "cik", "accepted"
    )
    return salted_join(facts, filings, ["adsh"])


def filing_gaps(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Find consecutive reporting periods of a company that are more than a quarter apart.

    ``n_recoverable`` counts the distinct consolidated facts dated within the gap that appear in any
    of the company's filings, usually as comparatives.
    """
    reports = sub.filter(
        col("form").isin(*REPORT_FORMS) & all_not_null("cik", "period")
    )
    periods = reports.select("cik", col("period").alias("next_period")).distinct()
    # A company has at most one period per day, which bounds the window partition size.
    previous_period = lag("next_period").over(
        Window.partitionBy("cik").orderBy("next_period")
    )
    gap_months = month_index("next_period") - month_index("previous_period")
    gaps = (
        periods.select("cik", previous_period.alias("previous_period"), "next_period")
        .withColumn(
            "n_missing", floor((gap_months - 1) / MONTHS_PER_QUARTER).cast("int")
        )
        .filter(col("n_missing") > 0)
    )

    fact_key = ["tag", "ddate", "qtrs", "uom"]
    facts = num.filter(all_not_null(*fact_key, "value") & is_consolidated()).select(
        "adsh", *fact_key
    )
    company_facts = join_filer_info(facts, sub).select("cik", *fact_key).distinct()
    ddate = col("ddate")
    daily_counts = company_facts.groupBy("cik", ddate).count()
    is_in_gap = (ddate > col("previous_period")) & (ddate < col("next_period"))
    return (
        gaps.join(daily_counts, "cik", "left")
        .groupBy(gaps.columns)
        .agg(F.sum(when(is_in_gap, col("count")).otherwise(0)).alias("n_recoverable"))
    )


def current_filings(sub: DataFrame) -> DataFrame:
    """Return the latest and first filing for each company, period and base form."""
    version = struct(*FILING_ORDER, "form")
    return (
        _get_report_versions(sub)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max(version)["adsh"].alias("adsh"),
            F.max(version)["form"].alias("form"),
            F.min(version)["adsh"].alias("first_adsh"),
            count("*").alias("n_filings"),
        )
    )


def amendment_changes(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the facts each amendment added, removed or changed relative to the filing it replaces.

    A filing belongs to at most two pairs: once as the amendment and once as the amended filing.
    Joining facts to the exploded pairs scans them once and puts both sides of a diff in one group.
    """
    amendments = (
        with_lag(_get_report_versions(sub), REPORT_KEY, FILING_ORDER, ["adsh"])
        .filter(col("form").endswith(AMENDMENT_SUFFIX) & col("previous").isNotNull())
        .select(
            col("adsh").alias("amendment"), col("previous.adsh").alias("previous_adsh")
        )
    )
    exploded_pairs = amendments.withColumn(
        "adsh", explode(array("amendment", "previous_adsh"))
    )
    fact_key = ["tag", "ddate", "qtrs", "uom", "segments", "coreg"]
    facts = num.filter(all_not_null("tag", "value")).select("adsh", *fact_key, "value")

    is_amendment = col("adsh") == col("amendment")
    old = max_value_where(~is_amendment)
    new = max_value_where(is_amendment)
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        salted_join(facts, exploded_pairs, ["adsh"])
        .groupBy("amendment", "previous_adsh", *fact_key)
        .agg(
            change_type.alias("change_type"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        .filter(col("change_type").isNotNull())
        .withColumnRenamed("amendment", "adsh")
    )


def company_history(sub: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name and industry, with validity intervals.

    A version spans consecutive filings with equal values; reverting to old values starts a new one.
    """
    tracked_cols = ["name", "sic"]
    valid_submissions = sub.filter(all_not_null("cik", "accepted"))
    filings = get_distinct_filings(valid_submissions, "cik", "accepted", *tracked_cols)
    change_flags = with_lag(filings, ["cik"], FILING_ORDER, tracked_cols).withColumn(
        "starts_version",
        (~col("previous").eqNullSafe(struct(*tracked_cols))).cast("int"),
    )
    versions = (
        with_running_sum(
            change_flags.drop("previous"), ["cik"], FILING_ORDER, "starts_version"
        )
        .withColumn("version_no", col("running").cast("int"))
        .groupBy("cik", "version_no", *tracked_cols)
        .agg(F.min("accepted").alias("valid_from"), count("*").alias("n_filings"))
        .withColumn("newest_first", -col("version_no"))
    )
    valid_to = col("previous.valid_from").alias("valid_to")
    return with_lag(versions, ["cik"], ["newest_first"], ["valid_from"]).select(
        "cik", "version_no", *tracked_cols, "valid_from", valid_to, "n_filings"
    )


def corporate_families(sub: DataFrame) -> DataFrame:
    """Group filers and co-registrants into connected components linked by joint filings.

    ``group_id`` is the smallest cik in the component. An unlinked company forms its own group.
    """
    coregistrant_ciks = F.filter(
        split("aciks", " "), lambda token: token.rlike(r"\A[0-9]{1,18}\z")
    )
    edges = (
        sub.filter(col("cik").isNotNull())
        .select("cik", explode_outer(coregistrant_ciks).alias("partner"))
        .withColumn("partner", coalesce(col("partner").cast("bigint"), "cik"))
    )
    members = (
        edges.select(explode(array("cik", "partner")).alias("cik"))
        .distinct()
        .join(
            find_connected_components(edges, "cik", "partner").toDF("cik", "root"),
            "cik",
            "left",
        )
        .select("cik", coalesce("root", "cik").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "cik", "group_id", "group_size"
    )


def filing_timeliness(sub: DataFrame) -> DataFrame:
    """Summarize days from period end to filing, and late releases, by filing quarter and form.

    The percentile aggregate stores one count per distinct lag, so its memory use does not grow with
    the number of filings.
    """
    required_cols = ("form", "period", "filed")
    lag_days = datediff("filed", "period")
    quantiles = percentile(lag_days, [0.5, 0.9])
    return (
        get_distinct_filings(
            sub.filter(all_not_null(*required_cols)), *required_cols, QUARTER_COLUMN
        )
        .withColumn("filed_quarter", calendar_quarter("filed"))
        .groupBy("filed_quarter", "form")
        .agg(
            count("*").alias("n_filings"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
            F.max(lag_days).alias("max_days"),
            count_if(col(QUARTER_COLUMN) > col("filed_quarter")).alias(
                "n_late_release"
            ),
        )
    )


def _get_report_versions(sub: DataFrame) -> DataFrame:
    valid_submissions = sub.filter(all_not_null("cik", "period", "form"))
    filings = get_distinct_filings(
        valid_submissions, "cik", "period", "form", "accepted"
    )
    return filings.withColumn("base_form", base_form("form"))
