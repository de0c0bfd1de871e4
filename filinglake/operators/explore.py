"""Common analyst queries: table previews, facts with company names, and company search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from filinglake.functions.text import contains_pattern
from filinglake.operators.facts import (
    prefilter_figures,
    join_figures_to_lines,
    statement_lines,
)
from filinglake.operators.selection import bitmap_prefilter
from filinglake.operators.skew import salted_grid_join
from filinglake.scratch import materialize

DEFAULT_SEARCH = "APPLE"

# Row limit for each preview template.
PREVIEW_ROWS = {"all_columns": 100, "sample": 10}

COMPANY_FACT_COLUMNS = ("company_name", "tag", "value", "stmt", "plabel")


def preview(df: DataFrame, limit: int | None) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, or all rows if ``limit`` is ``None``."""
    return df if limit is None else df.limit(limit)


def select_companies(sub: DataFrame) -> DataFrame:
    """Select ``adsh`` and ``company_name`` from every submission, without deduplicating."""
    return sub.select("adsh", col("name").alias("company_name"))


def search_companies(sub: DataFrame, *search_terms: str) -> DataFrame:
    """Return each :func:`select_companies` row once per ``search_text`` found in its name.

    Matching is case-insensitive, ``%`` and ``_`` are wildcards, and an empty search falls back to
    ``DEFAULT_SEARCH``. Submissions are scanned once, regardless of the number of terms. Matches are
    materialized so that downstream joins have accurate size statistics.
    """
    terms = [term or DEFAULT_SEARCH for term in search_terms or [DEFAULT_SEARCH]]
    matched_terms = array(
        *(when(contains_pattern("company_name", term), term) for term in terms)
    )
    matches = select_companies(sub).withColumn("search_text", explode(matched_terms))
    return materialize(matches.filter(col("search_text").isNotNull()), "matches")


def join_company_names(
    facts: DataFrame, companies: DataFrame, limit: int | None = None
) -> DataFrame:
    """Join company names onto stored facts, dropping facts with no matching company."""
    return preview(
        salted_grid_join(facts, companies, ["adsh"]).select(*COMPANY_FACT_COLUMNS),
        limit,
    )


def build_company_facts(
    num: DataFrame, pre: DataFrame, companies: DataFrame, statements: Sequence[str]
) -> DataFrame:
    """Build the given companies' facts, with all columns, directly from the typed tables.

    Companies are joined to the statement lines first, so facts are never built for other companies.
    """
    lines = salted_grid_join(statement_lines(pre, statements), companies, ["adsh"])
    return join_figures_to_lines(
        prefilter_figures(num, pre, statements), lines, skewed_like=num
    )


def build_search_facts(
    num: DataFrame, pre: DataFrame, matches: DataFrame, statements: Sequence[str]
) -> DataFrame:
    """Run :func:`build_company_facts` on search matches, filtering figures before the shuffle."""
    return build_company_facts(
        bitmap_prefilter(num, matches.select("adsh")), pre, matches, statements
    )
