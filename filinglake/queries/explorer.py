"""Data exploration queries: ad hoc SQL, previews, searches, statistics and exports."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filinglake.functions.text import to_csv_record
from filinglake.operators import explore, profiling
from filinglake.plans.explorer import (
    computed,
    export_result,
    offered_dataset,
    run_requests,
    run_sql,
    save_table,
    save_view,
)
from filinglake.queries import models
from filinglake.schemas import STATEMENTS
from filinglake.scratch import materialize, new_scratch_path
from filinglake.session import run_concurrently, union_all
from filinglake.sources import tables
from filinglake.sources.dataset import read_table, read_typed
from filinglake.sources.exports import write_csv

# Covers the default term, an apostrophe, both LIKE wildcards, an accent and a backslash.
EXAMPLE_SEARCH_TERMS = (explore.DEFAULT_SEARCH, "o'", "m_tual%inc", "mü", "\\xq")

EXAMPLE_REQUEST = """
    SELECT s.sic, s.fy, count(*) AS n_filings, sum(f.n_facts) AS n_facts, max(f.largest) AS largest
    FROM (SELECT adsh, count(*) AS n_facts, max(value) AS largest
          FROM FACT_INCOME_STATEMENT WHERE tag = 'Revenues' GROUP BY adsh) AS f
    JOIN (SELECT DISTINCT adsh, sic, fy FROM SUB WHERE form = '10-K') AS s USING (adsh)
    GROUP BY s.sic, s.fy
"""

EXAMPLE_VIEW_SQL = """
    SELECT tag, count(*) AS n_facts, count_if(value < 0) AS n_negative
    FROM fact_balance_sheet GROUP BY tag
"""

EXAMPLE_TABLE_SQL = """
    SELECT tag, count(*) AS n_facts, sum(value) AS total_value FROM fact_cashflow GROUP BY tag
"""

EXAMPLE_CROSS_NAMESPACE_SQL = """
    SELECT adsh, company_name, raw_rows, coalesce(stored_rows, 0) AS stored_rows
    FROM (SELECT adsh, count(*) AS raw_rows FROM RAW_STAGING.RAW_NUM GROUP BY adsh)
    LEFT JOIN (SELECT adsh, count(*) AS stored_rows FROM FACT_TABLE_STAGING.NUM GROUP BY adsh)
        USING (adsh)
    LEFT JOIN (SELECT adsh, max(name) AS company_name FROM FACT_TABLE_STAGING.SUB GROUP BY adsh)
        USING (adsh)
    WHERE adsh IS NOT NULL
"""

EXAMPLE_DIVISION_SQL = "SELECT adsh, value/qtrs FROM num WHERE value IS NOT NULL"

# A syntax error, wrong and unknown namespaces, a possible division by zero, and two valid queries.
EXAMPLE_REQUEST_BATCH = (
    ("SELEC adsh FROM num", tables.FACT_NAMESPACE),
    ("SELECT * FROM num", tables.RAW_NAMESPACE),
    ("SELECT 1", "nowhere"),
    (EXAMPLE_DIVISION_SQL, tables.FACT_NAMESPACE),
    (f"{EXAMPLE_DIVISION_SQL} AND qtrs > 0", tables.FACT_NAMESPACE),
    ("SELECT * FROM raw_num", tables.RAW_NAMESPACE),
)

PUBLISHED_TABLES = (
    *tables.RAW.values(),
    *tables.TYPED.values(),
    *tables.FACTS.values(),
)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = EXAMPLE_REQUEST,
    namespace: str = tables.FACT_NAMESPACE,
) -> DataFrame:
    """Run an ad hoc query over the raw, typed and fact tables and materialize the result.

    The default query finds the largest revenue reported in each industry's annual reports.
    """
    with offered_dataset(spark, data_dir) as warehouse:
        result_df = run_sql(warehouse, sql, namespace)
    return computed(result_df)


def sql_cross_namespace(
    spark: SparkSession,
    data_dir: str,
    sql: str = EXAMPLE_CROSS_NAMESPACE_SQL,
    namespaces: Sequence[str] = tables.NAMESPACES,
) -> DataFrame:
    """Run a query with qualified table names from each namespace and union the results.

    The default query shows which newly loaded filings are already in the typed tables.
    """
    with offered_dataset(spark, data_dir) as warehouse:
        results = {name.lower(): run_sql(warehouse, sql, name) for name in namespaces}
    labeled_dfs = (
        df.select(lit(name).alias("schema_name"), "*") for name, df in results.items()
    )
    return computed(union_all(labeled_dfs))


def sql_request_errors(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = EXAMPLE_REQUEST_BATCH,
) -> DataFrame:
    """Run a batch of queries and report each one's row count or its planning or runtime error."""
    with offered_dataset(spark, data_dir) as warehouse:
        return run_requests(warehouse, requests)


def materialize_view(
    spark: SparkSession, data_dir: str, sql: str = EXAMPLE_VIEW_SQL
) -> DataFrame:
    """Save a query as a catalog view. The default query counts negative balances."""
    with offered_dataset(spark, data_dir) as warehouse:
        return save_view(warehouse, "own_view", sql)


def materialize_table(
    spark: SparkSession, data_dir: str, sql: str = EXAMPLE_TABLE_SQL
) -> DataFrame:
    """Save a query result as a table. The default query sums cash flows by tag."""
    with offered_dataset(spark, data_dir) as warehouse:
        return save_table(warehouse, "own_table", sql)


def result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each published table by its unqualified name and return its row count."""

    def count_table_rows(table: tables.Table) -> DataFrame:
        result_df = run_sql(warehouse, f"SELECT * FROM {table.name}", table.namespace)
        return profiling.count_rows(result_df).select(
            lit(table.namespace).alias("schema_name"),
            lit(table.name).alias("table_name"),
            "*",
        )

    with offered_dataset(spark, data_dir) as warehouse:
        return union_all(map(count_table_rows, PUBLISHED_TABLES))


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table: str = "base_num",
    row_counts: Mapping[str, int] = explore.PREVIEW_ROWS,
) -> DataFrame:
    """Return arbitrary rows of a table up to each template's row limit (100 and 10 by default)."""
    df = read_table(spark, data_dir, table)
    return union_all(
        explore.preview(df, limit).select(lit(template).alias("template"), "*")
        for template, limit in row_counts.items()
    )


def company_facts(
    spark: SparkSession,
    data_dir: str,
    statements: tuple[str, ...] = STATEMENTS,
    limit: int | None = None,
) -> DataFrame:
    """Return statement facts joined with their company names."""
    num, pre, sub = read_typed(spark, data_dir, "num", "pre", "sub")
    facts_df = explore.build_company_facts(
        num, pre, explore.select_companies(sub), statements
    )
    return explore.preview(facts_df.select(*explore.COMPANY_FACT_COLUMNS), limit)


def company_search(
    spark: SparkSession,
    data_dir: str,
    statement: str = "BS",
    search_terms: tuple[str, ...] = EXAMPLE_SEARCH_TERMS,
    limit: int | None = None,
) -> DataFrame:
    """For each search term, return a statement's facts for companies whose name contains it."""
    num, pre, sub = read_typed(spark, data_dir, "num", "pre", "sub")
    matches_df = explore.search_companies(sub, *search_terms)
    facts_df = explore.build_search_facts(num, pre, matches_df, [statement])
    return explore.preview(
        facts_df.select("search_text", *explore.COMPANY_FACT_COLUMNS), limit
    )


def explorer_search_export(
    spark: SparkSession,
    data_dir: str,
    statements: tuple[str, ...] = STATEMENTS,
    search_term: str = explore.DEFAULT_SEARCH,
) -> DataFrame:
    """Export each statement's facts for a company search and return row counts and statistics."""
    num, pre, sub = read_typed(spark, data_dir, "num", "pre", "sub")
    matches_df = explore.search_companies(sub, search_term)
    facts_df = materialize(
        explore.build_search_facts(num, pre, matches_df, statements), "found"
    )

    def export_statement(statement: str) -> DataFrame:
        result_df = facts_df.filter(col("stmt") == statement).select(
            *explore.COMPANY_FACT_COLUMNS
        )
        export = export_result(
            result_df, new_scratch_path(spark, f"search-{statement}")
        )
        summary_cols = lit(statement).alias("stmt"), export.count.scalar().alias(
            "n_rows"
        )
        return export.statistics.select(*summary_cols, *profiling.STATISTICS)

    return union_all(
        run_concurrently(
            spark, (partial(export_statement, code) for code in statements)
        )
    )


def csv_export(spark: SparkSession, data_dir: str, statement: str = "BS") -> DataFrame:
    """Export a statement's facts with company names to CSV and return the written records."""
    exported_df = write_csv(
        company_facts(spark, data_dir, (statement,)), new_scratch_path(spark, "csv")
    )
    return exported_df.select(
        to_csv_record(map(col, exported_df.columns)).alias("record")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the percent-of-total mart."""
    return profiling.describe(models.financial_metrics(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of values per tag and unit."""
    return profiling.describe_amounts(*read_typed(spark, data_dir, "num"))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-quarter and cumulative distinct counts of filings, tags and segments."""
    return profiling.distinct_counts(*read_typed(spark, data_dir, "num"))
