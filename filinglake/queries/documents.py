"""Queries that load and export JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.analytics import statements
from filinglake.operators.facts import build_statement_facts
from filinglake.plans.documents import export_json, load_document_facts, load_documents
from filinglake.schemas import QUARTER_COLUMN
from filinglake.sources import exports, tables
from filinglake.sources.dataset import read_table, read_typed
from filinglake.sources.documents import (
    profile_document_keys,
    parse_files,
    filter_valid_documents,
)
from filinglake.sources.warehouse import Warehouse


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every JSON file and count the documents per quarter, top-level key and JSON type."""
    return profile_document_keys(
        filter_valid_documents(parse_files(read_table(spark, data_dir, "json_files")))
    )


def json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON files into the document table, verify the load and summarize each document."""
    load_result = load_documents(
        Warehouse.scratch(spark), read_table(spark, data_dir, "json_files")
    )
    return load_result.documents.select(
        "path",
        "doc_index",
        QUARTER_COLUMN,
        "adsh",
        "cik",
        "name",
        "form",
        "n_statements",
        "n_figures",
    )


def json_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested JSON filings into a table of typed statement facts."""
    files_df = read_table(spark, data_dir, "json_files")
    return load_document_facts(Warehouse.scratch(spark), files_df).drop(QUARTER_COLUMN)


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each raw table to JSON losslessly and read back the ``raw_num`` export."""
    raw_dfs = {
        table.name: read_table(spark, data_dir, table.name)
        for table in tables.RAW.values()
    }
    return export_json(Warehouse.scratch(spark), raw_dfs)["raw_num"]


def json_records(
    spark: SparkSession, data_dir: str, statement: str = "CF"
) -> DataFrame:
    """Serialize each fact of a statement as a JSON object suitable for an API response."""
    num, pre = read_typed(spark, data_dir, "num", "pre")
    return exports.json_records(build_statement_facts(num, pre, [statement]))


def filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON document per filing, partitioned by quarter, and read them back."""
    documents_df = statements.filing_documents(
        *read_typed(spark, data_dir, "num", "pre", "sub")
    )
    return export_json(Warehouse.scratch(spark), {"filings": documents_df})[
        "filings"
    ].drop(QUARTER_COLUMN)
