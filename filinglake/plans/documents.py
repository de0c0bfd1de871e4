"""JSON jobs: load filings as documents and facts, and export tables as JSON."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, xxhash64

from filinglake.operators.audits import reconcile
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN
from filinglake.session import run_concurrently, session_settings
from filinglake.sources import tables
from filinglake.sources.documents import (
    VARIANT_SETTINGS,
    broken_files,
    extract_document_facts,
    list_expected_documents,
    parse_files,
    filter_valid_documents,
    with_document_summary,
)
from filinglake.sources.exports import write_json_by_quarter
from filinglake.sources.warehouse import Warehouse, collect_quarters

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DocumentLoadResult:
    """The stored documents, quarantined files and reconciliation report of a JSON load."""

    documents: DataFrame
    broken_files: DataFrame
    verification: DataFrame


def load_documents(warehouse: Warehouse, files_df: DataFrame) -> DocumentLoadResult:
    """Overwrite the files' quarters in the document table, quarantine malformed files, and verify.

    Each document is stored whole as a variant, so SQL can query any key, e.g. ``document:form``.
    """
    quarters = collect_quarters(files_df)
    parsed = parse_files(files_df)
    valid_df = filter_valid_documents(parsed)
    tasks = [
        partial(
            warehouse.replace,
            tables.JSON_DOCUMENTS,
            with_document_summary(valid_df),
            quarters,
        ),
        partial(_quarantine_malformed_files, warehouse, parsed, quarters),
    ]
    with session_settings(warehouse.spark, VARIANT_SETTINGS):
        stored_df, malformed_df = run_concurrently(warehouse.spark, tasks)
    report_df = verify_documents(warehouse, files_df, parsed, stored_df, quarters)
    return DocumentLoadResult(stored_df, malformed_df, report_df)


def verify_documents(
    warehouse: Warehouse,
    files_df: DataFrame,
    parsed: DataFrame,
    stored_df: DataFrame,
    quarters: Sequence[str],
) -> DataFrame:
    """Reconcile stored documents against their source files and write the result per quarter.

    Expected documents are recounted from the files, so any dropped during parsing are also
    reported as missing. Only fully quarantined files are expected to produce no documents.
    """

    def hash_documents(documents_df: DataFrame) -> DataFrame:
        digest = xxhash64(to_json("document")).alias("digest")
        return documents_df.select(QUARTER_COLUMN, "path", "doc_index", digest)

    quarantined_paths_df = (
        broken_files(parsed).filter(col("doc_index").isNull()).select("path")
    )
    expected_df = salted_join(
        list_expected_documents(files_df),
        quarantined_paths_df,
        ["path"],
        "left_anti",
        parsed,
    )
    parsed_hashes_df = hash_documents(parsed.filter(col("doc_index").isNotNull()))
    source_df = expected_df.join(
        parsed_hashes_df, [QUARTER_COLUMN, "path", "doc_index"], "full"
    )
    reconciled_df = reconcile(source_df, hash_documents(stored_df), [QUARTER_COLUMN])
    report_df = warehouse.replace(tables.JSON_VERIFICATION, reconciled_df, quarters)
    if mismatched_quarters := collect_quarters(
        report_df.filter(col("missing") + col("extra") > 0)
    ):
        logger.error(
            "Stored documents differ from their files in %s",
            ", ".join(mismatched_quarters),
        )
    return report_df


def load_document_facts(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Overwrite the files' quarters in the JSON fact table and quarantine malformed files."""
    quarters = collect_quarters(files_df)
    parsed = parse_files(files_df)
    facts_df = extract_document_facts(filter_valid_documents(parsed))
    tasks = [
        partial(warehouse.replace, tables.JSON_FACTS, facts_df, quarters),
        partial(_quarantine_malformed_files, warehouse, parsed, quarters),
    ]
    stored_df, _ = run_concurrently(warehouse.spark, tasks)
    return stored_df


def export_json(
    warehouse: Warehouse, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each table's JSON export and return the exports read back from storage."""
    write_tasks = (
        partial(write_json_by_quarter, df, f"{warehouse.root}/json/{name}", "overwrite")
        for name, df in dfs_by_name.items()
    )
    return dict(
        zip(dfs_by_name, run_concurrently(warehouse.spark, write_tasks), strict=True)
    )


def _quarantine_malformed_files(
    warehouse: Warehouse, parsed: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    malformed_df = warehouse.replace(
        tables.BROKEN_JSON_FILES, broken_files(parsed), quarters
    )
    if malformed_count := malformed_df.count():
        quarantine_path = warehouse.path(tables.BROKEN_JSON_FILES)
        logger.error(
            "%d JSON files or documents are broken; each is kept in %s",
            malformed_count,
            quarantine_path,
        )
    return malformed_df
