"""Definitions of all warehouse tables and views written by the jobs."""

from dataclasses import dataclass

from filinglake.schemas import (
    COLUMN_TYPES,
    FACT_TABLE_NAMES,
    FACT_TYPES,
    TABLE_KINDS,
    QUARTER_COLUMN,
    TOTAL,
    to_ddl,
)

RAW_NAMESPACE = "raw_staging"
FACT_NAMESPACE = "fact_table_staging"
NAMESPACES = (RAW_NAMESPACE, FACT_NAMESPACE)

# Partition column identifying the load that wrote a row, which makes loads idempotent.
LOAD_ID = "load_id"

# Partition column that lets a single write populate the fact tables of all statements.
STATEMENT = "statement"

# Partition column holding the zero-padded batch number, used to order a view's batches.
BATCH = "batch"


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored in a directory named after it unless ``folder`` is set.

    ``is_evolving`` enables schema merging for tables whose columns vary with the source files.
    ``compression`` overrides the session codec with a stronger one for tables with repeated amounts.
    ``has_long_rows`` limits each task to one open file, for large rows such as whole documents.
    ``statistics_for``, if set, restricts Parquet statistics to those columns to speed up writes.
    """

    namespace: str
    name: str
    partition_by: tuple[str, ...] = ()
    folder: str | None = None
    is_evolving: bool = False
    compression: str | None = None
    has_long_rows: bool = False
    statistics_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class BatchView:
    """A SQL view over a backing table that stores each batch's changes in its own partition.

    ``columns`` is the DDL schema shared by the view and the table. In ``sql``, ``{batches}`` is a
    placeholder for the backing table and ``{index}`` for the backing table of the ``index`` view.
    """

    namespace: str
    name: str
    columns: str
    sql: str
    index: "BatchView | None" = None

    @property
    def batches(self) -> Table:
        """The view's backing table."""
        return Table(self.namespace, f"{self.name}_batches", (BATCH,))


def format_batch_partition(number: int) -> str:
    """Format a batch number as a zero-padded partition value."""
    return f"{number:010d}"


def _latest_per_key(namespace: str, name: str, keys: dict, values: dict) -> BatchView:
    """Build a view that returns each key's row from the latest batch containing that key."""
    key_columns = ", ".join(keys)
    value_columns = ", ".join(values)
    sql = f"""
        SELECT {key_columns}, latest.* FROM (
            SELECT {key_columns}, max_by(struct({value_columns}), {BATCH}) AS latest FROM {{batches}} GROUP BY ALL)
    """
    return BatchView(namespace, name, to_ddl(keys | values), sql)


def _latest_per_filing(name: str, column_types: dict) -> BatchView:
    """Build a view of each filing's rows, if any, from its latest completed refresh."""
    sql = f"""
        SELECT {", ".join(column_types)} FROM {{batches}} AS own LEFT ANTI JOIN {{index}} AS later
        ON later.adsh = own.adsh AND later.{BATCH} > own.{BATCH}
           AND later.{BATCH} > '{format_batch_partition(0)}'
        WHERE own.{BATCH} <= (SELECT max({BATCH}) FROM {{index}})
    """
    return BatchView(FACT_NAMESPACE, name, to_ddl(column_types), sql, REFRESHED_FILINGS)


# Loading
LANDING = Table(
    RAW_NAMESPACE, "landing", (QUARTER_COLUMN, "file_name"), has_long_rows=True
)
UNUSABLE_ARCHIVES = Table(RAW_NAMESPACE, "unusable_archives", (QUARTER_COLUMN,))
LOAD_LOG = Table(RAW_NAMESPACE, "load_log", (QUARTER_COLUMN, LOAD_ID))
BACKFILL_PROGRESS = Table(RAW_NAMESPACE, "backfill_progress")
RAW = {
    kind: Table(
        RAW_NAMESPACE, f"raw_{kind}", (QUARTER_COLUMN, LOAD_ID), is_evolving=True
    )
    for kind in TABLE_KINDS
}
REJECTED = {
    kind: Table(RAW_NAMESPACE, f"rejected_{kind}", (QUARTER_COLUMN,), is_evolving=True)
    for kind in TABLE_KINDS
}
TYPED = {kind: Table(FACT_NAMESPACE, kind, (QUARTER_COLUMN,)) for kind in TABLE_KINDS}

# JSON filings
JSON_DOCUMENTS = Table(
    RAW_NAMESPACE, "json_documents", (QUARTER_COLUMN,), has_long_rows=True
)
BROKEN_JSON_FILES = Table(
    RAW_NAMESPACE, "broken_json_files", (QUARTER_COLUMN,), has_long_rows=True
)
JSON_VERIFICATION = Table(RAW_NAMESPACE, "json_verification", (QUARTER_COLUMN,))
JSON_FACTS = Table(FACT_NAMESPACE, "json_facts", (QUARTER_COLUMN,))

# Data models
ALL_FACTS = Table(FACT_NAMESPACE, "facts", (STATEMENT,))
FACTS = {
    code: Table(FACT_NAMESPACE, name, folder=f"{ALL_FACTS.name}/{STATEMENT}={code}")
    for code, name in FACT_TABLE_NAMES.items()
}
FINANCIAL_METRICS = Table(FACT_NAMESPACE, "financial_metrics")
STATEMENTS_WIDE = Table(
    FACT_NAMESPACE, "statements_wide", compression="zstd", statistics_for=("adsh",)
)
FACTS_DENORMALIZED = Table(FACT_NAMESPACE, "facts_denormalized")
COMPANY_HISTORY = Table(FACT_NAMESPACE, "company_history")
TAG_DICTIONARY = Table(FACT_NAMESPACE, "tag_dictionary")
QUALITY_REPORT = Table(FACT_NAMESPACE, "quality_report")

# Validation before publishing
QUARANTINED_FIGURES = Table(FACT_NAMESPACE, "quarantined_figures")
PUBLISHED_FACTS = Table(FACT_NAMESPACE, "published_facts")

# ML models
SECTOR_PREDICTIONS = Table(FACT_NAMESPACE, "sector_predictions")
SECTOR_MODEL_REPORT = Table(FACT_NAMESPACE, "sector_model_report")
LOSS_PREDICTIONS = Table(FACT_NAMESPACE, "loss_predictions")
LOSS_MODEL_REPORT = Table(FACT_NAMESPACE, "loss_model_report")

# Corrections and refreshes
FIGURE_CHANGES = Table(FACT_NAMESPACE, "figure_changes", (LOAD_ID,))
UNUSABLE_SUBMISSIONS = Table(RAW_NAMESPACE, "unusable_submissions", (LOAD_ID,))
CORRECTED = {
    kind: Table(RAW_NAMESPACE, f"corrected_{kind}", (LOAD_ID,)) for kind in TABLE_KINDS
}
UNMERGED = {
    kind: Table(RAW_NAMESPACE, f"unmerged_{kind}", (LOAD_ID,), is_evolving=True)
    for kind in TABLE_KINDS
}
SUBMISSIONS = _latest_per_key(
    FACT_NAMESPACE,
    "submissions",
    {"adsh": "string"},
    {"cik": "bigint", "name": "string", "sic": "int", "action": "string"},
)
REFRESHED_FILINGS = _latest_per_key(
    FACT_NAMESPACE,
    "refreshed_filings",
    {"adsh": "string"},
    {"quarters": "array<string>"},
)
REFRESHED_BALANCE_SHEET = _latest_per_filing("refreshed_balance_sheet", FACT_TYPES)
REFRESHED_METRICS = _latest_per_filing(
    "refreshed_metrics",
    FACT_TYPES | {"total_value": TOTAL, "percentage_of_total": "double"},
)

# Streaming
STATEMENT_LINES = Table(FACT_NAMESPACE, "statement_lines", (QUARTER_COLUMN,))
LINE_QUARTERS = Table(FACT_NAMESPACE, "line_quarters", (QUARTER_COLUMN,))
ALL_LIVE_FACTS = Table(FACT_NAMESPACE, "live_facts", (STATEMENT, LOAD_ID))
LIVE_FACTS = {
    code: Table(
        FACT_NAMESPACE,
        f"live_{name}",
        (LOAD_ID,),
        f"{ALL_LIVE_FACTS.name}/{STATEMENT}={code}",
    )
    for code, name in FACT_TABLE_NAMES.items()
}
FILING_TOTALS = BatchView(
    FACT_NAMESPACE,
    "filing_totals",
    f"adsh string, stmt string, n_facts bigint, total_value {TOTAL}, last_quarter string",
    """
        SELECT adsh, stmt, sum(n_facts) AS n_facts, sum(total_value) AS total_value,
               max(last_quarter) AS last_quarter
        FROM {batches} GROUP BY adsh, stmt
    """,
)
DAILY_FILINGS = _latest_per_key(
    FACT_NAMESPACE,
    "daily_filings",
    {"accepted_day": "date", "form": "string"},
    dict.fromkeys(["n_filings", "n_without_sic"], "bigint"),
)
COMPANY_DIRECTORY = _latest_per_key(
    FACT_NAMESPACE,
    "company_directory",
    {"cik": "bigint"},
    {
        name: COLUMN_TYPES["sub"][name]
        for name in ("adsh", "name", "sic", "form", "period", "accepted")
    },
)
HOURLY_REJECTS = _latest_per_key(
    RAW_NAMESPACE,
    "hourly_rejects",
    {QUARTER_COLUMN: "string", "load_hour": "timestamp"},
    dict.fromkeys(["n_rows", "n_rejected", "n_null_key", "n_bad_qtrs"], "bigint"),
)

# Tables that a correction rewrites together, keyed by name.
REWRITABLE_TABLES = {
    table.name: table
    for table in (*TYPED.values(), *CORRECTED.values(), ALL_FACTS, FIGURE_CHANGES)
}

# Tables and views that analysts can query once they have been built.
QUERYABLE_TABLES = (
    *RAW.values(),
    *REJECTED.values(),
    *TYPED.values(),
    *FACTS.values(),
    *LIVE_FACTS.values(),
    UNUSABLE_ARCHIVES,
    LOAD_LOG,
    BACKFILL_PROGRESS,
    JSON_DOCUMENTS,
    BROKEN_JSON_FILES,
    JSON_VERIFICATION,
    JSON_FACTS,
    FINANCIAL_METRICS,
    STATEMENTS_WIDE,
    FACTS_DENORMALIZED,
    COMPANY_HISTORY,
    TAG_DICTIONARY,
    QUALITY_REPORT,
    QUARANTINED_FIGURES,
    PUBLISHED_FACTS,
    SECTOR_PREDICTIONS,
    SECTOR_MODEL_REPORT,
    LOSS_PREDICTIONS,
    LOSS_MODEL_REPORT,
    FIGURE_CHANGES,
    UNUSABLE_SUBMISSIONS,
    *CORRECTED.values(),
    *UNMERGED.values(),
    SUBMISSIONS,
    REFRESHED_BALANCE_SHEET,
    REFRESHED_METRICS,
    FILING_TOTALS,
    DAILY_FILINGS,
    COMPANY_DIRECTORY,
    HOURLY_REJECTS,
)
