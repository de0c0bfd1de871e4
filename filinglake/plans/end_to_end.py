"""End-to-end pipeline from quarterly archives to the marts."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from filinglake.plans.loading import land_archives, load_landed, type_tables
from filinglake.plans.models import (
    build_and_test,
    define_wide_view,
    rebuild_metrics_mart,
)
from filinglake.schemas import FACT_TABLE_NAMES
from filinglake.sources.warehouse import Warehouse, collect_quarters


@dataclass(frozen=True)
class PipelineResult:
    """The stored percent-of-total mart, the wide mart view, and the data quality report.

    ``skipped_quarters`` lists the quarters left unchanged because they had no valid archive.
    """

    metrics: DataFrame
    wide: DataFrame
    report: DataFrame
    skipped_quarters: tuple[str, ...] = ()


def run_pipeline(warehouse: Warehouse, archives_df: DataFrame) -> PipelineResult:
    """Land, load and cast the archives, then rebuild the models from all stored quarters.

    Each stage overwrites its own output, so the pipeline is idempotent and safe to rerun after
    an interruption.
    """
    quarters = collect_quarters(archives_df)
    landed = land_archives(warehouse, archives_df, quarters)
    raw = load_landed(warehouse, landed.blocks, landed.quarters)
    type_tables(warehouse, raw.rows, landed.quarters)
    skipped_quarters = tuple(
        quarter for quarter in quarters if quarter not in landed.quarters
    )
    return replace(rebuild_models(warehouse), skipped_quarters=skipped_quarters)


def rebuild_models(warehouse: Warehouse) -> PipelineResult:
    """Rebuild and validate the fact tables from the typed tables, then rebuild the marts."""
    build_result = build_and_test(warehouse, *warehouse.read_typed("num", "pre", "sub"))
    fact_dfs = {
        statement: build_result.models[name]
        for statement, name in FACT_TABLE_NAMES.items()
    }
    metrics_df = rebuild_metrics_mart(warehouse, fact_dfs["BS"])
    return PipelineResult(metrics_df, define_wide_view(fact_dfs), build_result.report)
