"""Build staging views, fact tables, marts and the data quality report from the typed tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from filinglake.operators.checks import MODEL_CHECKS, Check, quality_report
from filinglake.operators.facts import build_statement_facts
from filinglake.operators.marts import (
    percent_of_total,
    build_wide_mart,
    build_wide_view,
)
from filinglake.operators.staging import stage_figures, stage_filings, stage_lines
from filinglake.operators.validation import (
    find_invalid_figures,
    faulty_filings,
    build_valid_facts,
)
from filinglake.schemas import FACT_TABLE_NAMES, FACT_TYPES, STATEMENTS, to_ddl
from filinglake.scratch import materialize
from filinglake.session import union_all
from filinglake.sources import tables
from filinglake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGING_TRANSFORMS = {"num": stage_figures, "pre": stage_lines, "sub": stage_filings}
WIDE_VIEW = "statements_wide_view"


@dataclass(frozen=True)
class ModelBuildResult:
    """The staging views and stored fact tables, keyed by name, and their stored quality report."""

    models: dict[str, DataFrame]
    report: DataFrame


@dataclass(frozen=True)
class PublishResult:
    """The quarantined figures with their validation outcome, and the published valid facts."""

    quarantined: DataFrame
    facts: DataFrame


def define_staging_view(kind: str, typed_df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``stg_<kind>`` over a typed table. No data is stored."""
    staged_df = STAGING_TRANSFORMS[kind](typed_df)
    staged_df.createOrReplaceTempView(f"stg_{kind}")
    return staged_df


def define_wide_view(fact_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Register the wide mart as a temporary view over the fact tables, keyed by statement."""
    wide_df = build_wide_view(fact_dfs["BS"], fact_dfs["IS"], fact_dfs["CF"])
    wide_df.createOrReplaceTempView(WIDE_VIEW)
    return wide_df


def rebuild_fact_table(
    warehouse: Warehouse, num: DataFrame, pre: DataFrame, statement: str
) -> DataFrame:
    """Rebuild the fact table for one statement."""
    facts_df = build_statement_facts(num, pre, [statement])
    return warehouse.rebuild(tables.FACTS[statement], facts_df)


def rebuild_fact_tables(
    warehouse: Warehouse, num: DataFrame, pre: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild all three fact tables in one join and one write; return them keyed by statement."""
    facts_df = build_statement_facts(num, pre)
    warehouse.rebuild(
        tables.ALL_FACTS, facts_df.withColumn(tables.STATEMENT, col("stmt"))
    )
    for table in tables.FACTS.values():
        warehouse.create(table, facts_df.schema)
    return read_fact_tables(warehouse)


def read_fact_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the three fact tables, keyed by statement."""
    schema = StructType.fromDDL(to_ddl(FACT_TYPES))
    return {
        statement: warehouse.read(table, schema)
        for statement, table in tables.FACTS.items()
    }


def rebuild_metrics_mart(
    warehouse: Warehouse, balance_sheet_df: DataFrame
) -> DataFrame:
    """Rebuild the percent-of-total mart from the stored balance-sheet facts."""
    return warehouse.rebuild(
        tables.FINANCIAL_METRICS, percent_of_total(balance_sheet_df)
    )


def rebuild_wide_mart(
    warehouse: Warehouse, fact_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Rebuild the wide mart from the stored facts. The output is dozens of times the input size."""
    return warehouse.rebuild(
        tables.STATEMENTS_WIDE, build_wide_mart(union_all(fact_dfs.values()))
    )


def run_checks(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = MODEL_CHECKS,
) -> DataFrame:
    """Run the data quality checks and write the report. Failures are logged, with no rollback."""
    report_df = warehouse.rebuild(tables.QUALITY_REPORT, quality_report(models, checks))
    for row in report_df.filter(col("status") != "pass").take(len(checks)):
        logger.warning("%s.%s: check %s has %s failures (%s)", *row)
    return report_df


def build_and_test(
    warehouse: Warehouse,
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    checks: Sequence[Check] = MODEL_CHECKS,
) -> ModelBuildResult:
    """Define the staging views, rebuild the fact tables, then run quality checks on all of them."""
    typed_dfs = {"num": num, "pre": pre, "sub": sub}
    models = {
        f"stg_{kind}": define_staging_view(kind, df) for kind, df in typed_dfs.items()
    }
    fact_dfs = rebuild_fact_tables(warehouse, models["stg_num"], models["stg_pre"])
    models.update(
        {FACT_TABLE_NAMES[statement]: fact_dfs[statement] for statement in STATEMENTS}
    )
    return ModelBuildResult(models, run_checks(warehouse, models, checks))


def publish_validated(
    warehouse: Warehouse, num: DataFrame, pre: DataFrame, sub: DataFrame
) -> PublishResult:
    """Quarantine figures that fail validation, then publish facts from the valid figures only."""
    invalid_filings_df = materialize(faulty_filings(num, sub), "faulty-filings")
    quarantined_df = warehouse.rebuild(
        tables.QUARANTINED_FIGURES, find_invalid_figures(num, invalid_filings_df)
    )
    facts_df = warehouse.rebuild(
        tables.PUBLISHED_FACTS, build_valid_facts(num, pre, invalid_filings_df)
    )
    return PublishResult(quarantined_df, facts_df)
