"""Apply corrected and new filings to the typed tables and propagate them to the fact tables.

Each load's corrections are stored in separate tables. They take precedence over the quarterly
releases, so they are reapplied whenever a quarter's typed table is rebuilt. If a key has several
corrections, the latest one wins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from filinglake.operators.changes import (
    figure_changes,
    filter_latest_load,
    replace_by_key,
    get_rejected_corrections,
    get_valid_corrections,
)
from filinglake.operators.facts import build_statement_facts
from filinglake.operators.selection import filter_by_keys
from filinglake.operators.skew import salted_join
from filinglake.plans.models import read_fact_tables
from filinglake.schemas import CORRECTION_KEYS, QUARTER_COLUMN, STATEMENTS
from filinglake.scratch import materialize
from filinglake.session import run_concurrently, union_all
from filinglake.sources import tables
from filinglake.sources.tables import LOAD_ID
from filinglake.sources.warehouse import PartitionOverwrite, Warehouse, collect_quarters


@dataclass(frozen=True)
class _Correction:
    """A pending upsert into one typed table: ``new`` replaces the rows that match ``keys``."""

    stored: DataFrame
    keys: DataFrame
    new: DataFrame
    rewrites: list[PartitionOverwrite]


def apply_corrections(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], load_id: str
) -> None:
    """Upsert raw tables, keyed by kind, into the typed tables and any existing fact tables.

    Each key's rows are replaced by its valid rows from the latest load, and invalid rows are
    quarantined with a reason. Only quarter partitions containing an affected key are rewritten.
    The update is atomic across tables and idempotent for a given ``load_id``.
    """
    warehouse.recover()
    tasks = (
        partial(_prepare_correction, warehouse, df, kind, load_id)
        for kind, df in raw.items()
    )
    corrections = dict(zip(raw, run_concurrently(warehouse.spark, tasks), strict=True))
    rewrites = [
        rewrite
        for correction in corrections.values()
        for rewrite in correction.rewrites
    ]

    # A rerun must keep the original change log, since the old values are already overwritten.
    is_rerun = warehouse.has_partitions(tables.CORRECTED["num"], {LOAD_ID: [load_id]})
    if (num_correction := corrections.get("num")) and not is_rerun:
        changes_df = figure_changes(
            filter_by_keys(num_correction.stored, num_correction.keys),
            num_correction.new,
        )
        rewrites.append(_build_load_rewrite(tables.FIGURE_CHANGES, changes_df, load_id))
    if warehouse.exists(tables.ALL_FACTS) and corrections.keys() & {"num", "pre"}:
        rewrites.append(_build_facts_rewrite(warehouse, corrections))
    warehouse.rewrite(rewrites)


def merge_stored_corrections(
    warehouse: Warehouse, kind: str, typed_df: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    """Return the newly typed rows of the given quarters with all stored corrections applied."""
    if not warehouse.exists(tables.CORRECTED[kind]):
        return typed_df
    latest_df = materialize(
        _get_latest_corrections(warehouse.read(tables.CORRECTED[kind]), kind),
        "corrections",
    )
    keys_df = latest_df.select(CORRECTION_KEYS[kind]).distinct()
    return replace_by_key(
        typed_df, keys_df, latest_df.filter(col(QUARTER_COLUMN).isin(*quarters))
    )


def list_corrected_quarters(warehouse: Warehouse, kind: str) -> list[str]:
    """Return the quarters that have stored corrections for the given table kind."""
    table = tables.CORRECTED[kind]
    return collect_quarters(warehouse.read(table)) if warehouse.exists(table) else []


def _prepare_correction(
    warehouse: Warehouse, raw: DataFrame, kind: str, load_id: str
) -> _Correction:
    (stored_df,) = warehouse.read_typed(kind)
    warehouse.replace(
        *_build_load_rewrite(
            tables.UNMERGED[kind], get_rejected_corrections(raw, kind), load_id
        )
    )
    updates_df = materialize(
        filter_latest_load(get_valid_corrections(raw, kind), kind), "incoming"
    )
    keys_df = materialize(
        updates_df.select(CORRECTION_KEYS[kind]).distinct(), "corrected-keys"
    )
    load_rewrite = _build_load_rewrite(tables.CORRECTED[kind], updates_df, load_id)
    if warehouse.exists(load_rewrite.table):
        other_loads_df = warehouse.read(load_rewrite.table, updates_df.schema).filter(
            col(LOAD_ID) != load_id
        )
        updates_df = _get_latest_corrections(
            load_rewrite.rows.unionByName(filter_by_keys(other_loads_df, keys_df)), kind
        )
        updates_df = materialize(updates_df, "standing")

    key_quarters_df = (
        stored_df.select(*keys_df.columns, QUARTER_COLUMN)
        .distinct()
        .join(keys_df, keys_df.columns, "left_semi")
    )
    quarters = collect_quarters(
        key_quarters_df.select(QUARTER_COLUMN).union(updates_df.select(QUARTER_COLUMN))
    )
    merged_df = replace_by_key(
        stored_df.filter(col(QUARTER_COLUMN).isin(*quarters)), keys_df, updates_df
    )
    rewrites = [
        load_rewrite,
        PartitionOverwrite(tables.TYPED[kind], merged_df, quarters),
    ]
    return _Correction(stored_df, keys_df, updates_df, rewrites)


def _get_latest_corrections(corrections_df: DataFrame, kind: str) -> DataFrame:
    """Return each key's rows from its latest load, breaking ties by the highest load ID."""
    latest_load_id = max_by(LOAD_ID, struct("loaded_at", LOAD_ID)).alias(LOAD_ID)
    latest_loads_df = corrections_df.groupBy(CORRECTION_KEYS[kind]).agg(latest_load_id)
    return salted_join(
        corrections_df, latest_loads_df, latest_loads_df.columns, "left_semi"
    )


def _build_facts_rewrite(
    warehouse: Warehouse, corrections: Mapping[str, _Correction]
) -> PartitionOverwrite:
    """Build the fact table overwrite, recomputing the join only for the affected filings."""
    key_dfs = [corrections[kind].keys for kind in ("num", "pre") if kind in corrections]
    affected_keys_df = materialize(union_all(key_dfs).distinct(), "touched")

    def get_corrected_rows(kind: str) -> DataFrame:
        df = filter_by_keys(*warehouse.read_typed(kind), affected_keys_df)
        if correction := corrections.get(kind):
            df = replace_by_key(df, correction.keys, correction.new)
        return materialize(df, f"touched-{kind}")

    num, pre = run_concurrently(
        warehouse.spark, (partial(get_corrected_rows, kind) for kind in ("num", "pre"))
    )
    existing_facts_df = union_all(read_fact_tables(warehouse).values())
    facts_df = replace_by_key(
        existing_facts_df, affected_keys_df, build_statement_facts(num, pre)
    )
    return PartitionOverwrite(
        tables.ALL_FACTS, facts_df.withColumn(tables.STATEMENT, col("stmt")), STATEMENTS
    )


def _build_load_rewrite(
    table: tables.Table, df: DataFrame, load_id: str
) -> PartitionOverwrite:
    return PartitionOverwrite(table, df.withColumn(LOAD_ID, lit(load_id)), [load_id])
