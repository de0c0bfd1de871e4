"""Incremental jobs that apply a new load to stored tables, rewriting only the affected data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, coalesce, col, collect_list, explode, lit

from filinglake.analytics.filings import get_distinct_filings
from filinglake.operators.casting import cast_valid_rows
from filinglake.operators.changes import detect_submission_changes, unusable_submissions
from filinglake.operators.facts import build_statement_facts
from filinglake.operators.marts import percent_of_total
from filinglake.operators.selection import filter_by_keys, bitmap_prefilter
from filinglake.plans.corrections import apply_corrections, merge_stored_corrections
from filinglake.plans.loading import quarantine_rejects
from filinglake.schemas import COLUMN_TYPES, QUARTER_COLUMN
from filinglake.scratch import materialize
from filinglake.session import run_concurrently, union_all
from filinglake.sources import tables
from filinglake.sources.batches import (
    next_batch_number,
    read_current,
    reset_batches,
    write_batch,
)
from filinglake.sources.tables import LOAD_ID
from filinglake.sources.warehouse import Warehouse, collect_quarters

NUM_TABLE = tables.TYPED["num"]


def reload_quarters(warehouse: Warehouse, raw_num: DataFrame) -> list[str]:
    """Overwrite each quarter partition of the ``num`` table for which the input has a valid row.

    A quarter whose rows are all rejected keeps its existing data. Returns the quarters written.
    """

    def overwrite_quarters() -> list[str]:
        valid_df = cast_valid_rows(raw_num, COLUMN_TYPES["num"], QUARTER_COLUMN)
        quarters = collect_quarters(valid_df)
        warehouse.recover()
        warehouse.replace(
            NUM_TABLE,
            merge_stored_corrections(warehouse, "num", valid_df, quarters),
            quarters,
        )
        return quarters

    tasks = [overwrite_quarters, partial(quarantine_rejects, warehouse, raw_num, "num")]
    quarters, _ = run_concurrently(warehouse.spark, tasks)
    return quarters


def merge_figures(warehouse: Warehouse, raw_num: DataFrame, load_id: str) -> DataFrame:
    """Replace the stored figures of every filing in a load and return the change log."""
    apply_corrections(warehouse, {"num": raw_num}, load_id)
    return warehouse.read_partitions(tables.FIGURE_CHANGES, {LOAD_ID: [load_id]}).drop(
        LOAD_ID
    )


def seed_submissions(warehouse: Warehouse, sub: DataFrame) -> None:
    """Initialize the submissions table from a typed table, discarding any existing rows."""
    filings_df = get_distinct_filings(
        sub.filter(col("adsh").isNotNull()), "cik", "name", "sic"
    )
    reset_batches(
        warehouse, tables.SUBMISSIONS, filings_df.withColumn("action", lit("unchanged"))
    )


def upsert_submissions(
    warehouse: Warehouse, raw_sub: DataFrame, load_id: str
) -> DataFrame:
    """Upsert a load into the submissions table and return the full table.

    Only new or changed rows are written. ``action`` records the last operation on each row.
    """
    view = tables.SUBMISSIONS
    stored_df = bitmap_prefilter(read_current(warehouse, view), raw_sub.select("adsh"))
    changes_df = detect_submission_changes(stored_df, raw_sub)
    rejected_df = unusable_submissions(raw_sub).withColumn(LOAD_ID, lit(load_id))
    tasks = [
        partial(
            write_batch, warehouse, view, changes_df, next_batch_number(warehouse, view)
        ),
        partial(warehouse.replace, tables.UNUSABLE_SUBMISSIONS, rejected_df, [load_id]),
    ]
    run_concurrently(warehouse.spark, tasks)
    return read_current(warehouse, view)


def seed_metrics(warehouse: Warehouse, num: DataFrame, pre: DataFrame) -> DataFrame:
    """Fully rebuild the incremental balance-sheet facts and their mart, and return the mart."""
    facts_df = reset_batches(
        warehouse,
        tables.REFRESHED_BALANCE_SHEET,
        build_statement_facts(num, pre, ["BS"]),
    )
    mart_df = reset_batches(
        warehouse, tables.REFRESHED_METRICS, percent_of_total(facts_df)
    )
    reset_batches(
        warehouse,
        tables.REFRESHED_FILINGS,
        _collect_filing_quarters(_select_mart_inputs(num, pre)),
    )
    return mart_df


def refresh_metrics(
    warehouse: Warehouse, num: DataFrame, pre: DataFrame, new_quarters: Sequence[str]
) -> DataFrame:
    """Incrementally recompute the filings affected by new releases and return the full mart.

    ``num`` and ``pre`` contain all releases, including the new ones. Most affected filings are
    entirely new. For the few with late-arriving rows, a filing-to-quarters index determines which
    earlier partitions to read; the rest are pruned.

    Deletes are not detected: a filing removed from a republished release has no row to identify
    it by. After such a release, run a full refresh with :func:`seed_metrics`.
    """
    is_new = col(QUARTER_COLUMN).isin(*new_quarters)
    input_dfs = _select_mart_inputs(num, pre)
    incoming_df = materialize(
        _collect_filing_quarters([df.filter(is_new) for df in input_dfs]), "arrived"
    )
    filing_index_df = read_current(warehouse, tables.REFRESHED_FILINGS).toDF(
        "adsh", "earlier"
    )
    matched_df = materialize(
        filter_by_keys(filing_index_df, incoming_df.select("adsh")), "revisited"
    )
    prior_quarters = collect_quarters(
        matched_df.select(explode("earlier").alias(QUARTER_COLUMN)).filter(~is_new)
    )
    affected_num, affected_pre = (
        df.filter(is_new).unionByName(
            filter_by_keys(
                df.filter(col(QUARTER_COLUMN).isin(*prior_quarters)),
                matched_df.select("adsh"),
            )
        )
        for df in input_dfs
    )
    merged_quarters = array_union("quarters", coalesce("earlier", "quarters"))
    index_updates_df = incoming_df.join(matched_df, "adsh", "left").withColumn(
        "quarters", merged_quarters
    )

    # Write the filing index last so an interrupted refresh is retried with the same batch number.
    write = partial(
        write_batch,
        warehouse,
        number=next_batch_number(warehouse, tables.REFRESHED_FILINGS),
    )
    facts_df = write(
        tables.REFRESHED_BALANCE_SHEET,
        build_statement_facts(affected_num, affected_pre, ["BS"]),
    )
    write(tables.REFRESHED_METRICS, percent_of_total(facts_df))
    write(tables.REFRESHED_FILINGS, index_updates_df)
    return read_current(warehouse, tables.REFRESHED_METRICS)


def _select_mart_inputs(num: DataFrame, pre: DataFrame) -> list[DataFrame]:
    return [
        num.select("adsh", "tag", "value", QUARTER_COLUMN),
        pre.filter(col("stmt") == "BS").select(
            "adsh", "tag", "stmt", "plabel", QUARTER_COLUMN
        ),
    ]


def _collect_filing_quarters(input_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per filing with an array of the ``quarters`` that contain its rows."""
    filing_quarters_df = (
        union_all(df.select("adsh", QUARTER_COLUMN) for df in input_dfs)
        .dropna()
        .distinct()
    )
    return filing_quarters_df.groupBy("adsh").agg(
        collect_list(QUARTER_COLUMN).alias("quarters")
    )
