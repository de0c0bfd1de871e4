"""Marts: each balance-sheet line's share of its filing total, and a wide three-statement table."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from filinglake.functions.arithmetic import percentage, ratio
from filinglake.operators.ordering import top_n_per_group
from filinglake.operators.skew import salted_multi_join, replicate_rows, salted_join
from filinglake.schemas import FACT_COLUMNS
from filinglake.scratch import materialize

# Column naming for each statement in the wide mart and its audit.
WIDE_PREFIXES = {"BS": "balance_sheet", "IS": "income_stmt", "CF": "cashflow"}
COUNT_COLUMNS = {"BS": "n_balance_sheet", "IS": "n_income", "CF": "n_cashflow"}

# Approximate maximum number of facts per statement in one tile of the wide mart.
TILE_SIDE = 128
WIDE_ROWS_PER_TASK = 20_000_000


def with_filing_total(facts: DataFrame) -> DataFrame:
    """Add ``total_value``: the sum of all the filing's facts, across dates, units and segments.

    Uses an aggregate and a salted join because a window would send a whole filing to one task.
    """
    return salted_join(
        facts.select(*FACT_COLUMNS), _compute_filing_totals(facts), ["adsh"]
    )


def percent_of_total(facts: DataFrame) -> DataFrame:
    """Build the ``financial_metrics`` mart: each fact with its filing total and percentage of it.

    The percentage is null where the total is zero, and may be negative or above 100.
    """
    share = percentage("value", "total_value")
    return with_filing_total(facts).withColumn("percentage_of_total", share)


def get_top_facts(facts: DataFrame, n: int = 5) -> DataFrame:
    """Return each filing's top ``n`` facts by absolute value, with their percentage of its total."""
    order_by = [
        F.abs("value").desc(),
        desc("value"),
        asc("tag"),
        asc_nulls_first("plabel"),
    ]
    top = top_n_per_group(facts, ["adsh"], order_by, n, "line_rank").join(
        _compute_filing_totals(facts), "adsh"
    )
    share = percentage("value", "total_value").alias("percentage_of_total")
    return top.select("adsh", "line_rank", "tag", "plabel", "value", share)


def compute_wide_fanout(totals: DataFrame) -> DataFrame:
    """Compute each filing's row count in the wide mart from its ``n_facts`` per statement."""
    row_counts = materialize(
        _compute_wide_row_counts(totals, col("n_facts")), "wide-sizes"
    )
    total_rows = row_counts.agg(F.sum(col("wide_rows").cast("decimal(38,0)"))).scalar()
    return row_counts.withColumn("share_of_mart", ratio("wide_rows", total_rows))


def build_wide_view(
    balance_sheet: DataFrame, income: DataFrame, cashflow: DataFrame
) -> DataFrame:
    """Build the wide mart with joins: every combination of a filing's facts, one per statement.

    A hot filing's balance sheet is salted across many tasks. A filter on ``adsh`` is pushed down to
    all three scans, so this suits queries on specific filings. To produce the full mart use
    :func:`build_wide_mart`, which returns the same rows and balances tasks by output size.
    """
    balance_sheet_df, income_df, cashflow_df = (
        facts.select("adsh", *_wide_columns(code))
        for code, facts in zip(
            WIDE_PREFIXES, (balance_sheet, income, cashflow), strict=True
        )
    )
    return salted_multi_join(balance_sheet_df, [income_df, cashflow_df], ["adsh"])


def build_wide_mart(facts: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Build the full wide mart from the stored facts of all statements, balanced by *output* size.

    A filing with b, i and c facts yields ``b * max(i, 1) * max(c, 1)`` rows, so a join on the
    filing would compute its whole Cartesian product in one task. Instead, each statement's facts
    are hashed into buckets, and each combination of three buckets is a tile of bounded size. Only
    facts are shuffled; a tile's rows are generated in the task that writes them.
    """
    row_counts = _compute_wide_row_counts(facts, lit(1))
    is_large = greatest(*COUNT_COLUMNS.values()) > tile_side
    large_filings = materialize(
        row_counts.filter(is_large).drop("wide_rows"), "large-filings"
    )
    fact_arrays = [
        collect_list(when(col("stmt") == code, struct(*_wide_columns(code)))).alias(
            code
        )
        for code in WIDE_PREFIXES
    ]

    # A bucket may be empty by chance. Unlike a missing statement, it must not produce nulls.
    non_empty_checks = [
        (size(code) > 0) | col("tile")[code].isNull() for code in WIDE_PREFIXES
    ]
    wide = (
        _replicate_to_tiles(
            facts.select("adsh", "stmt", "tag", "value"), large_filings, tile_side
        )
        .repartition(_wide_partition_count(row_counts), "adsh", "tile")
        .groupBy("adsh", "tile")
        .agg(*fact_arrays)
        .filter(reduce(and_, non_empty_checks))
        .drop("tile")
    )
    for code, inline_fn in (("BS", inline), ("IS", inline_outer), ("CF", inline_outer)):
        wide = wide.select("*", inline_fn(code)).drop(code)
    return wide


def _compute_filing_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("adsh").agg(F.sum("value").alias("total_value"))


def _wide_columns(code: str) -> list[Column]:
    return [
        col(name).alias(f"{WIDE_PREFIXES[code]}_{name}") for name in ("tag", "value")
    ]


def _compute_wide_row_counts(df: DataFrame, n_facts: Column) -> DataFrame:
    counts = [
        F.sum(when(col("stmt") == code, n_facts).otherwise(0)).alias(name)
        for code, name in COUNT_COLUMNS.items()
    ]
    n_balance_sheet, n_income, n_cashflow = map(col, COUNT_COLUMNS.values())
    product = (
        n_balance_sheet * greatest(n_income, lit(1)) * greatest(n_cashflow, lit(1))
    )
    return df.groupBy("adsh").agg(*counts).withColumn("wide_rows", product)


def _wide_partition_count(row_counts: DataFrame) -> int:
    """Return the partition count, rounded up to a multiple of the core count to avoid idle cores."""
    n_rows = row_counts.agg(F.sum(col("wide_rows").cast("double"))).first()[0] or 1
    cores = row_counts.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / WIDE_ROWS_PER_TASK / cores)


def _replicate_to_tiles(
    facts: DataFrame, large_filings: DataFrame, tile_side: int
) -> DataFrame:
    """Replicate each fact to every ``tile`` that includes its bucket.

    A tile holds one bucket ID per statement, or null for a statement that is not bucketed. Filings
    not in ``large_filings`` form a single tile, and their facts are neither sorted nor replicated.
    """
    bucket_ids, n_copies = [], lit(1)
    for code, count_column in COUNT_COLUMNS.items():
        is_own_statement = col("stmt") == code
        n_buckets = greatest(ceil(col(count_column) / tile_side), lit(1))

        # Decode the copy index as a mixed-radix number to enumerate the other statements' buckets.
        bucket_key = when(is_own_statement, xxhash64("number")).otherwise(
            floor(col("copy") / n_copies)
        )
        bucket_ids.append(when(n_buckets > 1, pmod(bucket_key, n_buckets)).alias(code))
        n_copies = n_copies * when(is_own_statement, 1).otherwise(n_buckets)

    # Row IDs distinguish duplicate facts. Sorting first keeps the IDs stable across task retries.
    numbered = (
        salted_join(facts, large_filings, ["adsh"])
        .sortWithinPartitions(*facts.columns)
        .withColumns({"number": monotonically_increasing_id(), "n_copies": n_copies})
    )
    tile = struct(*bucket_ids).alias("tile")
    replicated = replicate_rows(numbered, "n_copies").select(*facts.columns, tile)
    single_tile = struct(
        *(lit(None).cast("bigint").alias(code) for code in COUNT_COLUMNS)
    )
    small_filing_facts = salted_join(
        facts, large_filings.select("adsh"), ["adsh"], "left_anti"
    )
    return small_filing_facts.withColumn("tile", single_tile).unionByName(replicated)
