"""Skew-tolerant window operations for groups of any size.

A window sends each group to one task, which is a bottleneck when one company or industry accounts
for much of a table. In that case the rows are range-partitioned into equal-sized blocks, the window
runs within each block, and one summary row per block carries state across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from filinglake.operators.skew import hot_keys
from filinglake.scratch import materialize
from filinglake.session import get_shuffle_partitions
from filinglake.sizing import is_small

BLOCKS_PER_PARTITION = 4


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each task sends only ``n`` rows of a hot
    group. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null for a group's first row.

    ``order_by`` sorts ascending with nulls first, and must be unique within each group.
    """
    payload = struct(*columns)
    df, is_range_partitioned = _range_partition_if_skewed(df, keys, order_by)
    if not is_range_partitioned:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", lag(payload).over(group_window))

    last_rows = df.groupBy("_group", "_block").agg(
        max_by(payload, struct(*order_by)).alias("last")
    )
    carryover = lag("last").over(Window.partitionBy("_group").orderBy("_block"))
    carryovers = last_rows.select(
        "_group", "_block", carryover.alias("_carried")
    ).dropna(subset="_carried")
    block_window = Window.partitionBy("_group", "_block").orderBy(*order_by)
    return (
        _join_block_carryovers(df, carryovers)
        .withColumn("previous", coalesce(lag(payload).over(block_window), "_carried"))
        .drop(*carryovers.columns)
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_column``, and the group's ``total``.

    ``order_by`` is as for :func:`with_lag`, and ``value_column`` must not contain nulls.
    """

    def build_window_sums(
        column: str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        return (
            F.sum(column).over(window.rowsBetween(start, Window.currentRow)),
            F.sum(column).over(window.rowsBetween(start, end)),
        )

    df, is_range_partitioned = _range_partition_if_skewed(df, keys, order_by)
    if not is_range_partitioned:
        running, total = build_window_sums(value_column, keys, order_by)
        return df.withColumns({"running": running, "total": total})

    group_running, group_total = build_window_sums("own", ["_group"], ["_block"])
    carryovers = (
        df.groupBy("_group", "_block")
        .agg(F.sum(value_column).alias("own"))
        .withColumns(
            {
                "_earlier": group_running - col("own"),
                "_others": group_total - col("own"),
            }
        )
        .filter((col("_earlier") != 0) | (col("_others") != 0))
        .drop("own")
    )
    running, total = build_window_sums(value_column, ["_group", "_block"], order_by)
    return (
        _join_block_carryovers(df, carryovers)
        .withColumn("running", running + zeroifnull("_earlier"))
        .withColumn("total", total + zeroifnull("_others"))
        .drop(*carryovers.columns)
    )


def _range_partition_if_skewed(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Add ``_group`` and ``_block`` if any key is hot, and also return whether they were added."""
    if is_small(df):
        return df, False
    df = materialize(df, "unordered")
    if not hot_keys(df, keys):
        return df, False
    n_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(n_blocks, *keys, *order_by)

    # Range boundaries are sampled, so materialize the blocks to give every reader the same ones.
    blocks = materialize(
        partitioned.withColumn("_block", spark_partition_id()), "blocks"
    )
    return blocks.withColumn("_group", struct(*keys)), True


def _join_block_carryovers(blocks: DataFrame, carryovers: DataFrame) -> DataFrame:
    """Broadcast-join the carryovers. Only groups spanning a boundary have any: at most two per block."""
    return blocks.join(broadcast(carryovers), ["_group", "_block"], "left")
