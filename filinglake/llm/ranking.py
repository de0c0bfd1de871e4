"""Global row numbers and prefix sums, computed without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from filinglake.llm.tasks import store, unique_column_name
from filinglake.session import create_local_df

# monotonically_increasing_id() puts the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_global_offset(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    weight: Column | None = None,
) -> tuple[DataFrame, int]:
    """Add a 0-based row number, or the exclusive prefix sum of ``weight``; also return the total.

    Rows are range-partitioned and materialised, which fixes the order of ties. Only one total per
    partition is collected to the driver. ``df`` is evaluated twice, so it should be cheap to compute.
    """
    row_id_col, partition_col, offset_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("place", "block", "before")
    )
    sorted_df = (
        df.withColumn(row_id_col, spark_partition_id())
        .repartitionByRange(*order_by, row_id_col)
        .sortWithinPartitions(*order_by)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    stored_df = store(sorted_df, "ranges").withColumn(
        partition_col, shiftright(row_id_col, _ROW_BITS)
    )
    if weight is None:
        weight = lit(1)
        local_offset = col(row_id_col) % (1 << _ROW_BITS)
    else:
        local_offset = (
            F.sum(weight).over(Window.partitionBy(partition_col).orderBy(row_id_col))
            - weight
        )

    partition_totals = dict(
        sorted(stored_df.groupBy(partition_col).agg(F.sum(weight)).collect())
    )
    *partition_offsets, total = accumulate(partition_totals.values(), initial=0)
    offsets_df = create_local_df(
        df.sparkSession,
        list(zip(partition_totals, partition_offsets)),
        f"{partition_col} bigint, {offset_col} bigint",
    )
    result_df = stored_df.join(broadcast(offsets_df), partition_col).withColumn(
        output_col, col(offset_col) + local_offset
    )
    return result_df.drop(row_id_col, partition_col, offset_col), total


def bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are <= ``value`` by binary search. Returns 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
