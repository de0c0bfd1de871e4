"""Shard along a Hilbert curve over several metadata columns, so that filters can skip most files.

Each column is quantised into cells with roughly equal row counts. Consecutive cells on the curve
are adjacent in the grid, so a contiguous range of the curve spans a narrow range of every column.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    struct,
)

from filinglake.llm.ranking import bucket_index, with_global_offset
from filinglake.llm.tasks import named, store, unique_column_name

BITS_PER_DIMENSION = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of cell coordinates, which must be below ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap | low_mask * is_set
            axis ^= swap
    index, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def quantise(
    rows: DataFrame, dimension: str, bits: int = BITS_PER_DIMENSION
) -> tuple[list, list[int]]:
    """Return the lower bounds and ids of the non-empty cells, computed from exact value counts.

    A value's cell is determined by the quantile of its middle row, so that low-cardinality
    columns, such as language, spread across the whole axis.
    """
    counts_df = (
        rows.select(named(dimension).alias("value")).dropna().groupBy("value").count()
    )
    ranked_df, total = with_global_offset(
        counts_df, "before", [col("value")], col("count")
    )
    mid_quantile = (col("before") + col("count") / 2) / max(total, 1)
    cells = sorted(
        ranked_df.groupBy(floor(mid_quantile * 2**bits)).agg(F.min("value")).collect()
    )
    return [lower_bound for _, lower_bound in cells], [cell_id for cell_id, _ in cells]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = BITS_PER_DIMENSION,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, splitting the curve into contiguous shards.

    Shard sizes differ by at most one row, and ``slot`` is the 0-based position within a shard.
    Dimensions may be numbers, strings or dates; nulls map to the first cell. Rows within a cell are
    ordered by id, nulls first, so a skewed cell can span several shards. Duplicate rows each get
    their own slot. With fewer rows than shards, some shards are empty, and empty input gives empty
    output. Other columns pass through unless their names collide with the added columns.
    """
    if n_shards < 1 or not 1 <= bits <= 12 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "There must be a shard, a dimension, at most 12 bits each and 63 in all"
        )
    docs = store(docs.drop("curve_index", "shard", "slot"), "unsharded")

    @arrow_udf("bigint")
    def curve_index(cells: pa.Array) -> pa.Array:
        coordinates = cells.flatten().to_numpy().reshape(len(cells), len(dimensions))
        return pa.array(hilbert_index(coordinates, bits))

    axes = zip(dimensions, map(partial(quantise, docs, bits=bits), dimensions))
    cells = [
        get(lit([0, *cell_ids]), bucket_index(named(dimension), bounds))
        for dimension, (bounds, cell_ids) in axes
    ]
    position_col = unique_column_name(docs, "position")
    indexed_df = docs.withColumn("curve_index", curve_index(array(*cells)))
    ranked_df, total = with_global_offset(
        indexed_df, position_col, [col("curve_index"), named(id_col)]
    )
    shard_start = expr(f"(shard * {total}L + {n_shards - 1}) div {n_shards}")
    return (
        ranked_df.withColumn(
            "shard", expr(f"int({position_col} * {n_shards} div {max(total, 1)})")
        )
        .withColumn("slot", col(position_col) - shard_start)
        .drop(position_col)
    )


def build_shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows``, with the ``min``, ``max`` and null count of each dimension."""
    column_stats = (
        struct(
            F.min(named(name)).alias("min"),
            F.max(named(name)).alias("max"),
            count_if(named(name).isNull()).alias("n_nulls"),
        ).alias(f"{name}_range")
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *column_stats)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard. Large shards split into files by slot range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
