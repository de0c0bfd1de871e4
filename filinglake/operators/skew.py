"""Skew-tolerant joins for tables dominated by one key, such as a fund's filing.

A side that passes the size check is broadcast, which makes skew harmless. Otherwise both sides are
shuffled. Adaptive query execution splits a skewed join only if both sides come directly from that
shuffle, which is not the case when one is an aggregate on the join key. These joins therefore
detect hot keys in a sample and salt only those. The sample affects partitioning, never the result.
"""

import math
from collections import deque
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from filinglake.session import create_local_df, run_concurrently, get_shuffle_partitions
from filinglake.sizing import (
    MIB,
    fits_broadcast,
    fits_hash_tables,
    estimate_input_bytes,
    is_small,
)

SAMPLE_BYTES = MIB // 4
MIN_SAMPLE_FRACTION = 1e-5

# A key with fewer occurrences in the sample may be sampling noise.
MIN_SIGHTINGS = 8

# A few large salt buckets hash unevenly, so size them to fit this many in an average partition.
PIECES_PER_PARTITION = 64

COPIES_PER_SHARE = 500_000

# Cache of recently sampled hot keys. Stale entries can unbalance a join but not change its result.
SAMPLES_REMEMBERED = 64
_hot_key_cache: deque[tuple[tuple, dict[int, int]]] = deque(maxlen=SAMPLES_REMEMBERED)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    A key is hot if it alone would fill more than half of an average shuffle partition, so there
    are fewer than two hot keys per partition regardless of table size. Results are cached, so
    joins on the same keys of the same input share one sample.
    """
    if is_small(rows):
        return {}
    keys_df = rows.select(*keys)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    cache_key = keys_df.semanticHash(), estimate_input_bytes(rows), n_partitions
    hot = dict(_hot_key_cache.copy()).get(cache_key)
    if hot is None:
        hot = _sample_hot_keys(keys_df, n_partitions)
        _hot_key_cache.append((cache_key, hot))
    return hot


def _sample_hot_keys(keys_df: DataFrame, n_partitions: int) -> dict[int, int]:
    fraction = min(
        1.0,
        max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(estimate_input_bytes(keys_df), 1)),
    )
    hashes = keys_df.sample(fraction, seed=0).select(
        xxhash64(*keys_df.columns).alias("key")
    )
    top_keys = (
        hashes.rollup("key").count().orderBy(desc("count")).take(2 * n_partitions + 1)
    )
    counts = {row["key"]: row["count"] for row in top_keys}
    partition_size = counts.pop(None, 0) / n_partitions
    return {
        key: min(count, math.ceil(PIECES_PER_PARTITION * count / partition_size))
        for key, count in counts.items()
        if count > partition_size / 2 and count >= MIN_SIGHTINGS
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, handling any hot keys in ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheap DataFrame with the same hot keys as ``skewed_like`` to sample instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be spread, since lookup rows are copied")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    hot = hot_keys(rows if skewed_like is None else skewed_like, keys)
    return _shuffle_join(rows, lookup, keys, how, hot, hot_right={})


def salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_like: DataFrame | None = None,
    left_like: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join where either side may have hot keys. ``right`` is the smaller.

    A key that is hot on both sides is salted in two dimensions: each left salt bucket is joined to
    each right salt bucket exactly once. ``left_like`` and ``right_like`` are sampled in place of
    sides that are expensive to compute.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys))
    if fits_broadcast(left):
        return broadcast(left).join(right, list(keys))
    sample_inputs = left if left_like is None else left_like, (
        right if right_like is None else right_like
    )
    hot = run_concurrently(
        left.sparkSession, (partial(hot_keys, side, keys) for side in sample_inputs)
    )
    return _shuffle_join(left, right, keys, "inner", *hot)


def salted_multi_join(
    rows: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to several tables that each fan it out, shuffling ``rows`` only once.

    Salts depend only on row content, so a later filter on the keys is pushed down to every scan.
    """
    hot = hot_keys(rows, keys)
    add_salt = partial(_salt, keys=keys, hot=hot, salt="_salt", by_content=True)
    joined, _, salt_columns = add_salt(rows, rows)
    for other in others:
        joined = joined.join(add_salt(rows, other)[1], [*keys, *salt_columns], "left")
    return joined.drop(*salt_columns)


def replicate_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row by its positive ``count`` column, numbering the copies from 0 in ``copy``.

    Large counts are split into chunks that are exploded in different tasks.
    """
    chunk_start = col("_first")
    last_index = col(count) - 1
    chunk_starts = sequence(lit(0), last_index, lit(COPIES_PER_SHARE))
    copy_indices = sequence(
        chunk_start, least(chunk_start + COPIES_PER_SHARE - 1, last_index)
    )
    return (
        df.withColumn("_first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .withColumn("copy", explode(copy_indices))
        .drop(count, "_first")
    )


def _shuffle_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: dict[int, int],
    hot_right: dict[int, int],
) -> DataFrame:
    """Join with hot keys salted, hinting a shuffle hash join when a side fits to avoid sorting."""
    salted_left, salted_right, left_salts = _salt(
        left, right, keys, hot_left, "_left_salt"
    )
    salted_right, salted_left, right_salts = _salt(
        salted_right, salted_left, keys, hot_right, "_right_salt"
    )
    if fits_hash_tables(right):
        salted_right = salted_right.hint("shuffle_hash")
    elif how == "inner" and fits_hash_tables(left):
        salted_left = salted_left.hint("shuffle_hash")
    return salted_left.join(salted_right, [*keys, *left_salts, *right_salts], how).drop(
        *left_salts, *right_salts
    )


def _salt(
    split: DataFrame,
    copied: DataFrame,
    keys: Sequence[str],
    hot: dict[int, int],
    salt: str,
    by_content: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign one salt to each hot-key row of ``split``; replicate those of ``copied`` per salt."""
    if not hot:
        return split, copied, []
    bucket_counts = create_local_df(
        split.sparkSession, list(hot.items()), "_hash bigint, _pieces int"
    )
    key_hash = xxhash64(
        *(col(key).try_cast(split.schema[key].dataType) for key in keys)
    )
    n_buckets = coalesce("_pieces", lit(1))

    # The salt must be deterministic across task retries, so it cannot be random. Hashing the row
    # content distributes distinct rows, and the source partition ID distributes duplicates.
    extra_hash_inputs = [] if by_content else [spark_partition_id()]
    row_salt = pmod(xxhash64(*split.columns, *extra_hash_inputs), n_buckets).cast("int")
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    split, copied = (
        side.join(broadcast(bucket_counts), key_hash == col("_hash"), "left")
        .withColumn(salt, salt_expr)
        .drop("_hash", "_pieces")
        for side, salt_expr in ((split, row_salt), (copied, all_salts))
    )
    return split, copied, [salt]
