"""Filter a large table to the keys of a batch or search without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from filinglake.operators.skew import salted_join
from filinglake.sizing import fits_broadcast, estimate_input_bytes, is_small

# 32 million bits, giving a false positive rate of about 3% for a million keys.
BITMAP_WORDS = 2**19

# Below this input size, shuffling is faster than building a bitmap.
BITMAP_FILTER_MIN_TASKS = 4


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows with no match in ``keys_df`` ahead of a join, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap, which can be broadcast regardless of the number
    of keys. False positives are left for the join to remove. Both sides must have the same key
    types.
    """
    if is_small(df, BITMAP_FILTER_MIN_TASKS) or estimate_input_bytes(
        keys_df
    ) >= estimate_input_bytes(df):
        return df
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = (
        keys_df.withColumn("_word", word_index)
        .groupBy("_word")
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all of the latter's columns. Suited to selective filters."""
    candidates = df if fits_broadcast(keys_df) else bitmap_prefilter(df, keys_df)
    return salted_join(candidates, keys_df, keys_df.columns, "left_semi")
