"""Tests that skew handling redistributes rows across partitions without changing results."""

import random

import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id, when

from filinglake.operators.ordering import with_lag, with_running_sum
from filinglake.operators.quantiles import compute_exact_quantiles
from filinglake.operators.selection import filter_by_keys, bitmap_prefilter
from filinglake.operators.skew import (
    COPIES_PER_SHARE,
    salted_grid_join,
    hot_keys,
    replicate_rows,
    salted_join,
)
from filinglake.scratch import materialize
from filinglake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    create_local_df,
    session_settings,
    get_shuffle_partitions,
)
from filinglake.sizing import estimate_input_bytes, estimate_shuffle_partitions
from tests.comparing import assert_same_rows, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 997)
    return spark.range(6_000, numPartitions=4).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def lookup(spark) -> DataFrame:
    return spark.range(900).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("x")
    )


def max_partition_share(df: DataFrame) -> float:
    with session_settings(df.sparkSession, NO_COALESCE_CONF):
        partition_ids = (
            df.select(spark_partition_id().alias("task")).toArrow().to_pandas()["task"]
        )
    return partition_ids.value_counts(normalize=True).max()


def test_hot_keys_detects_only_skewed_keys(skewed, as_if_large):
    assert len(hot_keys(skewed, ["key"])) == 2
    assert hot_keys(skewed, ["id"]) == {}
    assert hot_keys(skewed.where("id < 0"), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup, as_if_large):
    assert max_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert max_partition_share(salted_join(skewed, lookup, ["key"], "left")) < 1 / 4


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, lookup, ["key"], "full")


def test_salted_grid_join_handles_skew_on_both_sides(skewed, as_if_large):
    left = skewed.where("id < 600")
    right = skewed.where("id < 150").toDF("key", "other")
    joined = salted_grid_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_share(joined) < 1 / 4


def test_salted_join_skips_broadcast_when_only_compressed_size_fits(
    spark, skewed, lookup
):
    lookup_df = materialize(lookup, "lookup")
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(skewed, lookup_df, ["key"], "left")
    )
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(2 * estimate_input_bytes(lookup_df))
    }
    with session_settings(spark, threshold_conf):
        assert "BroadcastHashJoin" in get_physical_plan(
            skewed.join(lookup_df, "key", "left")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            salted_join(skewed, lookup_df, ["key"], "left")
        )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    assert estimate_shuffle_partitions(session, 1024**4) == get_shuffle_partitions(
        spark
    )
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    assert estimate_shuffle_partitions(session, 1024**4) == 32_768


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, as_if_large
):
    df = spark.range(-100_000, 100_000)
    keys_df = spark.range(-100_000, 100_000, 10)
    filtered_df = bitmap_prefilter(df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 1.02 * keys_df.count()
    assert "hashpartitioning(id" not in get_physical_plan(filtered_df)
    assert bitmap_prefilter(keys_df, df) is keys_df
    assert_same_rows(filter_by_keys(df, keys_df), keys_df)


def test_replicate_rows_distributes_hot_row_copies_across_partitions(spark):
    counts = [
        (None, 1),
        ("even", 2 * COPIES_PER_SHARE),
        ("hot", 8 * COPIES_PER_SHARE + 1),
    ]
    replicated_df = replicate_rows(
        create_local_df(spark, counts, "key string, n bigint"), "n"
    )
    summary = replicated_df.groupBy("key").agg(count("*"), F.sum("copy"))
    assert_same_rows(summary, [(key, n, sum(range(n))) for key, n in counts])
    assert (
        replicated_df.where("key = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )


def test_with_lag_matches_window_lag_across_blocks(skewed, as_if_large):
    actual = with_lag(skewed, ["key"], ["id"], ["id"]).select(
        "key", "id", "previous.id"
    )
    previous_id = lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        actual.toDF("key", "id", "before"), skewed.withColumn("before", previous_id)
    )


def test_with_running_sum_matches_window_sum_across_blocks(skewed, as_if_large):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "running": F.sum("id").over(window.orderBy("id")),
            "total": F.sum("id").over(window),
        }
    )
    actual = with_running_sum(skewed, ["key"], ["id"], "id")
    assert_same_rows(actual, expected)


def test_exact_quantiles_match_pandas_for_skewed_groups(skewed, as_if_large):
    df = skewed.where("key < 20").withColumn(
        "value", (col("id") * 37 % 101).cast("double")
    )
    probabilities = {"least": 0.0, "p33": 0.33, "median": 0.5, "greatest": 1.0}
    groups = df.toArrow().to_pandas().groupby("key")["value"]
    expected = [
        (key, *group.quantile(list(probabilities.values()))) for key, group in groups
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities), expected
    )
