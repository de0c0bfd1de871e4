"""Partitioning must be deterministic so that results survive executor loss.

When an executor is lost, Spark recomputes only its shuffle files, so some tasks read the original
files and others read the recomputed ones. The result is correct only if every row is assigned to
the same partition in both attempts.
"""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from filinglake.operators.facts import build_statement_facts
from filinglake.operators.marts import percent_of_total, build_wide_mart
from filinglake.operators.ordering import with_lag
from filinglake.session import session_settings
from filinglake.sources.dataset import read_typed
from tests.comparing import rows_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "salted joins": percent_of_total,
    "tiles": lambda facts: build_wide_mart(facts.filter("stmt <> 'IS'"), tile_side=8),
    "range blocks": lambda facts: with_lag(
        facts.select("stmt", "adsh").distinct(), ["stmt"], ["adsh"], ["adsh"]
    ),
}


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister the executor's map outputs as the scheduler would, keeping the session usable."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """List the shuffle data files in the block manager's local directories.

    Query the block manager because environment variables can override the configured directories.
    """
    disk_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )
    local_dirs = map(Path, disk_manager.localDirsString())
    return {
        file for local_dir in local_dirs for file in local_dir.rglob("shuffle_*.data")
    }


@pytest.mark.parametrize("name", TRANSFORMS)
def test_partitioning_is_deterministic_after_shuffle_loss(
    spark, hostile_data, as_if_large, name
):
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = TRANSFORMS[name](
            build_statement_facts(*read_typed(spark, hostile_data, "num", "pre"))
        )
        with_partition_df = result_df.withColumn("partition", spark_partition_id())
        rows_before = rows_of(with_partition_df)
        files_before = list_shuffle_files(spark)
        simulate_shuffle_loss(spark)
        assert rows_of(with_partition_df) == rows_before
        assert list_shuffle_files(spark) - files_before
