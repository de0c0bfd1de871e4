"""Size-based join and partitioning heuristics. They use file metadata and trigger no Spark jobs."""

import math

from pyspark.sql import DataFrame, SparkSession

from filinglake.session import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions

MIB = 1024**2

# Inputs up to this on-disk size fit in a single task, so their keys need no skew handling.
SMALL_INPUT_SETTING = "spark.filinglake.smallInputBytes"
SMALL_INPUT_BYTES = 16 * MIB

# Spark estimates table size from compressed bytes. Filings compress so well that millions of facts
# would be estimated at a few megabytes and broadcast, so the estimate is scaled up.
MEMORY_EXPANSION_FACTOR = 16

# Maximum hash table size per task, since hash tables cannot spill to disk.
HASH_TABLE_BYTES = 64 * MIB

# Spark's minimum file split size, although far less JSON is enough to keep a task busy.
MIN_SPLIT_BYTES = 4 * MIB
PARSED_BYTES_PER_TASK = MIB // 8

STORED_BYTES_PER_PARTITION = 32 * MIB
MAX_SHUFFLE_PARTITIONS = 100_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of a DataFrame's inputs."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of on-disk bytes assigned to one scan task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_small(df: DataFrame, n_tasks: int = 1) -> bool:
    """Return whether a DataFrame's inputs are known to fit in ``n_tasks`` tasks."""
    threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    return estimate_input_bytes(df) <= n_tasks * threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, once in memory, stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) * MEMORY_EXPANSION_FACTOR <= threshold


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether each shuffle partition fits in a task's hash table, assuming no skew."""
    # Spark estimates a join's size as the product of both sides, which is meaningless for a lookup.
    stored_bytes = min(_estimated_bytes(df), estimate_input_bytes(df))
    return (
        stored_bytes * MEMORY_EXPANSION_FACTOR
        <= HASH_TABLE_BYTES * get_shuffle_partitions(df.sparkSession)
    )


def repartition_if_underparallelized(
    files_df: DataFrame, key: str = "path"
) -> DataFrame:
    """Repartition files or text by ``key`` if the scan has too few splits to keep the cores busy.

    Large inputs already have enough splits and are returned unchanged.
    """
    input_bytes = estimate_input_bytes(files_df)
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, input_bytes // PARSED_BYTES_PER_TASK)
    n_splits = input_bytes // MIN_SPLIT_BYTES + 1
    return files_df.repartition(n_tasks, key) if n_tasks >= 2 * n_splits else files_df


def estimate_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the shuffle partition count from the data size, unless the session sets one."""
    estimated = min(stored_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS)
    configured = spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
    return int(configured or max(estimated, spark.sparkContext.defaultParallelism))


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count that averages at most ``rows_per_task``, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
