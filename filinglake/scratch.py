"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    return (
        spark.conf.get(CHECKPOINT_SETTING, None) or _default_scratch_root(context)
    ).rstrip("/")


@cache
def _default_scratch_root(context: SparkContext) -> str:
    if checkpoint_dir := context.getCheckpointDir():
        return checkpoint_dir
    if not context.master.startswith("local") or context.master.startswith(
        "local-cluster"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return "file://" + tempfile.mkdtemp(prefix="filinglake-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/filinglake/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    This truncates the lineage. Unlike a checkpoint, the copy is columnar and has accurate size
    statistics, so later steps can prune columns and broadcast it only if it really is small.
    The ``partition_by`` columns come last in the result.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame.

    Use instead of :func:`materialize` when Parquet would not preserve the row order, column
    names or types.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()
