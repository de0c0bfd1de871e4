"""Stream Parquet files as they arrive in an inbox directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filinglake.scratch import new_scratch_path
from filinglake.session import SHUFFLE_PARTITIONS_SETTING, session_settings
from filinglake.sizing import estimate_input_bytes, estimate_shuffle_partitions
from filinglake.sources.folders import FILE_STREAM_OPTIONS
from filinglake.sources.storage import Storage


def read_inbox_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream, processing each file once."""
    return spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(path)


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = 3,
) -> None:
    """Replay a stored table, unchanged, through a streaming job.

    Rows are hash-partitioned into deliveries regardless of event time. The query runs to completion
    once per delivery, so every run after the first restarts from the checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    inbox_dir = f"{scratch_dir}/inbox"
    delivery_id = pmod(xxhash64(*df.columns), lit(n_deliveries))
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir
    )

    storage = Storage(spark, scratch_dir)
    if not storage.subfolders(staging_dir):
        df.write.parquet(f"{staging_dir}/delivery=empty")
    storage.make_folder(inbox_dir)

    # AQE cannot coalesce state store partitions, so set the shuffle partition count up front.
    shuffle_conf = {
        SHUFFLE_PARTITIONS_SETTING: str(
            estimate_shuffle_partitions(spark, estimate_input_bytes(df))
        )
    }
    for name in storage.subfolders(staging_dir):
        storage.move(f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        with session_settings(spark, shuffle_conf):
            query = start_query(read_inbox_stream(spark, inbox_dir, df.schema))
        query.awaitTermination()
