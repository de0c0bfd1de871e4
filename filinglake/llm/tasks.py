"""Helpers for running vectorised code in Spark tasks and materialising intermediate results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinglake.scratch import materialize
from filinglake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from filinglake.sizing import MIB

# Vectorised code uses tens of bytes of memory per byte of text, so process input in small blocks.
BLOCK_BYTES = 2 * MIB

TEXT_BYTES_PER_PARTITION = 32 * MIB

# A materialised result is never recomputed, so its shuffle files can be deleted once it is written.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class WorkerCachedObject:
    """A bounded-size broadcast object, deserialised once per Python worker and reused by tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._cell = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        """Return this worker's copy, deserialising it on first access."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(named(name).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries into blocks of about ``target_bytes`` in the first column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64
        )
        block_starts = np.flatnonzero(
            np.diff(cumulative_bytes // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, Any]],
    *input_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``compute`` receives a block of rows as one Arrow array per input column, and returns an array
    for each new column. The first input must be binary and non-null. Only the input columns are
    serialised to Python.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(
            map(pa.RecordBatch.from_struct_array, batches), block_bytes
        ):
            columns = compute(*block.columns)
            yield pa.RecordBatch.from_pydict(columns, arrow_schema).to_struct_array()

    result_col = unique_column_name(df, "result")
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(input_cols))
    )
    # The inline generator stops Spark from copying the UDF into a later filter and running it twice.
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .drop(*output_schema.names)
        .select("*", inline(array(result_col)))
        .drop(result_col)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


def estimate_shuffle_partitions(spark: SparkSession, text_bytes: int) -> int:
    """Return a shuffle partition count for ``text_bytes``, no lower than the session's setting."""
    return max(get_shuffle_partitions(spark), text_bytes // TEXT_BYTES_PER_PARTITION)


def scaled_shuffle_partitions(
    spark: SparkSession, text_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales the shuffle partition count to ``text_bytes``."""
    n_partitions = estimate_shuffle_partitions(spark, text_bytes)
    return session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(n_partitions)})
