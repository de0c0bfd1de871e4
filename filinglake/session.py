"""SparkSession setup and general-purpose session helpers."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings only affect performance and resource usage; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("filinglake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """A thread-safe, reference-counted version of :func:`session_settings`."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = Lock()
        self._n_blocks = Counter()
        self._undo = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the settings on a session's first entry and revert them on its last exit."""
        jvm_session = spark._jsparkSession
        with self._lock:
            if not self._n_blocks[jvm_session]:
                self._undo[jvm_session] = ExitStack()
                self._undo[jvm_session].enter_context(
                    session_settings(spark, self._settings)
                )
            self._n_blocks[jvm_session] += 1
        try:
            yield
        finally:
            with self._lock:
                self._n_blocks[jvm_session] -= 1
                if not self._n_blocks[jvm_session]:
                    del self._n_blocks[jvm_session]
                    self._undo.pop(jvm_session).close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small tables do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(lit(None).cast(struct).alias("row")).select("row.*")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)
