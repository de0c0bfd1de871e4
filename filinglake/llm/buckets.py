"""A bucketed shuffle for large numbers of small records, roughly one per word of text.

As Spark rows, these records would take several times their payload size. Instead, all records that
a batch of texts emits for one bucket are packed into one binary value, and the bucket count is
chosen so that each bucket fits in a task's memory. Callers are responsible for salting hot keys.

Values are byte-transposed (every record's first byte, then every second byte, and so on), which
compresses much better. If there are more buckets than records in a batch, each value holds a single
record and is no smaller than a plain row.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinglake.llm.tasks import blocks
from filinglake.llm.texts import Texts, ranges, run_offsets
from filinglake.session import get_shuffle_partitions

RECORDS_PER_BUCKET = 400_000

# A key with at least this many records in one batch of texts is treated as a hot key.
HOT_BUCKET_FACTOR = 4


def map_reduce_buckets(
    df: DataFrame,
    map_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    record_dtype: np.dtype,
    expected_records: int,
    reduce_fn: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Map rows to records, shuffle the records into buckets by key, and reduce each bucket to rows.

    ``map_fn`` receives the columns of a batch of rows, binary text first, and returns the records
    and an unsigned hash for each as its shuffle key. ``reduce_fn`` receives all records in a bucket.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * (
        expected_records // (RECORDS_PER_BUCKET * n_partitions) + 1
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            records, shuffle_keys = map_fn(*batch.columns)
            bucket_ids = (shuffle_keys % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            offsets = run_offsets(bucket_ids[order])
            byte_planes = np.empty(records.nbytes, np.uint8)
            record_bytes = (
                records.take(order).view(np.uint8).reshape(-1, record_dtype.itemsize)
            )
            for byte, indices in enumerate(
                _iter_byte_indices(offsets, record_dtype.itemsize)
            ):
                byte_planes[indices] = record_bytes[:, byte]
            values = (
                Texts(byte_planes, offsets * record_dtype.itemsize)
                .to_arrow()
                .cast(pa.binary())
            )
            distinct_bucket_ids = bucket_ids[order[offsets[:-1]]].astype(np.int32)
            yield pa.record_batch({"bucket": distinct_bucket_ids, "records": values})

    def unpack_and_reduce(bucket: pa.Table) -> pa.Table:
        byte_planes, offsets = Texts.of(bucket["records"].combine_chunks())
        record_bytes = np.empty(
            (len(byte_planes) // record_dtype.itemsize, record_dtype.itemsize), np.uint8
        )
        for byte, indices in enumerate(
            _iter_byte_indices(offsets // record_dtype.itemsize, record_dtype.itemsize)
        ):
            record_bytes[:, byte] = byte_planes[indices]
        return pa.Table.from_pydict(
            reduce_fn(record_bytes.ravel().view(record_dtype)), arrow_schema
        )

    packed = df.mapInArrow(map_and_pack, "bucket int, records binary")
    partitioned = packed.repartitionById(n_partitions, packed["bucket"])
    return partitioned.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)


def _iter_byte_indices(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte position in a record, yield every record's index in the transposed buffer."""
    counts = np.diff(offsets)
    indices = ranges(offsets[:-1] * width, counts)
    stride = np.repeat(counts, counts)
    for _ in range(width):
        yield indices
        indices += stride
