"""Readers that scan a directory recursively and return files in the schemas the loaders expect.

A file's release is the last ``YYYYqN`` in its path, as in ``landing/2023q4/0001/num.txt`` or
``archives/2023q4.zip``. Files with no release in their path are not part of the feed, and are
skipped with a logged warning.
"""

import logging
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from filinglake.operators.skew import salted_join
from filinglake.schemas import FILE_NAMES, QUARTER_COLUMN
from filinglake.scratch import materialize
from filinglake.sources.archives import BLOCK_BYTES
from filinglake.sources.delimited import FILE_COLUMNS

logger = logging.getLogger(__name__)

DATA_FILE_GLOB = "{" + ",".join(FILE_NAMES.values()) + "}"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(256 * 1024**3),
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Pickle this module by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ZIP archives, one row per archive. Each must be at most 2 GiB."""
    return _read_whole_files(spark, folder, "*.zip")


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON files, one row per file, with the text in ``content``."""
    files_df = _read_whole_files(spark, folder, "*.json")
    return files_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def stream_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream newly landed data files, one row per file. Each must be at most 2 GiB.

    Apply :func:`filter_release_files` to each micro-batch.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter=DATA_FILE_GLOB, **FILE_STREAM_OPTIONS)
    return _with_file_columns(reader.load(folder), col("content"))


def filter_release_files(files_df: DataFrame) -> DataFrame:
    """Keep files whose path contains a release, and log how many were skipped."""
    has_no_release = col(QUARTER_COLUMN) == ""
    n_skipped, example_path = (
        files_df.filter(has_no_release).agg(count("*"), F.min("path")).first()
    )
    if n_skipped:
        logger.warning(
            "Skipped %d files whose path names no quarter, like %s",
            n_skipped,
            example_path,
        )
    return files_df.filter(~has_no_release)


def read_text_blocks(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read data files as blocks of lines. Files are split across tasks, so any size is supported.

    If ``columns`` is given, fields are mapped by position and the files' header rows are ignored.
    """
    # Called only to log files with no release; this lists the files without reading them.
    _read_whole_files(spark, folder, DATA_FILE_GLOB)
    text_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=DATA_FILE_GLOB, recursiveFileLookup=True
    )
    split_start = col("_metadata.file_block_start").alias("split_start")
    lines_df = _with_file_columns(
        text_df, split_start, col("value").cast("binary").alias("line")
    )
    lines_df = lines_df.filter(col(QUARTER_COLUMN) != "").withColumn(
        "line_id", monotonically_increasing_id()
    )
    schema = lines_df.drop("line").schema.add("n_lines", "long").add("body", "binary")
    blocks_df = materialize(
        lines_df.mapInArrow(_join_lines, schema), "text", "file_name"
    )

    line_offset = col("line_id") + col("shift")
    is_last_block = line_offset + col("n_lines") == col("file_lines")
    body_start = when(line_offset == 0, col("header_bytes")).otherwise(0)
    body_end = octet_length("body") - (is_last_block & col("is_unended")).cast("int")
    header = col("header") if columns is None else lit("\t".join(columns))
    splits_df = materialize(_compute_split_metadata(blocks_df), "splits")
    return salted_join(blocks_df, splits_df, ["path", "split_start"]).select(
        *FILE_COLUMNS,
        header.alias("header"),
        greatest(line_offset + 1, lit(2)).alias("first_line_no"),
        substr("body", body_start + 1, body_end - body_start).alias("body"),
    )


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's lines, LF-terminated, into blocks of about ``BLOCK_BYTES``."""
    for batch in filter(len, batches):
        lines = batch["line"]
        block_keys = [
            batch["path"].dictionary_encode().indices.to_numpy(),
            batch["split_start"].to_numpy(),
            np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64)
            // BLOCK_BYTES,
        ]
        block_starts = np.flatnonzero(np.diff(block_keys, prepend=-1).any(axis=0))
        line_values = lines.to_numpy(zero_copy_only=False)
        blocks = [
            line_values[start:end]
            for start, end in pairwise([*block_starts, len(line_values)])
        ]
        yield (
            batch.take(block_starts)
            .drop_columns(["line"])
            .append_column("n_lines", pa.array(map(len, blocks), pa.int64()))
            .append_column(
                "body", pa.array([b"\n".join([*block, b""]) for block in blocks])
            )
        )


def _compute_split_metadata(blocks_df: DataFrame) -> DataFrame:
    """Compute each split's ``shift`` from line IDs to line numbers, plus file-level metadata.

    The text reader strips a byte-order mark and does not report a missing trailing LF. Both are
    inferred from the file length.
    """
    first_line = substring_index(col("body").cast("string"), "\n", 1)
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("split_start")
    length_diff = col("length") - F.sum("n_bytes").over(file_window)
    has_only_unterminated_header = (col("file_lines") == 1) & col("is_unended")
    header = make_valid_utf8("first_line")
    return (
        blocks_df.withColumn("first_line", when(col("split_start") == 0, first_line))
        .groupBy("path", "length", "split_start")
        .agg(
            F.min("line_id").alias("first_id"),
            F.sum("n_lines").alias("n"),
            F.sum(octet_length("body")).alias("n_bytes"),
            min_by("first_line", "line_id").alias("first_line"),
        )
        .select(
            "path",
            "split_start",
            (F.sum("n").over(running_window) - col("n") - col("first_id")).alias(
                "shift"
            ),
            F.sum("n").over(file_window).alias("file_lines"),
            length_diff.isin(-1, len(BOM_UTF8) - 1).alias("is_unended"),
            first("first_line").over(running_window).alias("first_line"),
        )
        .withColumn("header_bytes", octet_length("first_line") + 1)
        .withColumn(
            "header",
            when(has_only_unterminated_header, header).otherwise(
                regexp_replace(header, r"\r\z", "")
            ),
        )
        .drop("first_line")
    )


def _read_whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob, recursiveFileLookup=True
    )
    return filter_release_files(_with_file_columns(reader.load(folder), col("content")))


def _with_file_columns(scan_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select file metadata and ``extra_columns``. Filters on release or length prune whole files."""
    path = col("_metadata.file_path")
    return scan_df.select(
        path.alias("path"),
        regexp_extract(path, r".*([0-9]{4}q[1-4])", 1).alias(QUARTER_COLUMN),
        substring_index(path, "/", -1).alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_size").alias("length"),
        *extra_columns,
    )
