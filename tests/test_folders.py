"""Tests for reading files from directories. The test data is synthetic and deliberately malformed."""

import random

import pytest
from filinglake.sources.folders import read_archives, read_text_blocks
from tests.builders import table, write_files
from tests.comparing import rows_of

LINES = {
    b"1\t2": ("1", "2", None),
    b"1\t2\t3\t4": ("1", "2", "3"),
    b"\t\tx": (None, None, "x"),
    b'"open\tq\tz': ('"open', "q", "z"),
    b"bad\xff\t\\N\t sp ": ("bad�", "\\N", " sp "),
    b"x\\\ty\tz\tw": ("x\\", "y", "z"),
    b'""\tNULL\tcr\r': ('""', "NULL", "cr"),
    b"a\tb\tc": ("a", "b", "c"),
}
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20",
    "spark.sql.files.openCostInBytes": "0",
}


def test_quarter_filter_prunes_other_archives(spark, tmp_path):
    write_files(tmp_path, {"2023q3.zip": b"older", "2023q4.zip": b"wanted"})
    archives_df = read_archives(spark, str(tmp_path))
    (tmp_path / "2023q3.zip").unlink()
    assert rows_of(
        archives_df.filter("dataset_quarter = '2023q4'").select("content")
    ) == [(b"wanted",)]
