"""Builders for small test inputs. Rows are dicts; omitted columns without a default are null."""

import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from filinglake.schemas import AMOUNT_TYPE
from filinglake.sources.dataset import TABLE_TYPES, table_path
from filinglake.sources.tables import Table
from filinglake.sources.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(28, 4),
}

DEFAULT_TIMESTAMP = datetime(2024, 4, 2, tzinfo=timezone.utc)
DEFAULTS = {
    "dataset_quarter": "2023q4",
    "landed_at": DEFAULT_TIMESTAMP,
    "loaded_at": DEFAULT_TIMESTAMP,
}


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in TABLE_TYPES[name].items()
        ]
    )
    return pa.Table.from_pylist([{**DEFAULTS, **row} for row in rows], schema)


def table(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Build a dataset table from tuples of values for the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(name, records))


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all dataset tables. Those missing from ``tables`` are written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_release_files(adsh: str, assets: str = "100") -> dict[str, bytes]:
    """Build the four release files for one synthetic filing with one balance sheet figure."""
    return {
        "num.txt": f"adsh\ttag\tddate\tvalue\n{adsh}\tAssets\t20231231\t{assets}\n".encode(),
        "pre.txt": f"adsh\tstmt\ttag\tplabel\n{adsh}\tBS\tAssets\tTotal assets\n".encode(),
        "sub.txt": f"adsh\tcik\tname\tsic\n{adsh}\t1\tCrabapple Co\t1000\n".encode(),
        "tag.txt": b"tag\tversion\nAssets\tgaap/2023\n",
    }


def make_archives_df(
    spark: SparkSession, *releases: tuple[str, Mapping[str, bytes]]
) -> DataFrame:
    """Build a DataFrame with one ZIP archive per ``(quarter, members)`` pair."""
    rows = [
        (f"archives/{index}/{quarter}.zip", quarter, make_zip_bytes(members))
        for index, (quarter, members) in enumerate(releases)
    ]
    return table(spark, "quarter_archives", "path dataset_quarter content", *rows)


def write_files(directory: Path, files: Mapping[str, bytes]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping_at(stored: Table) -> Iterator[None]:
    """Simulate a crash just before the enclosed job writes the given table."""
    original_overwrite = Warehouse._overwrite

    def failing_overwrite(warehouse: Warehouse, target: Table, *args) -> None:
        if target == stored:
            raise SimulatedCrash
        original_overwrite(warehouse, target, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "_overwrite", failing_overwrite)
        yield


def local_table_path(warehouse: Warehouse, stored: Table) -> Path:
    return Path(warehouse.path(stored).removeprefix("file:"))


def list_data_files(warehouse: Warehouse, stored: Table) -> set[str]:
    """List a table's Parquet files relative to its directory. File names change on rewrite."""
    table_dir = local_table_path(warehouse, stored)
    return {str(file.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")}
