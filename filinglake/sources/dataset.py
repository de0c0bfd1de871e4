"""Readers for a dataset: a directory with one ``NAME.parquet`` table per stage input."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.schemas import COLUMN_TYPES, QUARTER_COLUMN, to_ddl

_FILE_METADATA_TYPES = {
    "path": "string",
    QUARTER_COLUMN: "string",
    "landed_at": "timestamp",
}

TABLE_TYPES = {
    "quarter_archives": {**_FILE_METADATA_TYPES, "content": "binary"},
    "landing_files": {
        **_FILE_METADATA_TYPES,
        "file_name": "string",
        "content": "binary",
    },
    "json_files": {**_FILE_METADATA_TYPES, "content": "string"},
    **{
        f"raw_{kind}": {
            **dict.fromkeys([*columns, QUARTER_COLUMN], "string"),
            "loaded_at": "timestamp",
        }
        for kind, columns in COLUMN_TYPES.items()
    },
    **{
        f"base_{kind}": {**columns, QUARTER_COLUMN: "string"}
        for kind, columns in COLUMN_TYPES.items()
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def read_typed(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    """Read the typed tables of the given kinds, such as ``"num"`` and ``"pre"``, in order."""
    return [read_table(spark, data_dir, f"base_{kind}") for kind in kinds]
