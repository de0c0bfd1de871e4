"""CSV and JSON exports for downstream tools. Each task writes its own part files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from filinglake.schemas import QUARTER_COLUMN

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180: quotes are doubled, whitespace is preserved, and fields are quoted only when required.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}

# The writer quotes records that start with the comment character ("#" by default). Setting it to
# the quote character disables this.
CSV_WRITER_OPTIONS = {"emptyValue": "", "comment": '"'}

# The reader treats NUL next to a quote as an escape unless charToEscapeQuoteEscaping is the quote.
CSV_READER_OPTIONS = {"multiLine": True, "charToEscapeQuoteEscaping": '"'}

# Multiline CSV is not splittable, so cap the file size to bound the input of each read task.
RECORDS_PER_CSV_FILE = 2_000_000

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write UTF-8 CSV files with headers to a new directory and read them back.

    Nested values are serialized as JSON. CSV cannot distinguish empty strings from nulls, so both
    are read as null.
    """
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    flat_df = rows.withColumns(
        {name: to_json(rows[name], JSON_OPTIONS) for name in nested_columns}
    )
    writer = flat_df.write.option("maxRecordsPerFile", RECORDS_PER_CSV_FILE)
    writer.options(**CSV_OPTIONS, **CSV_WRITER_OPTIONS).csv(folder)
    reader = rows.sparkSession.read.schema(flat_df.schema)
    return reader.options(**CSV_OPTIONS, **CSV_READER_OPTIONS).csv(folder)


def write_json(rows: DataFrame, folder: str) -> None:
    """Write rows as JSON Lines to a new directory; see :func:`json_records`."""
    json_records(rows).write.text(folder)


def write_json_by_quarter(
    rows: DataFrame, folder: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write rows as JSON Lines, partitioned by quarter, and read them back.

    Records keep their ``dataset_quarter``, so that each file is self-contained outside its
    partition directory.
    """
    writer = (
        rows.withColumn("quarter", col(QUARTER_COLUMN))
        .write.mode(mode)
        .partitionBy("quarter")
    )
    writer.options(**JSON_OPTIONS, partitionOverwriteMode="static").json(folder)
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.options(mode="FAILFAST", recursiveFileLookup=True).json(folder)


def json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row to ``record``, a JSON object keyed by column name, preserving nulls.

    If column names are duplicated, as after ``SELECT *`` over a join, the last column is used.
    """
    column_indexes = {name: index for index, name in enumerate(rows.columns)}
    renamed_df = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    fields = (col(f"c{index}").alias(name) for name, index in column_indexes.items())
    return renamed_df.select(to_json(struct(*fields), JSON_OPTIONS).alias("record"))
