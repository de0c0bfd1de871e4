"""Parsing of JSON filings. Each file contains one document or an array of documents.

A document looks like ``{"adsh", "cik", "name", "form", "period", "statements": [{"stmt",
"figures": [{"tag", "plabel", "ddate", "qtrs", "uom", "value"}]}]}``. It is parsed to a variant,
which preserves unknown keys and exact decimals and needs no schema inference pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnull,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filinglake.functions.parsing import parse
from filinglake.functions.variants import (
    get_amount_field,
    get_array_field,
    get_integer_field,
    get_string_field,
)
from filinglake.schemas import QUARTER_COLUMN, STATEMENTS
from filinglake.scratch import materialize
from filinglake.session import session_settings
from filinglake.sizing import repartition_if_underparallelized
from filinglake.sources import json_text

# JSON allows duplicate keys within an object; the last value is used. Documents are always read
# in full, so shredding them into inferred Parquet columns would only add overhead.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}

UNSTORABLE_DOCUMENT_ERROR = "A document is too large or too deeply nested to be stored"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse JSON files into one row per ``document``, with its ``doc_index`` within the file.

    A malformed file yields a single error row with ``content`` and ``problem`` and no document,
    even if it is partly readable. A document over Spark's 128 MiB limit yields its own error row
    without failing the rest of the file. The result is materialized, so files are parsed once and
    downstream reads do not depend on session settings.
    """
    content = col("content").cast("binary")
    raw_documents_df = (
        repartition_if_underparallelized(files_df)
        .select("path", QUARTER_COLUMN, content)
        .mapInArrow(json_text.split_files, from_arrow_schema(json_text.SCHEMA))
    )
    has_failed = col("document").isNull()
    with session_settings(files_df.sparkSession, VARIANT_SETTINGS):
        parsed_df = (
            raw_documents_df.withColumn(
                "document", when(isnull("problem"), try_parse_json("content"))
            )
            .withColumn(
                "problem",
                when(has_failed, coalesce("problem", lit(UNSTORABLE_DOCUMENT_ERROR))),
            )
            .withColumn("content", when(has_failed, col("content")))
        )
        return materialize(parsed_df, "json")


def list_expected_documents(files_df: DataFrame) -> DataFrame:
    """List each document's ``path`` and ``doc_index`` in valid files, using a separate parser."""
    n_documents = coalesce(json_array_length(col("content").cast("string")), lit(1))
    indexes = posexplode(array_repeat(lit(0), n_documents)).alias("doc_index", "zero")
    return files_df.select("path", QUARTER_COLUMN, indexes).drop("zero")


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed documents from the output of :func:`parse_files`."""
    documents_df = parsed_df.where(col("document").isNotNull())
    return documents_df.select("path", "doc_index", QUARTER_COLUMN, "document")


def broken_files(parsed_df: DataFrame) -> DataFrame:
    """Return the content and error of files that are not a JSON object or an array of objects.

    Individual documents that cannot be stored are also included, with their ``doc_index``.
    """
    errors_df = parsed_df.where(col("problem").isNotNull())
    return errors_df.select("path", "doc_index", "problem", "content", QUARTER_COLUMN)


def with_document_summary(documents_df: DataFrame) -> DataFrame:
    """Add each document's identifying fields and statement and figure counts as columns."""
    document = col("document")
    statements = get_array_field(document, "statements")
    n_figures = aggregate(
        statements,
        lit(0).cast("bigint"),
        lambda acc, statement: acc
        + zeroifnull(array_size(get_array_field(statement, "figures"))),
    )
    return documents_df.withColumns(
        {
            "adsh": get_string_field(document, "adsh"),
            "cik": get_integer_field(document, "cik"),
            "name": get_string_field(document, "name"),
            "form": get_string_field(document, "form"),
            "n_statements": zeroifnull(array_size(statements)),
            "n_figures": zeroifnull(n_figures),
        }
    )


def extract_document_facts(documents_df: DataFrame) -> DataFrame:
    """Flatten the three statements into one typed row per figure. Failed casts become null."""
    document = col("document")
    statement = col("statement")
    figure = col("figure")
    return (
        documents_df.withColumn("adsh", get_string_field(document, "adsh"))
        .withColumn("cik", get_integer_field(document, "cik"))
        .withColumn("statement", explode(get_array_field(document, "statements")))
        .withColumn("stmt", get_string_field(statement, "stmt"))
        .where(col("stmt").isin(*STATEMENTS))
        .withColumn("figure", explode(get_array_field(statement, "figures")))
        .select(
            "path",
            "adsh",
            "cik",
            "stmt",
            get_string_field(figure, "tag").alias("tag"),
            get_string_field(figure, "plabel").alias("plabel"),
            parse(get_string_field(figure, "ddate"), "date").alias("ddate"),
            get_integer_field(figure, "qtrs", "int").alias("qtrs"),
            get_string_field(figure, "uom").alias("uom"),
            get_amount_field(figure, "value").alias("value"),
            QUARTER_COLUMN,
        )
    )


def profile_document_keys(documents_df: DataFrame) -> DataFrame:
    """Count documents by quarter, top-level key and JSON type, to detect schema drift."""
    entries = explode(col("document").cast("map<string,variant>")).alias("key", "value")
    spark_type = regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        when(spark_type.isin("BIGINT", "DECIMAL", "DOUBLE"), "number")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "ARRAY", "array")
        .when(spark_type == "OBJECT", "object")
        .otherwise("null")
    )
    return (
        documents_df.select(QUARTER_COLUMN, entries)
        .groupBy(QUARTER_COLUMN, "key", json_type.alias("json_type"))
        .agg(count("*").alias("n_documents"))
    )
