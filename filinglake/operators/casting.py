"""Cast raw strings to typed columns. One invalid field rejects the row; nulls are always valid."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from filinglake.functions.parsing import (
    TYPE_PATTERNS,
    cast_validated,
    parse,
    normalize_format,
)
from filinglake.schemas import QUARTER_COLUMN

ColumnTypes = Mapping[str, str]


def is_accepted(types: ColumnTypes) -> Column:
    """Return whether every field of a raw row can be cast to its target type."""
    return reduce(
        and_,
        (~failed for failed in _cast_failure_conditions(types).values()),
        lit(True),
    )


def cast_valid_rows(
    raw_df: DataFrame, types: ColumnTypes, *passthrough_cols: str
) -> DataFrame:
    """Cast the valid rows, returning the typed columns followed by ``passthrough_cols``."""
    typed_cols = (
        cast_validated(col(name), data_type).alias(name)
        for name, data_type in types.items()
    )
    return raw_df.filter(is_accepted(types)).select(*typed_cols, *passthrough_cols)


def rejected_rows(raw_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Return the rows that fail casting, unchanged, with a ``reasons`` entry per invalid field."""
    return raw_df.filter(~is_accepted(types)).withColumn("reasons", cast_errors(types))


def cast_errors(types: ColumnTypes) -> Column:
    """Return an array with the column name, expected type and raw text of each invalid field."""
    reasons = [
        when(
            failed,
            struct(
                lit(name).alias("column_name"),
                lit(types[name].partition("(")[0]).alias("expected_type"),
                col(name).alias("raw_text"),
            ),
        )
        for name, failed in _cast_failure_conditions(types).items()
    ]
    reasons_schema = (
        "array<struct<column_name:string,expected_type:string,raw_text:string>>"
    )
    return array_compact(array(*reasons).cast(reasons_schema))


def explode_rejected_fields(rejected_df: DataFrame, table_name: str) -> DataFrame:
    """Explode the output of :func:`rejected_rows` to one row per invalid field, for remediation."""
    return rejected_df.select(
        lit(table_name).alias("table_name"), QUARTER_COLUMN, "adsh", inline("reasons")
    )


def repair_rows(raw_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Normalize the format of invalid fields where unambiguous, leaving all others unchanged."""
    repairs = {
        name: coalesce(
            when(failed, normalize_format(col(name), types[name])), col(name)
        )
        for name, failed in _cast_failure_conditions(types).items()
    }
    return raw_df.withColumns(repairs)


def _cast_failure_conditions(types: ColumnTypes) -> dict[str, Column]:
    return {
        name: col(name).isNotNull() & parse(col(name), data_type).isNull()
        for name, data_type in types.items()
        if data_type in TYPE_PATTERNS
    }
