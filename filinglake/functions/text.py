"""String matching and formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    like,
    lit,
    lower,
    replace,
    size,
    when,
)


def contains_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains a LIKE pattern, ignoring case.

    ``%`` matches any sequence of characters and ``_`` exactly one; everything else is literal. The
    pattern is passed as a literal value, so it is never parsed as SQL.
    """
    escaped = pattern.replace("\\", "\\\\")
    return like(lower(text), lower(lit(f"%{escaped}%")))


def join_with_commas(items: Column) -> Column:
    """Join an array of strings with commas; null if the array is empty."""
    return when(size(items) > 0, array_join(items, ","))


def to_csv_record(columns: Iterable[Column]) -> Column:
    """Format columns as a CSV record, with minimal quoting and nulls as empty fields."""

    def format_field(column: Column) -> Column:
        text = coalesce(column.cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, columns))
