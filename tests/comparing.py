"""Order-insensitive row comparisons. Duplicates count, and only floats are given a tolerance."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglake.sources.dataset import TABLE_TYPES, table_path


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the result's rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results, of any type :func:`rows_of` accepts, have the same rows."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _values_match(*pair) for pair in pairs
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference query."""
    actual = result.toArrow()
    expected = run_reference_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        if not (
            pa.types.is_nested(actual_field.type)
            or pa.types.is_timestamp(actual_field.type)
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field} != {expected_field}"
    if any(
        pa.types.is_floating(data_type) or pa.types.is_nested(data_type)
        for data_type in actual.schema.types
    ):
        assert_same_rows(actual, expected)
    else:
        connection = duckdb.connect()
        connection.register("actual", actual)
        connection.register("expected", expected)
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = connection.sql(
                f"FROM {left} EXCEPT ALL FROM {right} LIMIT 3"
            ).fetchall()
            assert not extra_rows, f"only in {left}: {extra_rows}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [_to_comparable(value) for value in row]


def _to_comparable(value) -> tuple:
    if isinstance(value, float):
        return 1, float(f"{value:.9g}"), ""
    if isinstance(value, int | Decimal):
        return 1, value, ""
    if isinstance(value, datetime):
        return 1, value.timestamp(), ""
    return (0, 0, "") if value is None else (2, 0, str(value))
