"""Typed accessors for JSON parsed into variant columns.

Spark implicitly coerces between JSON types, so ``"12"`` reads as a number and ``true`` as 1.
These accessors return null unless the value has the requested type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, to_json, try_variant_get, when

from filinglake.functions.parsing import parse
from filinglake.schemas import AMOUNT_TYPE


def get_array_field(variant: Column, key: str) -> Column:
    """Return the field as an array of variants."""
    return _get_field(variant, key, "array<variant>")


def get_string_field(variant: Column, key: str) -> Column:
    """Return the field as an unescaped string. Only JSON strings can be cast to binary."""
    return _get_field(variant, key, "binary").cast("string")


def get_integer_field(variant: Column, key: str, data_type: str = "bigint") -> Column:
    """Return the field if it is an integer that fits in ``data_type``."""
    is_integer = schema_of_variant(_get_field(variant, key, "variant")) == "BIGINT"
    return when(is_integer, _get_field(variant, key, data_type))


def get_amount_field(variant: Column, key: str) -> Column:
    """Return the field if it is a number that ``AMOUNT_TYPE`` can represent exactly."""
    number = _get_field(variant, key, "variant")
    is_exact = schema_of_variant(number).rlike("^(BIGINT|DECIMAL)")
    return when(is_exact, parse(to_json(number), AMOUNT_TYPE))


def _get_field(variant: Column, key: str, data_type: str) -> Column:
    return try_variant_get(variant, f"$.{key}", data_type)
