"""Strict parsing of text fields.

Spark's casts are too lenient for financial data: they trim whitespace, truncate decimals and
accept exponents. These parsers accept one format per type and return null for any other,
regardless of the session's ANSI mode, time zone or parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, overlay, regexp_replace, trim, when

from filinglake.schemas import AMOUNT_TYPE

# Plain integers and decimals, dates as yyyyMMdd, and UTC timestamps as yyyy-MM-dd HH:mm:ss.
TYPE_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    AMOUNT_TYPE: r"\A-?[0-9]+(\.[0-9]{1,4}0*)?\z",
    "date": r"\A(?!0000)[0-9]{8}\z",
    "timestamp": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# (pattern, replacement) pairs that normalize unambiguous alternative formats, applied in order.
_INTEGER_NORMALIZATION_RULES = [(r"\A(-?[0-9]+)\.0{1,2}\z", "$1")]
NORMALIZATION_RULES = {
    "int": _INTEGER_NORMALIZATION_RULES,
    "bigint": _INTEGER_NORMALIZATION_RULES,
    AMOUNT_TYPE: [
        (r"\A\(([^-()]+)\)\z", "-$1"),
        (r"\A(-?)\$", "$1"),
        (r"(?<=[0-9]),(?=[0-9]{3}(,[0-9]{3})*\.[0-9]+\z)", ""),
    ],
    "date": [(r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3")],
    "timestamp": [(r"(?<=[0-9])T(?=[0-9])", " "), (r"Z\z", "")],
}


def parse(text: Column, data_type: str) -> Column:
    """Parse text as a type in ``TYPE_PATTERNS``; null if malformed, invalid or out of range."""
    return when(text.rlike(TYPE_PATTERNS[data_type]), cast_validated(text, data_type))


def cast_validated(text: Column, data_type: str) -> Column:
    """Cast text like :func:`parse`, assuming its format has already been validated."""
    if data_type == "date":
        text = overlay(overlay(text, lit("-"), 7, 0), lit("-"), 5, 0)
    elif data_type == "timestamp":
        text = concat(text, lit("Z"))
    return text.try_cast(data_type)


def normalize_format(text: Column, data_type: str) -> Column:
    """Rewrite text such as ``(1,250.00)`` in the canonical format; null if ambiguous or invalid."""
    text = trim(text)
    for pattern, replacement in NORMALIZATION_RULES[data_type]:
        text = regexp_replace(text, pattern, replacement)
    return when(parse(text, data_type).isNotNull(), text)
