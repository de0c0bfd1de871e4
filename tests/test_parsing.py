"""Parsing accepts one canonical format per data type, regardless of session configuration."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from filinglake.functions.parsing import parse, normalize_format
from filinglake.functions.periods import quarter_label
from filinglake.schemas import AMOUNT_TYPE
from filinglake.session import create_local_df, session_settings
from tests.comparing import rows_of

VALID_INPUTS = {
    "int": {"0": 0, "-0": 0, "007": 7, "-2147483648": -(2**31)},
    "bigint": {"9223372036854775807": 2**63 - 1},
    AMOUNT_TYPE: {
        "-2.5": Decimal("-2.5"),
        "1.230000": Decimal("1.23"),
        "9" * 24 + ".9999": Decimal("9" * 24 + ".9999"),
    },
    "date": {"20240229": date(2024, 2, 29), "02021231": date(202, 12, 31)},
    "timestamp": {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30, tzinfo=timezone.utc)
    },
}
INVALID_INPUTS = {
    "int": ["", "-", "+1", " 1", "1\n", "1.0", "2147483648", "١"],
    "bigint": ["9223372036854775808", "1e3"],
    AMOUNT_TYPE: ["1,250.00", "(500)", "1.", ".5", "1e2", "1.23456", "9" * 25, "NaN"],
    "date": ["20230229", "20231301", "00000101", "2023-12-31", "2023123", "202312310"],
    "timestamp": ["2023-02-30 10:00:00", "2023-01-01 24:00:00", "2023-01-01T10:00:00"],
}
LENIENT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.mark.parametrize("settings", [{}, LENIENT_CONF], ids=["default", "forgiving"])
@pytest.mark.parametrize("data_type", VALID_INPUTS)
def test_parse_accepts_only_canonical_format(spark, data_type, settings):
    expected = {
        **VALID_INPUTS[data_type],
        **dict.fromkeys([*INVALID_INPUTS[data_type], None]),
    }
    with session_settings(spark, settings):
        input_df = create_local_df(spark, [(text,) for text in expected], "text string")
        assert (
            dict(rows_of(input_df.select("text", parse(col("text"), data_type))))
            == expected
        )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("int", {"1.0": "1", " -7 ": "-7", "1.5": None, "1.000": None, "FY23": None}),
        (AMOUNT_TYPE, {"($1,250,000.50)": "-1250000.50", "$90": "90", "(500)": "-500"}),
        (
            AMOUNT_TYPE,
            dict.fromkeys(
                ["1,250", "1.250,00", "12,34.00", "(-5)", "12.5.1", "1.23456"]
            ),
        ),
        ("date", {"2023-12-31": "20231231", "2023-02-31": None, "01/02/2023": None}),
        ("timestamp", {"2023-01-01T10:00:00Z": "2023-01-01 10:00:00", "pending": None}),
    ],
)
def test_only_unambiguous_values_are_normalized(spark, data_type, expected):
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(rows_of(input_df.select("text", normalize_format(col("text"), data_type))))
        == expected
    )


@pytest.mark.parametrize(("year", "quarter"), [(2023, 0), (2023, 5), (23, 4)])
def test_quarter_label_rejects_invalid_year_or_quarter(year, quarter):
    with pytest.raises(ValueError, match="No such release"):
        quarter_label(year, quarter)
