"""Quarter, month and UTC truncation helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def quarter_label(year: int, quarter: int) -> str:
    """Return the label of a quarterly release, such as ``2023q4``."""
    if not 1000 <= year <= 9999 or quarter not in (1, 2, 3, 4):
        raise ValueError(f"No such release: year {year}, quarter {quarter}")
    return f"{year}q{quarter}"


def calendar_quarter(date: Column | str) -> Column:
    """Return the calendar quarter of a date, formatted like :func:`quarter_label`."""
    return format_string("%04dq%d", F.year(date), F.quarter(date))


def month_index(date: Column | str) -> Column:
    """Return a sequential month number, so month intervals can be computed by subtraction."""
    return F.year(date) * 12 + month(date)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
