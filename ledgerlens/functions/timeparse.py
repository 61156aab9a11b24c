"""Parsing of the broker's day-first time texts.

A good text reads d/M/yyyy H:m:s (one or two digits for each field but the
four-digit year), optionally followed by '.' and one to three fraction
digits, and names a real date and time.  The fraction is a decimal fraction
of a second: '.5' is 500 ms, '.05' is 50 ms.  Texts are read in UTC whatever
the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numeric import col_

TIME_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,3})?$"
# Printing format whose output reads back to the same instant.
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


# Parse format of a good text once an explicit UTC offset is appended; fractions of 1-3 digits are accepted.
PARSE_FORMAT = "d/M/yyyy H:m:s[.SSS] Z"


def broker_time(text: Column | str) -> Column:
    """The instant a good time text names, else null.

    The regular expression fixes the shape (digit counts, separators, nothing
    else); the strict parser then rejects dates and times that do not exist.
    An explicit '+0000' offset makes the result independent of the session
    zone.  This is one native parse per text, cheap enough to be repeated
    wherever the optimizer copies the expression.
    """
    text = col_(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(PARSE_FORMAT))
    return F.when(text.rlike(TIME_TEXT_PATTERN), parsed)


def with_broker_times(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add parsed instants {output: text column}."""
    return df.withColumns({out: broker_time(text) for out, text in columns.items()})


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(col_(end)) - F.unix_micros(col_(start))
