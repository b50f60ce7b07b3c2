"""Strict date and time parsing and formatting, independent of the session's time zone and parser settings."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    format_string,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    octet_length,
    second,
    to_date,
    trunc,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_strict_date(text: Column) -> Column:
    """Parse a date formatted exactly like 2024-03-01, returning null if it is malformed or invalid."""
    return when(
        (octet_length(text) == 10) & text.rlike(f"^{_DATE_PATTERN}"),
        text.try_cast("date"),
    )


def parse_strict_timestamp(text: Column) -> Column:
    """The UTC time if `text` is a real one written exactly like 2024-03-01T10:11:12Z, else null."""
    is_well_formed = (octet_length(text) == 20) & text.rlike(
        f"^{_DATE_PATTERN}T{_TIME_PATTERN}Z"
    )
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def is_before(timestamp_col: str, cutoff_date: datetime.date) -> Column:
    """Check whether the TIMESTAMP_NTZ column `timestamp_col` is before the start of `cutoff_date`."""
    return col(timestamp_col) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def month_start(date: Column | str) -> Column:
    return trunc(to_date(date), "month")


def hour_start(ts: Column | str) -> Column:
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def truncate_to_minute(ts: Column | str) -> Column:
    return make_timestamp_ntz(
        year(ts), month(ts), day(ts), hour(ts), minute(ts), lit(0)
    )


def format_filename_timestamp(ts: Column | str) -> Column:
    """Format a timestamp for use in a filename, e.g. 2024_01_02-13_04_05."""
    extractors = (year, month, day, hour, minute, second)
    return format_string(
        "%04d_%02d_%02d-%02d_%02d_%02d", *(extract(ts) for extract in extractors)
    )
