"""Expressions for issue dates, months and UTC dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    regexp_extract,
    substring,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def issue_day(issued: str = "data_emissao") -> Column:
    """Parse the leading yyyy-MM-dd of the issue timestamp, returning null if it is invalid.

    Time and offset are ignored on purpose: tax periods follow the issuer's local date.
    """
    return regexp_extract(issued, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def issue_month(issued: str = "data_emissao") -> Column:
    """Return the issue month as yyyy-MM, or null if there is no valid issue date."""
    return when(issue_day(issued).isNotNull(), substring(issued, 1, 7))


def to_month_index(date: Column) -> Column:
    """Convert a date to months since January of year 0, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def format_month_index(month_index: Column) -> Column:
    """Format an index from `to_month_index` as yyyy-MM."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
