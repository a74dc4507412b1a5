"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    substring_index,
    to_date,
    trunc,
    weekday,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The only accepted format is yyyy-MM-dd HH:mm:ss. Year zero is not a valid calendar year.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.[0-9]{1,6})?"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(text: Column | str, allow_fraction: bool = False) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp, returning null for invalid input."""
    text = _to_column(text)
    pattern = _TIMESTAMP_PATTERN + (
        _FRACTIONAL_SECONDS_PATTERN if allow_fraction else ""
    )
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` date as a midnight timestamp, returning null if invalid."""
    text = _to_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def to_micros(time: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds, which round-trip losslessly through pandas."""
    return micros_between(_epoch(), time)


def from_micros(micros: Column | str) -> Column:
    return _epoch() + _to_column(micros) * expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. `timestampdiff` would shift times in a daylight-saving gap."""
    elapsed = _to_column(end) - _to_column(start)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional days of 86,400 seconds."""
    return micros_between(start, end) / MICROS_PER_DAY


def month_key(time: Column | str) -> Column:
    """Return the month as a yyyymm integer key."""
    return F.year(time) * 100 + month(time)


def date_key(time: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return month_key(time) * 100 + dayofmonth(time)


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def is_weekend(time: Column | str) -> Column:
    return weekday(time) >= int(calendar.SATURDAY)


def hour_start(time: Column | str) -> Column:
    """Truncate to the hour. `date_trunc` would convert through the session time zone."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def reporting_periods(date: Column | str) -> Column:
    """Return the four reporting periods of a date, such as 2022-07, 2022-Q3, 2022 and all."""
    date_str = _to_column(date).cast("string")
    year = substring_index(date_str, "-", 1)
    quarter = concat(year, lit("-Q"), F.quarter(date))
    return array(substring_index(date_str, "-", 2), quarter, year, lit("all"))
