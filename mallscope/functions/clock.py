"""Date and time expressions for ``yyyyMMdd`` labels and for converting epoch milliseconds to local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mallscope.functions.numbers import integer_divide

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SATURDAY = 5


def day_label_to_date(column: str) -> Column:
    """Convert a ``yyyyMMdd`` column to a date. Arithmetic is several times faster per row than a date parser."""
    int_expr = f"CAST({column} AS INT)"
    return F.expr(
        f"make_date({int_expr} DIV 10000, {int_expr} DIV 100 % 100, {int_expr} % 100)"
    )


def format_day_label(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.lpad(
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("string"),
        8,
        "0",
    )


def month_of(day_label: Column | str) -> Column:
    """Extract the ``yyyyMM`` month from a day label."""
    return F.substring(day_label, 1, 6)


def week_start(day: Column | str, first_weekday: int) -> Column:
    """Return the latest date on or before ``day`` that falls on ``first_weekday`` (Monday is 0)."""
    return F.date_sub(day, F.pmod(F.weekday(day) - first_weekday, 7))


def day_type(day: Column | str) -> Column:
    return F.when(F.weekday(day) >= SATURDAY, "weekend").otherwise("weekday")


def second_of_day(epoch_ms: Column | str, utc_offset_hours: int) -> Column:
    """Return the number of whole seconds since local midnight."""
    return integer_divide(
        F.pmod(F.pmod(epoch_ms, DAY_MS) + utc_offset_hours * HOUR_MS, DAY_MS), SECOND_MS
    )


def local_hour(epoch_ms: Column | str, utc_offset_hours: int) -> Column:
    return integer_divide(second_of_day(epoch_ms, utc_offset_hours), 3600).cast("int")


def local_date(epoch_ms: Column, utc_offset_hours: int) -> Column:
    return F.date_from_unix_date(
        F.floor((epoch_ms + utc_offset_hours * HOUR_MS) / DAY_MS).cast("int")
    )


def local_midnight_millis(day: Column, utc_offset_hours: int) -> Column:
    """Return the start of a local date in epoch milliseconds."""
    return F.unix_date(day).cast("long") * DAY_MS - utc_offset_hours * HOUR_MS


def format_time_of_day(seconds: Column | str) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (
        integer_divide(seconds, 3600),
        integer_divide(F.pmod(seconds, 3600), 60),
        F.pmod(seconds, 60),
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def parse_time_of_day(time_string: Column | str) -> Column:
    """Parse ``HH:mm:ss`` into seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(time_string, position, 2).cast("int") for position in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds
