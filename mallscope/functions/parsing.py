"""Strict parsers for raw text fields. Each returns null for input that does not match its format.

A plain cast is too lenient: it trims whitespace and accepts exponents, ``NaN`` and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as ``data_type``, returning null on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and optional fractional part as a double."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_hour(text: Column) -> Column:
    """Parse one or two ASCII digits as an integer."""
    return F.when(text.rlike(r"\A[0-9]{1,2}\z"), text.try_cast("int"))


def iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def parse_compact_month(text: Column) -> Column:
    """Parse a valid ``yyyyMM`` month and return its first day."""
    return parse_compact_date(F.concat(text, F.lit("01")))


def is_mobile_number(text: Column, length: int) -> Column:
    """Check whether a phone number is an unprefixed mobile number rather than a landline or short code."""
    return text.startswith("1") & (F.length(text) == length)
