"""Predicates for mall opening hours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mallscope.functions.clock import format_time_of_day
from mallscope.settings import Settings


def is_open(
    second_of_day: Column, day: Column, mall: Column, settings: Settings
) -> Column:
    """Check whether a local time is in ``[opening, closing)``. The last matching calendar rule takes precedence."""
    return _apply_calendar_rules(
        lambda opens_at, closes_at: second_of_day.between(opens_at, closes_at - 1),
        day,
        mall,
        settings,
    )


def is_open_at_time_string(
    time_string: Column, day: Column, mall: Column, settings: Settings
) -> Column:
    """Apply the ``is_open`` check to an ``HH:mm:ss`` string.

    Strings are compared without parsing because a filter inlines a column's full expression at every reference.
    """

    def is_within_hours(opens_at: int, closes_at: int) -> Column:
        return (time_string >= format_time_of_day(F.lit(opens_at))) & (
            time_string < format_time_of_day(F.lit(closes_at))
        )

    return _apply_calendar_rules(is_within_hours, day, mall, settings)


def _apply_calendar_rules(
    is_within_hours: Callable[[int, int], Column],
    day: Column,
    mall: Column,
    settings: Settings,
) -> Column:
    result = is_within_hours(settings.opening_hour * 3600, settings.closing_hour * 3600)
    for rule in settings.opening_calendar:
        rule_applies = day.between(rule.first, rule.last) & (
            F.lit(True) if rule.mall is None else mall == rule.mall
        )
        result = F.when(rule_applies, is_within_hours(*rule.seconds)).otherwise(result)
    return result
