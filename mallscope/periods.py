"""Daily, weekly and monthly processing periods and their partition filters."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import day_label_to_date
from mallscope.sources.scope import Between, PartitionFilter, apply_partition_filter

DAYS_PER_WEEK = 7


def parse_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` date."""
    try:
        if re.fullmatch(r"[0-9]{8}", text):
            return date.fromisoformat(text)
    except ValueError:
        pass
    raise ValueError(f"{text!r} is not a date written yyyyMMdd")


def parse_month(text: str) -> date:
    """Parse a ``yyyyMM`` month and return its first day."""
    try:
        return parse_day(f"{text}01")
    except ValueError:
        raise ValueError(f"{text!r} is not a month written yyyyMM") from None


def format_day(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class Months:
    """Calendar months in ``yyyyMM`` format."""

    labels: tuple[str, ...]

    @classmethod
    def of(cls, labels: Iterable[str]) -> Months:
        """Validate, deduplicate and sort the given months."""
        return cls(tuple(sorted(set(labels), key=parse_month)))

    @property
    def scope(self) -> PartitionFilter:
        return {"part_month": self.labels}

    @property
    def days(self) -> Days:
        """The date range from the start of the first month through the end of the last month."""
        if not self.labels:
            return NO_DAYS
        next_month_start = (parse_month(self.labels[-1]) + timedelta(31)).replace(day=1)
        return Days(parse_month(self.labels[0]), next_month_start - timedelta(1))


@dataclass(frozen=True)
class Days:
    """An inclusive date range, excluding ``gaps``. Empty if ``last`` is before ``first``."""

    first: date
    last: date
    gaps: frozenset[date] = frozenset()

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> Days:
        """Parse a single date or an inclusive date range."""
        days = cls(parse_day(first), parse_day(last or first))
        if days.last < days.first:
            raise ValueError(f"the range {first} to {last} ends before it starts")
        return days

    @classmethod
    def of(cls, labels: Iterable[str]) -> Days:
        """Build a range containing exactly the given dates, which need not be consecutive."""
        requested_dates = {parse_day(label) for label in labels}
        if not requested_dates:
            return NO_DAYS
        date_range = cls(min(requested_dates), max(requested_dates))
        return replace(date_range, gaps=frozenset(date_range.dates) - requested_dates)

    @property
    def dates(self) -> list[date]:
        """The dates in ascending order, excluding gaps."""
        date_range = (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return [day for day in date_range if day not in self.gaps]

    @property
    def labels(self) -> list[str]:
        return [format_day(day) for day in self.dates]

    @property
    def scope(self) -> PartitionFilter:
        date_range = Between(format_day(self.first), format_day(self.last))
        return {"part_date": self.labels if self.gaps else date_range}

    @property
    def day_before(self) -> Days:
        return Days(self.first - timedelta(1), self.first - timedelta(1))

    @property
    def from_month_start(self) -> Days:
        """This range extended back to the start of its first month."""
        return Days(self.first.replace(day=1), self.last)

    def weeks(self, first_weekday: int) -> Periods:
        """Return the full weeks that cover this range."""
        start = self.first - timedelta(
            (self.first.weekday() - first_weekday) % DAYS_PER_WEEK
        )
        return Periods(
            start, count=max((self.last - start).days // DAYS_PER_WEEK + 1, 1)
        )


NO_DAYS = Days(date(1970, 1, 2), date(1970, 1, 1))


@dataclass(frozen=True)
class Periods:
    """Consecutive, zero-indexed reporting periods of equal length. Weekly unless an end date is given."""

    first: date
    count: int = 1
    length: int = DAYS_PER_WEEK
    explicit_end: bool = False
    preceded_by: Periods | None = None

    @classmethod
    def parse(
        cls, start: str, end: str | None = None, previous: Periods | None = None
    ) -> Periods:
        """Parse a single period from ``start`` through ``end``, defaulting to one week."""
        length = len(Days.parse(start, end).dates) if end else DAYS_PER_WEEK
        return cls(
            parse_day(start),
            length=length,
            explicit_end=end is not None,
            preceded_by=previous,
        )

    def each(self) -> list[Periods]:
        """Split into a list of single periods."""
        start_dates = (
            self.first + timedelta(index * self.length) for index in range(self.count)
        )
        return [
            Periods(start, 1, self.length, self.explicit_end) for start in start_dates
        ]

    @property
    def days(self) -> Days:
        return Days(self.first, self.first + timedelta(self.count * self.length - 1))

    @property
    def start_date(self) -> str:
        return format_day(self.first)

    @property
    def end_date(self) -> str:
        return format_day(self.days.last)

    @property
    def previous(self) -> Periods:
        """The period preceding the first, used for comparisons and for carrying state forward."""
        return self.preceded_by or Periods(
            self.first - timedelta(self.length), length=self.length
        )

    @property
    def months(self) -> Months:
        """The months the periods belong to, based on their start dates."""
        return Months.of(period.start_date[:6] for period in self.each())

    @property
    def scope(self) -> PartitionFilter:
        return {
            "start_date/end_date": [
                f"{period.start_date}/{period.end_date}" for period in self.each()
            ]
        }

    def visit_limit(self, weekly_limit: int) -> int:
        """Return the maximum visits per period for a shopper. Users above it are treated as staff or residents."""
        return (self.length - 1) // 2 + 1 if self.explicit_end else weekly_limit

    def number(self, day: Column) -> Column:
        """Return the index of the period containing a date, negative for dates before the first period."""
        return F.floor(F.datediff(day, F.lit(self.first)) / self.length).cast("int")

    def bounds(self, index: Column | str) -> dict[str, Column]:
        """Return the ``start_date`` and ``end_date`` columns for the period at ``index``."""
        periods = self.each()
        return {
            "start_date": F.get(
                F.lit([period.start_date for period in periods]), index
            ),
            "end_date": F.get(F.lit([period.end_date for period in periods]), index),
        }

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``part_date`` falls in a period, and add that period's start and end dates."""
        return apply_partition_filter(df, self.days.scope).withColumns(
            self.bounds(self.number(day_label_to_date("part_date")))
        )


@dataclass(frozen=True)
class PeriodsWithPrevious:
    """Reporting periods plus the preceding period, for period-over-period comparisons."""

    periods: Periods

    @property
    def days(self) -> Days:
        """The dates in all periods, including the previous one, which need not be adjacent to the first."""
        return Days.of(self.periods.previous.days.labels + self.periods.days.labels)

    @property
    def scope(self) -> PartitionFilter:
        return {
            key: [*self.periods.previous.scope[key], *bounds]
            for key, bounds in self.periods.scope.items()
        }


Period = Days | Months | Periods | PeriodsWithPrevious
