"""Jobs that build the prospect portrait from raw traces."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from mallscope.operators import activity, portraits, visits
from mallscope.operators.joins import prefilter
from mallscope.periods import Days, Periods, format_day
from mallscope.plans.lineage import refresh_daily_partitions
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.sources import tables
from mallscope.sources.scope import Between, apply_partition_filter

# A week's visits qualify a user as a prospect through the last week of that month, plus the lookback window.
_MAX_PROSPECT_LOOKBACK = timedelta(days=31 + activity.LOOKBACK_DAYS)


def target_traces(work: Workspace, days: Days | None = None) -> None:
    """Write the valid connections at malls, tagged with mall and district."""
    traces = work.read(tables.SIGNAL_TRACE, days)
    tagged = visits.tag_connections(
        traces, work.read(tables.CELL_MALL_MATCH), work.settings
    )
    work.write(tables.TARGET_TRACES, tagged, days, filtered_from=tables.SIGNAL_TRACE)


def target_visits(work: Workspace, days: Days | None = None) -> None:
    """Write the mall visits reconstructed from the tagged connections."""
    connections = work.arrange(
        work.read(tables.TARGET_TRACES, days), tables.TARGET_VISITS
    )
    mall_visits = visits.rebuild_visits(connections, work.settings, arranged=True)
    work.write(tables.TARGET_VISITS, mall_visits, days, arranged=True)


def visit_blacklist(work: Workspace, periods: Periods) -> None:
    """Write the blacklist of staff and residents for each mall."""
    blacklist = visits.build_blacklist(
        work.read(tables.TARGET_VISITS, periods.days), periods, work.settings
    )
    work.write(tables.VISIT_BLACKLIST, blacklist, periods)


def visit_daily(work: Workspace, periods: Periods) -> None:
    """Write each prospect's daily visits, applying the blacklists for these periods and all stored earlier ones."""
    prior_range = Between(high=format_day(periods.days.day_before.last))
    blacklist = work.read_if_stored(tables.VISIT_BLACKLIST, start_date=prior_range)
    daily_visits = visits.summarise_daily_visits(
        work.read(tables.TARGET_VISITS, periods.days), periods, blacklist, work.settings
    )
    work.write(tables.VISIT_DAILY, daily_visits, periods.days)


def visit_weekly(work: Workspace, periods: Periods) -> None:
    """Write each prospect's visits per period."""
    weekly_visits = visits.summarise_period_visits(
        work.read(tables.VISIT_DAILY, periods.days), periods
    )
    work.write(tables.VISIT_WEEKLY, weekly_visits, periods)


def visit_summaries(work: Workspace, periods: Periods) -> None:
    """Write the blacklist and the daily and weekly visit summaries in one run."""
    run_concurrently(
        work.spark,
        partial(visit_blacklist, work, periods),
        partial(visit_daily, work, periods),
    )
    visit_weekly(work, periods)


def connection_counts(work: Workspace, days: Days) -> Days:
    """Refresh each user's daily mall connection count for the days whose connections have changed."""
    return refresh_daily_partitions(
        work,
        tables.CONNECTION_COUNTS,
        tables.TARGET_TRACES,
        days,
        activity.connection_counts,
    )


def target_activity(work: Workspace, days: Days) -> None:
    """Write each prospect's daily mall connection count with its weekly and monthly means.

    The means use the stored month-to-date counts. A day is recomputed only if its connections have changed.
    """
    month_to_date = days.from_month_start
    connection_counts(work, month_to_date)
    counts = work.read(tables.CONNECTION_COUNTS, month_to_date)
    daily_activity = apply_partition_filter(
        activity.compute_prospect_activity(counts, _read_recent_visits(work, days)),
        days.scope,
    )
    work.write(tables.TARGET_ACTIVITY, daily_activity, days)


def activity_basis(days: Days) -> Days:
    """Return the date range of connections and weekly visits that can affect activity on the given days."""
    return Days(days.first - _MAX_PROSPECT_LOOKBACK, days.last)


def cell_activity(work: Workspace, days: Days) -> DataFrame:
    """Return each prospect's daily count of distinct cells across the network, with its weekly and monthly means."""
    weekly_visits = _read_recent_visits(work, days)
    traces = prefilter(
        work.read(tables.SIGNAL_TRACE, days.from_month_start), weekly_visits, "userid"
    )
    daily_activity = activity.compute_prospect_activity(
        activity.count_distinct_cells(traces), weekly_visits
    )
    return apply_partition_filter(daily_activity, days.scope).drop("part_dtype")


def target_portrait(work: Workspace, periods: Periods) -> None:
    """Write the prospect portrait."""
    weekly_visits = work.read_month_to_date(tables.VISIT_WEEKLY, periods)
    daily_activity = work.read(tables.TARGET_ACTIVITY, periods.days.from_month_start)
    work.write(
        tables.TARGET_PORTRAIT,
        portraits.build_prospect_portrait(weekly_visits, daily_activity, periods),
        periods,
    )


def _read_recent_visits(work: Workspace, days: Days) -> DataFrame:
    """Read the weekly visits that can qualify a user as a prospect on the given days."""
    input_days = activity_basis(days)
    start_range = Between(high=format_day(input_days.last))
    end_range = Between(low=format_day(input_days.first))
    return work.read(tables.VISIT_WEEKLY, start_date=start_range, end_date=end_range)
