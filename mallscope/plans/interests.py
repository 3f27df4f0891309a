"""Jobs for app usage and shopping intention."""

from __future__ import annotations

from mallscope.operators import apps, intention
from mallscope.periods import Days, Periods, PeriodsWithPrevious
from mallscope.plans.workspace import Workspace
from mallscope.session import per_user_tuning
from mallscope.sources import tables

USAGE_MODES = ("hourly", "daily", "both")


def app_usage(work: Workspace, days: Days | None = None, mode: str = "both") -> None:
    """Write the app traffic of core customers and prospects, aggregated by hour, by day, or both."""
    if mode not in USAGE_MODES:
        raise ValueError(
            f"the mode must be one of {', '.join(USAGE_MODES)}, not {mode!r}"
        )
    traffic = work.read(tables.APP_FLOW, days)
    memberships = apps.build_cohort_memberships(work.cohorts_during(days))
    if mode == "daily":
        work.write(
            tables.APP_USAGE_DAILY,
            apps.aggregate_daily_usage(traffic, memberships),
            days,
        )
        return
    work.write(
        tables.APP_USAGE_HOURLY, apps.aggregate_hourly_usage(traffic, memberships), days
    )
    if mode == "both":
        daily_usage_from_hourly(work, days)


def daily_usage_from_hourly(work: Workspace, days: Days | None = None) -> None:
    """Roll up hourly app usage into the daily table without rereading the raw traffic."""
    hourly_usage = work.arrange(
        work.read(tables.APP_USAGE_HOURLY, days), tables.APP_USAGE_DAILY
    )
    work.write(
        tables.APP_USAGE_DAILY,
        apps.roll_up_hourly_to_daily(hourly_usage),
        days,
        arranged=True,
    )


def app_active_hour(work: Workspace, periods: Periods) -> None:
    """Write each user's peak usage hour per period."""
    peak_hours = apps.get_user_peak_hours(
        work.read(tables.APP_USAGE_HOURLY, periods.days), periods
    )
    work.write(tables.APP_ACTIVE_HOUR, peak_hours, periods)


def app_preference_portrait(work: Workspace, days: Days) -> None:
    """Write the daily app preference portrait, building incrementally on the previous day's stored result."""
    hourly_usage = work.read(tables.APP_USAGE_HOURLY, days)
    scores = apps.compute_app_scores(
        work.read(tables.APP_USAGE_DAILY, days), work.settings
    )
    previous = work.read_if_stored(tables.APP_PREFERENCE_PORTRAIT, days.day_before)
    work.write(
        tables.APP_PREFERENCE_PORTRAIT,
        apps.build_preference_portrait(scores, hourly_usage, days, previous),
        days,
    )


def intention_portrait(work: Workspace, periods: Periods) -> None:
    """Write the shopping-intention portrait, which compares each period with the previous one."""
    comparison_periods = PeriodsWithPrevious(periods)
    portrait = intention.intention_portrait(
        work.read(tables.VIP_PORTRAIT, comparison_periods),
        work.read(tables.TARGET_PORTRAIT, comparison_periods),
        work.read(tables.APP_PREFERENCE_PORTRAIT, comparison_periods.days),
        work.read(tables.APP_ACTIVE_HOUR, periods),
        periods,
        work.settings,
    )
    with per_user_tuning(work.spark):
        work.write(tables.INTENTION_PORTRAIT, portrait, periods)
