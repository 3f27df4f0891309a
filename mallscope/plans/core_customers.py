"""Jobs that build the core-customer portrait from raw traces. ``mall`` defaults to all mapped malls."""

from __future__ import annotations

from pyspark.sql import functions as F

from mallscope.operators import portraits, stays
from mallscope.periods import Days, Periods
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables


def mall_traces(
    work: Workspace, days: Days | None = None, mall: str | None = None
) -> None:
    """Write the connections made through cells mapped to a mall."""
    cells = work.read(tables.MALL_CELL_INFO)
    if mall is not None:
        cells = cells.filter(F.col("mall") == mall)
    connections = stays.match_mall_connections(
        work.read(tables.SIGNAL_TRACE, days), cells
    )
    work.write(
        tables.MALL_TRACES,
        connections,
        days,
        filtered_from=tables.SIGNAL_TRACE,
        part_mall=mall,
    )


def mall_day_stats(
    work: Workspace, days: Days | None = None, mall: str | None = None
) -> None:
    """Write daily stay statistics per user and mall."""
    connections = work.arrange(
        work.read(tables.MALL_TRACES, days, part_mall=mall), tables.MALL_DAY_STATS
    )
    work.write(
        tables.MALL_DAY_STATS,
        stays.compute_daily_stats(connections, work.settings),
        days,
        arranged=True,
        part_mall=mall,
    )


def vip_weekly(work: Workspace, periods: Periods, mall: str | None = None) -> None:
    """Write a mall's qualifying visitors for each period."""
    stats = work.read(tables.MALL_DAY_STATS, periods.days, part_mall=mall)
    work.write(
        tables.VIP_WEEKLY,
        stays.visitors(stats, periods, work.settings),
        periods,
        part_mall=mall,
    )


def vip_portrait(work: Workspace, periods: Periods) -> None:
    """Write the core-customer portrait, carrying loyalty forward from the previous period's stored portrait."""
    visitors = work.read_month_to_date(
        tables.VIP_WEEKLY, periods, part_mall=work.settings.own_mall
    )
    previous = work.read_if_stored(tables.VIP_PORTRAIT, periods.previous)
    work.write(
        tables.VIP_PORTRAIT,
        portraits.build_core_portrait(visitors, periods, previous, work.settings),
        periods,
    )
