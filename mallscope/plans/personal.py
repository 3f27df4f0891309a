"""Jobs for personal details and home locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators import households, people
from mallscope.periods import Days, Months, Periods
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables
from mallscope.sources.exports import write_csv
from mallscope.sources.scope import Between


def basic_info(work: Workspace, snapshot: str) -> None:
    """Write one month's personal details from the customer snapshot for the given date."""
    _store_details(
        work,
        work.read(tables.CUSTOMER_BASE, Days.parse(snapshot)),
        Months.of([snapshot[:6]]),
    )


def monthly_basic_info(work: Workspace, months: Months | None = None) -> None:
    """Write each month's personal details from the customer snapshot for the first of the month."""
    snapshots = months and Days.of(f"{month}01" for month in months.labels)
    _store_details(
        work,
        work.read(tables.CUSTOMER_BASE, snapshots).filter(
            F.col("part_date").endswith("01")
        ),
        months,
    )


def basic_info_cohort(work: Workspace, months: Months | None = None) -> None:
    """Write the personal details of core customers and prospects."""
    details = people.get_cohort_details(
        work.monthly_cohorts(months), work.read(tables.BASIC_INFO, months)
    )
    work.write(tables.BASIC_INFO_COHORT, details, months)


def infer_residence(work: Workspace, days: Days | None = None) -> None:
    """Write each user's home location, inferred from nighttime connections on the given days."""
    homes = households.infer_home_locations(
        work.read(tables.SIGNAL_TRACE, days), work.read(tables.CELL_INFO), work.settings
    )
    work.write(tables.INFERRED_RESIDENCE, homes)


def residence_cohort(
    work: Workspace, months: Months | None = None, inferred: bool = False
) -> None:
    """Write the home locations of core customers and prospects from the loaded or inferred residence table."""
    homes = tables.RESIDENCE.conform(
        work.read(tables.INFERRED_RESIDENCE if inferred else tables.RESIDENCE)
    )
    work.write(
        tables.RESIDENCE_COHORT,
        people.get_cohort_homes(work.monthly_cohorts(months), homes),
        months,
    )


def family_prospects(work: Workspace, periods: Periods) -> None:
    """Write the users who share a family plan with a core customer, using the latest snapshot as of each period end."""
    memberships = work.read(
        tables.FAMILY_MEMBERS, part_date=Between(high=periods.end_date)
    )
    snapshot_dates = [
        day for (day,) in memberships.select("part_date").distinct().collect()
    ]
    latest_snapshots = [
        (period.start_date, period.end_date, max(eligible_dates))
        for period in periods.each()
        if (eligible_dates := [day for day in snapshot_dates if day <= period.end_date])
    ]
    prospects = households.family_prospects(
        work.read(
            tables.FAMILY_MEMBERS, part_date=[day for _, _, day in latest_snapshots]
        ),
        work.spark.createDataFrame(
            latest_snapshots, "start_date string, end_date string, part_date string"
        ),
        work.read(tables.VIP_PORTRAIT, periods),
        work.settings,
    )
    work.write(tables.FAMILY_PROSPECTS, prospects, periods)


def export_located_sample(
    work: Workspace, folder: str, months: Months | None = None
) -> DataFrame:
    """Export details and home locations of all core customers and a 20% random sample of prospects as CSV."""
    sample = people.sample_users_with_homes(
        work.read(tables.BASIC_INFO_COHORT, months), work.read(tables.RESIDENCE)
    )
    return write_csv(sample, folder)


def _store_details(
    work: Workspace, customers: DataFrame, months: Months | None
) -> None:
    details = people.build_personal_details(
        work.read(tables.SUBSCRIBER, months), customers, work.settings
    )
    work.write(tables.BASIC_INFO, details, months)
