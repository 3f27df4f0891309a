"""Job execution context: the raw tables, the output location and the settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import cohorts
from mallscope.periods import Days, Months, Period, Periods, format_day
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources import tables
from mallscope.sources.scope import Between, PartitionFilter, apply_partition_filter
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import Warehouse

# Filter values for an additional partition column; None means no filter.
PartitionValues = str | Sequence[str] | Between | None


def build_partition_scope(
    period: Period | None, **partitions: PartitionValues
) -> PartitionFilter:
    """Build a partition filter from a period and any values given for other partition columns."""
    scope = dict(period.scope) if period else {}
    for column, values in partitions.items():
        if values is not None:
            scope[column] = [values] if isinstance(values, str) else values
    return scope


class Workspace:
    """Provides access to raw and derived tables, stored in the same or separate directories.

    The output may also be a ``Warehouse``, such as a catalog-backed one. Omitting an optional period
    selects the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        output: str | Warehouse,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.raw = Warehouse(spark, raw_dir, settings.table_sources)
        self.output = (
            output if isinstance(output, Warehouse) else Warehouse(spark, output)
        )
        self.settings = settings

    def home_of(self, table: Table) -> Warehouse:
        """Return the warehouse that stores the table."""
        return self.raw if table.raw else self.output

    def read(
        self, table: Table, period: Period | None = None, **partitions: PartitionValues
    ) -> DataFrame:
        """Read the selected partitions of a table, which must exist."""
        return self.home_of(table).read(
            table, build_partition_scope(period, **partitions)
        )

    def read_if_stored(
        self, table: Table, period: Period | None = None, **partitions: PartitionValues
    ) -> DataFrame | None:
        """Read earlier output for an incremental job, or return None if the table does not exist yet."""
        return (
            self.output.read(table, build_partition_scope(period, **partitions))
            if self.output.exists(table)
            else None
        )

    def read_month_to_date(
        self, table: Table, periods: Periods, **partitions: PartitionValues
    ) -> DataFrame:
        """Read a weekly table for ``periods`` and for earlier completed periods in the same month."""
        df = self.read(table, periods, **partitions)
        prior_days = periods.days.day_before.from_month_start
        if prior_days.last.month != periods.first.month:
            return df
        prior_range = Between(format_day(prior_days.first), format_day(prior_days.last))
        return df.unionByName(
            self.read(table, start_date=prior_range, end_date=prior_range, **partitions)
        )

    def arrange(self, df: DataFrame, output_table: Table) -> DataFrame:
        """Range-partition ``df`` so one shuffle serves all per-user, per-day operations and the ``output_table`` write.

        Each task gets a range of users within a few days, so it writes files to only those date partitions.
        """
        return df.repartitionByRange(*output_table.partition_by, "userid")

    def write(
        self,
        table: Table,
        df: DataFrame,
        period: Period | None = None,
        *,
        filtered_from: Table | None = None,
        arranged: bool = False,
        **partitions: PartitionValues,
    ) -> None:
        """Overwrite the selected partitions with ``df``, creating the table if it does not exist.

        The shuffle is skipped if ``df`` was only ``filtered_from`` a date-partitioned table, or if its input was
        already repartitioned for this table (``arranged``).
        """
        source_partitions = filtered_from and self.home_of(filtered_from).partitions(
            filtered_from, build_partition_scope(period)
        )
        if "part_date" in table.partition_by and not (source_partitions or arranged):
            # Rebalance so each task doesn't write a small file to every date partition. Spark splits skewed partitions.
            df = df.hint("rebalance", *table.partition_by)
        self.output.replace(table, df, build_partition_scope(period, **partitions))

    def create_views(self) -> list[str]:
        """Register every existing table as a temporary view for ``spark.sql`` and return the view names."""
        existing_tables = [
            table for table in tables.ALL_TABLES if self.home_of(table).exists(table)
        ]
        for table in existing_tables:
            self.read(table).createOrReplaceTempView(table.name)
        return [table.name for table in existing_tables]

    def weekly_cohorts(self, **partitions: PartitionValues) -> DataFrame:
        """Return weekly cohort membership from the core-customer and prospect portraits."""
        return cohorts.weekly_cohorts(
            self.read(tables.VIP_PORTRAIT, **partitions),
            self.read(tables.TARGET_PORTRAIT, **partitions),
        )

    def cohorts_during(self, days: Days | None) -> DataFrame:
        """Return the weekly cohorts for the weeks overlapping ``days``."""
        if days is None:
            return self.weekly_cohorts()
        return self.weekly_cohorts(
            start_date=Between(high=format_day(days.last)),
            end_date=Between(low=format_day(days.first)),
        )

    def monthly_cohorts(self, months: Months | None = None) -> DataFrame:
        """Return each month's core customers and prospects."""
        if months is None:
            return cohorts.monthly_cohorts(self.weekly_cohorts())
        start_date_range = Between(
            f"{min(months.labels, default='')}01", f"{max(months.labels, default='')}31"
        )
        return apply_partition_filter(
            cohorts.monthly_cohorts(self.weekly_cohorts(start_date=start_date_range)),
            months.scope,
        )
