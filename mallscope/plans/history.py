"""A workspace for ad hoc analysis that computes missing input tables on demand."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from contextvars import Context
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import cohorts, portraits
from mallscope.periods import Days, Months, Period, Periods
from mallscope.plans import (
    calls,
    core_customers,
    interests,
    personal,
    places,
    prospects,
    recommend,
)
from mallscope.plans.workspace import PartitionValues, Workspace, build_partition_scope
from mallscope.session import per_user_tuning, run_concurrently
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources import feeds, tables
from mallscope.sources.scope import apply_partition_filter
from mallscope.sources.scratch import ScratchFolder, materialize
from mallscope.sources.tables import Table

# Downstream jobs read these tables more than once, so they are materialized. The rest stay lazy, which lets Spark
# prune the columns and rows that the final job does not need.
REUSED_TABLES = {
    tables.VIP_WEEKLY,
    tables.VIP_PORTRAIT,
    tables.VISIT_WEEKLY,
    tables.TARGET_PORTRAIT,
    tables.APP_USAGE_HOURLY,
    tables.INTENTION_PORTRAIT,
    tables.CALL_CIRCLE,
    tables.BASIC_INFO,
    tables.FAMILY_MEMBERS,
    tables.VIP_CLUSTERS,
    tables.FEATURES,
}
# These depend on TARGET_TRACES twice, via visits and counts. It is only materialized when one of them is needed.
COUNT_DERIVED_TABLES = {
    tables.CONNECTION_COUNTS,
    tables.TARGET_ACTIVITY,
    tables.TARGET_PORTRAIT,
    tables.INTENTION_PORTRAIT,
}
# Groups of independent tables that ``HistoryWorkspace.prepare`` can compute concurrently.
COHORT_INPUTS = (tables.VIP_PORTRAIT, tables.VISIT_WEEKLY)
CLUSTER_INPUTS = (*COHORT_INPUTS, tables.CALL_CIRCLE, tables.BASIC_INFO)
FEATURE_INPUTS = (
    tables.VIP_CLUSTERS,
    tables.INTENTION_PORTRAIT,
    tables.SOCIAL_DISTANCE,
)


class HistoryWorkspace(Workspace):
    """A workspace over the full history in a folder of raw tables, with results written to a scratch folder.

    Jobs write their output tables as usual. A missing input table is computed on first read
    by running its producer job over the full date range of the raw data.
    """

    def __init__(
        self, spark: SparkSession, raw_folder: str, settings: Settings = DEFAULTS
    ):
        super().__init__(spark, raw_folder, ScratchFolder(spark).path, settings)
        self._reused = set(REUSED_TABLES)
        self._known: dict[Any, Any] = {}
        self._locks: dict[Any, threading.Lock] = {}

    @property
    def days(self) -> Days:
        """The full date range of the traces."""
        return self._span(tables.SIGNAL_TRACE)

    @property
    def weeks(self) -> Periods:
        """The weeks covering the traces' date range."""
        return self.days.weeks(self.settings.first_weekday)

    @property
    def app_days(self) -> Days:
        """The full date range of the app traffic."""
        return self._span(tables.APP_FLOW)

    @property
    def call_months(self) -> Months:
        """The months with call records."""
        return Months.of(self._labels(tables.VOICE_BY_CELL))

    def folder(self, name: str) -> str:
        """Return a path under the output folder for an export or a model."""
        return (self.output.root / name).path

    def new_namespace(self) -> str:
        """Create a catalog namespace located under the output folder and return its name."""
        name = f"history_{uuid.uuid4().hex}"
        self.spark.sql(
            "CREATE NAMESPACE IDENTIFIER(?) LOCATION ?", [name, self.folder(name)]
        )
        return name

    def reusing(self, *extra_tables: Table) -> HistoryWorkspace:
        """Mark additional tables for materialization because the next job reads them more than once."""
        self._reused.update(extra_tables)
        return self

    def prepare(self, *required_tables: Table) -> HistoryWorkspace:
        """Concurrently compute tables that the next job would otherwise request sequentially."""
        self._expect(*required_tables)
        run_concurrently(
            self.spark, *(partial(self.read, table) for table in required_tables)
        )
        return self

    def read(
        self, table: Table, period: Period | None = None, **partitions: PartitionValues
    ) -> DataFrame:
        if table not in PRODUCERS or self.home_of(table).exists(table):
            return super().read(table, period, **partitions)
        df = self._remember(table, lambda: self._derive(table))
        if isinstance(period, Periods) and period == self.weeks:
            # Only these weeks are computed. Skip the redundant filter, which Spark would push down to the daily rows.
            period = None
        return apply_partition_filter(df, build_partition_scope(period, **partitions))

    def weekly_cohorts(self, **partitions: PartitionValues) -> DataFrame:
        return apply_partition_filter(
            self._remember("cohorts", self._derive_cohorts),
            build_partition_scope(None, **partitions),
        )

    def _expect(self, *required_tables: Table) -> None:
        if COUNT_DERIVED_TABLES.intersection(required_tables):
            self.reusing(tables.TARGET_TRACES)

    def _derive(self, table: Table) -> DataFrame:
        self._expect(table)
        draft = _LazyWorkspace(self)
        with per_user_tuning(self.spark):
            PRODUCERS[table](draft)
            return (
                materialize(draft.written[table])
                if table in self._reused
                else draft.written[table]
            )

    def _derive_cohorts(self) -> DataFrame:
        """Build weekly cohorts, identifying prospects from visits alone to avoid the portrait's trace scan."""
        self.prepare(*COHORT_INPUTS)
        prospect_visits = portraits.aggregate_prospect_visits(
            self.read(tables.VISIT_WEEKLY), self.weeks
        )
        return cohorts.weekly_cohorts(self.read(tables.VIP_PORTRAIT), prospect_visits)

    def _span(self, table: Table) -> Days:
        available_days = Days.of(self._labels(table))
        return Days(available_days.first, available_days.last)

    def _labels(self, table: Table) -> list[str]:
        return self._remember((table, "periods"), lambda: self.raw.periods(table))

    def _remember(self, key: Any, compute: Callable[[], Any]) -> Any:
        """Compute and cache a value once per key. Thread-safe."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._known:
                # Use a fresh context so the value's snapshots outlive the step that first requests it.
                self._known[key] = Context().run(compute)
            return self._known[key]


class _LazyWorkspace(Workspace):
    """A view of a ``HistoryWorkspace`` for producer jobs that captures their writes as lazy DataFrames."""

    def __init__(self, history: HistoryWorkspace):
        super().__init__(
            history.spark,
            history.raw.root.path,
            history.output.root.path,
            history.settings,
        )
        self.history = history
        self.written: dict[Table, DataFrame] = {}

    def read(
        self, table: Table, period: Period | None = None, **partitions: PartitionValues
    ) -> DataFrame:
        return self.history.read(table, period, **partitions)

    def arrange(self, df: DataFrame, output_table: Table) -> DataFrame:
        """Hash-partition the rows. No files are written, so range partitioning's sampling pass is unnecessary."""
        return df.repartition("userid", "part_date")

    def write(
        self, table: Table, df: DataFrame, period: Period | None = None, **options: Any
    ) -> None:
        self.written[table] = table.conform(df)

    def weekly_cohorts(self, **partitions: PartitionValues) -> DataFrame:
        return self.history.weekly_cohorts(**partitions)


Producer = Callable[[_LazyWorkspace], None]


def _make_weekly_producer(
    job: Callable[[Workspace, Periods], None], *inputs: Table
) -> Producer:
    """Return a producer that computes ``inputs`` concurrently, then runs a weekly job over the full history."""
    return lambda draft: job(draft, draft.history.prepare(*inputs).weeks)


def _stage_feed(feed: feeds.Feed, draft: _LazyWorkspace) -> None:
    lines = feeds.get_staged_lines(draft.read(tables.FEED_LINES), feed)
    draft.write(feed.table, feed.parse(lines).filter("problem IS NULL"))


# Maps each table to the job that computes it when it is not stored.
PRODUCERS: dict[Table, Producer] = {
    tables.RESIDENCE: partial(_stage_feed, feeds.RESIDENCE),
    tables.FAMILY_MEMBERS: partial(_stage_feed, feeds.FAMILY),
    tables.MAIN_MALLS: places.main_malls,
    tables.CELL_MALL_MATCH: places.cell_mall_match,
    tables.MALL_TRACES: core_customers.mall_traces,
    tables.MALL_DAY_STATS: core_customers.mall_day_stats,
    tables.VIP_WEEKLY: _make_weekly_producer(core_customers.vip_weekly),
    tables.VIP_PORTRAIT: _make_weekly_producer(core_customers.vip_portrait),
    tables.TARGET_TRACES: prospects.target_traces,
    tables.TARGET_VISITS: prospects.target_visits,
    tables.VISIT_BLACKLIST: _make_weekly_producer(prospects.visit_blacklist),
    tables.VISIT_DAILY: _make_weekly_producer(prospects.visit_daily),
    tables.VISIT_WEEKLY: _make_weekly_producer(prospects.visit_weekly),
    tables.CONNECTION_COUNTS: lambda draft: prospects.connection_counts(
        draft, draft.history.days
    ),
    tables.TARGET_ACTIVITY: lambda draft: prospects.target_activity(
        draft, draft.history.days
    ),
    tables.TARGET_PORTRAIT: _make_weekly_producer(prospects.target_portrait),
    tables.APP_USAGE_HOURLY: lambda draft: interests.app_usage(draft, mode="hourly"),
    tables.APP_USAGE_DAILY: interests.daily_usage_from_hourly,
    tables.APP_ACTIVE_HOUR: _make_weekly_producer(interests.app_active_hour),
    tables.APP_PREFERENCE_PORTRAIT: lambda draft: interests.app_preference_portrait(
        draft, draft.history.app_days
    ),
    tables.INTENTION_PORTRAIT: _make_weekly_producer(
        interests.intention_portrait,
        tables.TARGET_PORTRAIT,
        tables.APP_PREFERENCE_PORTRAIT,
    ),
    tables.VOICE_STATS: calls.voice_stats,
    tables.CALL_CIRCLE: calls.call_circle,
    tables.SOCIAL_PAGERANK: calls.social_pagerank,
    tables.SOCIAL_DISTANCE: calls.social_distance,
    tables.SOCIAL_USER_PORTRAIT: calls.social_user_portrait,
    tables.SOCIAL_MUTUAL_PORTRAIT: calls.social_mutual_portrait,
    tables.BASIC_INFO: personal.monthly_basic_info,
    tables.BASIC_INFO_COHORT: personal.basic_info_cohort,
    tables.RESIDENCE_COHORT: personal.residence_cohort,
    tables.VIP_CLUSTERS: _make_weekly_producer(
        recommend.cluster_members, *CLUSTER_INPUTS
    ),
    tables.CLUSTER_AGE_SIMILARITY: _make_weekly_producer(
        recommend.cluster_age_similarity
    ),
    tables.CLUSTER_MALL_HISTOGRAM: _make_weekly_producer(
        recommend.cluster_mall_histogram
    ),
    tables.CLUSTER_HOUR_SIMILARITY: _make_weekly_producer(
        recommend.cluster_hour_similarity
    ),
    tables.CLUSTER_SOCIAL_INTIMACY: _make_weekly_producer(
        recommend.cluster_social_intimacy
    ),
    tables.CLUSTER_SHOP_PROFILE: _make_weekly_producer(recommend.cluster_shop_profile),
    tables.CLUSTER_ACTIVITY_PROFILE: _make_weekly_producer(
        recommend.cluster_activity_profile
    ),
    tables.FEATURES: _make_weekly_producer(
        recommend.similarity_features, *FEATURE_INPUTS
    ),
}
