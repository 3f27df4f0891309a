"""Operational queries: raw data audits, exports, and end-to-end pipeline runs that are stopped and resumed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.operators import audits
from mallscope.periods import Days
from mallscope.plans import ingest, recommend, reports, runs
from mallscope.plans.history import FEATURE_INPUTS, HistoryWorkspace
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.settings import CLOSED, DEFAULTS, OpeningRule
from mallscope.sources import exports, feeds, tables
from mallscope.sources.warehouse import CatalogWarehouse

# From the 2020 Spring Festival, malls had reduced opening hours and the own mall was closed for six weeks.
SPRING_2020_OPENING_RULES = (
    OpeningRule("10:30-19:00", first="20200125"),
    OpeningRule(CLOSED, first="20200125", last="20200308", mall=DEFAULTS.own_mall),
)


def trace_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trace volume and counts of duplicate, incomplete and late rows. Missing days are zero-filled."""
    return reports.trace_audit(HistoryWorkspace(spark, data_dir))


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing periods of the daily, weekly and monthly jobs for each trace date."""
    return reports.calendar(HistoryWorkspace(spark, data_dir))


def export_trace_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trace table as delimited text, one directory per day, and read the lines back."""
    history = HistoryWorkspace(spark, data_dir)
    ingest.export_trace_text(history.raw, history.folder("trace_text"))
    return exports.read_text_lines(spark, feeds.TRACE, history.folder("trace_text"))


def weekly_portrait_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both visit pipelines for the first week, resume for the remaining weeks, and audit the weekly tables."""
    history = HistoryWorkspace(spark, data_dir)
    workspace = _to_plain_workspace(history)
    runs.weekly_portraits(workspace, history.weeks.each()[0].days)
    runs.weekly_portraits(workspace, history.days)
    visit_count_columns = {
        tables.VIP_WEEKLY: "cnt",
        tables.VIP_PORTRAIT: "cnt_m",
        tables.VISIT_BLACKLIST: "visit_cnt",
        tables.VISIT_WEEKLY: "mall_cnt",
        tables.TARGET_PORTRAIT: "cnt_m",
    }
    checks = {
        table.name: (workspace.read(table), F.sum(column).alias("visit_sum"))
        for table, column in visit_count_columns.items()
    }
    return audits.audit_tables(checks, ["start_date"])


def catalog_site_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core-customer pipeline with catalog tables as input and output, using the spring 2020 opening calendar.

    Then rerun the first week and audit the four output tables, reading them by name as a downstream consumer would.
    """
    history = HistoryWorkspace(spark, data_dir)
    namespace = history.new_namespace()
    sources = {
        table.name: f"{namespace}.{table.name}"
        for table in (tables.SIGNAL_TRACE, tables.MALL_CELL_INFO)
    }
    for table, qualified_name in sources.items():
        spark.catalog.createTable(
            qualified_name, (history.raw.root / f"{table}.parquet").uri, "parquet"
        )
        if any(
            column.isPartition for column in spark.catalog.listColumns(qualified_name)
        ):
            spark.catalog.recoverPartitions(qualified_name)

    catalog = CatalogWarehouse(spark, namespace)
    workspace = Workspace(
        spark,
        data_dir,
        catalog,
        replace(
            DEFAULTS, table_sources=sources, opening_calendar=SPRING_2020_OPENING_RULES
        ),
    )
    runs.core_portraits(workspace, history.days)
    runs.core_portraits(workspace, history.weeks.each()[0].days)

    checks = {}
    for table, sum_column in zip(
        runs.CORE_TABLES, ("level", "dura", "cnt", "duration_m")
    ):
        # The catalog reads an empty partition value back as null.
        mall = (
            F.coalesce("part_mall", F.lit(""))
            if "part_mall" in table.types
            else F.lit(DEFAULTS.own_mall)
        )
        df = spark.table(catalog.address(table)).withColumn(
            "period", F.col(table.partition_by[0])
        )
        checks[table.name] = df.withColumn("part_mall", mall), F.sum(
            F.zeroifnull(sum_column)
        ).alias("check_sum")
    return audits.audit_tables(checks, ["period", "part_mall"])


def catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for cluster members and prospects by joining catalog tables bucketed by user."""
    history = HistoryWorkspace(spark, data_dir).prepare(*FEATURE_INPUTS)
    num_buckets = spark.sparkContext.defaultParallelism
    workspace = Workspace(
        spark, data_dir, CatalogWarehouse(spark, history.new_namespace(), num_buckets)
    )
    input_tables = (
        *FEATURE_INPUTS,
        tables.TARGET_PORTRAIT,
        tables.VISIT_WEEKLY,
        tables.BASIC_INFO,
    )
    run_concurrently(
        spark,
        *(
            partial(workspace.write, table, history.read(table))
            for table in input_tables
        ),
    )
    recommend.write_cluster_profiles(workspace, history.weeks)
    recommend.similarity_features(workspace, history.weeks)
    return workspace.read(tables.FEATURES)


def daily_app_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three app tables for the first ten days, resume for the remaining days, and audit the tables."""
    history = HistoryWorkspace(spark, data_dir)
    days = history.app_days
    runs.app_backfill(
        history, Days(days.first, min(days.first + timedelta(9), days.last))
    )
    runs.app_backfill(history, days)
    checks = {
        table.name: (
            history.read(table),
            F.count_if(F.col(column) > 0).alias("positive_cnt"),
        )
        for table, column in zip(runs.APP_TABLES, ("flow", "flow", "shop_incr"))
    }
    return audits.audit_tables(checks, ["part_type", "part_date"])


def monthly_social_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the social pipeline through the call circle stage, resume the remaining stages, and audit its six tables."""
    history = HistoryWorkspace(spark, data_dir)
    run_concurrently(
        spark,
        partial(runs.call_circles, history, history.call_months),
        history.weekly_cohorts,
    )
    runs.monthly_social(history, history.call_months)
    sum_columns = (
        "calling_cnt",
        "call_days",
        "in_d",
        "called_avg_r",
        "rank_g",
        "rank_cnt",
    )
    checks = {
        table.name: (history.read(table), F.sum(column).alias("check_sum"))
        for table, column in zip(runs.SOCIAL_TABLES, sum_columns)
    }
    return audits.audit_tables(checks, ["part_month"])


def recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked weekly campaign list from the raw tables, via materialized tables and a saved model."""
    history = HistoryWorkspace(spark, data_dir)
    workspace = _to_plain_workspace(history)
    runs.recommendation(workspace, history.days)
    return workspace.read(tables.CAMPAIGN_LIST).drop("end_date")


def _to_plain_workspace(history: HistoryWorkspace) -> Workspace:
    """Return a plain workspace over the same directories, where each job's inputs must already be materialized."""
    return Workspace(
        history.spark, history.raw.root.path, history.output.root.path, history.settings
    )
