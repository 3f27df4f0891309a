"""Queries for prospects and their visits to malls in the main districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.plans import prospects, reports
from mallscope.plans.history import HistoryWorkspace
from mallscope.sources import tables


def target_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid connections within opening hours, enriched with the mall and district of their cell."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.target_traces(history)
    return history.read(tables.TARGET_TRACES)


def target_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize connections into mall visits, dropping any that overlap the user's next visit."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.target_visits(history)
    return history.read(tables.TARGET_VISITS)


def visit_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose weekly visit frequency at a mall suggests that they work or live there."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.visit_blacklist(history, history.weeks)
    return history.read(tables.VISIT_BLACKLIST)


def visit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mall visits per prospect, excluding malls where they work or live."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.visit_daily(history, history.weeks)
    return history.read(tables.VISIT_DAILY)


def visit_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mall visits per prospect, with the stored map of visits per mall converted to a sorted array."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.target_visits(history)
    prospects.visit_summaries(history, history.weeks)
    entries = F.sort_array(F.map_entries("mall_list")).cast(
        "array<struct<mall:string,cnt:bigint>>"
    )
    return history.read(tables.VISIT_WEEKLY).withColumn("mall_list", entries)


def top_mall_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's most visited mall per week."""
    return reports.top_malls(HistoryWorkspace(spark, data_dir))


def target_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mall connection counts per prospect, with seven-day and monthly averages."""
    history = HistoryWorkspace(spark, data_dir).reusing(tables.TARGET_TRACES)
    prospects.target_activity(history, history.days)
    return history.read(tables.TARGET_ACTIVITY)


def target_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's daily mobility, measured by the distinct cells they use across the network."""
    history = HistoryWorkspace(spark, data_dir)
    return prospects.cell_activity(history, history.days)


def target_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly prospect portrait: mall visits, dwell time and activity for the week and month."""
    history = HistoryWorkspace(spark, data_dir).reusing(tables.TARGET_TRACES)
    prospects.target_portrait(history, history.weeks)
    return history.read(tables.TARGET_PORTRAIT)


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's core customers and prospects, flagging users in both cohorts."""
    return HistoryWorkspace(spark, data_dir).monthly_cohorts()


def approx_mall_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct visitor counts per mall for each day, week and month."""
    return reports.mall_visitors(HistoryWorkspace(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate dwell time quantiles per mall for weekdays and weekends."""
    return reports.dwell_quantiles(HistoryWorkspace(spark, data_dir))
