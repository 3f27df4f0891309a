"""Queries for visitors to malls whose cells were mapped on site, and for our own mall's core customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import core_customers, reports
from mallscope.plans.history import HistoryWorkspace
from mallscope.sources import tables


def mall_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal traces recorded by each mapped mall's cells."""
    history = HistoryWorkspace(spark, data_dir)
    core_customers.mall_traces(history)
    return history.read(tables.MALL_TRACES)


def mall_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics per user and mapped mall: dwell time, connection time, arrival, departure and cells."""
    history = HistoryWorkspace(spark, data_dir)
    core_customers.mall_day_stats(history)
    return history.read(tables.MALL_DAY_STATS)


def vip_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly visitors to the mapped malls, excluding passers-by, staff and residents."""
    history = HistoryWorkspace(spark, data_dir)
    core_customers.vip_weekly(history, history.weeks)
    return history.read(tables.VIP_WEEKLY)


def vip_custom_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid visitors per calendar month, scaling the staff threshold to the month's length."""
    return reports.monthly_visitors(HistoryWorkspace(spark, data_dir))


def vip_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly core-customer portrait: weekly and monthly visits, and loyalty with a one-week half-life."""
    history = HistoryWorkspace(spark, data_dir)
    core_customers.vip_portrait(history, history.weeks)
    return history.read(tables.VIP_PORTRAIT)


def visit_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users remaining after the noise filter and after the staff filter, per mall and day."""
    history = HistoryWorkspace(spark, data_dir)
    return reports.filter_funnel(history, history.weeks)
