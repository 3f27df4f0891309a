"""Queries for app usage, shopping intention and card spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import interests, reports
from mallscope.plans.history import HistoryWorkspace
from mallscope.sources import tables


def app_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app traffic of core customers and prospects per app, day and hour."""
    history = HistoryWorkspace(spark, data_dir)
    interests.app_usage(history, mode="hourly")
    return history.read(tables.APP_USAGE_HOURLY)


def app_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app traffic of core customers and prospects per app and day."""
    history = HistoryWorkspace(spark, data_dir)
    interests.app_usage(history, mode="daily")
    return history.read(tables.APP_USAGE_DAILY)


def app_active_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour of day for app usage, per user and week."""
    history = HistoryWorkspace(spark, data_dir)
    interests.app_active_hour(history, history.weeks)
    return history.read(tables.APP_ACTIVE_HOUR)


def app_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's daily shopping, payment and finance app usage from 1 to 5, relative to the apps' other users."""
    return reports.app_scores(HistoryWorkspace(spark, data_dir))


def app_preference_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily consumer-interest portrait: three app scores, their day-over-day change and the peak hour."""
    history = HistoryWorkspace(spark, data_dir)
    interests.app_preference_portrait(history, history.app_days)
    return history.read(tables.APP_PREFERENCE_PORTRAIT)


def intention_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly shopping-intention portrait: mall visit growth alongside online shopping activity."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.TARGET_PORTRAIT, tables.APP_PREFERENCE_PORTRAIT
    )
    interests.intention_portrait(history, history.weeks)
    return history.read(tables.INTENTION_PORTRAIT)


def sms_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract payment notifications from SMS messages, with the bank and amount."""
    return reports.card_payments(HistoryWorkspace(spark, data_dir))


def sms_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly card spending per user and bank."""
    return reports.card_spending(HistoryWorkspace(spark, data_dir))
