"""Predefined marketing segments. Each query writes its portrait table, filters it and exports one CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import (
    calls,
    core_customers,
    interests,
    personal,
    prospects,
    selections,
)
from mallscope.plans.history import COHORT_INPUTS, HistoryWorkspace
from mallscope.sources import tables


def young_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the personal details of male core customers and prospects aged 26 to 35."""
    history = HistoryWorkspace(spark, data_dir)
    personal.basic_info_cohort(history)
    return selections.export(
        history,
        selections.BASIC_INFO,
        history.folder("export"),
        age=[">=26", "<=35"],
        gender="m",
        type="both",
    )


def evening_online_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily prospect records with high online shopping activity, payment app usage and an evening peak."""
    history = HistoryWorkspace(spark, data_dir)
    interests.app_preference_portrait(history, history.app_days)
    return selections.export(
        history,
        selections.APP_PREFERENCE,
        history.folder("export"),
        shop=">3",
        pay=">0",
        hour=">=18",
        type="target",
    )


def prospects_with_rising_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prospects with repeat visits, week-over-week growth in dwell time, and some online shopping."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.TARGET_PORTRAIT, tables.APP_PREFERENCE_PORTRAIT
    )
    interests.intention_portrait(history, history.weeks)
    return selections.export(
        history,
        selections.INTENTION,
        history.folder("export"),
        cnt=">=2",
        visit_incr=">0",
        shop=">0.5",
        type="target",
    )


def close_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the closest contacts of core customers."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        *COHORT_INPUTS, tables.SOCIAL_DISTANCE
    )
    calls.social_mutual_portrait(history)
    return selections.export(
        history,
        selections.SOCIAL_MUTUAL,
        history.folder("export"),
        sim=">=0.6",
        type="vip",
    )


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 100 records by influence among users with above-average call activity."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        *COHORT_INPUTS, tables.SOCIAL_PAGERANK
    )
    calls.social_user_portrait(history)
    return selections.export(
        history,
        selections.SOCIAL_USER,
        history.folder("export"),
        limit=100,
        cnt=">0",
        dur=">0",
        pr=">0.5",
    )


def long_dwell_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export active prospects with repeat visits and an average dwell time of one to three hours."""
    history = HistoryWorkspace(spark, data_dir)
    prospects.target_portrait(history, history.weeks)
    return selections.export(
        history,
        selections.TARGET_PORTRAIT,
        history.folder("export"),
        cnt=">=2",
        avg=[">=60", "<180"],
        act=">=5",
    )


def loyal_customers(
    spark: SparkSession, data_dir: str, start: str = "20200116", end: str = "20200120"
) -> DataFrame:
    """Export high-loyalty core customers who visited during the week that covers the campaign dates."""
    history = HistoryWorkspace(spark, data_dir)
    core_customers.vip_portrait(history, history.weeks)
    return selections.export(
        history,
        selections.VIP_PORTRAIT,
        history.folder("export"),
        cnt=">=1",
        loyalty=">4",
        start=start,
        end=end,
    )
