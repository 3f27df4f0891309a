"""Queries for personal details, home locations and the combined customer overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import personal, reports
from mallscope.plans.history import HistoryWorkspace
from mallscope.sources import tables


def basic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one personal details record per local number and month, from its latest account and linked customer."""
    history = HistoryWorkspace(spark, data_dir)
    personal.monthly_basic_info(history)
    return history.read(tables.BASIC_INFO)


def basic_info_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly personal details for core customers and prospects."""
    history = HistoryWorkspace(spark, data_dir)
    personal.basic_info_cohort(history)
    return history.read(tables.BASIC_INFO_COHORT)


def residence_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home locations of each month's core customers and prospects."""
    history = HistoryWorkspace(spark, data_dir)
    personal.residence_cohort(history)
    return history.read(tables.RESIDENCE_COHORT)


def infer_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home location as the cell site where their phone spends the most nights."""
    history = HistoryWorkspace(spark, data_dir)
    personal.infer_residence(history)
    return history.read(tables.INFERRED_RESIDENCE)


def family_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per week, users who share a family plan with a core customer but are not core customers themselves."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.VIP_PORTRAIT, tables.FAMILY_MEMBERS
    )
    personal.family_prospects(history, history.weeks)
    return history.read(tables.FAMILY_PROSPECTS)


def export_located_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export details and home locations to CSV for all core customers and a 20% random sample of prospects."""
    history = HistoryWorkspace(spark, data_dir)
    return personal.export_located_sample(history, history.folder("located_sample"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all portraits into one weekly record per core customer or prospect."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.INTENTION_PORTRAIT, tables.SOCIAL_PAGERANK, tables.BASIC_INFO
    )
    return reports.customer_overview(history, history.weeks)
