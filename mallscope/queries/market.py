"""Business metrics for mall management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import recommend, reports
from mallscope.plans.history import COHORT_INPUTS, HistoryWorkspace


def competitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each competitor mall's weekly visitors and how many of them are our own mall's core customers."""
    return reports.competitor_overlap(
        HistoryWorkspace(spark, data_dir).prepare(*COHORT_INPUTS)
    )


def loyalty_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, inactive and churned core customers per week."""
    history = HistoryWorkspace(spark, data_dir)
    return reports.retention(history, history.weeks)


def catchment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core customers and prospects living in each 2 km ring around our own mall, per month."""
    return reports.catchment(HistoryWorkspace(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether higher-ranked prospects on a campaign list are more likely to visit the following week.

    To avoid data leakage, each week's model is trained without later weeks. The last week has no following week,
    so its outcomes are null.
    """
    history = HistoryWorkspace(spark, data_dir)
    recommend.recommend_without_hindsight(history, history.weeks)
    recommend.campaign_list(history, history.weeks)
    return reports.campaign_conversion(history, history.weeks)
