"""Queries for call volumes, the call graph and the social portraits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.plans import calls, reports
from mallscope.plans.history import COHORT_INPUTS, HistoryWorkspace
from mallscope.sources import tables


def voice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly call statistics per local number, flagging diallers, hotlines and couriers as invalid."""
    history = HistoryWorkspace(spark, data_dir)
    calls.voice_stats(history)
    return history.read(tables.VOICE_STATS)


def voice_sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phone numbers beyond each multiple of the standard deviation, for tuning outlier thresholds."""
    return reports.sigma_bands(HistoryWorkspace(spark, data_dir))


def call_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per month and calling pair of valid local mobile numbers."""
    history = HistoryWorkspace(spark, data_dir)
    calls.call_circle(history)
    return history.read(tables.CALL_CIRCLE)


def social_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number's PageRank score, rank and degrees in the monthly call graph."""
    history = HistoryWorkspace(spark, data_dir)
    calls.social_pagerank(history)
    return history.read(tables.SOCIAL_PAGERANK)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PageRank scores iterated to convergence."""
    return reports.settled_pagerank(HistoryWorkspace(spark, data_dir))


def social_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tie strength of each calling pair, relative to both users' other contacts."""
    history = HistoryWorkspace(spark, data_dir)
    calls.social_distance(history)
    return history.read(tables.SOCIAL_DISTANCE)


def social_user_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly social portrait of core customers and prospects: call volume and PageRank."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        *COHORT_INPUTS, tables.SOCIAL_PAGERANK
    )
    calls.social_user_portrait(history)
    return history.read(tables.SOCIAL_USER_PORTRAIT)


def social_mutual_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly relationship portrait: each core customer's or prospect's tie strength per contact."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        *COHORT_INPUTS, tables.SOCIAL_DISTANCE
    )
    calls.social_mutual_portrait(history)
    return history.read(tables.SOCIAL_MUTUAL_PORTRAIT)


def call_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number's community in the monthly call graph, with its size and core-customer count."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.CALL_CIRCLE, tables.VIP_PORTRAIT
    )
    calls.call_communities(history)
    return history.read(tables.CALL_COMMUNITIES)


def shopping_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calling pairs with overlapping visits, per month and mall."""
    history = HistoryWorkspace(spark, data_dir).reusing(tables.TARGET_VISITS)
    calls.shopping_companions(history.prepare(tables.CALL_CIRCLE, tables.TARGET_VISITS))
    return history.read(tables.SHOPPING_COMPANIONS)
