"""Cluster loyal core customers by age and gender, and build six profiles for each cluster."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.numbers import (
    round_for_comparison,
    snap_to_zero,
    log_scale,
    min_max_scale,
    integer_divide,
)
from mallscope.operators.cohorts import (
    CORE,
    PROSPECT,
    USER_MONTH_KEYS,
    USER_WEEK_KEYS,
    WEEK_KEYS,
    with_month,
)
from mallscope.operators.joins import join_period_summary
from mallscope.operators.people import MALE, UNKNOWN_GENDER
from mallscope.operators.ranking import GroupRanker
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

CLUSTER_KEYS = ["cid", *WEEK_KEYS]
ACTIVITY_COLUMNS = ("act_weekday", "act_weekend")
# The loyalty score of a single short visit; cluster members must exceed it.
LOYALTY_THRESHOLD = 2.0


class ClusterProfiles(NamedTuple):
    """Profile tables that describe each week's clusters."""

    ages: DataFrame
    malls: DataFrame
    hours: DataFrame
    contacts: DataFrame
    shopping: DataFrame
    activity: DataFrame


def cluster_id(settings: Settings = DEFAULTS) -> Column:
    """Derive the cluster ID from ``age`` and ``gender``. Each age band has two IDs; the odd one is for men."""
    age_band = sum(
        (F.col("age") > upper_bound).cast("int")
        for upper_bound in settings.age_band_ends[:-1]
    )
    return 2 * age_band + F.when(F.col("gender") == "m", 1).otherwise(2)


def assign_clusters(details: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return users with an in-range age and a known gender, adding their cluster ID as ``cid``."""
    return (
        details.filter(
            F.col("age").between(settings.youngest_age, settings.age_band_ends[-1])
        )
        .filter(F.col("gender") != UNKNOWN_GENDER)
        .select(
            *USER_MONTH_KEYS,
            "age",
            F.when(F.col("gender") == MALE, "m").otherwise("w").alias("gender"),
        )
        .withColumn("cid", cluster_id(settings))
    )


def select_cluster_members(
    core_portrait: DataFrame,
    cohorts: DataFrame,
    callers: DataFrame,
    details: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the top ``settings.cluster_percent`` percent of users by loyalty per cluster and week.

    Only users with complete profile data are candidates: in that month they must also be prospects in the
    monthly ``cohorts``, appear among the call graph's ``callers``, and have valid personal details.
    """
    candidates = materialize(
        with_month(
            core_portrait.select(
                *USER_WEEK_KEYS,
                "loyalty",
                round_for_comparison("loyalty").alias("standing"),
            )
        )
        .filter(F.col("standing") > LOYALTY_THRESHOLD)
        .join(
            cohorts.filter(F.col("part_type") == PROSPECT), USER_MONTH_KEYS, "left_semi"
        )
        .join(callers, USER_MONTH_KEYS, "left_semi")
        .join(assign_clusters(details, settings), USER_MONTH_KEYS)
    )
    ranked = GroupRanker(candidates, CLUSTER_KEYS).rank(
        candidates, place=["standing desc", "userid"]
    )
    cutoffs = candidates.groupBy(*CLUSTER_KEYS).agg(
        integer_divide(F.count("*") * settings.cluster_percent, 100).alias("cut")
    )
    return (
        join_period_summary(ranked, cutoffs, CLUSTER_KEYS)
        .filter("place < cut")
        .select("userid", "cid", "gender", "age", "loyalty", *WEEK_KEYS)
    )


def compute_age_similarity(
    members: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each age from 0 to 1 within its cluster by min-max scaling a gap-filled age histogram.

    An age without members is imputed as the midpoint of the counts of the previous age and the next observed age.
    The difference from the next observed count therefore halves with each year of a gap, computed as a right shift.
    """
    by_age = Window.partitionBy(*WEEK_KEYS, "gender").orderBy("known_age")
    histogram = (
        members.groupBy(*WEEK_KEYS, "gender", F.col("age").alias("known_age"))
        .agg(F.count("*").alias("known"))
        .withColumn(
            "age_before", F.lag("known_age", 1, settings.youngest_age - 1).over(by_age)
        )
        .withColumn("known_before", F.lag("known", 1, 0).over(by_age))
        .withColumn("age", F.explode(F.sequence(F.col("age_before") + 1, "known_age")))
    )
    imputed_count = F.expr(
        "known + shiftright(known_before - known, least(age - age_before, 63))"
    )
    member_count = F.when(F.col("age") == F.col("known_age"), F.col("known")).otherwise(
        imputed_count
    )
    similarity = min_max_scale("members", Window.partitionBy(*CLUSTER_KEYS)).alias(
        "age_sim"
    )
    return histogram.withColumns(
        {"members": member_count, "cid": cluster_id(settings)}
    ).select("cid", "age", "gender", similarity, *WEEK_KEYS)


def explode_other_mall_visits(
    weekly_visits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode ``mall_list``, dropping the own mall and excluded malls. Prefix matching also drops their annexes."""
    visits = weekly_visits.select(
        "*", F.explode("mall_list").alias("mall", "cnt")
    ).drop("mall_list")
    for prefix in (settings.own_mall, *settings.excluded_malls):
        visits = visits.filter(~F.col("mall").startswith(prefix))
    return visits


def build_mall_histogram(
    members: DataFrame, weekly_visits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count members' visits to other malls per cluster and mall."""
    visits = explode_other_mall_visits(
        members.join(weekly_visits, USER_WEEK_KEYS), settings
    )
    return visits.groupBy(*CLUSTER_KEYS, "mall").agg(F.sum("cnt").alias("mcnt"))


def compute_hour_similarity(members: DataFrame, intention: DataFrame) -> DataFrame:
    """Score each peak online hour from 0 to 1 by its frequency within a cluster. Hour 0 is excluded."""
    similarity = min_max_scale("members", Window.partitionBy(*CLUSTER_KEYS)).alias(
        "act_sim"
    )
    return (
        _with_intention(members, intention)
        .filter("act_hour > 0")
        .groupBy(*CLUSTER_KEYS, "act_hour")
        .agg(F.count("*").alias("members"))
        .select("cid", "act_hour", similarity, *WEEK_KEYS)
    )


def contacts(members: DataFrame, closeness: DataFrame) -> DataFrame:
    """Return each member's call contacts for the month, with their closeness scores."""
    pairs = closeness.selectExpr(
        *USER_MONTH_KEYS, "opp_userid", "call_score AS social_inti"
    )
    return pairs.join(with_month(members), USER_MONTH_KEYS).select(
        "userid", "opp_userid", "cid", "social_inti", *WEEK_KEYS
    )


def build_shopping_profile(members: DataFrame, intention: DataFrame) -> DataFrame:
    """Compute each cluster's online shopping score mean and standard deviation, and its share of non-shoppers."""
    return (
        _with_intention(members, intention)
        .groupBy(*CLUSTER_KEYS)
        .agg(
            F.avg("shop_score").alias("shop_avg"),
            snap_to_zero(F.stddev_pop("shop_score")).alias("shop_std"),
            (F.count_if(F.zeroifnull("shop_score") == 0) / F.count("*")).alias(
                "null_score"
            ),
        )
    )


def activity_level(col_name: str) -> Column:
    """Log-scale a weekday or weekend activity column as in the cluster profiles, treating null as 0."""
    return log_scale(F.zeroifnull(col_name))


def build_activity_profile(
    members: DataFrame, prospect_portrait: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of each cluster's weekday and weekend mall activity."""
    aggregates = []
    for col_name in ACTIVITY_COLUMNS:
        aggregates.append(F.avg(activity_level(col_name)).alias(f"{col_name}_avg"))
        aggregates.append(
            snap_to_zero(F.stddev_pop(activity_level(col_name))).alias(
                f"{col_name}_std"
            )
        )
    return (
        members.join(prospect_portrait, USER_WEEK_KEYS)
        .groupBy(*CLUSTER_KEYS)
        .agg(*aggregates)
    )


def _with_intention(members: DataFrame, intention: DataFrame) -> DataFrame:
    return members.join(
        intention.filter(F.col("part_type") == CORE), USER_WEEK_KEYS, "left"
    )
