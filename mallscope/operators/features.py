"""Compute the nine features that measure a user's similarity to their age and gender cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.numbers import snap_to_zero, log_scale
from mallscope.operators.clusters import (
    CLUSTER_KEYS,
    ACTIVITY_COLUMNS,
    ClusterProfiles,
    activity_level,
    assign_clusters,
    explode_other_mall_visits,
)
from mallscope.operators.cohorts import (
    CORE,
    PROSPECT,
    USER_MONTH_KEYS,
    USER_WEEK_KEYS,
    WEEK_KEYS,
    union_cohorts,
    with_month,
)
from mallscope.operators.joins import LookupTable, join_period_summary
from mallscope.settings import DEFAULTS, Settings

FEATURES = [
    "cid",
    "gender",
    "age_sim",
    "act_online_sim",
    "shop_dis",
    "act_weekday_dis",
    "act_weekend_dis",
    "mall_sim",
    "social_sim",
]
# Distances are divided by this many standard deviations, so that nearly all lie between -1 and 1.
DISTANCE_SCALE_STDDEVS = 3
SUBJECT_KEYS = [*USER_WEEK_KEYS, "part_type"]


def build_subjects(
    members: DataFrame,
    prospect_portrait: DataFrame,
    details: DataFrame,
    intention: DataFrame,
    weekly_visits: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Union each week's cluster members with prospects assignable to a cluster, and join their behavioural data."""
    user_cols = [*USER_WEEK_KEYS, "cid", "age"]
    prospects = with_month(prospect_portrait).join(
        assign_clusters(details, settings), USER_MONTH_KEYS
    )
    return (
        union_cohorts(members.select(*user_cols), prospects.select(*user_cols))
        .join(
            prospect_portrait.select(*USER_WEEK_KEYS, *ACTIVITY_COLUMNS),
            USER_WEEK_KEYS,
            "left",
        )
        .join(
            weekly_visits.select(*USER_WEEK_KEYS, "mall_list"), USER_WEEK_KEYS, "left"
        )
        .join(
            intention.select(*SUBJECT_KEYS, "act_hour", "shop_score"),
            SUBJECT_KEYS,
            "left",
        )
    )


def compute_similarity_features(
    users: DataFrame, profiles: ClusterProfiles, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the users from ``build_subjects`` with their cluster profiles.

    Every member gets a row. A prospect only gets one if the cluster's profiles are complete and cover both
    their age and their peak online hour.
    """
    ages = profiles.ages.selectExpr(
        *CLUSTER_KEYS, "age", "age_sim", "true AS age_known"
    )
    hours = profiles.hours.withColumn("hour_known", F.lit(True))
    enriched = join_period_summary(users, ages, [*CLUSTER_KEYS, "age"], "left")
    enriched = join_period_summary(enriched, hours, [*CLUSTER_KEYS, "act_hour"], "left")
    enriched = join_period_summary(enriched, profiles.shopping, CLUSTER_KEYS, "left")
    enriched = join_period_summary(enriched, profiles.activity, CLUSTER_KEYS, "left")

    is_member = F.col("part_type") == CORE
    has_complete_profile = F.expr(
        "age_known AND hour_known AND null_score IS NOT NULL AND act_weekday_avg IS NOT NULL"
    )
    # For users who do not shop online, the distance is the fraction of cluster members who do.
    shop_distance = F.when(
        F.zeroifnull("shop_score") == 0, snap_to_zero(1 - F.col("null_score"))
    ).otherwise(_scaled_deviation(F.col("shop_score"), "shop"))
    mall_sim = F.when(is_member, F.col("member_mall_sim")).otherwise(
        F.col("prospect_mall_sim")
    )
    return (
        enriched.filter(is_member | has_complete_profile)
        .join(_compute_affinities(users, profiles, settings), USER_WEEK_KEYS, "left")
        .select(
            "userid",
            "cid",
            (2 - F.col("cid") % 2).alias("gender"),
            F.coalesce("age_sim", F.when(is_member, 0.0)).alias("age_sim"),
            F.zeroifnull("act_sim").alias("act_online_sim"),
            shop_distance.alias("shop_dis"),
            *(
                _scaled_deviation(activity_level(col_name), col_name).alias(
                    f"{col_name}_dis"
                )
                for col_name in ACTIVITY_COLUMNS
            ),
            F.zeroifnull(mall_sim).alias("mall_sim"),
            F.zeroifnull("social_sim").alias("social_sim"),
            "part_type",
            *WEEK_KEYS,
        )
    )


def _scaled_deviation(value: Column, metric: str) -> Column:
    return snap_to_zero(
        F.try_divide(
            value - F.col(f"{metric}_avg"),
            DISTANCE_SCALE_STDDEVS * F.col(f"{metric}_std"),
        )
    )


def _compute_affinities(
    users: DataFrame, profiles: ClusterProfiles, settings: Settings
) -> DataFrame:
    """Compute, per user and week, the maximum closeness to any member and the mall similarity for each cohort.

    Mall similarity is the log-scaled projection of the cluster's mall histogram onto the user's visit vector. Unioning
    visits and contacts aggregates both in one shuffle, so the wide feature rows need only one more for the join.
    """
    visits = explode_other_mall_visits(
        users.select(*SUBJECT_KEYS, "cid", "mall_list"), settings
    )
    enriched_visits = LookupTable(profiles.malls, [*CLUSTER_KEYS, "mall"]).join(
        visits, "left"
    )
    contacts = profiles.contacts.selectExpr(
        "opp_userid AS userid", *WEEK_KEYS, "social_inti"
    )

    def compute_mall_similarity(part_type: str) -> Column:
        visit_count = F.when(F.col("part_type") == part_type, F.col("cnt"))
        return log_scale(
            F.try_divide(
                F.sum(visit_count * F.zeroifnull("mcnt")),
                F.sqrt(F.sum(visit_count * visit_count)),
            )
        )

    return (
        enriched_visits.unionByName(contacts, allowMissingColumns=True)
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            compute_mall_similarity(CORE).alias("member_mall_sim"),
            compute_mall_similarity(PROSPECT).alias("prospect_mall_sim"),
            F.max("social_inti").alias("social_sim"),
        )
    )
