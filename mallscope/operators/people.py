"""Demographic details and home locations by phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import month_of
from mallscope.functions.parsing import is_mobile_number
from mallscope.operators.cohorts import (
    CORE,
    PROSPECT,
    USER_MONTH_KEYS,
    USER_WEEK_KEYS,
    with_month,
)
from mallscope.settings import DEFAULTS, Settings

DETAIL_COLUMNS = ["gender", "age", "birth_date", "nation", "language"]
# Gender codes used by the carrier.
MALE, FEMALE, UNKNOWN_GENDER = "1", "2", "3"
PROSPECT_SAMPLE_FRACTION = 0.2


def build_personal_details(
    subscribers: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest account per local number and month, filling nulls from the customer record.

    ``customers`` holds one snapshot per month. A reissued number maps only to its latest account, so
    it is dropped if that account has no matching customer.
    """
    account = F.struct(
        "user_id", "cust_id", "cust_gender", "cust_age", "cust_birth_date"
    )
    latest_accounts = (
        subscribers.filter(F.col("city_code") == settings.city_code)
        .filter(is_mobile_number(F.col("serv_no"), settings.number_length))
        .groupBy(F.col("serv_no").alias("userid"), "part_month")
        .agg(F.max(account).alias("account"))
        .select(*USER_MONTH_KEYS, "account.*")
    )
    monthly_customers = customers.select(
        "cust_id",
        month_of("part_date").alias("part_month"),
        "gender",
        "age",
        "birth_month",
        "nation",
        "language",
    ).distinct()
    return latest_accounts.join(
        monthly_customers, ["cust_id", "part_month"]
    ).selectExpr(
        "userid",
        "user_id",
        "cust_id",
        "coalesce(cust_gender, gender) AS gender",
        "coalesce(cust_age, age) AS age",
        "coalesce(cust_birth_date, birth_month) AS birth_date",
        "nation",
        "language",
        "part_month",
    )


def get_cohort_details(cohorts: DataFrame, details: DataFrame) -> DataFrame:
    """Return the personal details of each month's core customers and prospects."""
    return cohorts.join(details, USER_MONTH_KEYS).select(
        "userid", *DETAIL_COLUMNS, "part_type", "part_month"
    )


def get_cohort_homes(cohorts: DataFrame, homes: DataFrame) -> DataFrame:
    """Return all known home locations of each month's core customers and prospects."""
    return homes.join(cohorts, "userid").select(
        *homes.columns, "part_type", "part_month"
    )


def sample_users_with_homes(
    details: DataFrame,
    homes: DataFrame,
    prospect_fraction: float = PROSPECT_SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Join ``get_cohort_details`` to homes, keeping all core customers and sampling the far larger prospect cohort."""
    users_with_homes = details.join(homes, "userid")
    columns = [
        "userid",
        *DETAIL_COLUMNS,
        "lng",
        "lat",
        "days",
        "part_type",
        "part_month",
    ]
    return users_with_homes.select(*columns).sampleBy(
        "part_type", {CORE: 1.0, PROSPECT: prospect_fraction}, seed
    )


def build_customer_overview(
    core_portrait: DataFrame,
    prospect_portrait: DataFrame,
    intention: DataFrame,
    pagerank: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Join all portraits into one row per user and week. Columns from a source with no matching row are null."""
    core = core_portrait.selectExpr(*USER_WEEK_KEYS, "loyalty", "cnt_w AS own_visits")
    prospects = prospect_portrait.selectExpr(*USER_WEEK_KEYS, "cnt_w AS mall_visits")
    is_core = F.col("own_visits").isNotNull()
    is_prospect = F.col("mall_visits").isNotNull()
    users = (
        with_month(core.join(prospects, USER_WEEK_KEYS, "full"))
        .withColumn("part_type", F.when(is_core, CORE).otherwise(PROSPECT))
        .withColumn(
            "segment",
            F.when(is_core & is_prospect, "both").otherwise(F.col("part_type")),
        )
    )
    return (
        users.join(intention, [*USER_WEEK_KEYS, "part_type"], "left")
        .join(pagerank.withColumnRenamed("score", "score_pr"), USER_MONTH_KEYS, "left")
        .join(details, USER_MONTH_KEYS, "left")
        .select(
            "userid",
            "start_date",
            "segment",
            "loyalty",
            "own_visits",
            "mall_visits",
            "shop_score",
            "act_hour",
            "score_pr",
            "gender",
            "age",
        )
    )
