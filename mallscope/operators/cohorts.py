"""The core customer and prospect cohorts used by all downstream portraits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import month_of

CORE = "vip"
PROSPECT = "target"
COHORT_TYPES = (CORE, PROSPECT)

WEEK_KEYS = ["start_date", "end_date"]
USER_WEEK_KEYS = ["userid", *WEEK_KEYS]
USER_MONTH_KEYS = ["userid", "part_month"]


def union_cohorts(core: DataFrame, prospects: DataFrame) -> DataFrame:
    """Union core customer and prospect rows, labelling each with its cohort in ``part_type``."""
    return core.withColumn("part_type", F.lit(CORE)).unionByName(
        prospects.withColumn("part_type", F.lit(PROSPECT))
    )


def weekly_cohorts(core_portrait: DataFrame, prospect_portrait: DataFrame) -> DataFrame:
    """Return weekly cohort membership from the core and prospect portraits."""
    return union_cohorts(
        core_portrait.select(*USER_WEEK_KEYS), prospect_portrait.select(*USER_WEEK_KEYS)
    )


def with_month(weekly: DataFrame) -> DataFrame:
    """Add ``part_month``, the month in which each week starts."""
    return weekly.withColumn("part_month", month_of("start_date"))


def monthly_cohorts(weekly: DataFrame) -> DataFrame:
    """Roll weekly cohort membership up to months, flagging users in both cohorts with ``in_both``."""
    membership_flags = (
        F.bool_or(F.col("part_type") == part_type).alias(part_type)
        for part_type in COHORT_TYPES
    )
    part_types = F.array_compact(
        F.array(*(F.when(F.col(part_type), part_type) for part_type in COHORT_TYPES))
    )
    return (
        with_month(weekly)
        .groupBy(*USER_MONTH_KEYS)
        .agg(*membership_flags)
        .select(
            "userid",
            F.explode(part_types).alias("part_type"),
            "part_month",
            (F.col(CORE) & F.col(PROSPECT)).alias("in_both"),
        )
    )
