"""App traffic aggregates and interest scores for core customers and prospects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.clock import day_label_to_date
from mallscope.functions.numbers import (
    clip_symmetric,
    snap_to_zero,
    stddev_or_null,
    integer_divide,
)
from mallscope.functions.parsing import parse_hour
from mallscope.operators.cohorts import COHORT_TYPES, USER_WEEK_KEYS, WEEK_KEYS
from mallscope.operators.joins import LookupTable, prefilter
from mallscope.periods import Days, Periods
from mallscope.settings import APP_CLASSES, DEFAULTS, Settings
from mallscope.sources.scope import apply_partition_filter
from mallscope.sources.scratch import materialize

PHONE_APP_PREFIX = "C"
NO_HOUR = -1
# Hours in the source data have at most two digits.
HOUR_ENCODING_BASE = 100
# Scores range from 1 to 5: the midpoint plus a z-score clipped to the bound.
SCORE_MIDPOINT = 3.0
SCORE_BOUND = 2.0

USER_DAY_KEYS = ["userid", "part_type", "part_date"]
APP_KEYS = ["appid", "appname"]


def build_cohort_memberships(cohorts: DataFrame) -> DataFrame:
    """Materialise one row per user and period in which they appear in a weekly portrait.

    Each cohort type has a column, which is null if the user is not a member in that period. Otherwise it holds the
    latest end date of their earlier periods of that type, or an empty string, to avoid double-counting overlaps.
    """
    prior_periods = (
        Window.partitionBy("userid")
        .orderBy(*WEEK_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_prior_end_date(is_member: Column) -> Column:
        return F.when(
            is_member,
            F.coalesce(
                F.max(F.when(is_member, F.col("end_date"))).over(prior_periods),
                F.lit(""),
            ),
        )

    return materialize(
        cohorts.filter("start_date <= end_date")
        .repartition("userid")
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            *(
                F.bool_or(F.col("part_type") == part_type).alias(part_type)
                for part_type in COHORT_TYPES
            )
        )
        .withColumns(
            {
                part_type: get_prior_end_date(F.col(part_type))
                for part_type in COHORT_TYPES
            }
        )
        .withColumn("is_first", F.count("*").over(prior_periods) == 0)
    )


def aggregate_hourly_usage(traffic: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum traffic per user, app, day and hour, once for each cohort type the user belongs to that day."""
    return _aggregate_usage(
        traffic.withColumn("hour", parse_hour(F.col("hour"))),
        memberships,
        [*APP_KEYS, "hour"],
    )


def aggregate_daily_usage(traffic: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum traffic as in ``aggregate_hourly_usage``, at daily granularity."""
    return _aggregate_usage(traffic, memberships, APP_KEYS)


def roll_up_hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Roll up hourly usage to daily usage, avoiding a second scan of the raw traffic."""
    return hourly.groupBy(*USER_DAY_KEYS, *APP_KEYS).agg(F.sum("flow").alias("flow"))


def get_peak_hour(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's peak hour of phone-app traffic and its volume. Ties go to the earlier hour."""
    return _aggregate_peaks(
        _select_hourly_phone_usage(hourly, keys).repartition(*keys), keys
    )


def get_user_peak_hours(hourly: DataFrame, periods: Periods) -> DataFrame:
    """Return each user's peak hour of day for each period."""
    with_period = apply_partition_filter(hourly, periods.days.scope).withColumn(
        "period", periods.number(day_label_to_date("part_date"))
    )
    peaks = get_peak_hour(with_period, ["userid", "part_type", "period"])
    return peaks.withColumns(periods.bounds("period")).select(
        *USER_WEEK_KEYS, "part_type", "hour", "flow"
    )


def compute_app_scores(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score the use of each shopping, payment and finance app against the app's other users that day."""
    class_exprs = (
        F.when(F.col("appid").isin(*ids), name)
        for name, ids in settings.app_classes.items()
    )
    scored_app_ids = [appid for ids in settings.app_classes.values() for appid in ids]
    usage = daily.filter(F.col("appid").isin(scored_app_ids)).filter(
        "appname IS NOT NULL AND flow > 0"
    )
    usage = materialize(usage).withColumn("volume", F.ln("flow"))
    app_day_keys = ["part_date", *APP_KEYS]
    app_stats = usage.groupBy(*app_day_keys).agg(
        F.avg("volume").alias("mean"), stddev_or_null("volume").alias("std")
    )
    z_score = F.try_divide(F.col("volume") - F.col("mean"), "std")
    if settings.reverse_extreme_app_scores:
        z_score = F.when(F.abs(z_score) > SCORE_BOUND, -z_score).otherwise(z_score)
    score = clip_symmetric(z_score, SCORE_BOUND) + SCORE_MIDPOINT
    usage_with_stats = LookupTable(app_stats, app_day_keys).join(usage)
    return usage_with_stats.select(
        "userid",
        *APP_KEYS,
        F.coalesce(*class_exprs).alias("app_class"),
        score.alias("score"),
        "part_type",
        "part_date",
    )


def build_preference_portrait(
    scores: DataFrame, hourly: DataFrame, days: Days, previous: DataFrame | None = None
) -> DataFrame:
    """Build each user's daily portrait: the top score per app class, its day-over-day change and the peak hour.

    Users get a row for every day from their first active day, with zero scores on inactive days. ``previous`` is the
    portrait for the day before ``days``; its users are carried forward.
    """
    score_cols = {
        f"{name}_score": F.when(F.col("app_class") == name, F.col("score"))
        for name in APP_CLASSES
    }
    class_scores = scores.withColumns(score_cols).select(*USER_DAY_KEYS, *score_cols)
    if previous is not None:
        class_scores = class_scores.unionByName(previous.select(*class_scores.columns))
    # Union hourly usage with the scores so the sums, peaks and window share one shuffle. Skew is bounded: even the
    # heaviest user has at most one row per app and hour.
    combined = _select_hourly_phone_usage(hourly, USER_DAY_KEYS).unionByName(
        class_scores, allowMissingColumns=True
    )
    active_days = _aggregate_peaks(
        combined.repartition("userid"), USER_DAY_KEYS, list(score_cols)
    ).withColumnRenamed("hour", "act_hour")

    # Sort only the active days, then explode each to fill in the inactive days up to the next active one.
    user_window = Window.partitionBy("userid", "part_type").orderBy("active_day")
    is_consecutive = (
        F.datediff("active_day", F.lag("active_day").over(user_window)) == 1
    )

    def get_daily_change(score: Column) -> Column:
        return F.when(
            is_consecutive,
            snap_to_zero(score - F.nullifzero(F.lag(score).over(user_window))),
        )

    change_cols = {
        f"{name}_incr": get_daily_change(F.col(f"{name}_score")) for name in APP_CLASSES
    }
    # Slice a precomputed list of day labels to avoid formatting a date for every user and day.
    day_labels = Days(days.first, days.last).labels
    day_index = F.datediff("active_day", F.lit(days.first))
    start = F.greatest(day_index, F.lit(0))
    end = F.coalesce(F.lead(day_index).over(user_window), F.lit(len(day_labels)))
    days_to_emit = F.slice(
        F.split(F.lit(",".join(day_labels)), ","), start + 1, F.col("day_cnt")
    )
    all_days = (
        active_days.withColumn("active_day", day_label_to_date("part_date"))
        .withColumns({**change_cols, "day_cnt": F.greatest(end - start, F.lit(0))})
        .withColumn("day", F.explode(days_to_emit))
    )
    is_active = F.col("day") == F.col("part_date")
    defaults = {
        f"{name}_{suffix}": 0.0 for suffix in ("score", "incr") for name in APP_CLASSES
    } | {"act_hour": NO_HOUR}
    value_cols = (
        F.coalesce(F.when(is_active, F.col(name)), F.lit(default)).alias(name)
        for name, default in defaults.items()
    )
    return all_days.select(
        "userid", *value_cols, "part_type", F.col("day").alias("part_date")
    )


def _select_hourly_phone_usage(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    phone_usage = hourly.filter(F.col("appid").startswith(PHONE_APP_PREFIX)).filter(
        "hour IS NOT NULL AND flow IS NOT NULL"
    )
    return phone_usage.select(*keys, "hour", "flow")


def _aggregate_peaks(
    hourly: DataFrame, keys: Sequence[str], max_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's peak ``hour`` with its ``flow``, and the maximum of each column in ``max_cols``."""
    max_exprs = [F.max(name).alias(name) for name in max_cols]
    # Pack the traffic and the inverted hour into one number, because the maximum of a struct would need a sort.
    packed_peak = F.max(
        F.col("flow") * HOUR_ENCODING_BASE + (HOUR_ENCODING_BASE - 1 - F.col("hour"))
    )
    inverted_hour = F.pmod(packed_peak, HOUR_ENCODING_BASE)
    hour = (HOUR_ENCODING_BASE - 1 - inverted_hour).cast("int")
    flow = integer_divide(packed_peak - inverted_hour, HOUR_ENCODING_BASE)
    # With ``max_cols`` in the grouping keys, Spark drops the first aggregation for queries that do not use the hour.
    return (
        hourly.groupBy(*keys, "hour", *max_cols)
        .agg(F.sum("flow").alias("flow"))
        .groupBy(*keys)
        .agg(hour.alias("hour"), flow.alias("flow"), *max_exprs)
    )


def _aggregate_usage(
    traffic: DataFrame, memberships: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    def join_memberships(df: DataFrame) -> DataFrame:
        day = F.col("part_date")
        in_period = df.join(memberships, "userid").filter(
            day.between(F.col("start_date"), F.col("end_date"))
        )
        return in_period.withColumns(
            {part_type: day > F.col(part_type) for part_type in COHORT_TYPES}
        )

    traffic = prefilter(traffic, memberships.filter("is_first"), "userid")
    total_flow = F.sum("flow").alias("flow")
    if traffic.isStreaming:
        # Aggregate before joining: the running totals must also cover days whose membership appears after a restart.
        totals = join_memberships(
            traffic.groupBy("userid", "part_date", *dimensions).agg(total_flow)
        )
    else:
        # The sums reuse the join's shuffle. See ``session.SPARK_TUNING_CONF`` for how skewed keys are still split.
        totals = (
            join_memberships(traffic)
            .groupBy("userid", "part_date", *dimensions, *COHORT_TYPES)
            .agg(total_flow)
        )
    # Explode after aggregating, so traffic is summed only once for users in both cohort types.
    cohort_type = F.explode(
        F.array(*(F.when(F.col(part_type), part_type) for part_type in COHORT_TYPES))
    ).alias("part_type")
    return totals.select(
        "userid", *dimensions, "flow", cohort_type, "part_date"
    ).filter("part_type IS NOT NULL")
