"""Weekly portraits (user profiles) of core customers, who visit our own mall, and prospects, who visit any mall.

Any number of consecutive weeks is computed in one query plan, with each week identified by its ``period`` index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import day_label_to_date, month_of
from mallscope.functions.numbers import clip_symmetric, log_scale, integer_divide
from mallscope.operators.standardise import with_z_scores
from mallscope.periods import Periods
from mallscope.settings import DEFAULTS, Settings

USER_PERIOD_KEYS = ["userid", "period"]
VISIT_TOTAL_COLUMNS = [
    "cnt_w",
    "cnt_m",
    "duration_w",
    "duration_m",
    "duration_avg_w",
    "duration_avg_m",
]
# Stay duration scores 0 to 4 points: its z-score is clipped to +/- this bound, then shifted up by it.
STAY_SCORE_BOUND = 2.0


def build_core_portrait(
    visitors: DataFrame,
    periods: Periods,
    previous: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute weekly and month-to-date visit totals, and a loyalty score that decays weekly until it expires.

    ``visitors`` holds one mall's rows for ``periods`` and for the earlier periods of the first month.
    ``previous`` is the portrait of the period before the first; its loyalty scores are carried forward.
    """
    weekly = _index_by_period(visitors, periods, visits="cnt", minutes="timespan_avg")
    loyalty = _compute_loyalty(
        _compute_weekly_points(weekly.filter("period >= 0"), settings),
        periods,
        previous,
        settings,
    )
    portrait = (
        _aggregate_visit_totals(weekly, periods)
        .join(loyalty, USER_PERIOD_KEYS, "full")
        .fillna(0, VISIT_TOTAL_COLUMNS)
    )
    return portrait.withColumns(periods.bounds("period")).drop("period")


def aggregate_prospect_visits(weekly_visits: DataFrame, periods: Periods) -> DataFrame:
    """Compute weekly and month-to-date visit totals per prospect and period, without activity metrics."""
    weekly = _index_by_period(
        weekly_visits, periods, visits="mall_cnt", minutes="timespan_mall_avg"
    )
    return _aggregate_visit_totals(weekly, periods).withColumns(
        periods.bounds("period")
    )


def build_prospect_portrait(
    weekly_visits: DataFrame, activity: DataFrame, periods: Periods
) -> DataFrame:
    """Compute weekly and monthly visits, duration and activity. Both inputs must go back to the start of the month."""
    activity_totals = _aggregate_activity(activity, periods)
    return (
        aggregate_prospect_visits(weekly_visits, periods)
        .join(activity_totals, USER_PERIOD_KEYS, "left")
        .drop("period")
    )


def _index_by_period(
    weekly: DataFrame, periods: Periods, visits: str, minutes: str
) -> DataFrame:
    start_date = day_label_to_date("start_date")
    return weekly.select(
        "userid",
        start_date.alias("start"),
        periods.number(start_date).alias("period"),
        F.col(visits).alias("visits"),
        F.col(minutes).alias("minutes"),
    )


def _expand_to_month_end(df: DataFrame, date_col: str, periods: Periods) -> DataFrame:
    """Explode each row into its source period and all later periods that start in the month of ``date_col``."""
    source_period = F.col("period")
    first_period = F.greatest(source_period, F.lit(0))
    last_period = F.least(
        F.greatest(source_period, periods.number(F.last_day(date_col))),
        F.lit(periods.count - 1),
    )
    target_period = F.explode(
        F.when(first_period <= last_period, F.sequence(first_period, last_period))
    )
    return df.withColumn("own_period", source_period).withColumn(
        "period", target_period
    )


def _aggregate_visit_totals(weekly: DataFrame, periods: Periods) -> DataFrame:
    visits = F.col("visits")
    minutes = F.col("minutes")
    is_current_week = F.col("own_period") == F.col("period")

    def sum_current_week(value: Column) -> Column:
        return F.sum(F.when(is_current_week, value).otherwise(0))

    return (
        _expand_to_month_end(weekly, "start", periods)
        .groupBy(*USER_PERIOD_KEYS)
        .agg(
            sum_current_week(visits).alias("cnt_w"),
            F.sum(visits).alias("cnt_m"),
            sum_current_week(visits * minutes).alias("duration_w"),
            F.sum(visits * minutes).alias("duration_m"),
            sum_current_week(minutes).alias("duration_avg_w"),
            integer_divide(F.sum(visits * minutes), F.sum(visits)).alias(
                "duration_avg_m"
            ),
        )
    )


def _compute_weekly_points(weekly: DataFrame, settings: Settings) -> DataFrame:
    """Score each user's visit frequency and stay duration. Weeks with no variance in duration score 0."""
    points_lookup = F.lit([float(points) for points in settings.visit_points])
    visit_points = F.element_at(
        points_lookup, F.least(F.col("visits"), F.size(points_lookup)).cast("int")
    )
    stay_points = clip_symmetric(F.col("stay_z"), STAY_SCORE_BOUND) + STAY_SCORE_BOUND
    scored = with_z_scores(weekly, "period", {"stay_z": log_scale("minutes")})
    return scored.select(
        *USER_PERIOD_KEYS,
        F.coalesce(stay_points + visit_points, F.lit(0.0)).alias("points"),
    )


def _compute_loyalty(
    points: DataFrame, periods: Periods, previous: DataFrame | None, settings: Settings
) -> DataFrame:
    """Compute loyalty as a decayed running sum of points. Expects at most one row per user and period."""
    if previous is not None:
        initial_points = previous.selectExpr(
            "userid", "-1 AS period", "loyalty AS points"
        )
        points = points.unionByName(initial_points.filter("points IS NOT NULL"))
    points_by_user = points.groupBy("userid").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "points"))).alias(
            "points"
        ),
        F.min("period").alias("first_period"),
    )

    def get_points(period: Column) -> Column:
        return F.coalesce(F.try_element_at("points", period), F.lit(0.0))

    def append_loyalty(acc: Column, period: Column) -> Column:
        loyalty = get_points(period) + F.element_at(acc, -1) * settings.loyalty_decay
        return F.concat(
            acc,
            F.array(F.when(loyalty > settings.loyalty_floor, loyalty).otherwise(0.0)),
        )

    # Seed the history with 0 for the period before the user's first; 0 always means "no loyalty".
    history = F.aggregate(
        F.sequence("first_period", F.lit(periods.count - 1)),
        F.array(F.lit(0.0)),
        append_loyalty,
    )
    return (
        points_by_user.select("*", F.posexplode(history).alias("position", "loyalty"))
        .withColumn("period", F.col("first_period") + F.col("position") - 1)
        .filter("loyalty > 0 AND period >= 0")
        .select(
            *USER_PERIOD_KEYS,
            get_points(F.col("period")).alias("loyalty_cur"),
            "loyalty",
        )
    )


def _aggregate_activity(activity: DataFrame, periods: Periods) -> DataFrame:
    """Compute each week's mean weekday and weekend activity, and totals limited to the month the week starts in."""
    daily = activity.withColumn("day", day_label_to_date("part_date")).withColumn(
        "period", periods.number(F.col("day"))
    )
    activity_count = F.col("act_d")
    is_weekend = F.col("part_dtype") == "weekend"
    in_week = F.col("own_period") == F.col("period")
    in_month = month_of("part_date") == month_of(periods.bounds("period")["start_date"])
    return (
        _expand_to_month_end(daily, "day", periods)
        .groupBy(*USER_PERIOD_KEYS)
        .agg(
            F.avg(F.when(in_week & ~is_weekend, activity_count)).alias("act_weekday"),
            F.avg(F.when(in_week & is_weekend, activity_count)).alias("act_weekend"),
            F.sum(F.when(in_week & in_month, activity_count).otherwise(0))
            .cast("double")
            .alias("act_w"),
            F.sum(F.when(in_month, activity_count)).cast("double").alias("act_m"),
        )
        .filter("act_m IS NOT NULL AND coalesce(act_weekday, act_weekend) IS NOT NULL")
    )
