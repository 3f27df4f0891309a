"""Shopping intention: period-over-period growth in a user's mall visits and online shopping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.clock import day_label_to_date
from mallscope.functions.numbers import snap_to_zero, growth_rate
from mallscope.operators.apps import NO_HOUR
from mallscope.operators.cohorts import union_cohorts
from mallscope.periods import Periods
from mallscope.settings import DEFAULTS, Settings

USER_PERIOD_KEYS = ["userid", "part_type", "period"]


def intention_portrait(
    core_portrait: DataFrame,
    prospect_portrait: DataFrame,
    preferences: DataFrame,
    peak_hours: DataFrame,
    periods: Periods,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per weekly portrait row, with its changes from the previous period.

    Both portraits and the daily ``preferences`` must cover ``periods`` and ``periods.previous``.
    """
    visit_cols = [
        "userid",
        "start_date",
        "end_date",
        "cnt_w",
        "duration_w",
        "duration_avg_w",
    ]
    offline = union_cohorts(
        core_portrait.select(*visit_cols, F.col("loyalty_cur").alias("activity")),
        prospect_portrait.select(*visit_cols, F.col("act_w").alias("activity")),
    ).withColumn("period", _period_index("start_date", periods))
    if settings.intention_by_weekly_total:
        total_duration = F.col("duration_w")
        offline = offline.withColumns(
            {
                "duration_avg_w": total_duration,
                "duration_w": F.col("cnt_w") * total_duration,
            }
        )
    online = (
        preferences.withColumn("period", _period_index("part_date", periods))
        .groupBy(*USER_PERIOD_KEYS)
        .agg(F.avg("shop_score").alias("shop_score"))
    )
    hours = peak_hours.withColumn(
        "period", _period_index("start_date", periods)
    ).select(*USER_PERIOD_KEYS, "hour")

    user_window = Window.partitionBy("userid", "part_type").orderBy("period")
    is_consecutive = F.lag("period").over(user_window) == F.col("period") - 1

    def get_previous_value(column: str) -> Column:
        return F.when(is_consecutive, F.lag(column).over(user_window))

    uses_apps = F.col("shop_score").isNotNull()
    shop_change = snap_to_zero(F.col("shop_score") - F.nullifzero("shop_score_before"))
    # Lag each side before joining, so a period with app usage but no portrait row still serves as a baseline.
    offline = offline.repartition("userid").withColumns(
        {
            f"{name}_before": get_previous_value(name)
            for name in ("duration_w", "activity")
        }
    )
    online = online.withColumn("shop_score_before", get_previous_value("shop_score"))
    return (
        offline.join(
            online.join(hours, USER_PERIOD_KEYS, "left"), USER_PERIOD_KEYS, "left"
        )
        .filter("period >= 0")
        .select(
            "userid",
            F.col("cnt_w").alias("visit_cnt"),
            F.col("duration_avg_w").alias("visit_avg"),
            growth_rate("duration_w", "duration_w_before").alias("visit_incr"),
            growth_rate("activity", "activity_before").alias("act_incr"),
            "shop_score",
            F.when(uses_apps, F.coalesce(shop_change, F.lit(0.0))).alias("shop_incr"),
            F.when(uses_apps, F.coalesce("hour", F.lit(NO_HOUR))).alias("act_hour"),
            "part_type",
            "start_date",
            "end_date",
        )
    )


def _period_index(date_col: str, periods: Periods) -> Column:
    """Return the period index of a day label. The previous period is always -1, regardless of its length or offset."""
    return F.greatest(periods.number(day_label_to_date(date_col)), F.lit(-1))
