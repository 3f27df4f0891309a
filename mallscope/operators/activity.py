"""Daily activity metrics for prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.clock import day_label_to_date, day_type, month_of
from mallscope.functions.numbers import integer_divide

# Lookback for the weekly rolling mean, and the number of days a prospect is still tracked after their week ends.
LOOKBACK_DAYS = 6


def connection_counts(connections: DataFrame) -> DataFrame:
    """Count connections per user and day as a measure of activity."""
    return connections.groupBy("userid", "part_date").agg(F.count("*").alias("act_d"))


def count_distinct_cells(traces: DataFrame) -> DataFrame:
    """Count distinct cells per user and day as a mobility-based measure of activity."""
    traces_with_cell = traces.filter(F.col("baseid").isNotNull())
    return traces_with_cell.groupBy("userid", "part_date").agg(
        F.count_distinct("baseid").alias("act_d")
    )


def compute_prospect_activity(counts: DataFrame, weekly_visits: DataFrame) -> DataFrame:
    """Return prospects' daily ``counts`` with their seven-day rolling and month-to-date means.

    Both means cover only active days within the calendar month, including days before the user
    became a prospect, so ``counts`` must go back to the first of the month.
    """
    month_window = Window.partitionBy("userid", month_of("part_date")).orderBy(
        F.dayofmonth("day")
    )
    activity = counts.withColumn("day", day_label_to_date("part_date")).withColumns(
        {
            "act_w": F.avg("act_d").over(month_window.rangeBetween(-LOOKBACK_DAYS, 0)),
            "act_m": F.avg("act_d").over(month_window),
            "part_dtype": day_type("day"),
        }
    )
    join_condition = F.expr(
        "userid = prospect AND day >= followed_from AND day <= followed_through"
    )
    return activity.join(
        _get_prospect_date_ranges(weekly_visits), join_condition, "left_semi"
    ).select("userid", "act_d", "act_w", "act_m", "part_date", "part_dtype")


def _get_prospect_date_ranges(weekly_visits: DataFrame) -> DataFrame:
    """Return prospect tracking ranges: a week with visits, later weeks starting in its month, plus ``LOOKBACK_DAYS``.

    The ranges are derived from the visits rather than the portrait, because the portrait depends on the activity.
    """
    start = F.col("followed_from")
    end = F.col("period_end")
    period_days = F.datediff(end, start) + 1
    extension_days = (
        integer_divide(F.datediff(F.last_day(start), start), period_days) * period_days
    )
    return weekly_visits.select(
        F.col("userid").alias("prospect"),
        day_label_to_date("start_date").alias("followed_from"),
        day_label_to_date("end_date").alias("period_end"),
    ).select(
        "prospect",
        start,
        F.date_add(end, (extension_days + LOOKBACK_DAYS).cast("int")).alias(
            "followed_through"
        ),
    )
