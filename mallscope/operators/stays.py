"""Stay statistics and visitor filtering for malls whose cells were mapped on site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    format_time_of_day,
    day_label_to_date,
    format_day_label,
    second_of_day,
)
from mallscope.functions.numbers import integer_divide, truncated_mean
from mallscope.functions.opening import is_open_at_time_string
from mallscope.operators.joins import LookupTable
from mallscope.periods import Periods
from mallscope.settings import DEFAULTS, Settings

STAY_KEYS = ["userid", "part_date", "part_mall"]


def match_mall_connections(traces: DataFrame, mapped_cells: DataFrame) -> DataFrame:
    """Join connections to mapped cells, returning one row per connection and matching mall. Supports streaming."""
    cell_lookup = LookupTable(
        mapped_cells.selectExpr("baseid", "mall AS part_mall").distinct(), ["baseid"]
    )
    columns = ["userid", "baseid", "startt", "endt", "level", "part_date"]
    return cell_lookup.join(traces.select(*columns)).select(*columns, "part_mall")


def _to_partial_totals(connections: DataFrame) -> DataFrame:
    # An end time of 0 gives a duration of about -50 years, and summing a few million of those would overflow a long.
    # To avoid that, sum whole seconds and the millisecond remainders separately.
    duration_ms = F.col("endt") - F.col("startt")
    valid_connections = connections.filter(
        "userid IS NOT NULL AND startt IS NOT NULL AND endt IS NOT NULL"
    )
    partials = {
        "seconds": integer_divide(duration_ms, SECOND_MS),
        "millis": duration_ms % SECOND_MS,
        "connections": F.lit(1),
    }
    return valid_connections.withColumns(partials)


def _summarise_stays(
    partial_totals: DataFrame, cell_count: Column, settings: Settings
) -> DataFrame:
    """Merge partial totals into one row per user, day and mall, truncating durations only after aggregation."""
    seconds = F.sum("seconds") + integer_divide(F.sum("millis"), SECOND_MS)
    remainder_ms = F.sum("millis") % SECOND_MS
    # If the remainder has the opposite sign, adjust the truncated total one second toward zero.
    adjustment = (
        F.when((seconds > 0) & (remainder_ms < 0), 1)
        .when((seconds < 0) & (remainder_ms > 0), -1)
        .otherwise(0)
    )
    stays = partial_totals.groupBy(*STAY_KEYS).agg(
        integer_divide(F.max("endt") - F.min("startt"), MINUTE_MS).alias("dura"),
        (seconds - adjustment).alias("connected_sec"),
        second_of_day(F.min("startt"), settings.utc_offset_hours).alias("enter"),
        second_of_day(F.max("endt"), settings.utc_offset_hours).alias("leave"),
        F.sum("connections").alias("base_conn_cnt"),
        cell_count.alias("base_uniq_cnt"),
        F.min("level").alias("level"),
    )
    return stays.withColumns(
        {
            "dura_sum": integer_divide("connected_sec", 60),
            "dura_avg": integer_divide("connected_sec", F.col("base_conn_cnt") * 60),
            "dura_avg_s": integer_divide("connected_sec", "base_conn_cnt"),
            "enter": format_time_of_day("enter"),
            "leave": format_time_of_day("leave"),
        }
    ).drop("connected_sec")


def compute_daily_stats(
    connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute stay duration, connection time, arrival, departure and distinct cell count per user, day and mall."""
    aggregations = {
        "startt": F.min,
        "endt": F.max,
        "seconds": F.sum,
        "millis": F.sum,
        "connections": F.sum,
        "level": F.min,
    }
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    cell_totals = (
        _to_partial_totals(connections).groupBy(*STAY_KEYS, "baseid").agg(*agg_exprs)
    )
    return _summarise_stays(cell_totals, F.count("baseid"), settings)


def compute_streaming_daily_stats(
    connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like ``compute_daily_stats``, in the one aggregation streaming allows. A mall's mapped cells bound set size."""
    return _summarise_stays(
        _to_partial_totals(connections), F.size(F.collect_set("baseid")), settings
    )


def is_shopping_day(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for likely shopping days: within opening hours, plausible duration, enough distinct cells."""
    open_at_arrival, open_at_departure = (
        is_open_at_time_string(
            F.col(time_col), F.col("part_date"), F.col("part_mall"), settings
        )
        for time_col in ("enter", "leave")
    )
    return (
        (F.length("userid") == settings.number_length)
        & open_at_arrival
        & open_at_departure
        & F.col("dura").between(*settings.stay_minutes)
        & (F.col("dura_avg") >= settings.stay_min_mean_connection_minutes)
        & (F.col("base_uniq_cnt") >= settings.stay_min_cells)
    )


def visitors(
    daily_stats: DataFrame, periods: Periods, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate shopping days per user, mall and period, excluding likely staff and residents by visit count."""
    shopping_days = periods.assign(daily_stats.filter(is_shopping_day(settings)))
    return _aggregate_period_stays(shopping_days).filter(
        F.col("cnt") <= periods.visit_limit(settings.weekly_visit_limit)
    )


def aggregate_monthly_visitors(
    daily_stats: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``visitors`` per calendar month, using the visit limit for a period of that length."""
    day = day_label_to_date("part_date")
    month_bounds = {
        "start_date": format_day_label(F.trunc(day, "month")),
        "end_date": format_day_label(F.last_day(day)),
    }
    visit_limit = (
        integer_divide(
            F.datediff(day_label_to_date("end_date"), day_label_to_date("start_date")),
            2,
        )
        + 1
    )
    shopping_days = daily_stats.filter(is_shopping_day(settings)).withColumns(
        month_bounds
    )
    return _aggregate_period_stays(shopping_days).filter(F.col("cnt") <= visit_limit)


def compute_filter_funnel(
    daily_stats: DataFrame, periods: Periods, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users per mall and day before and after the noise and staff filters."""
    user_period_window = Window.partitionBy(
        "userid", "part_mall", periods.number(day_label_to_date("part_date"))
    )
    exceeds_limit = F.count_if("valid").over(user_period_window) > periods.visit_limit(
        settings.weekly_visit_limit
    )
    is_valid = F.col("valid")
    is_staff = F.col("staff")
    return (
        daily_stats.withColumn("valid", is_shopping_day(settings))
        .withColumn("staff", exceeds_limit)
        .groupBy("part_mall", "part_date")
        .agg(
            F.count("*").alias("seen_cnt"),
            F.count_if(is_valid).alias("valid_cnt"),
            F.count_if(is_valid & ~is_staff).alias("visitor_cnt"),
            F.count_if(is_valid & is_staff).alias("staff_cnt"),
        )
    )


def _aggregate_period_stays(shopping_days: DataFrame) -> DataFrame:
    return shopping_days.groupBy("userid", "start_date", "end_date", "part_mall").agg(
        F.count("*").alias("cnt"),
        F.min("enter").alias("enter_min"),
        F.max("leave").alias("leave_max"),
        truncated_mean("dura").alias("timespan_avg"),
        truncated_mean("dura_sum").alias("durasum_avg"),
        F.sum("dura_sum").alias("durasum_sum"),
        truncated_mean("base_conn_cnt").alias("base_conn_cnt_avg"),
        truncated_mean("base_uniq_cnt").alias("base_uniq_cnt_avg"),
        F.min("level").alias("level"),
    )
