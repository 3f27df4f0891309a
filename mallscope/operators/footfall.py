"""Footfall metrics per mall: visitor counts, hourly traffic, dwell times and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.clock import (
    SECOND_MS,
    day_label_to_date,
    format_day_label,
    day_type,
    local_date,
    local_hour,
    week_start,
)
from mallscope.settings import DEFAULTS, Settings

MALL_KEYS = ["mall", "area"]
VISITOR_DAY_KEYS = ["userid", *MALL_KEYS, "event_date"]
# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per mall and day.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_visitors(
    connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct visitors per mall by day, week and month. Weeks and months merge the daily HLL sketches."""
    daily_sketches = connections.groupBy(*MALL_KEYS, "part_date").agg(
        F.count("*").alias("conn_cnt"),
        F.hll_sketch_agg("userid", SKETCH_PRECISION).alias("sketch"),
    )
    day = day_label_to_date("part_date")
    period_starts = {
        "day": day,
        "week": week_start(day, settings.first_weekday),
        "month": F.trunc(day, "month"),
    }
    return (
        daily_sketches.withColumns(
            {period: format_day_label(start) for period, start in period_starts.items()}
        )
        .unpivot(
            [*MALL_KEYS, "conn_cnt", "sketch"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy(*MALL_KEYS, "period", "period_start")
        .agg(
            F.sum("conn_cnt").alias("conn_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def compute_dwell_quantiles(visits: DataFrame) -> DataFrame:
    """Compute approximate dwell time quantiles in minutes per mall, for weekdays and weekends."""
    estimates = F.percentile_approx(
        "timespan", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return visits.groupBy(
        *MALL_KEYS, day_type(day_label_to_date("part_date")).alias("part_dtype")
    ).agg(
        F.count("*").alias("visit_cnt"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def aggregate_hourly_footfall(
    connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate connections, exact distinct users and connected seconds per mall and local hour. Supports streaming.

    Streaming does not support distinct aggregates, so each connection also emits a user marker row with null times.
    After deduplication, the marker rows give the user count and the other rows give the connection count.
    """
    hour_keys = [*MALL_KEYS, "event_date", "hour"]
    connection_and_marker = F.inline(
        F.array(F.struct("startt", "endt", "dura_sec"), F.lit(None))
    )
    return (
        _with_start_hour(connections, settings)
        .select("userid", *hour_keys, connection_and_marker)
        .distinct()
        .groupBy(*hour_keys)
        .agg(
            F.count("startt").alias("conn_cnt"),
            F.count_if(F.isnull("startt")).alias("user_cnt"),
            F.sum("dura_sec").alias("dura_sec"),
        )
    )


def sessionize(connections: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Group connections into sessions per user, mall and day. A gap longer than the visit spacing ends a session."""
    return merge_session_slots(
        aggregate_session_slots(
            deduplicate_connections(connections, settings), settings
        ),
        settings,
    )


def deduplicate_connections(
    connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate connections and add their local start date. Supports streaming."""
    return _with_start_hour(
        connections.select("userid", *MALL_KEYS, "startt", "endt").distinct(), settings
    ).drop("hour")


def aggregate_session_slots(
    unique_connections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the output of ``deduplicate_connections`` into time slots as long as the session gap.

    Connections that start in the same slot always share a session, and a user has at most a few dozen slots a day.
    """
    slot = F.floor(
        F.col("startt") / (settings.visit_spacing_seconds * SECOND_MS)
    ).alias("slot")
    return unique_connections.groupBy(*VISITOR_DAY_KEYS, slot).agg(
        *_time_range_aggregates(), F.count("*").alias("conn_cnt")
    )


def merge_session_slots(slots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge the output of ``aggregate_session_slots`` into sessions.

    The input must include every slot for the users and days it covers. A slot may be split across several rows.
    """
    by_start_time = Window.partitionBy(*VISITOR_DAY_KEYS).orderBy("startt")
    latest_end = F.max("endt").over(
        by_start_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn(
            "after_pause",
            F.col("startt") - latest_end > settings.visit_spacing_seconds * SECOND_MS,
        )
        .withColumn("session", F.count_if("after_pause").over(by_start_time))
        .groupBy(*VISITOR_DAY_KEYS, "session")
        .agg(*_time_range_aggregates(), F.sum("conn_cnt").alias("conn_cnt"))
        .drop("session")
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("startt").alias("startt"), F.max("endt").alias("endt")]


def _with_start_hour(connections: DataFrame, settings: Settings) -> DataFrame:
    """Add each connection's local start date and hour from its event time, even if the record arrived late."""
    start = F.col("startt")
    offset = settings.utc_offset_hours
    event_time_cols = {
        "event_date": format_day_label(local_date(start, offset)),
        "hour": local_hour(start, offset),
    }
    return connections.withColumns(event_time_cols)
