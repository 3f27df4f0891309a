"""Prospect visits to any mall in the main districts, reconstructed from cell connections.

Raw connections are only filtered, joined to lookup tables and aggregated. Window functions and list aggregations
run afterwards, when even the most active number has at most one row per mall and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mallscope.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    format_time_of_day,
    day_label_to_date,
    parse_time_of_day,
    second_of_day,
)
from mallscope.functions.numbers import integer_divide
from mallscope.functions.opening import is_open
from mallscope.operators.cohorts import USER_WEEK_KEYS
from mallscope.operators.joins import LookupTable
from mallscope.periods import Periods
from mallscope.settings import DEFAULTS, DISTRICTS, Settings

USER_DAY_KEYS = ["userid", "part_date"]
AREA_COUNT_COLUMNS = {area: f"area_{area}_cnt" for area in DISTRICTS}


def tag_connections(
    traces: DataFrame, cell_match: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep valid connections within opening hours and add their cell's mall and district. Supports streaming."""
    min_seconds, max_seconds = settings.connection_seconds
    duration_ms = F.try_subtract("endt", "startt")
    open_at_start, open_at_end = (
        is_open(
            second_of_day(time_col, settings.utc_offset_hours),
            F.col("part_date"),
            F.col("mall"),
            settings,
        )
        for time_col in ("startt", "endt")
    )
    valid_connections = traces.select(
        "userid", "baseid", "startt", "endt", "level", "part_date"
    ).filter(
        duration_ms.between(min_seconds * SECOND_MS, max_seconds * SECOND_MS)
        & (F.length("userid") == settings.number_length)
    )
    cell_lookup = LookupTable(
        cell_match.selectExpr("baseid", "store AS mall", "area").distinct(), ["baseid"]
    )
    duration_sec = integer_divide(duration_ms, SECOND_MS).alias("dura_sec")
    tagged = cell_lookup.join(valid_connections).filter(open_at_start & open_at_end)
    return tagged.select(
        "userid", duration_sec, "mall", "area", "startt", "endt", "level", "part_date"
    )


def rebuild_visits(
    connections: DataFrame, settings: Settings = DEFAULTS, arranged: bool = False
) -> DataFrame:
    """Aggregate connections into one visit per user, mall and day, filtering on duration and overlap.

    A phone can connect to the cells of neighbouring malls, so a visit is dropped if the next one starts
    shortly after it starts or is contained in it, even if that next visit is also dropped.
    Set ``arranged`` if the connections are already partitioned by user and day, to avoid another shuffle.
    """
    min_minutes, max_minutes = settings.visit_minutes
    start, end, connected_sec, connection_count = map(
        F.col, ("startt", "endt", "connected_sec", "connections")
    )
    candidates = (
        connections.distinct()
        .groupBy("userid", "part_date", "mall", "area")
        .agg(
            F.min("startt").alias("startt"),
            F.max("endt").alias("endt"),
            F.sum("dura_sec").alias("connected_sec"),
            F.count("*").alias("connections"),
            F.min("level").alias("level"),
        )
        .filter((end - start).between(min_minutes * MINUTE_MS, max_minutes * MINUTE_MS))
        .filter(connected_sec > settings.visit_connected_seconds_above)
    )
    day_window = Window.partitionBy("userid", "part_date").orderBy(
        "startt", "endt", "mall", "area"
    )
    next_starts_soon = (
        F.lead(start).over(day_window) - start
        < settings.visit_spacing_seconds * SECOND_MS
    )
    overlaps_next = (
        next_starts_soon | (F.lead(end).over(day_window) < end)
    ).eqNullSafe(True)
    if not arranged:
        # Partition by user only, so daily and weekly summaries in the same query plan can reuse the shuffle.
        candidates = candidates.repartition("userid")
    return (
        candidates.withColumn("overlapping", overlaps_next)
        .filter(~F.col("overlapping"))
        .select(
            "userid",
            "mall",
            integer_divide(end - start, MINUTE_MS).alias("timespan"),
            integer_divide(connected_sec, 60).alias("dura_sum_min"),
            integer_divide(connected_sec, connection_count * 60).alias("dura_avg_min"),
            integer_divide(connected_sec, connection_count).alias("dura_avg_sec"),
            format_time_of_day(second_of_day(start, settings.utc_offset_hours)).alias(
                "enter"
            ),
            format_time_of_day(second_of_day(end, settings.utc_offset_hours)).alias(
                "leave"
            ),
            "area",
            "level",
            "part_date",
        )
    )


def build_blacklist(
    visits: DataFrame, periods: Periods, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users who exceed a period's visit limit at one mall and are therefore likely staff or residents."""
    return (
        periods.assign(visits)
        .groupBy("userid", "mall", "start_date", "end_date")
        .agg(F.count("*").alias("visit_cnt"), F.min("part_date").alias("min_date"))
        .filter(F.col("visit_cnt") > periods.visit_limit(settings.weekly_visit_limit))
    )


def summarise_daily_visits(
    visits: DataFrame,
    periods: Periods,
    previous_blacklists: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate visits per user and day, excluding malls where the user is blacklisted as of that period.

    The blacklist rule is evaluated inline for ``periods``, which avoids a second pass and a join.
    """
    if previous_blacklists is not None:
        visits = visits.join(previous_blacklists, ["userid", "mall"], "left_anti")
    user_mall_window = Window.partitionBy("userid", "mall").orderBy("period")
    exceeds_limit = F.count("*").over(
        user_mall_window.rangeBetween(0, 0)
    ) > periods.visit_limit(settings.weekly_visit_limit)
    shopping_visits = (
        visits.repartition("userid")
        .withColumn("period", periods.number(day_label_to_date("part_date")))
        .withColumn("too_often", exceeds_limit)
        .withColumn("blacklisted", F.max("too_often").over(user_mall_window))
        .filter("NOT blacklisted")
    )
    day_window = _unbounded_window(USER_DAY_KEYS)
    daily_visits = _aggregate_over_window(
        shopping_visits,
        USER_DAY_KEYS,
        start_time=F.min("enter").over(day_window),
        end_time=F.max("leave").over(day_window),
        timespan_avg=_truncated_mean("timespan", day_window),
        dura_sum_sum=F.sum("dura_sum_min").over(day_window),
        dura_sum_avg=_truncated_mean("dura_sum_min", day_window),
        mall_cnt=F.count("*").over(day_window),
        mall_list=F.sort_array(F.collect_list("mall").over(day_window)),
        **{
            column: F.count_if(F.col("area") == area).over(day_window)
            for area, column in AREA_COUNT_COLUMNS.items()
        },
        level=F.min("level").over(day_window),
    )
    elapsed_sec = parse_time_of_day("end_time") - parse_time_of_day("start_time")
    return daily_visits.withColumn("timespan_total", integer_divide(elapsed_sec, 60))


def summarise_period_visits(daily_visits: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate visits per user and period, with ``mall_list`` as a map from mall to visit count."""
    week_window = _unbounded_window(USER_WEEK_KEYS)
    totals = _aggregate_over_window(
        periods.assign(daily_visits),
        USER_WEEK_KEYS,
        visit_cnt=F.count("*").over(week_window),
        start_min=F.min("start_time").over(week_window),
        end_max=F.max("end_time").over(week_window),
        timespan_day_avg=_truncated_mean("timespan_total", week_window),
        timespan_mall_avg=_truncated_mean("timespan_avg", week_window),
        dura_day_avg=_truncated_mean("dura_sum_sum", week_window),
        dura_mall_avg=integer_divide(
            F.sum("dura_sum_sum").over(week_window), F.sum("mall_cnt").over(week_window)
        ),
        mall_cnt=F.sum("mall_cnt").over(week_window),
        mall_list=F.sort_array(
            F.flatten(F.collect_list("mall_list").over(week_window))
        ),
        **{
            column: F.sum(column).over(week_window)
            for column in AREA_COUNT_COLUMNS.values()
        },
    )
    return totals.withColumn("mall_list", _count_occurrences(F.col("mall_list")))


def get_top_mall(weekly_visits: DataFrame) -> DataFrame:
    """Return each user's most visited mall per period and its share of their visits, breaking ties by mall name."""
    max_visits = F.array_max(F.map_values("mall_list"))
    top_malls = F.map_filter(
        "mall_list", lambda _, visit_count: visit_count == max_visits
    )
    return weekly_visits.select(
        "userid",
        "start_date",
        F.array_min(F.map_keys(top_malls)).alias("mall"),
        max_visits.alias("visit_cnt"),
        F.size("mall_list").cast("long").alias("distinct_malls"),
        F.try_divide(max_visits, "mall_cnt").alias("visit_share"),
    )


def _unbounded_window(keys: list[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("part_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _aggregate_over_window(
    df: DataFrame, keys: list[str], **agg_exprs: Column
) -> DataFrame:
    """Return one row per group, with aggregates computed over ``_unbounded_window``. Intended for small groups.

    This takes one sort and one pass; a groupBy with collect_list takes two of each and serialises the partial lists.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("part_date"))
        .alias("place")
    )
    aggregated = df.select(
        *keys, *(expr.alias(name) for name, expr in agg_exprs.items()), row_number
    )
    return aggregated.filter("place = 1").drop("place")


def _truncated_mean(column: str, window: WindowSpec) -> Column:
    return integer_divide(F.sum(column).over(window), F.count(column).over(window))


def _count_occurrences(names: Column) -> Column:
    distinct_names = F.array_distinct(names)
    counts = F.transform(
        distinct_names,
        lambda name: (F.size(names) - F.size(F.array_remove(names, name))).cast("long"),
    )
    return F.map_from_arrays(distinct_names, counts)
