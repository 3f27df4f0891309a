"""Data quality audits for loaded and stored tables, and the calendar used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import (
    day_label_to_date,
    format_day_label,
    day_type,
    local_midnight_millis,
    month_of,
    week_start,
)
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize


def period_calendar(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the previous day and the week and month boundaries for each day in the ``part_date`` range."""
    day = F.col("day")
    start = week_start(day, settings.first_weekday)
    dates = {
        "part_date": day,
        "pre_date": F.date_sub(day, 1),
        "start_date": start,
        "end_date": F.date_add(start, 6),
        "pre_start": F.date_sub(start, 7),
        "pre_end": F.date_sub(start, 1),
        "monday": week_start(day, 0),
        "month_start": F.trunc(day, "month"),
        "month_end": F.last_day(day),
    }
    return _build_date_spine(rows).select(
        *(format_day_label(date).alias(name) for name, date in dates.items()),
        month_of(format_day_label(start)).alias("week_month"),
        day_type(day).alias("part_dtype"),
    )


def audit_daily_traces(traces: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count users and total, duplicate, invalid and late trace rows per day. Days without data get zeros."""
    start = F.col("startt")
    end = F.col("endt")
    occurrences = F.col("count")
    midnight = local_midnight_millis(
        day_label_to_date("part_date"), settings.utc_offset_hours
    )
    user_stats = (
        traces.groupBy(*traces.columns)
        .count()
        .groupBy("part_date", "userid")
        .agg(
            F.sum(occurrences).alias("row_cnt"),
            F.sum(occurrences - 1).alias("repeat_cnt"),
            F.sum(F.when(start <= end, 0).otherwise(occurrences)).alias("bad_time_cnt"),
            F.sum(F.when(start < midnight, occurrences).otherwise(0)).alias("late_cnt"),
        )
    )
    is_valid_userid = F.length("userid") == settings.number_length
    daily_stats = materialize(
        user_stats.groupBy("part_date").agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.count("userid").alias("user_cnt"),
            F.sum("repeat_cnt").alias("repeat_cnt"),
            F.sum(F.when(is_valid_userid, 0).otherwise(F.col("row_cnt"))).alias(
                "bad_user_cnt"
            ),
            F.sum("bad_time_cnt").alias("bad_time_cnt"),
            F.sum("late_cnt").alias("late_cnt"),
        )
    )
    calendar = _build_date_spine(daily_stats).select(
        format_day_label("day").alias("part_date")
    )
    return calendar.join(daily_stats, "part_date", "left").fillna(0)


def audit_tables(
    checks: Mapping[str, tuple[DataFrame, Column]], keys: Sequence[str]
) -> DataFrame:
    """Compute the row count, distinct user count and a control total per table and partition."""
    audits = (
        df.groupBy(F.lit(table_name).alias("table_name"), *keys).agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("userid").alias("user_cnt"),
            control_total,
        )
        for table_name, (df, control_total) in checks.items()
    )
    return reduce(DataFrame.unionByName, audits)


def audit_partitions(
    table_name: str, rows: DataFrame, part: str, id_col: str, checksum_expr: Column
) -> DataFrame:
    """Compute each partition's row count, distinct ID count and control total, as a sender would report them."""
    return rows.groupBy(
        F.lit(table_name).alias("table_name"), F.col(part).alias("part")
    ).agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct(id_col).alias("id_cnt"),
        F.sum(F.zeroifnull(checksum_expr)).alias("check_sum"),
    )


def fingerprints(rows: DataFrame, part: str) -> DataFrame:
    """Compute each partition's ``row_cnt`` and ``row_sum``, a checksum of all values that ignores row order."""
    # Hash the null flags too: Spark's hash skips nulls, so it would miss a value shifted to the next column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(20,0)"
    )
    return rows.groupBy(F.col(part).alias("part")).agg(
        F.count("*").alias("row_cnt"), F.sum(row_hash).alias("row_sum")
    )


def diff_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two inventories and return each partition's status and its row count in both.

    The status is ``added``, ``removed``, ``changed``, ``unchanged`` or ``rewritten`` (same rows, different files).
    """

    def select_state(inventory: DataFrame, alias: str) -> DataFrame:
        return inventory.select(
            "table_name",
            "part",
            F.struct("file_version", "row_cnt", "row_sum").alias(alias),
        )

    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            F.expr("old.row_cnt <> new.row_cnt OR old.row_sum <> new.row_sum"),
            "changed",
        )
        .when(F.expr("old.file_version <> new.file_version"), "rewritten")
        .otherwise("unchanged")
    )
    counts = F.zeroifnull("old.row_cnt").alias("before_cnt"), F.zeroifnull(
        "new.row_cnt"
    ).alias("row_cnt")
    joined = select_state(before, "old").join(
        select_state(after, "new"), ["table_name", "part"], "full"
    )
    return joined.select("table_name", "part", status.alias("status"), *counts)


def _build_date_spine(rows: DataFrame) -> DataFrame:
    # Deduplicate the days first so the scan uses a hash aggregate; min/max on strings would require a sort.
    dates = (
        rows.select("part_date")
        .distinct()
        .select(day_label_to_date("part_date").alias("day"))
    )
    date_range = dates.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    return date_range.select(F.explode("days").alias("day"))
