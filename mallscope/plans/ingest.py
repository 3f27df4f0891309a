"""Jobs that ingest and export raw data.

Loaders take ``lines``, a DataFrame of ``file_name`` and ``line``, and a ``delivery`` ID. Invalid lines are
quarantined under that ID, replacing those from any previous attempt. The ID defaults to a hash of the file names.

A ``reversible`` load with an explicit ID backs up the rows it overwrites (see ``replacements``). Reloading with that
ID restores data that only the previous attempt overwrote, so reloading with empty input rolls the load back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.parsing import parse_compact_date
from mallscope.periods import Days, parse_day, parse_month
from mallscope.plans.replacements import WHOLE_TABLE, ReplacementLog
from mallscope.plans.workspace import build_partition_scope
from mallscope.session import run_concurrently
from mallscope.sources import exports, feeds, tables
from mallscope.sources.appends import DeliveryLog
from mallscope.sources.feeds import Feed
from mallscope.sources.files import Location
from mallscope.sources.manifest import digest
from mallscope.sources.scope import apply_partition_filter
from mallscope.sources.scratch import materialize
from mallscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load summary: valid and invalid line counts, overwritten periods and per-file counts."""

    good_lines: int
    bad_lines: int
    periods: list[str]
    files: DataFrame | None = field(default=None, compare=False, repr=False)


def load_dated_feed(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    period: str | None = None,
    delivery: str | None = None,
    reversible: bool = True,
) -> LoadReport:
    """Load one day or month, or all delivered periods, overwriting each partition with its valid lines.

    Partitions with no valid lines are left unchanged. If ``period`` is given, its lines are read from all
    files and lines from other periods are skipped. An out-of-period line is quarantined instead if its
    file name contains the requested period.
    """
    parsed = feed.parse(lines)
    if period:
        (parse_day if feed.fields[feed.period_field] == feeds.DAY else parse_month)(
            period
        )
        is_other_period = (F.col(feed.period_field) != period).eqNullSafe(True)
        parsed = parsed.filter(~is_other_period | F.col("file_name").contains(period))
        parsed = parsed.withColumn(
            "problem",
            F.coalesce("problem", F.when(is_other_period, f"not dated {period}")),
        )
    store = partial(warehouse.overwrite_partitions, feed.table)
    return _load(warehouse, feed, parsed, store, delivery, reversible, period or None)


def load_app_flow_as_month(
    warehouse: Warehouse,
    lines: DataFrame,
    month: str,
    delivery: str | None = None,
    reversible: bool = True,
) -> LoadReport:
    """Load another month's app traffic as substitute data, remapping each date to the same day of ``month``."""
    parse_month(month)
    date_error = F.when(
        parse_compact_date(F.col("part_date")).isNull(), f"no such day in {month}"
    )
    parsed = (
        feeds.APP_FLOW.parse(lines)
        .withColumn("part_date", F.concat(F.lit(month), F.substring("part_date", 7, 2)))
        .withColumn("problem", F.coalesce("problem", date_error))
    )
    store = partial(warehouse.overwrite_partitions, tables.APP_FLOW)
    return _load(warehouse, feeds.APP_FLOW, parsed, store, delivery, reversible)


def load_residence(
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: str | None = None,
    reversible: bool = True,
) -> LoadReport:
    """Overwrite the residence table and its summary of row and user counts by number of days observed.

    The summary row with null ``days`` is the grand total.
    """
    feed = feeds.RESIDENCE
    report = _load(
        warehouse,
        feed,
        feed.parse(lines),
        partial(warehouse.replace, feed.table),
        delivery,
        reversible,
    )
    by_days = warehouse.read(feed.table).rollup("days")
    summary = by_days.agg(
        F.count("*").alias("row_cnt"), F.count_distinct("userid").alias("user_cnt")
    )
    warehouse.replace(tables.RESIDENCE_SUMMARY, summary)
    return report


def load_cell_register(
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: str | None = None,
    reversible: bool = True,
) -> LoadReport:
    """Overwrite the cell table with the register's deduplicated cell, position and city records."""
    feed = feeds.CELL_REGISTER

    def store(df: DataFrame) -> None:
        warehouse.replace(feed.table, df.distinct())

    return _load(warehouse, feed, feed.parse(lines), store, delivery, reversible)


def load_mall_list(
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: str | None = None,
    reversible: bool = True,
) -> LoadReport:
    """Overwrite the manually curated mall list."""
    feed = feeds.MALL_LIST
    return _load(
        warehouse,
        feed,
        feed.parse(lines),
        partial(warehouse.replace, feed.table),
        delivery,
        reversible,
    )


def load_places(warehouse: Warehouse, path: str) -> None:
    """Overwrite the points-of-interest table from standard headerless CSV files. Malformed values become null."""
    places = warehouse.spark.read.csv(path, schema=tables.POI.ddl, escape='"')
    warehouse.replace(tables.POI, places)


def append_mall_cells(
    warehouse: Warehouse, lines: DataFrame, mall: str, delivery: str | None = None
) -> LoadReport:
    """Append cells measured at a mall to the cell mapping. Downstream jobs ignore duplicates.

    With a ``delivery`` ID, cells previously added under that ID are replaced, even if the new input is empty.
    """
    feed = feeds.MALL_CELLS

    def store(df: DataFrame) -> None:
        if delivery is None:
            warehouse.append(feed.table, df)
        else:
            DeliveryLog(warehouse, feed.table).replace(delivery, df)

    report = _load(
        warehouse,
        feed,
        feed.parse(lines).withColumn("mall", F.lit(mall)),
        store,
        delivery,
    )
    if delivery is not None and not report.good_lines:
        withdraw_mall_cells(warehouse, delivery)
    return report


def withdraw_mall_cells(warehouse: Warehouse, delivery: str) -> None:
    """Delete the cell mappings added by a delivery."""
    DeliveryLog(warehouse, tables.MALL_CELL_INFO).replace(
        delivery, tables.MALL_CELL_INFO.empty(warehouse.spark)
    )


def delivered_mall_cells(warehouse: Warehouse) -> DataFrame:
    """Return the cell mappings that were added under a delivery ID, along with that ID."""
    return DeliveryLog(warehouse, tables.MALL_CELL_INFO).ledger()


def reject_unknown_feed(
    warehouse: Warehouse, name: str, lines: DataFrame, delivery: str
) -> LoadReport:
    """Quarantine all lines of a feed that has no target table."""
    _quarantine(
        warehouse, lines.withColumn("problem", F.lit("unknown feed")), name, delivery
    )
    rejected = warehouse.read(
        tables.QUARANTINE, {"feed": [name], "delivery": [delivery]}
    )
    return LoadReport(0, rejected.count(), [], _count_lines_per_file(rejected))


def consolidate_trace_days(
    warehouse: Warehouse, path_pattern: str, days: Days
) -> list[str]:
    """Consolidate daily trace tables into the main trace table, and return the dates with no source table.

    ``path_pattern`` uses ``{day}`` as the date placeholder. All days are read in one scan and
    written without a shuffle. Only the partitions for the days found are overwritten.
    """
    paths = {day: path_pattern.replace("{day}", day) for day in days.labels}
    existing_paths = {
        day: path
        for day, path in paths.items()
        if Location(warehouse.spark, path).exists()
    }
    missing_days = [day for day in paths if day not in existing_paths]
    if missing_days:
        log.warning("no one-day trace table for %s", ", ".join(missing_days))
    warehouse.create(tables.SIGNAL_TRACE)
    if existing_paths:
        daily_schema = tables.SIGNAL_TRACE.ddl.replace("part_date", "day")
        df = warehouse.spark.read.schema(daily_schema).parquet(*existing_paths.values())
        warehouse.replace(
            tables.SIGNAL_TRACE,
            df.withColumnRenamed("day", "part_date"),
            Days.of(existing_paths).scope,
        )
    return missing_days


def export_trace_text(
    warehouse: Warehouse, folder: str, days: Days | None = None
) -> DataFrame:
    """Export traces as delimited text in the source feed's format, overwriting each day's folder.

    Reads the exported days back as a typed DataFrame, logs its row count and returns it.
    """
    exports.write_text(
        warehouse.read(tables.SIGNAL_TRACE, build_partition_scope(days)),
        feeds.TRACE,
        folder,
    )
    exported = apply_partition_filter(
        external_traces(warehouse, [folder]), build_partition_scope(days)
    )
    log.info("%s traces read back from %s", exported.count(), folder)
    return exported


def external_traces(warehouse: Warehouse, text_folders: Sequence[str]) -> DataFrame:
    """Read exported or delivered trace files in place as one typed DataFrame, without dropping any lines."""
    return exports.read_text_table(warehouse.spark, feeds.TRACE, *text_folders)


def _load(
    warehouse: Warehouse,
    feed: Feed,
    parsed: DataFrame,
    store: Callable[[DataFrame], None],
    delivery: str | None,
    reversible: bool = False,
    only: str | None = None,
) -> LoadReport:
    """Quarantine invalid lines and write any valid ones. If ``only`` names a period, no other period is restored.

    The input is read, parsed into typed columns and materialized once. This keeps the table, quarantine and report
    consistent even if a source file is replaced during the load.
    """
    is_valid = F.col("problem").isNull()
    df = materialize(parsed.withColumn("line", F.when(~is_valid, F.col("line"))))
    period = (
        F.col(feed.period_field) if feed.period_field else F.lit(None).cast("string")
    )
    file_stats = _count_lines_per_file(
        df, F.sort_array(F.collect_set(F.when(is_valid, period))).alias("periods")
    )
    valid_count, invalid_count, periods, file_names_hash = file_stats.agg(
        F.zeroifnull(F.sum("good_cnt")),
        F.zeroifnull(F.sum("bad_cnt")),
        F.array_distinct(F.flatten(F.collect_set("periods"))),
        F.bit_xor(F.xxhash64("file_name")),
    ).first()
    report = LoadReport(
        valid_count, invalid_count, sorted(periods), file_stats.drop("periods")
    )

    def write_valid_lines() -> None:
        if valid_count:
            store(feed.table.conform(df.filter(is_valid)))
            log.info("loaded %s: %s", feed.name, report)
        else:
            warehouse.create(feed.table)
            log.warning(
                "%s has no good line, so %s gets no rows: %s",
                feed.name,
                feed.table.name,
                report,
            )

    def quarantine_invalid_lines() -> None:
        _quarantine(
            warehouse,
            df.filter(~is_valid),
            feed.name,
            digest(file_names_hash) if delivery is None else delivery,
        )

    backup_context = nullcontext()
    if reversible and delivery is not None:
        partitions = (
            report.periods
            if feed.table.partition_by or not valid_count
            else [WHOLE_TABLE]
        )
        backup_context = ReplacementLog(warehouse, feed.table).made_by(
            delivery, partitions, only
        )
    with backup_context:
        run_concurrently(warehouse.spark, write_valid_lines, quarantine_invalid_lines)
    return report


def _count_lines_per_file(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    total = F.count("*")
    invalid_count = F.count("problem")
    counts = (
        total.alias("line_cnt"),
        (total - invalid_count).alias("good_cnt"),
        invalid_count.alias("bad_cnt"),
    )
    return lines.groupBy("file_name").agg(*counts, *extra_aggs)


def _quarantine(
    warehouse: Warehouse, rejected: DataFrame, feed: str, delivery: str
) -> None:
    quarantine_df = rejected.withColumns(
        {"feed": F.lit(feed), "delivery": F.lit(delivery)}
    )
    warehouse.replace(
        tables.QUARANTINE, quarantine_df, {"feed": [feed], "delivery": [delivery]}
    )
