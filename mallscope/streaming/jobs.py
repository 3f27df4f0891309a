"""Streaming jobs that reuse the batch operators so streaming and batch results match.

Each job takes a streaming DataFrame and returns the started query. Without a trigger ``interval``, such as
``"5 minutes"``, it processes all available data and stops; restarting resumes from its checkpoint.
Cell lookup tables and user portraits are read at job startup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mallscope.operators import apps, footfall, spending, stays, visits
from mallscope.plans.workspace import Workspace
from mallscope.sources import feeds, tables
from mallscope.sources.scratch import freeing_snapshots, materialize
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import Warehouse
from mallscope.streaming.live_table import (
    start_table_sink,
    start,
    get_checkpoint_dir,
    upsert,
)


def ingest_traces(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines from incoming trace files to the trace table and quarantine invalid ones.

    The file sink's commit log provides exactly-once semantics. It would also hide rows written by batch
    jobs, so this stream must be the table's only writer.
    """
    if warehouse.location(
        tables.SIGNAL_TRACE
    ).any_content() and not warehouse.is_streamed(tables.SIGNAL_TRACE):
        raise ValueError(
            f"the trace table in {warehouse.root.path} is filled by batch loads"
        )

    def start_file_sink(df: DataFrame, table: Table) -> StreamingQuery:
        writer = (
            table.conform(df)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_by)
        )
        writer = writer.option("path", warehouse.location(table).path)
        return start(writer, get_checkpoint_dir(warehouse, table.name), interval)

    parsed_df = feeds.TRACE.parse(lines)
    return [
        start_file_sink(parsed_df.filter("problem IS NULL"), tables.SIGNAL_TRACE),
        start_file_sink(
            parsed_df.filter("problem IS NOT NULL"), tables.STREAM_QUARANTINE
        ),
    ]


def mall_day_stats(
    work: Workspace, traces: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily stay statistics per user for the mapped malls."""
    connections_df = stays.match_mall_connections(
        traces, work.read(tables.MALL_CELL_INFO)
    )
    stats_df = stays.compute_streaming_daily_stats(connections_df, work.settings)
    return start_table_sink(work.output, tables.LIVE_MALL_DAY_STATS, stats_df, interval)


def mall_footfall(
    work: Workspace, traces: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly visitor counts per mall."""
    connections_df = visits.tag_connections(
        traces, work.read(tables.CELL_MALL_MATCH), work.settings
    )
    hourly_df = footfall.aggregate_hourly_footfall(connections_df, work.settings)
    return start_table_sink(work.output, tables.LIVE_MALL_FOOTFALL, hourly_df, interval)


def visit_sessions(
    work: Workspace, traces: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain mall visit sessions per user. A late-arriving connection may merge two sessions.

    Connections are deduplicated using streaming state, and each micro-batch stores aggregates per short time slot.
    Malls close overnight, so sessions never span days and can be recomputed independently for each user and day
    with new connections.
    """

    def write_batch(
        warehouse: Warehouse, slots_table: Table, batch_df: DataFrame, batch_id: int
    ) -> None:
        with freeing_snapshots():
            batch_df, join_keys = materialize(batch_df), ["userid", "event_date"]
            slot_totals_df = footfall.aggregate_session_slots(
                batch_df.repartitionByRange("event_date", "userid"), work.settings
            )
            warehouse.overwrite_partitions(
                slots_table, slot_totals_df.withColumn("batch", F.lit(batch_id))
            )
            days = [
                day for (day,) in batch_df.select("event_date").distinct().collect()
            ]
            affected_slots_df = warehouse.read(slots_table, {"event_date": days}).join(
                batch_df, join_keys, "left_semi"
            )
            upsert(
                warehouse,
                tables.LIVE_VISIT_SESSIONS,
                footfall.merge_session_slots(affected_slots_df, work.settings),
                batch_id,
            )

    work.output.create(tables.LIVE_VISIT_SESSIONS)
    connections_df = visits.tag_connections(
        traces, work.read(tables.CELL_MALL_MATCH), work.settings
    )
    deduplicated_df = footfall.deduplicate_connections(connections_df, work.settings)
    return start_table_sink(
        work.output, tables.LIVE_VISIT_SLOTS, deduplicated_df, interval, write_batch
    )


def app_usage(
    work: Workspace, traffic: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly app traffic for core customers and prospects."""
    memberships_df = apps.build_cohort_memberships(work.weekly_cohorts())
    return start_table_sink(
        work.output,
        tables.LIVE_APP_USAGE,
        apps.aggregate_hourly_usage(traffic, memberships_df),
        interval,
    )


def sms_spend(
    work: Workspace, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily card spending per user. Duplicate messages are dropped no matter how late they arrive."""
    spend_df = spending.aggregate_daily_spend(spending.extract_payments(messages))
    return start_table_sink(work.output, tables.LIVE_SMS_SPEND, spend_df, interval)
