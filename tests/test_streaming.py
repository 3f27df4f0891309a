"""Tests for the streaming jobs. Each job restarts from its checkpoint for every new input file."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mallscope.operators import footfall
from mallscope.sources import feeds, tables
from mallscope.sources.warehouse import Warehouse
from mallscope.streaming import jobs
from mallscope.streaming.live_table import stream_table
from tests.support import (
    ANN,
    BOB,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    to_epoch_millis,
    values,
)


@pytest.fixture
def arrive(spark, work, tmp_path):
    """Return a function that writes raw rows to a new landing file and runs a streaming job to completion."""
    work.raw.replace(
        tables.MALL_CELL_INFO,
        make_df(spark, tables.MALL_CELL_INFO, [("mall", "A"), ("mall", "B")]),
    )
    cell_matches_df = make_df(
        spark, tables.CELL_MALL_MATCH, [("A",), ("B",)], store="mall", area="center"
    )
    work.write(tables.CELL_MALL_MATCH, cell_matches_df)

    def append_and_process(job, table, *rows):
        make_df(spark, table, list(rows)).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        job(
            work, stream_table(spark, table, str(tmp_path / "landing"))
        ).awaitTermination()

    return append_and_process


def make_connection_row(start, end, cell="A", user=ANN, day="20200101", filed=None):
    times = {"startt": to_epoch_millis(start, day), "endt": to_epoch_millis(end, day)}
    return {"userid": user, "baseid": cell, "part_date": filed or day, **times}


def test_trace_lines_are_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Each file holds two synthetic lines, one of them malformed.
    for name in ("first.txt", "second.txt"):
        (landing_dir / name).write_text("20200101|||u|||1|2|3\n20200101|cut off\n")
        for query in jobs.ingest_traces(
            warehouse, feeds.stream_files(spark, str(landing_dir), files_per_batch=1)
        ):
            query.awaitTermination()
    ingested_df = warehouse.read(tables.SIGNAL_TRACE, {"part_date": ["20200101"]})
    assert values(ingested_df, "iccid1", "userid") == [("", "u")] * 2
    assert values(warehouse.read(tables.STREAM_QUARANTINE), "file_name") == [
        "first.txt",
        "second.txt",
    ]
    with pytest.raises(ValueError, match="not a batch table"):
        warehouse.replace(tables.SIGNAL_TRACE, tables.SIGNAL_TRACE.empty(spark))


def test_streaming_ingest_rejects_existing_batch_table(spark, warehouse, tmp_path):
    warehouse.replace(
        tables.SIGNAL_TRACE,
        make_df(spark, tables.SIGNAL_TRACE, [make_connection_row("10:00", "10:10")]),
    )
    with pytest.raises(ValueError, match="batch loads"):
        jobs.ingest_traces(
            warehouse, feeds.stream_files(spark, str(tmp_path), files_per_batch=1)
        )


def test_daily_stats_accumulate_across_batches_without_rewriting_other_partitions(
    work, arrive
):
    other_partition = (
        work.output.location(tables.LIVE_MALL_DAY_STATS) / "part_date=20200102"
    )
    job = jobs.mall_day_stats
    trace_table = tables.SIGNAL_TRACE
    arrive(
        job,
        trace_table,
        make_connection_row("11:00", "11:10"),
        make_connection_row("10:00", "10:01", day="20200102"),
    )
    mtimes_before = get_file_mtimes(other_partition.path)
    arrive(
        job,
        trace_table,
        make_connection_row("11:00", "11:10"),
        make_connection_row("10:00", "10:10", cell="B"),
    )
    arrive(job, trace_table, make_connection_row("11:00", "11:10", cell="elsewhere"))
    assert values(
        work.read(tables.LIVE_MALL_DAY_STATS),
        "part_date",
        "dura",
        "base_conn_cnt",
        "base_uniq_cnt",
    ) == [
        ("20200101", 70, 3, 2),
        ("20200102", 1, 1, 1),
    ]
    assert mtimes_before and get_file_mtimes(other_partition.path) == mtimes_before


def test_footfall_counts_each_connection_once_in_its_start_hour(work, arrive):
    job = jobs.mall_footfall
    trace_table = tables.SIGNAL_TRACE
    arrive(
        job,
        trace_table,
        make_connection_row("10:50", "11:10"),
        make_connection_row("10:00", "10:01", user=BOB),
    )
    arrive(
        job,
        trace_table,
        make_connection_row("10:50", "11:10", cell="B", filed="20200104"),
        make_connection_row("10:10", "10:11"),
    )
    assert values(
        work.read(tables.LIVE_MALL_FOOTFALL),
        "event_date",
        "hour",
        "conn_cnt",
        "user_cnt",
        "dura_sec",
    ) == [("20200101", 10, 3, 2, 1320)]


def test_late_arriving_connection_merges_two_sessions(work, arrive):
    job = jobs.visit_sessions
    trace_table = tables.SIGNAL_TRACE
    arrive(
        job,
        trace_table,
        make_connection_row("10:00", "10:10"),
        make_connection_row("11:00", "11:10"),
    )
    assert work.read(tables.LIVE_VISIT_SESSIONS).count() == 2
    arrive(
        job,
        trace_table,
        make_connection_row("10:30", "10:40", filed="20200103"),
        make_connection_row("10:00", "10:10"),
    )
    sessions = values(
        work.read(tables.LIVE_VISIT_SESSIONS), "startt", "endt", "conn_cnt"
    )
    assert sessions == [(to_epoch_millis("10:00"), to_epoch_millis("11:10"), 3)]


def test_batch_replay_after_crash_is_idempotent_and_upserts_null_keys(
    spark, work, arrive, monkeypatch
):
    week = {"start_date": "20200101", "end_date": "20200107"}
    work.write(
        tables.VIP_PORTRAIT, make_df(spark, tables.VIP_PORTRAIT, [(ANN,)], **week)
    )
    work.output.create(tables.TARGET_PORTRAIT)
    traffic_row = {"userid": ANN, "flow": 5, "part_date": "20200101"}
    arrive(jobs.app_usage, tables.APP_FLOW, traffic_row)

    original_overwrite = Warehouse.overwrite_partitions

    def fail_before_commit(*args):
        original_overwrite(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "overwrite_partitions", fail_before_commit)
        arrive(jobs.app_usage, tables.APP_FLOW, traffic_row)
    arrive(jobs.app_usage, tables.APP_FLOW, traffic_row, traffic_row | {"userid": BOB})
    assert values(
        work.read(tables.LIVE_APP_USAGE), "userid", "appid", "hour", "flow"
    ) == [(ANN, None, None, 15)]


def test_redelivered_message_is_deduplicated_across_batches(work, arrive):
    # This bank message is synthetic test data.
    message = (ANN, datetime(2020, 1, 1, 23, 59), "支付2.50元[测试银行]")
    arrive(jobs.sms_spend, tables.BANK_SMS, (1, *message))
    arrive(
        jobs.sms_spend,
        tables.BANK_SMS,
        (1, *message),
        (2, *message),
        (3, None, *message[1:]),
    )
    spend = values(
        work.read(tables.LIVE_SMS_SPEND), "part_date", "payment_cnt", "amount_sum"
    )
    assert spend == [("20200101", 2, Decimal("5.00"))]


def test_batches_write_only_updated_keys_and_recover_from_failure_between_slot_and_session_writes(
    spark, work, arrive, monkeypatch
):
    def fail_on_session_write(
        warehouse, table, df, original_overwrite=Warehouse.overwrite_partitions
    ):
        if table is tables.LIVE_VISIT_SESSIONS:
            raise RuntimeError("stopped")
        original_overwrite(warehouse, table, df)

    users_by_batch = [
        [f"1200000{batch:02}{user:02}" for user in range(10)] for batch in range(5)
    ]
    batches = [
        [make_connection_row("10:00", "10:10", user=user) for user in batch_users]
        for batch_users in users_by_batch
    ]
    batches[1].append(make_connection_row("11:00", "11:10", user=users_by_batch[0][0]))
    batches[3].append(make_connection_row("10:30", "10:40", user=users_by_batch[0][0]))
    for batch_index, rows in enumerate(batches):
        if batch_index == 3:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Warehouse, "overwrite_partitions", fail_on_session_write)
                arrive(jobs.visit_sessions, tables.SIGNAL_TRACE, *rows)
        else:
            arrive(jobs.visit_sessions, tables.SIGNAL_TRACE, *rows)

    written_files = get_file_mtimes(
        work.output.location(tables.LIVE_VISIT_SESSIONS).path
    )
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 50 + 2 + 1
    connections_df = make_df(
        spark, tables.TARGET_TRACES, sum(batches, []), mall="mall", area="center"
    )
    expected_df = tables.LIVE_VISIT_SESSIONS.conform(
        footfall.sessionize(connections_df)
    )
    assert_same_rows(work.read(tables.LIVE_VISIT_SESSIONS), expected_df)
    assert (
        "RocksDB"
        in (
            work.output.root / "_streams/live_visit_slots/checkpoint/offsets/0"
        ).read_text()
    )


def test_sessions_merge_partial_slot_aggregates_using_one_state_store_without_changelog(
    work, arrive
):
    job = jobs.visit_sessions
    trace_table = tables.SIGNAL_TRACE
    arrive(
        job,
        trace_table,
        make_connection_row("10:00", "10:05"),
        make_connection_row("10:35", "10:38"),
    )
    arrive(
        job,
        trace_table,
        make_connection_row("10:21", "10:22"),
        make_connection_row("10:35", "10:38"),
        make_connection_row("10:35", "10:36"),
    )
    sessions = values(
        work.read(tables.LIVE_VISIT_SESSIONS), "startt", "endt", "conn_cnt"
    )
    assert sessions == [(to_epoch_millis("10:00"), to_epoch_millis("10:38"), 4)]
    (state_dir,) = Path(
        work.output.root.path, "_streams/live_visit_slots/checkpoint/state"
    ).iterdir()
    assert list(state_dir.rglob("2.zip")) and not list(state_dir.rglob("*.changelog"))
