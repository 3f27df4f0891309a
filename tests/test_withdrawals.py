"""Tests for correcting and rolling back deliveries that overwrote existing rows. All input data is synthetic."""

import random

import pytest

from mallscope import cli
from mallscope.plans import ingest
from mallscope.plans.delivery import accept_delivery, load_delivery, withdraw_delivery
from mallscope.plans.replacements import ReplacementLog
from mallscope.sources import feeds, tables
from mallscope.sources.files import Location
from mallscope.sources.warehouse import Warehouse
from tests.support import get_file_mtimes, make_df, values
from tests.test_corrections import make_cells_df, write_landing_file

TRACES = tables.SIGNAL_TRACE
MON, TUE, WED = DAYS = "20200106", "20200107", "20200108"


def write(warehouse, user_by_day):
    rows = [{"part_date": day, "userid": user} for day, user in user_by_day.items()]
    warehouse.overwrite_partitions(TRACES, make_df(warehouse.spark, TRACES, rows))


def write_delivery(warehouse, delivery_id, user_by_day):
    with ReplacementLog(warehouse, TRACES).made_by(delivery_id, list(user_by_day)):
        write(warehouse, user_by_day)


def read_stored_traces(warehouse):
    return values(warehouse.read(TRACES), "part_date", "userid")


def make_trace_line(day, user):
    return f"{day}|||{user}|||1|2|3"


def test_correction_rolls_back_partitions_written_only_by_previous_attempt(
    work, tmp_path
):
    write(work.raw, dict.fromkeys(DAYS, "given"))
    monday_mtimes = get_file_mtimes(f"{work.raw.location(TRACES).path}/part_date={MON}")
    load_delivery(
        work,
        write_landing_file(
            tmp_path / "in",
            "trace/t.txt",
            make_trace_line(TUE, "x"),
            make_trace_line("20210108", "x"),
        ),
        delivery="7",
    )
    load_delivery(
        work,
        write_landing_file(
            tmp_path / "in",
            "trace/t.txt",
            make_trace_line(WED, "new"),
            make_trace_line(WED, "new"),
        ),
        delivery="7",
    )
    assert read_stored_traces(work.raw) == [
        (MON, "given"),
        (TUE, "given"),
        (WED, "new"),
        (WED, "new"),
    ]
    assert work.raw.periods(TRACES) == list(DAYS)
    assert monday_mtimes and monday_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_loads_without_delivery_id_or_for_single_period_preserve_other_partitions(
    spark, work, tmp_path
):
    for day in (MON, TUE):
        load_delivery(
            work,
            write_landing_file(
                tmp_path / "in", "trace/t.txt", make_trace_line(day, "daily")
            ),
        )
    assert read_stored_traces(work.raw) == [(MON, "daily"), (TUE, "daily")]
    lines_df = feeds.read_files(
        spark,
        write_landing_file(
            tmp_path / "both",
            "t.txt",
            make_trace_line(MON, "x"),
            make_trace_line(TUE, "x"),
        ),
    )
    for day in (MON, TUE):
        ingest.load_dated_feed(work.raw, feeds.TRACE, lines_df, day, "7")
    assert read_stored_traces(work.raw) == [(MON, "x"), (TUE, "x")]


def test_random_delivery_history_matches_loading_only_latest_attempts(warehouse):
    rng = random.Random(5)
    baseline = {MON: "given", TUE: "given"}
    latest_attempts = {}
    write(warehouse, baseline)
    history = [
        (rng.choice("abc"), rng.sample(DAYS, rng.randint(1, 3))) for _ in range(7)
    ]
    for step, (delivery_id, days) in enumerate(
        history + [(delivery_id, []) for delivery_id in "bac"]
    ):
        latest_attempts.pop(delivery_id, None)
        latest_attempts[delivery_id] = dict.fromkeys(days, f"user{step // 2}")
        write_delivery(warehouse, delivery_id, latest_attempts[delivery_id])
        expected = {
            day: user
            for user_by_day in (baseline, *latest_attempts.values())
            for day, user in user_by_day.items()
        }
        assert read_stored_traces(warehouse) == sorted(expected.items())


def test_withdrawal_skips_externally_modified_partition_but_rolls_back_identical_rewrite(
    warehouse,
):
    write(warehouse, {MON: "given", TUE: "given"})
    write_delivery(warehouse, "7", {MON: "x", TUE: "x"})
    write(warehouse, {MON: "mended", TUE: "x"})
    write_delivery(warehouse, "7", {})
    assert read_stored_traces(warehouse) == [(MON, "mended"), (TUE, "given")]


@pytest.mark.parametrize("notes_written", range(3))
def test_correction_interrupted_at_any_log_write_can_be_withdrawn(
    warehouse, monkeypatch, notes_written
):
    write(warehouse, dict.fromkeys(DAYS, "given"))
    write_delivery(warehouse, "7", {MON: "x", TUE: "x"})
    allowed_writes = iter(range(notes_written))
    original_replace_text = Location.replace_text

    def fail_after_allowed_writes(self, text):
        if next(allowed_writes, None) is None:
            raise RuntimeError("stopped")
        original_replace_text(self, text)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Location, "replace_text", fail_after_allowed_writes)
        write_delivery(warehouse, "7", {TUE: "y", WED: "y"})
    write_delivery(warehouse, "7", {})
    assert read_stored_traces(warehouse) == [(day, "given") for day in DAYS]


def test_delivery_with_all_feed_types_can_be_withdrawn_and_reloaded(
    spark, tmp_path, namespace
):
    raw = Warehouse(spark, f"{tmp_path}/raw", {TRACES.name: f"{namespace}.traces"})
    write(raw, {MON: "given"})
    raw.replace(tables.MALL_CELL_INFO, make_cells_df(spark, "A"))
    raw.replace(
        tables.RESIDENCE, make_df(spark, tables.RESIDENCE, [("old", 1.0, 2.0, 3)] * 2)
    )
    write_landing_file(
        tmp_path / "in",
        "trace/t.txt",
        make_trace_line(MON, "x"),
        make_trace_line(TUE, "x"),
        "junk",
    )
    write_landing_file(tmp_path / "in", "mall_cells/c.csv", "B,1,2")
    write_landing_file(tmp_path / "in", "residence/r.txt", "new|1.5|2.5|9")
    landing_dir = write_landing_file(tmp_path / "in", "weather/w.txt", "rain")

    def run_load_command(command):
        cli.main(
            f"--raw {tmp_path}/raw load {command} --delivery 7 --table trace {namespace}.traces".split()
        )

    run_load_command(f"delivery --folder {landing_dir}")
    assert values(raw.read(tables.RESIDENCE), "userid") == ["new"]
    run_load_command("withdraw-delivery")
    assert read_stored_traces(raw) == [(MON, "given")] and values(
        raw.read(tables.MALL_CELL_INFO), "baseid"
    ) == ["A"]
    assert values(raw.read(tables.RESIDENCE), "userid") == ["old", "old"]
    assert values(raw.read(tables.RESIDENCE_SUMMARY), "days", "row_cnt") == [
        (None, 2),
        (3, 2),
    ]
    assert (
        raw.read(tables.QUARANTINE).isEmpty() and raw.read(tables.LOAD_RECORD).isEmpty()
    )
    run_load_command(f"delivery --folder {landing_dir} --only trace")
    assert read_stored_traces(raw) == [(MON, "x"), (TUE, "x")]


def test_accept_delivery_returns_obsolete_backup_paths_and_blocks_withdrawal(
    spark, work, tmp_path
):
    write(work.raw, {MON: "given", TUE: "needed"})
    write_delivery(work.raw, "earlier", {MON: "earlier", TUE: "earlier"})
    load_delivery(
        work,
        write_landing_file(tmp_path / "in", "trace/t.txt", make_trace_line(MON, "x")),
        delivery="7",
    )
    assert values(spark.read.parquet(*accept_delivery(work, "7")), "userid") == [
        "earlier",
        "given",
    ]
    for delivery_id, expected_error in (("7", "final"), ("8", "nothing is loaded")):
        with pytest.raises(ValueError, match=expected_error):
            withdraw_delivery(work, delivery_id)
    write_delivery(work.raw, "earlier", {})
    assert (
        read_stored_traces(work.raw) == [(MON, "x"), (TUE, "needed")]
        and work.read(tables.LOAD_RECORD).count() == 1
    )
