"""Tests that pipeline runs resume after a failure, skip completed periods, and match the SQL results."""

import pytest

from mallscope.periods import Days, Months
from mallscope.plans import ingest, runs
from mallscope.plans.history import HistoryWorkspace
from mallscope.plans.progress import ProgressTracker
from mallscope.plans.workspace import Workspace
from mallscope.queries.sql import build_sql_statement
from mallscope.sources import feeds, tables
from tests.support import (
    ANN,
    BOB,
    CAT,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    to_epoch_millis,
    fetch_sql_rows,
    values,
)

ALL_DAYS = Days.parse("20200101", "20200211")


class SimulatedFailure(Exception):
    pass


def raise_simulated_failure(*_):
    raise SimulatedFailure


@pytest.fixture
def sample_work(spark, sample_dir, tmp_path):
    return Workspace(spark, sample_dir, str(tmp_path))


def test_periods_downstream_of_incomplete_period_are_reprocessed(work):
    tracker = ProgressTracker(work, "step")
    tracker.finish("abe")
    assert tracker.begin("abcdef") == ["c", "d", "f"]
    assert tracker.begin_in_order("abcdef", per_step=3) == [["c", "d", "e"], ["f"]]
    tracker.finish("cd")
    assert tracker.begin_in_order("abcdef", per_step=3) == [["e", "f"]]


def test_named_rerun_reprocesses_each_step_once(work):
    default_tracker = ProgressTracker(work, "step")
    rerun_tracker = ProgressTracker(work, "step", rerun="fix")
    default_tracker.finish("abc")
    assert rerun_tracker.begin("ab") == ["a", "b"]
    rerun_tracker.finish("a")
    assert default_tracker.begin("abc") == ["b"]
    assert rerun_tracker.begin("abc") == ["b", "c"]


def test_month_without_input_data_stays_pending(sample_work):
    runs.call_circles(sample_work, Months.of(["202002", "202003"]))
    assert ProgressTracker(sample_work, tables.CALL_CIRCLE.name).begin(
        ["202002", "202003"]
    ) == ["202003"]


def test_monthly_rerun_overwrites_only_its_own_partition(
    sample_work, sample_db, tmp_path
):
    runs.call_circles(sample_work, Months.of(["202001", "202002"]))
    mtimes_before = get_file_mtimes(tmp_path)
    runs.call_circles(sample_work, Months.of(["202002"]), rerun="again")
    assert mtimes_before.keys() & get_file_mtimes(tmp_path).keys() == {
        file for file in mtimes_before if "=202001" in str(file)
    }
    assert_same_rows(
        sample_work.read(tables.CALL_CIRCLE),
        fetch_sql_rows(sample_db, build_sql_statement("call_circle")),
    )


def test_redelivery_updates_later_loyalty_without_rewriting_earlier_weeks(spark, work):
    def make_trace_lines_df(*visits):
        rows = [
            (
                "trace.txt",
                f"{day}|||{user}|{cell}||{to_epoch_millis('10:00', day)}|{to_epoch_millis(end_time, day)}|1",
            )
            for day, user, end_time in visits
            for cell in "AB"
        ]
        return make_df(spark, "file_name string, line string", rows)

    def recompute_portrait():
        return HistoryWorkspace(spark, work.raw.root.path).read(tables.VIP_PORTRAIT)

    work.raw.replace(
        tables.MALL_CELL_INFO,
        make_df(spark, tables.MALL_CELL_INFO, [("outlets", "A"), ("outlets", "B")]),
    )
    visits = [
        ("20200101", ANN, "11:00"),
        ("20200101", BOB, "12:00"),
        ("20200108", CAT, "13:00"),
    ]
    ingest.load_dated_feed(
        work.raw, feeds.TRACE, make_trace_lines_df(*visits, ("20200109", ANN, "11:00"))
    )
    runs.run_core_pipeline(
        work, Days.parse("20200101", "20200114").weeks(first_weekday=2)
    )
    assert CAT in values(work.read(tables.VIP_PORTRAIT), "userid")
    first_week_mtimes = {
        entry
        for entry in get_file_mtimes(work.output.root.path).items()
        if "=20200101" in str(entry[0])
    }

    for _ in range(2):
        runs.refresh_core_portrait(
            work,
            make_trace_lines_df(("20200108", BOB, "13:00"), ("20200122", ANN, "11:00")),
        )
        assert first_week_mtimes <= get_file_mtimes(work.output.root.path).items()
        assert CAT not in values(work.read(tables.VIP_PORTRAIT), "userid")
        assert_same_rows(work.read(tables.VIP_PORTRAIT), recompute_portrait())

    weekly_tracker = ProgressTracker(work, runs.WEEKLY_STEP)
    weekly_tracker.finish(["20200101", "20200205"])
    runs.refresh_core_portrait(work, make_trace_lines_df(("20200206", ANN, "11:00")))
    assert weekly_tracker.begin(["20200101", "20200205"]) == ["20200205"]
    assert "20200129" in values(work.read(tables.VIP_PORTRAIT), "start_date")
    assert_same_rows(work.read(tables.VIP_PORTRAIT), recompute_portrait())
