"""Tests that the pending work plan exactly matches the next weekly run and has no side effects."""

from pathlib import Path

from mallscope.periods import Days
from mallscope.plans import runs
from mallscope.plans.progress import ProgressTracker
from mallscope.plans.workspace import Workspace
from mallscope.settings import Settings
from mallscope.sources import tables
from mallscope.sources.warehouse import Warehouse
from tests.support import ANN, make_df, values


def get_output_mtimes(work):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(work.output.root.path).rglob("[!.]*")
        if file.is_file()
    }


def get_pending_plan(work):
    before = get_output_mtimes(work)
    plan = {
        (row.step, row.period): (row.reason, row.trace_cnt)
        for row in runs.pending_work(work).collect()
    }
    assert get_output_mtimes(work) == before
    return plan


def run_and_get_progress_markers(work, days):
    before = get_output_mtimes(work)
    runs.weekly_portraits(work, days, weeks_per_step=3)
    modified_files = (
        file for file, _ in get_output_mtimes(work).items() - before.items()
    )
    return {
        (file.parent.name, file.name)
        for file in modified_files
        if file.parent.parent.name == "_progress"
    }


def test_tracker_reports_reason_for_each_pending_period(work):
    versions = dict.fromkeys("1234", "old")
    independent = ProgressTracker(work, "single", inputs=versions.get)
    chained = ProgressTracker(
        work, "chained", inputs=versions.get, previous=lambda label: str(int(label) - 1)
    )
    for tracker in (independent, chained):
        tracker.finish(tracker.begin(list("1234")))
        assert tracker.reasons(list("1234")) == {}
        assert tracker.reasons(["1"], basis_redone=True) == {"1": "follows"}
        tracker.reopen(["4"])
    versions["2"] = "new"
    assert independent.reasons(list("12345")) == {
        "2": "changed",
        "4": "unfinished",
        "5": "new",
    }
    assert chained.reasons(list("12345")) == {
        "2": "changed",
        "3": "follows",
        "4": "unfinished",
        "5": "new",
    }


def test_plan_is_empty_without_traces_and_covers_full_week_after_first_day(spark, work):
    work.raw.create(tables.SIGNAL_TRACE)
    assert get_pending_plan(work) == {}
    rows = [{"userid": ANN}, {"userid": ANN}, {}]
    work.raw.replace(
        tables.SIGNAL_TRACE,
        make_df(spark, tables.SIGNAL_TRACE, rows, part_date="20200103"),
    )
    plan_df = runs.pending_work(work)
    assert values(plan_df, "reason") == ["new"] * (1 + 2 + 2 * 7)
    assert (
        values(plan_df.filter("trace_cnt > 0"), "period", "trace_cnt")
        == [("20200103", 3)] * 2
    )


def test_plan_matches_executed_steps(spark, sample_dir, tmp_path):
    sample = Warehouse(spark, sample_dir)
    days = Days.parse("20200101", "20200115")
    work = Workspace(
        spark,
        str(tmp_path / "raw"),
        str(tmp_path / "out"),
        Settings({}, {"signal_trace": 10}),
    )
    for table in (tables.CELL_INFO, tables.MALLS, tables.MALL_CELL_INFO):
        work.raw.replace(table, sample.read(table))
    traces_df = sample.read(
        tables.SIGNAL_TRACE, {"part_date": ["20200102", "20200109", "20200115"]}
    )
    work.raw.replace(tables.SIGNAL_TRACE, traces_df)
    first_plan = get_pending_plan(work)
    # The core pipeline writes progress markers for expired days without processing them.
    expired = {
        ("mall_day_stats", day)
        for day in ("20200101", "20200103", "20200104", "20200105")
    }
    assert first_plan.keys() == run_and_get_progress_markers(work, days) - expired

    work.raw.replace(
        tables.SIGNAL_TRACE,
        tables.SIGNAL_TRACE.empty(spark),
        Days.parse("20200102").scope,
    )
    updated_df = traces_df.filter("part_date = '20200109' AND level > 1")
    work.raw.overwrite_partitions(tables.SIGNAL_TRACE, updated_df)
    plan = get_pending_plan(work)
    assert plan["target_visits", "20200109"] == ("changed", updated_df.count())
    assert plan["weekly_portraits", "20200115"] == ("follows", 0)
    assert len(plan) == 6 and plan.keys() == run_and_get_progress_markers(work, days)
    assert get_pending_plan(work) == {}

    work.raw.replace(tables.MALLS, sample.read(tables.MALLS).distinct())
    plan = get_pending_plan(work)
    assert plan.pop(("cell_mall_match", "all")) == ("changed", 0)
    assert {reason for reason, _ in plan.values()} == {"follows"}
