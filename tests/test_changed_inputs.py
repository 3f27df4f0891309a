"""Test that incremental runs match a full recompute after their inputs or arguments change."""

import pytest
from pyspark.sql import functions as F

from mallscope.periods import Days, Months
from mallscope.plans import runs
from mallscope.plans.history import HistoryWorkspace
from mallscope.plans.workspace import Workspace
from mallscope.queries.sql import build_sql_statement
from mallscope.settings import Settings
from mallscope.sources import tables
from mallscope.sources.warehouse import Warehouse
from tests.support import (
    ANN,
    BOB,
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    make_df,
    to_epoch_millis,
    collect_spark_rows,
    fetch_sql_rows,
    values,
)

FIRST_WEEK = Days.parse("20200101", "20200107")
WEEK = {"start_date": "20200101", "end_date": "20200107"}
JANUARY = Months.of(["202001"])


@pytest.fixture
def growing(spark, sample_dir, tmp_path):
    """Return a workspace backed by the sample tables, except for signal traces, which tests load as needed."""
    sample_warehouse = Warehouse(spark, sample_dir)
    source_tables = [
        table
        for table in tables.ALL_TABLES
        if table is not tables.SIGNAL_TRACE and sample_warehouse.exists(table)
    ]
    settings = Settings(
        table_sources={
            table.name: sample_warehouse.location(table).path for table in source_tables
        }
    )
    return Workspace(spark, str(tmp_path / "raw"), str(tmp_path / "out"), settings)


def make_fresh_history(workspace):
    return HistoryWorkspace(
        workspace.spark, workspace.raw.root.path, workspace.settings
    )


def write_traces(workspace, sample_dir, days):
    traces_df = Warehouse(workspace.spark, sample_dir).read(
        tables.SIGNAL_TRACE, days.scope
    )
    workspace.raw.overwrite_partitions(tables.SIGNAL_TRACE, traces_df)


def write_core_customers(workspace, *users):
    workspace.write(
        tables.VIP_PORTRAIT,
        make_df(
            workspace.spark, tables.VIP_PORTRAIT, [(user,) for user in users], **WEEK
        ),
    )
    workspace.output.create(tables.TARGET_PORTRAIT)


def test_app_backfill_picks_up_late_traffic_and_cohort_changes(spark, work):
    def write_traffic(*days):
        rows = [
            {"userid": user, "part_date": day} for day in days for user in (ANN, BOB)
        ]
        traffic_df = make_df(
            spark, tables.APP_FLOW, rows, flow=5, appid="C874", appname="shop", hour="9"
        )
        work.raw.overwrite_partitions(tables.APP_FLOW, traffic_df)

    write_core_customers(work, ANN)
    write_traffic("20200104", "20200105")
    runs.app_backfill(work, FIRST_WEEK)
    assert values(work.read(tables.APP_PREFERENCE_PORTRAIT), "part_date") == [
        "20200104",
        "20200105",
    ]

    mtimes_before = get_file_mtimes(work.output.root.path)
    write_traffic("20200106", "20200107")
    runs.app_backfill(work, FIRST_WEEK)
    assert mtimes_before.items() <= get_file_mtimes(work.output.root.path).items()
    assert (
        values(work.read(tables.APP_USAGE_HOURLY), "part_date") == FIRST_WEEK.labels[3:]
    )

    write_core_customers(work, BOB)
    runs.app_backfill(work, FIRST_WEEK)
    assert values(work.read(tables.APP_PREFERENCE_PORTRAIT), "userid") == [BOB] * 4


def test_monthly_social_recomputes_when_iterations_or_cohorts_change(growing):
    expected_pagerank_df = make_fresh_history(growing).read(
        tables.SOCIAL_PAGERANK, JANUARY
    )
    first_user, second_user = values(expected_pagerank_df, "userid")[:2]
    write_core_customers(growing, first_user)
    runs.monthly_social(growing, JANUARY, iterations=1)
    call_circle_mtimes = get_file_mtimes(
        growing.output.location(tables.CALL_CIRCLE).path
    )
    runs.monthly_social(growing, JANUARY)
    assert_same_rows(growing.read(tables.SOCIAL_PAGERANK), expected_pagerank_df)

    write_core_customers(growing, first_user, second_user)
    runs.monthly_social(growing, JANUARY)
    assert values(growing.read(tables.SOCIAL_USER_PORTRAIT), "userid") == [
        first_user,
        second_user,
    ]
    assert (
        get_file_mtimes(growing.output.location(tables.CALL_CIRCLE).path)
        == call_circle_mtimes
    )


def test_partially_loaded_week_is_recomputed_and_weeks_without_data_are_skipped(
    growing, sample_dir
):
    three_weeks = Days.parse("20200101", "20200121")
    write_traces(growing, sample_dir, Days.parse("20200101", "20200103"))
    runs.weekly_portraits(growing, three_weeks)
    mtimes_before = get_file_mtimes(growing.output.root.path)
    runs.weekly_portraits(growing, three_weeks)
    assert get_file_mtimes(growing.output.root.path) == mtimes_before

    write_traces(growing, sample_dir, Days.parse("20200104", "20200107"))
    runs.weekly_portraits(growing, three_weeks)
    fresh_workspace = make_fresh_history(growing)
    for table in runs.PORTRAITS:
        assert_same_rows(growing.read(table), fresh_workspace.read(table))


def test_single_day_run_picks_up_raw_trace_changes_from_earlier_weeks(
    spark, growing, sample_dir
):
    def run_and_list_changed_files(pipeline, *args):
        mtimes_before = get_file_mtimes(growing.output.root.path)
        pipeline(growing, *args)
        return [
            str(file)
            for file in mtimes_before.keys()
            ^ get_file_mtimes(growing.output.root.path).keys()
        ]

    three_weeks = Days.parse("20200101", "20200121")
    run_day = Days.parse("20200118")
    write_traces(growing, sample_dir, three_weeks)
    runs.daily_activity(growing)
    stale_rows = collect_spark_rows(growing.read(tables.TARGET_ACTIVITY, run_day))
    day_traces_df = Warehouse(spark, sample_dir).read(
        tables.SIGNAL_TRACE, Days.parse("20200104").scope
    )
    growing.raw.overwrite_partitions(
        tables.SIGNAL_TRACE, day_traces_df.filter(F.pmod(F.hash("startt"), 2) == 0)
    )

    changed_files = run_and_list_changed_files(runs.daily_activity, run_day)
    assert all(
        "=20200104" in file
        for file in changed_files
        if "target_traces" in file or "connection_counts" in file
    )
    assert all(
        "=20200118" in file for file in changed_files if "target_activity" in file
    )
    connection = connect_duckdb(sample_dir)
    connection.execute("DROP VIEW signal_trace").register(
        "signal_trace", growing.read(tables.SIGNAL_TRACE).toArrow()
    )
    expected = fetch_sql_rows(connection, build_sql_statement("target_activity"))
    expected_for_day = [row for row in expected if row["part_date"] in run_day.labels]
    assert any(row not in stale_rows for row in expected_for_day)
    assert_same_rows(growing.read(tables.TARGET_ACTIVITY, run_day), expected_for_day)

    assert not any(
        "=20200118" in file for file in run_and_list_changed_files(runs.daily_activity)
    )
    assert_same_rows(growing.read(tables.TARGET_ACTIVITY), expected)
    assert run_and_list_changed_files(runs.daily_activity) == []
    changed_files = run_and_list_changed_files(runs.weekly_portraits, three_weeks, 3)
    assert not any(
        "target_traces" in file or "visit_weekly" in file for file in changed_files
    )
    assert_same_rows(
        growing.read(tables.TARGET_PORTRAIT),
        fetch_sql_rows(connection, build_sql_statement("target_portrait")),
    )


def test_campaign_list_is_updated_after_core_portrait_refresh(
    spark, growing, sample_dir
):
    write_traces(growing, sample_dir, FIRST_WEEK)
    runs.recommendation(growing, FIRST_WEEK)
    converted_user = values(growing.read(tables.CAMPAIGN_LIST), "userid")[0]
    cells = values(
        growing.read(tables.MALL_CELL_INFO).filter("mall = 'outlets'"), "baseid"
    )
    # Synthetic late-arriving traces: a prospect on the campaign list has now visited our own mall.
    lines = [
        (
            "late.txt",
            f"20200101|||{converted_user}|{cell}||{to_epoch_millis('10:00')}|{to_epoch_millis('11:00')}|1",
        )
        for cell in cells
    ]
    runs.refresh_core_portrait(
        growing, make_df(spark, "file_name string, line string", lines)
    )
    runs.recommendation(growing, FIRST_WEEK)

    fresh_workspace = make_fresh_history(growing)
    for table in (tables.VIP_CLUSTERS, tables.FEATURES):
        assert_same_rows(growing.read(table), fresh_workspace.read(table))
    prospects_df = fresh_workspace.read(tables.FEATURES).filter(
        F.col("part_type") == "target"
    )
    expected = values(
        prospects_df.join(
            fresh_workspace.read(tables.VIP_PORTRAIT), "userid", "left_anti"
        ),
        "userid",
    )
    assert (
        values(growing.read(tables.CAMPAIGN_LIST), "userid") == expected
        and converted_user not in expected
    )
