"""Tests that jobs filter before shuffling and avoid unnecessary reads."""

from mallscope.operators import activity, apps, joins, stays
from mallscope.periods import Days, Periods
from mallscope.plans import prospects
from mallscope.plans.history import PRODUCERS, HistoryWorkspace
from mallscope.session import PER_USER_TUNING_CONF
from mallscope.sources import tables
from mallscope.sources.scratch import Snapshot, freeing_snapshots
from tests.support import ANN, BOB, get_executed_plan, make_df, to_epoch_millis, values

WEEK = {"start_date": "20200101", "end_date": "20200107"}


def test_non_cohort_traffic_is_filtered_before_first_shuffle(spark):
    traffic_df = make_df(
        spark, tables.APP_FLOW, [(ANN, 1), (BOB, 2)], part_date="20200101"
    )
    cohort_df = make_df(
        spark,
        "userid string, part_type string, start_date string, end_date string",
        [(ANN, "vip")],
        **WEEK,
    )
    usage_df = apps.aggregate_hourly_usage(
        traffic_df, apps.build_cohort_memberships(cohort_df)
    )
    pre_aggregation_plan = (
        get_executed_plan(usage_df).split("partial_sum")[1].split("Exchange")[0]
    )
    assert "BroadcastHashJoin" in pre_aggregation_plan and values(
        usage_df, "userid"
    ) == [ANN]


def test_date_partitioned_traces_are_tagged_without_shuffle(spark, work, monkeypatch):
    trace = {
        "userid": ANN,
        "baseid": "A",
        "startt": to_epoch_millis("10:00"),
        "endt": to_epoch_millis("10:05"),
        "part_date": "20200101",
    }
    work.raw.replace(tables.SIGNAL_TRACE, make_df(spark, tables.SIGNAL_TRACE, [trace]))
    work.write(
        tables.CELL_MALL_MATCH,
        make_df(spark, tables.CELL_MALL_MATCH, [("A",)], store="mall"),
    )
    plans = []
    monkeypatch.setattr(
        work.output,
        "replace",
        lambda table, rows, scope: plans.append(get_executed_plan(rows)),
    )
    prospects.target_traces(work, Days.parse("20200101"))
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_visits_and_counts_share_one_tagging_pass(spark, sample_dir):
    history = HistoryWorkspace(spark, sample_dir).prepare(
        tables.TARGET_VISITS, tables.CONNECTION_COUNTS
    )
    input_files = [
        history.read(table).inputFiles()
        for table in (tables.TARGET_VISITS, tables.CONNECTION_COUNTS)
    ]
    assert sorted(input_files[0]) == sorted(input_files[1]) and not any(
        "signal_trace" in file for file in input_files[0]
    )


def test_reading_only_visits_scans_raw_traces_directly(spark, sample_dir):
    assert any(
        "signal_trace" in file
        for file in HistoryWorkspace(spark, sample_dir)
        .read(tables.TARGET_VISITS)
        .inputFiles()
    )


def test_daily_activity_reads_connections_incrementally(spark, work, monkeypatch):
    def write_and_process_connections(day, count):
        traces_df = make_df(
            spark, tables.TARGET_TRACES, [(ANN,)] * count, part_date=day
        )
        work.write(tables.TARGET_TRACES, traces_df, Days.parse(day))
        prospects.target_activity(work, Days.parse(day))

    input_row_counts = []
    original_fn = activity.connection_counts
    monkeypatch.setattr(
        activity,
        "connection_counts",
        lambda df: input_row_counts.append(df.count()) or original_fn(df),
    )
    work.write(
        tables.VISIT_WEEKLY, make_df(spark, tables.VISIT_WEEKLY, [(ANN,)], **WEEK)
    )
    write_and_process_connections("20200101", 2)
    write_and_process_connections("20200102", 4)
    assert input_row_counts == [2, 4]
    assert values(work.read(tables.TARGET_ACTIVITY), "act_d", "act_m") == [
        (2, 2.0),
        (4, 3.0),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_at_scale(spark):
    users_df = spark.range(7_000_000).selectExpr(
        "id", "string(13000000000 + id) AS userid"
    )
    filtered_df = joins.prefilter(users_df, users_df.filter("id < 6000000"), "userid")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 6000000)", "count_if(id >= 6000000)"
    ).first()
    assert true_positives == 6_000_000 and false_positives < 2000


def test_bloom_filter_size_cap_only_increases_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOOM_MOST_BLOCKS", 100)
    ids_df = spark.range(20_000)
    filtered_ids = values(
        joins.prefilter(ids_df, ids_df.filter("id < 9500"), "id"), "id"
    )
    assert (
        filtered_ids[:9500] == list(range(9500))
        and 0.1 < len(filtered_ids[9500:]) / 10_500 < 0.2
    )
    assert joins.prefilter(ids_df, ids_df.limit(0), "id").isEmpty()


def test_step_cleans_up_only_its_own_snapshots(spark):
    outer = Snapshot(spark.range(1))
    with freeing_snapshots():
        inner = Snapshot(spark.range(1))
    assert outer.folder.exists() and not inner.folder.exists()


def test_opening_hours_are_checked_without_parsing_arrival_and_departure(spark):
    visit_times = [
        ("08:59:59", "10:00:00"),
        ("09:00:00", "10:00:00"),
        (None, "10:00:00"),
        ("20:00:00", "23:59:59"),
    ]
    rows = [{"enter": enter, "leave": leave} for enter, leave in visit_times]
    stats_df = make_df(
        spark,
        tables.MALL_DAY_STATS,
        rows,
        userid=ANN,
        dura=60,
        dura_avg=20,
        base_uniq_cnt=3,
    )
    shopping_df = Snapshot(stats_df).rows.filter(stays.is_shopping_day())
    assert values(shopping_df, "enter") == [
        "09:00:00"
    ] and "substring" not in get_executed_plan(shopping_df)


def test_weekly_table_is_built_with_tuning_conf_and_filtered_only_for_other_weeks(
    spark, warehouse, monkeypatch
):
    def get_current_conf():
        return {key: spark.conf.get(key) for key in PER_USER_TUNING_CONF}

    def produce(workspace):
        assert get_current_conf() == PER_USER_TUNING_CONF
        workspace.write(
            tables.VISIT_WEEKLY, make_df(spark, tables.VISIT_WEEKLY, [(ANN,)], **WEEK)
        )

    before = get_current_conf()
    monkeypatch.setitem(PRODUCERS, tables.VISIT_WEEKLY, produce)
    warehouse.replace(
        tables.SIGNAL_TRACE,
        make_df(spark, tables.SIGNAL_TRACE, [{"part_date": "20200101"}]),
    )
    history = HistoryWorkspace(spark, warehouse.root.path)
    all_weeks_df = history.read(tables.VISIT_WEEKLY, history.weeks)
    assert values(all_weeks_df, "userid") == [
        ANN
    ] and "concat_ws" not in get_executed_plan(all_weeks_df)
    assert (
        history.read(tables.VISIT_WEEKLY, Periods.parse("20200108")).isEmpty()
        and get_current_conf() == before
    )
