"""Tests that jobs minimize shuffles of large tables."""

import re

import pytest

from mallscope.operators import apps
from mallscope.periods import Days
from mallscope.plans import core_customers, interests, prospects
from mallscope.sources import tables
from mallscope.sources.scratch import materialize
from tests.support import ANN, get_executed_plan, make_df, to_epoch_millis, values

DAY = {"userid": ANN, "part_date": "20200101"}
WEEK = {"start_date": "20200101", "end_date": "20200107"}
TIMES = [
    {"startt": to_epoch_millis(start), "endt": to_epoch_millis(end)}
    for start, end in [("10:00", "10:20"), ("10:00", "10:20"), ("10:40", "11:00")]
]


@pytest.fixture(autouse=True)
def no_broadcast(spark_options):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written(work, monkeypatch):
    """Capture the DataFrame passed to the writer for each table."""
    dfs_by_table = {}
    original_replace = work.output.replace

    def replace_spy(table, df, scope):
        dfs_by_table[table] = df
        original_replace(table, df, scope)

    monkeypatch.setattr(work.output, "replace", replace_spy)
    return dfs_by_table


def count_shuffles(df):
    return len(
        re.findall(r"Exchange (?:hash|range)partitioning", get_executed_plan(df))
    )


def test_target_visits_are_built_and_written_with_one_shuffle(spark, work, written):
    work.write(
        tables.TARGET_TRACES,
        make_df(spark, tables.TARGET_TRACES, TIMES, dura_sec=1200, mall="mall", **DAY),
    )
    prospects.target_visits(work)
    assert values(work.read(tables.TARGET_VISITS), "timespan", "dura_sum_min") == [
        (60, 40)
    ]
    assert count_shuffles(written[tables.TARGET_VISITS]) == 1


def test_mall_day_stats_are_aggregated_and_written_with_one_shuffle(
    spark, work, written
):
    rows = [times | {"baseid": cell} for times in TIMES for cell in ("A", "B", None)]
    work.write(
        tables.MALL_TRACES,
        make_df(spark, tables.MALL_TRACES, rows, part_mall="mall", **DAY),
    )
    core_customers.mall_day_stats(work)
    assert values(
        work.read(tables.MALL_DAY_STATS), "dura", "base_conn_cnt", "base_uniq_cnt"
    ) == [(60, 9, 2)]
    assert count_shuffles(written[tables.MALL_DAY_STATS]) == 1


def test_preference_portrait_is_built_with_one_shuffle(spark):
    hourly_rows = [
        {"hour": 9, "flow": 2},
        {"hour": 9, "flow": 2},
        {"hour": 7, "flow": 3},
    ]
    hourly_df = make_df(
        spark, tables.APP_USAGE_HOURLY, hourly_rows, appid="C1", part_type="vip", **DAY
    )
    schema = "score double, app_class string, userid string, part_type string, part_date string"
    scores_df = make_df(
        spark,
        schema,
        [(2.0, "shop"), (4.0, "shop"), (None, "pay")],
        part_type="vip",
        **DAY,
    )
    portrait_df = apps.build_preference_portrait(
        scores_df, hourly_df, Days.parse("20200101")
    )
    assert values(portrait_df, "shop_score", "pay_score", "act_hour") == [(4.0, 0.0, 9)]
    assert count_shuffles(portrait_df) == 1


@pytest.mark.parametrize("flow", [-7, 0, 2**53 + 1])
def test_peak_hour_uses_one_shuffle_and_no_sort(spark, flow):
    hourly_rows = [
        {"hour": 0, "flow": flow - 1},
        {"hour": 23, "flow": flow},
        {"hour": 99, "flow": flow},
    ]
    peak_df = apps.get_peak_hour(
        make_df(spark, tables.APP_USAGE_HOURLY, hourly_rows, appid="C1", **DAY),
        ["userid"],
    )
    assert values(peak_df, "hour", "flow") == [(23, flow)]
    assert count_shuffles(peak_df) == 1 and "Sort" not in get_executed_plan(peak_df)


def test_app_traffic_is_shuffled_once_for_cohort_join_and_aggregation(spark):
    traffic_df = make_df(
        spark,
        tables.APP_FLOW,
        [{"flow": 1}, {"flow": 2}, {"flow": 4, "part_date": "20200108"}],
        **DAY,
    )
    schema = "part_type string, userid string, start_date string, end_date string"
    memberships_df = apps.build_cohort_memberships(
        make_df(spark, schema, [("vip",), ("vip",), ("target",)], userid=ANN, **WEEK)
    )
    usage_df = apps.aggregate_hourly_usage(traffic_df, materialize(memberships_df))
    assert values(usage_df, "part_type", "flow") == [("target", 3), ("vip", 3)]
    # One shuffle each for traffic, memberships and the Bloom filter, which is applied before the traffic shuffle.
    assert count_shuffles(usage_df) == 3
    assert "BroadcastHashJoin" in get_executed_plan(usage_df).split("Exchange")[1]


def test_cohort_join_splits_skewed_user_across_tasks(spark, spark_options):
    spark_options(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    traffic_rows = [{"flow": flow} for flow in range(5000)]
    traffic_df = materialize(
        make_df(spark, tables.APP_FLOW, traffic_rows, **DAY).repartition(8)
    )
    cohorts_df = make_df(
        spark,
        "userid string, part_type string, start_date string, end_date string",
        [(ANN, "vip")],
        **WEEK,
    )
    usage_df = apps.aggregate_hourly_usage(
        traffic_df, apps.build_cohort_memberships(cohorts_df)
    )
    assert "skew=true" in get_executed_plan(usage_df) and values(usage_df, "flow") == [
        sum(range(5000))
    ]


def test_daily_usage_is_aggregated_and_written_with_one_shuffle(spark, work, written):
    hourly_rows = [{"hour": 7, "flow": 1}, {"hour": None, "flow": 2}]
    work.write(
        tables.APP_USAGE_HOURLY,
        make_df(spark, tables.APP_USAGE_HOURLY, hourly_rows, part_type="vip", **DAY),
    )
    interests.daily_usage_from_hourly(work)
    assert values(work.read(tables.APP_USAGE_DAILY), "userid", "flow") == [(ANN, 3)]
    assert count_shuffles(written[tables.APP_USAGE_DAILY]) == 1


def test_portrait_without_active_hour_skips_hourly_aggregation_and_date_formatting(
    spark,
):
    hourly_df = make_df(
        spark,
        tables.APP_USAGE_HOURLY,
        [{"hour": 9, "flow": 2}],
        appid="C1",
        part_type="vip",
        **DAY,
    )
    schema = "score double, app_class string, part_date string, userid string, part_type string"
    scores_df = make_df(spark, schema, [(4.0, "shop", "20200103", ANN, "vip")])
    portrait_df = apps.build_preference_portrait(
        scores_df, hourly_df, Days.parse("20191231", "20200104")
    ).drop("act_hour")
    assert values(portrait_df, "part_date", "shop_score") == [
        (f"2020010{day}", 4.0 * (day == 3)) for day in range(1, 5)
    ]
    plan = get_executed_plan(portrait_df)
    assert "hour#" not in plan and "lpad" not in plan
