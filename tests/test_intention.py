"""Tests that visits and online shopping are each compared with their own previous period."""

from mallscope.operators import intention
from mallscope.periods import Periods
from mallscope.session import per_user_tuning
from mallscope.sources import tables
from tests.support import ANN, get_executed_plan, make_df, values

WEEK = {
    "userid": ANN,
    "part_type": "vip",
    "start_date": "20200108",
    "end_date": "20200114",
}


def test_intention_portrait_shuffles_each_input_once(spark, spark_options):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vip_df = make_df(spark, tables.VIP_PORTRAIT, [WEEK], cnt_w=1, duration_w=30)
    daily_scores = [
        {"part_date": "20200107", "shop_score": 2.0},
        {"part_date": "20200108", "shop_score": 3.5},
    ]
    preferences_df = make_df(
        spark, tables.APP_PREFERENCE_PORTRAIT, daily_scores, **WEEK
    ).repartition("userid")
    active_hours_df = make_df(spark, tables.APP_ACTIVE_HOUR, [WEEK], hour=9)
    prospects_df = tables.TARGET_PORTRAIT.empty(spark)
    portrait_df = intention.intention_portrait(
        vip_df, prospects_df, preferences_df, active_hours_df, Periods.parse("20200108")
    )
    assert values(portrait_df, "visit_incr", "shop_incr", "act_hour") == [(0.0, 1.5, 9)]
    with per_user_tuning(spark):
        assert get_executed_plan(portrait_df).count("Exchange hashpartitioning") == 3
