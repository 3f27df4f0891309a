"""Test that app traffic is aggregated once, regardless of how many cohort memberships or downstream consumers it has."""

from mallscope.operators import apps
from mallscope.sources import tables
from tests.support import ANN, get_executed_plan, make_df, values


def test_overlapping_periods_count_each_day_once_per_cohort_type(spark):
    periods = [
        ("vip", "20200101", "20200110"),
        ("vip", "20200102", "20200103"),
        ("vip", "20200108", "20200114"),
        ("target", "20200108", "20200114"),
        ("target", None, "20200131"),
    ]
    cohorts_df = make_df(
        spark,
        "part_type string, start_date string, end_date string, userid string",
        periods,
        userid=ANN,
    )
    traffic_rows = [
        {"part_date": f"202001{day:02}", "flow": day} for day in (2, 9, 9, 11, 15)
    ]
    usage_df = apps.aggregate_daily_usage(
        make_df(spark, tables.APP_FLOW, traffic_rows, userid=ANN),
        apps.build_cohort_memberships(cohorts_df),
    )
    assert values(usage_df, "part_type", "flow") == [
        ("target", 11),
        ("target", 18),
        ("vip", 2),
        ("vip", 11),
        ("vip", 18),
    ]
    assert "lambda" not in get_executed_plan(usage_df)


def test_scoring_does_not_recompute_daily_aggregates(spark):
    defaults = {
        "appid": "C874",
        "appname": "shop",
        "part_type": "vip",
        "part_date": "20200101",
    }
    hourly_df = make_df(
        spark,
        tables.APP_USAGE_HOURLY,
        [{"flow": 1}, {"flow": 2}],
        userid=ANN,
        **defaults,
    )
    scores_df = apps.compute_app_scores(apps.roll_up_hourly_to_daily(hourly_df))
    assert values(scores_df, "userid", "app_class", "score") == [(ANN, "shop", None)]
    assert "hashpartitioning" not in get_executed_plan(scores_df)
