from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mallscope.operators import apps, intention, spending
from mallscope.periods import Days, Periods
from mallscope.settings import Settings
from mallscope.sources import tables
from tests.support import ANN, BOB, make_df, values

USAGE = {
    "userid": ANN,
    "appid": "C874",
    "appname": "shop",
    "part_type": "vip",
    "part_date": "20200101",
}


def test_hourly_usage_counts_once_per_type_on_cohort_days_and_parses_hours_as_integers(
    spark,
):
    max_int = 2**31 - 1
    traffic_rows = [
        {"hour": "7"},
        {"hour": "07"},
        {"hour": "--", "flow": None},
        {"hour": "7", "part_date": "20200108"},
    ]
    traffic_df = make_df(
        spark, tables.APP_FLOW, [*traffic_rows, {"userid": BOB}], flow=max_int, **USAGE
    )
    weeks = [
        ("vip", "20200101", "20200107"),
        ("vip", "20191230", "20200103"),
        ("target", "20200101", "20200107"),
    ]
    cohorts_df = make_df(
        spark,
        "part_type string, start_date string, end_date string, userid string",
        weeks,
        userid=ANN,
    )
    assert values(
        apps.aggregate_hourly_usage(
            traffic_df, apps.build_cohort_memberships(cohorts_df)
        ),
        "part_type",
        "hour",
        "flow",
    ) == [
        ("target", None, None),
        ("target", 7, 2 * max_int),
        ("vip", None, None),
        ("vip", 7, 2 * max_int),
    ]


def test_peak_hour_counts_only_mobile_apps_and_breaks_ties_by_earliest_hour(spark):
    rows = [
        {"hour": 20, "flow": 2},
        {"hour": 20, "flow": 3, "appid": "C1"},
        {"hour": 8, "flow": 5},
    ]
    rows += [
        {"hour": 9, "flow": 99, "appid": "W142"},
        {"hour": None, "flow": 99},
        {"hour": 1, "flow": None},
    ]
    hourly_df = make_df(spark, tables.APP_USAGE_HOURLY, rows, **USAGE)
    assert values(apps.get_peak_hour(hourly_df, ["userid"]), "hour", "flow") == [(8, 5)]


def test_app_scores_increase_with_traffic_and_are_clipped_between_one_and_five(spark):
    rows = [{"flow": flow} for flow in [1, *[1000] * 20, 1_000_000, 0, None]]
    rows += [
        {"flow": 5, "appid": "C968"},
        {"flow": 5, "appid": "c874"},
        {"flow": 5, "appname": None},
    ]
    daily_df = make_df(spark, tables.APP_USAGE_DAILY, rows, **USAGE).withColumn(
        "userid", F.col("flow")
    )
    scores_df = apps.compute_app_scores(daily_df)
    reversed_scores_df = apps.compute_app_scores(
        daily_df, Settings(reverse_extreme_app_scores=True)
    )
    assert values(scores_df.filter("score IN (1, 5)"), "userid", "score") == [
        (1, 1),
        (1_000_000, 5),
    ]
    assert values(reversed_scores_df.filter("score IN (1, 5)"), "userid", "score") == [
        (1, 5),
        (1_000_000, 1),
    ]
    assert values(scores_df.filter("app_class = 'shop'"), "score") == pytest.approx(
        [1, *[3] * 20, 5]
    )
    assert values(scores_df.filter("app_class <> 'shop'"), "app_class", "score") == [
        ("fin", None)
    ]


def test_preference_portrait_fills_inactive_days_and_continues_from_previous_day(spark):
    schema = "part_date string, score double, app_class string, userid string, part_type string"
    scores_df = make_df(
        spark, schema, [("20200131", 4.0, "shop"), ("20200202", 2.0, "shop")], **USAGE
    )
    hourly_df = make_df(
        spark,
        tables.APP_USAGE_HOURLY,
        [{"part_date": "20200131", "hour": 9, "flow": 1}],
        **USAGE,
    )
    defaults = (
        dict.fromkeys(["shop_score", "pay_score", "fin_score"], 0.0)
        | USAGE
        | {"part_date": "20200130"}
    )
    previous_day_df = make_df(
        spark,
        tables.APP_PREFERENCE_PORTRAIT,
        [{"shop_score": 2.5}, {"userid": BOB}],
        **defaults,
    )
    portrait_df = apps.build_preference_portrait(
        scores_df, hourly_df, Days.parse("20200131", "20200202"), previous_day_df
    )
    assert values(
        portrait_df, "userid", "part_date", "shop_score", "shop_incr", "act_hour"
    ) == [
        (ANN, "20200131", 4.0, 1.5, 9),
        (ANN, "20200201", 0.0, 0.0, -1),
        (ANN, "20200202", 2.0, 0.0, -1),
        *((BOB, day, 0.0, 0.0, -1) for day in ("20200131", "20200201", "20200202")),
    ]


def test_intention_portrait_supports_custom_baseline_period(spark):
    weeks = [
        ("20200101", 100, 2.0),
        ("20200122", 150, 1.0),
        ("20200122", 60, None, BOB),
    ]
    schema = "start_date string, duration_w long, loyalty_cur double, userid string, end_date string"
    vip_df = make_df(
        spark, f"{schema}, cnt_w long, duration_avg_w long", weeks, userid=ANN
    )
    daily_scores = [("20200102", 1.0), ("20200122", 0.0), ("20200123", 5.0)]
    preferences_df = make_df(
        spark,
        "part_date string, shop_score double, userid string, part_type string",
        daily_scores,
        **USAGE,
    )
    periods = Periods.parse("20200122", previous=Periods.parse("20200101", "20200110"))
    portrait_df = intention.intention_portrait(
        vip_df,
        tables.TARGET_PORTRAIT.empty(spark),
        preferences_df,
        tables.APP_ACTIVE_HOUR.empty(spark),
        periods,
    )
    assert values(
        portrait_df,
        "userid",
        "visit_incr",
        "act_incr",
        "shop_score",
        "shop_incr",
        "act_hour",
    ) == [
        (ANN, 0.5, -0.5, 2.5, 1.5, -1),
        (BOB, 0.0, 0.0, None, None, None),
    ]


def test_intention_portrait_supports_weekly_totals(spark):
    weeks = [("20200101", 1, 60, 60), ("20200108", 3, 90, 30)]
    rows = [
        dict(zip(("start_date", "cnt_w", "duration_w", "duration_avg_w"), week))
        for week in weeks
    ]
    empty_tables = (
        tables.TARGET_PORTRAIT,
        tables.APP_PREFERENCE_PORTRAIT,
        tables.APP_ACTIVE_HOUR,
    )
    portrait_df = intention.intention_portrait(
        make_df(spark, tables.VIP_PORTRAIT, rows, userid=ANN),
        *(table.empty(spark) for table in empty_tables),
        Periods.parse("20200108"),
        Settings(intention_by_weekly_total=True),
    )
    assert values(portrait_df, "visit_avg", "visit_incr") == [(90, 3.5)]


def test_extract_payments_parses_bank_and_first_amount(spark):
    # These bank messages are synthetic.
    expected = {
        "尾号1234支出1,234.567元，余额9.00元[建设银行]": (
            "建设银行",
            Decimal("1234.56"),
        ),
        "【小铺】已扣款-12.90元【某某农行】[别的银行]": ("农业银行", Decimal("12.90")),
        "工行卡支取12,,345.00元": ("工商银行", Decimal("345.00")),
        f"[测试银行]{'1,' * 20_000}支付5.00": ("测试银行", Decimal("5.00")),
    }
    ignored_messages = [
        "存入5.00元[测试银行]",
        "支付5元[测试银行]",
        "支付5.00元[行]",
        f"支付{'9' * 17}.00[测试银行]",
        "",
        None,
    ]
    rows = [
        {"msg_id": msg_id, "msg": message}
        for msg_id, message in enumerate([*expected, *ignored_messages])
    ]
    payments_df = spending.extract_payments(make_df(spark, tables.BANK_SMS, rows * 2))
    assert [row[1:] for row in values(payments_df, "msg_id", "bank", "amount")] == list(
        expected.values()
    )


def test_monthly_spend_groups_by_local_month_and_requires_user_and_timestamp(spark):
    # This bank message is synthetic.
    message = "支付0.10元[测试银行]"
    jan_end = datetime(2020, 1, 31, 23, 59)
    feb_start = datetime(2020, 2, 1)
    rows = [
        (1, ANN, jan_end),
        (1, ANN, jan_end),
        (2, ANN, jan_end),
        (3, ANN, feb_start),
        (4, None, feb_start),
        (5, ANN, None),
    ]
    monthly_df = spending.aggregate_monthly_spend(
        spending.extract_payments(make_df(spark, tables.BANK_SMS, rows, msg=message))
    )
    assert values(monthly_df, "part_month", "payment_cnt", "amount_sum") == [
        ("202001", 2, Decimal("0.20")),
        ("202002", 1, Decimal("0.10")),
    ]
