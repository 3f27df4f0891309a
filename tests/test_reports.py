"""Tests for cohorts and reports against manually calculated expected values."""

import math
from datetime import date

import pytest

from mallscope.operators import (
    activity,
    audits,
    cohorts,
    market,
    people,
    social,
    stays,
    voice,
)
from mallscope.periods import Periods
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, DAN, make_df, values

WEEK = {"start_date": "20200129", "end_date": "20200204"}
NEXT_WEEK = {"start_date": "20200205", "end_date": "20200211"}
SHOPPING_DEFAULTS = {
    "dura": 60,
    "dura_avg": 1,
    "enter": "10:00:00",
    "leave": "11:00:00",
    "base_uniq_cnt": 2,
    "part_mall": "m",
}


@pytest.fixture
def core(spark):
    return make_df(
        spark,
        tables.VIP_PORTRAIT,
        [(ANN, 1), (BOB, 0), {"userid": CAT, **NEXT_WEEK}],
        cnt_w=2,
        **WEEK,
    )


@pytest.fixture
def prospects(spark):
    return make_df(spark, tables.TARGET_PORTRAIT, [(BOB, 3), (CAT, 4)], **WEEK)


@pytest.fixture
def monthly(core, prospects):
    return cohorts.monthly_cohorts(cohorts.weekly_cohorts(core, prospects))


def test_monthly_cohorts_assign_weeks_to_start_month(monthly):
    assert values(monthly, "part_month", "userid", "part_type", "in_both") == [
        ("202001", ANN, "vip", False),
        ("202001", BOB, "target", True),
        ("202001", BOB, "vip", True),
        ("202001", CAT, "target", False),
        ("202002", CAT, "vip", False),
    ]


def test_details_homes_and_contacts_appear_once_per_cohort_type_and_month(
    spark, monthly
):
    details_df = make_df(
        spark, tables.BASIC_INFO, [(BOB,), (CAT,), (DAN,)], age=30, part_month="202001"
    )
    actual = values(
        people.get_cohort_details(monthly, details_df), "userid", "part_type", "age"
    )
    assert actual == [(BOB, "target", 30), (BOB, "vip", 30), (CAT, "target", 30)]

    homes_df = make_df(
        spark,
        tables.RESIDENCE,
        [(CAT, 1.0, 1.0, 5), (CAT, 2.0, 2.0, 9), (DAN, 3.0, 3.0, 1)],
    )
    actual = values(
        people.get_cohort_homes(monthly, homes_df), "part_month", "part_type", "days"
    )
    assert actual == [
        ("202001", "target", 5),
        ("202001", "target", 9),
        ("202002", "vip", 5),
        ("202002", "vip", 9),
    ]

    pairs_df = make_df(
        spark,
        tables.SOCIAL_DISTANCE,
        [(ANN, DAN, 1, 0.5, 2, 3, 4), (DAN, ANN)],
        part_month="202001",
    )
    assert [
        tuple(row) for row in social.build_mutual_portrait(monthly, pairs_df).collect()
    ] == [(ANN, DAN, 2, 3, 1, 0.5, "vip", "202001")]


def test_customer_overview_prefers_core_customer_values(spark, core, prospects):
    scores = [
        {"part_type": "vip", "shop_score": 1.0},
        {"part_type": "target", "shop_score": 2.0},
    ]
    overview_df = people.build_customer_overview(
        core,
        prospects,
        make_df(spark, tables.INTENTION_PORTRAIT, scores, userid=BOB, **WEEK),
        make_df(spark, tables.SOCIAL_PAGERANK, [(CAT, 0.4)], part_month="202001"),
        make_df(spark, tables.BASIC_INFO, [(CAT,)], age=30, part_month="202002"),
    )
    assert values(
        overview_df,
        "userid",
        "segment",
        "own_visits",
        "mall_visits",
        "shop_score",
        "score_pr",
        "age",
    ) == [
        (ANN, "vip", 1, None, None, None, None),
        (BOB, "both", 0, 3, 1.0, None, None),
        (CAT, "target", None, 4, None, 0.4, None),
        (CAT, "vip", 2, None, None, None, 30),
    ]


def test_february_visit_limit_is_fifteen_and_funnel_counts_each_stage(spark):
    days_by_user = {ANN: 15, BOB: 16, CAT: 1}
    rows = [
        {"userid": user, "part_date": f"202002{5 + day:02}"}
        for user in days_by_user
        for day in range(days_by_user[user])
    ]
    rows.append({"userid": DAN, "part_date": "20200205", "dura": 5})
    stats_df = make_df(spark, tables.MALL_DAY_STATS, rows, **SHOPPING_DEFAULTS)
    actual = values(
        stays.aggregate_monthly_visitors(stats_df), "userid", "cnt", "end_date"
    )
    assert actual == [(ANN, 15, "20200229"), (CAT, 1, "20200229")]

    funnel_df = stays.compute_filter_funnel(
        stats_df, Periods(date(2020, 2, 5), count=3)
    )
    counts_by_day = {
        row.part_date: (row.seen_cnt, row.valid_cnt, row.visitor_cnt, row.staff_cnt)
        for row in funnel_df.collect()
    }
    assert (counts_by_day["20200205"], counts_by_day["20200219"]) == (
        (4, 3, 1, 2),
        (2, 2, 2, 0),
    )


def test_competitor_overlap_counts_core_customers_among_visitors(spark, core):
    malls_by_user = {
        ANN: [("north", 2), ("outlets", 1)],
        CAT: [("north", 5), ("south", 1)],
    }
    visits_df = make_df(
        spark,
        tables.VISIT_WEEKLY,
        [{"userid": user, "mall_list": malls_by_user[user]} for user in malls_by_user],
        **WEEK,
    )
    overlap_df = market.compute_competitor_overlap(visits_df, core)
    actual = values(
        overlap_df, "mall", "visitor_cnt", "core_cnt", "core_visits", "core_share"
    )
    assert actual == [("north", 2, 1, 2, 0.5), ("south", 1, 0, 0, 0.0)]


def test_retention_counts_all_four_states(spark):
    next_week_overrides = {
        ANN: {"cnt_w": 2},
        BOB: {"cnt_w": 0},
        CAT: {"loyalty": None},
        DAN: {},
    }
    rows = [
        (ANN,),
        (BOB,),
        (CAT,),
        *(
            {"userid": user} | next_week_overrides[user] | NEXT_WEEK
            for user in next_week_overrides
        ),
    ]
    portrait_df = make_df(
        spark, tables.VIP_PORTRAIT, rows, cnt_w=1, loyalty=1.0, **WEEK
    )
    (row,) = market.compute_retention(portrait_df, Periods.parse("20200205")).collect()
    assert tuple(row) == ("20200205", 1, 1, 1, 1, pytest.approx(1 / 3))


def test_cell_activity_counts_distinct_cells_and_averages_over_active_days(spark):
    cells_by_day = {"20200120": "A", "20200128": "AB", "20200129": [*"AABCDEF", None]}
    rows = [(day, cell) for day in cells_by_day for cell in cells_by_day[day]]
    traces_df = make_df(
        spark, "part_date string, baseid string, userid string", rows, userid=ANN
    )
    visits_df = make_df(spark, tables.VISIT_WEEKLY, [(ANN,)], **WEEK)
    activity_df = activity.compute_prospect_activity(
        activity.count_distinct_cells(traces_df), visits_df
    )
    assert values(activity_df, "part_date", "act_d", "act_w", "act_m") == [
        ("20200129", 6, 4.0, 3.0)
    ]


def test_sigma_bands_count_high_outliers_and_low_outliers_for_diallers(spark):
    rows = [{"calling_cnt": 0, "calling_univ": math.e}] * 5 + [
        {"calling_cnt": 1, "calling_univ": 1.0}
    ]
    bands_df = voice.compute_sigma_bands(
        make_df(spark, tables.VOICE_STATS, rows, part_month="202001")
    )
    # When five of six values are equal, the outlier is sqrt(5) standard deviations from the mean.
    expected = [
        (measure, k, 6, int(k <= 2))
        for measure in ("calling_cnt", "calling_univ")
        for k in range(5)
    ]
    assert values(bands_df, "measure", "k", "value_cnt", "beyond_cnt") == expected


def test_calendar_fills_gaps_including_leap_day(spark):
    calendar_df = audits.period_calendar(
        make_df(spark, "part_date string", [("20200228",), ("20200301",)])
    )
    rows = sorted(" ".join(row) for row in calendar_df.collect())
    assert [row[:8] for row in rows] == ["20200228", "20200229", "20200301"]
    assert (
        rows[2]
        == "20200301 20200229 20200226 20200303 20200219 20200225 20200224 20200301 20200331 202002 weekend"
    )
