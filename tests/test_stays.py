import pytest

from mallscope.operators import portraits, stays
from mallscope.periods import Days, Periods
from mallscope.settings import Settings
from mallscope.sources import tables
from tests.support import (
    ANN,
    BOB,
    CAT,
    assert_same_rows,
    make_df,
    to_epoch_millis,
    values,
)

WEEKS = Days.parse("20200101", "20200225").weeks(first_weekday=2)
SHOPPING_DAY = {
    "userid": ANN,
    "part_date": "20200101",
    "part_mall": "outlets",
    "enter": "10:00:00",
    "leave": "11:00:00",
    "dura": 60,
    "dura_sum": 30,
    "dura_avg": 1,
    "base_conn_cnt": 3,
    "base_uniq_cnt": 2,
}


def test_cells_are_deduplicated_per_mall_and_matched_exactly(spark):
    traces_df = make_df(
        spark, tables.SIGNAL_TRACE, [{"baseid": cell} for cell in ("A", "A", "a", None)]
    )
    mall_cells_df = make_df(
        spark, tables.MALL_CELL_INFO, [("x", "A"), ("x", "A"), ("y", "A")]
    )
    assert values(
        stays.match_mall_connections(traces_df, mall_cells_df), "part_mall"
    ) == ["x", "x", "y", "y"]


def test_daily_stats_truncate_toward_zero_after_aggregation(spark):
    rows = [
        (ANN, "A", to_epoch_millis("10:00:00.500"), to_epoch_millis("10:00:30.100")),
        (ANN, "B", to_epoch_millis("10:30:00"), to_epoch_millis("10:30:30.400")),
        (ANN, "C", None, to_epoch_millis("12:00:00")),
        (BOB, "A", to_epoch_millis("10:00:00"), to_epoch_millis("09:58:00.001")),
        (None, "A", to_epoch_millis("10:00:00"), to_epoch_millis("11:00:00")),
    ]
    stats_df = stays.compute_daily_stats(
        make_df(spark, tables.MALL_TRACES, rows, part_date="20200101", part_mall="x")
    )
    assert values(
        stats_df,
        "userid",
        "dura",
        "dura_sum",
        "dura_avg_s",
        "enter",
        "leave",
        "base_uniq_cnt",
    ) == [
        (ANN, 30, 1, 30, "10:00:00", "10:30:30", 2),
        (BOB, -1, -1, -119, "10:00:00", "09:58:00", 1),
    ]


def test_millions_of_connections_with_zero_end_time_do_not_overflow(spark):
    start_ms = to_epoch_millis("10:00:00")
    row_count = 7_000_000
    constant_exprs = [
        "'u' userid",
        "'A' baseid",
        "0L endt",
        "1 level",
        "'20200101' part_date",
        "'x' part_mall",
    ]
    stats_df = stays.compute_daily_stats(
        spark.range(row_count).selectExpr(f"{start_ms} startt", *constant_exprs)
    )
    assert values(stats_df, "dura_sum", "dura_avg_s") == [
        (-start_ms * row_count // 60_000, -start_ms // 1000)
    ]


def test_shopping_day_filter_boundary_values(spark):
    valid_rows = [
        {"enter": "09:00:00"},
        {"leave": "21:59:59"},
        {"dura": 20},
        {"dura": 600},
    ]
    invalid_rows = [
        {"enter": "08:59:59"},
        {"leave": "22:00:00"},
        {"dura": 19},
        {"dura": 601},
    ]
    invalid_rows += [{"dura_avg": 0}, {"base_uniq_cnt": 1}, {"userid": f"86{ANN}"}]
    assert (
        make_df(spark, tables.MALL_DAY_STATS, valid_rows, **SHOPPING_DAY)
        .filter(stays.is_shopping_day())
        .count()
        == 4
    )
    assert (
        make_df(spark, tables.MALL_DAY_STATS, invalid_rows, **SHOPPING_DAY)
        .filter(stays.is_shopping_day())
        .isEmpty()
    )


def test_opening_hours_are_configurable(spark):
    stats_df = make_df(
        spark, tables.MALL_DAY_STATS, [{"leave": "19:00:00"}], **SHOPPING_DAY
    )
    assert stats_df.filter(stays.is_shopping_day(Settings(closing_hour=19))).isEmpty()


def test_staff_exclusion_threshold_depends_on_period_length(spark):
    rows = [
        {"userid": user, "part_date": f"2020010{day + 1}"}
        for user, n in ((ANN, 4), (BOB, 5))
        for day in range(n)
    ]
    stats_df = make_df(spark, tables.MALL_DAY_STATS, rows, **SHOPPING_DAY)
    assert values(stays.visitors(stats_df, Periods.parse("20200101")), "userid") == [
        ANN
    ]
    assert values(
        stays.visitors(stats_df, Periods.parse("20200101", "20200110")),
        "userid",
        "end_date",
    ) == [
        (ANN, "20200110"),
        (BOB, "20200110"),
    ]


def make_weekly_visitors_df(spark, *rows):
    return make_df(
        spark,
        "userid string, start_date string, cnt long, timespan_avg long",
        list(rows),
    )


def test_loyalty_halves_weekly_until_expiry_and_restarts_on_next_visit(spark):
    # With two visitors, the longer stay is one standard deviation above the mean and the shorter is one below.
    visitors_df = make_weekly_visitors_df(
        spark,
        (ANN, "20200101", 1, 30),
        (BOB, "20200101", 3, 90),
        (ANN, "20200212", 2, 30),
        (BOB, "20200212", 1, 90),
    )
    portrait_df = portraits.build_core_portrait(visitors_df, WEEKS).filter(
        f"userid = '{ANN}'"
    )
    assert values(
        portrait_df, "start_date", "cnt_w", "cnt_m", "loyalty_cur", "loyalty"
    ) == [
        pytest.approx(row)
        for row in [
            ("20200101", 1, 1, 3.0, 3.0),
            ("20200108", 0, 1, 0.0, 1.5),
            ("20200115", 0, 1, 0.0, 0.75),
            ("20200122", 0, 1, 0.0, 0.375),
            ("20200129", 0, 1, None, None),
            ("20200212", 2, 2, 4.0, 4.0),
            ("20200219", 0, 2, 0.0, 2.0),
        ]
    ]


def test_loyalty_is_null_when_weekly_stay_durations_are_equal(spark):
    visitors_df = make_weekly_visitors_df(
        spark, (ANN, "20200101", 1, 30), (BOB, "20200101", 4, 30)
    )
    portrait_df = portraits.build_core_portrait(visitors_df, Periods.parse("20200101"))
    assert values(portrait_df, "duration_w", "loyalty") == [(30, None), (120, None)]


def test_incremental_weekly_portrait_matches_full_run(spark):
    visitors_df = make_weekly_visitors_df(
        spark,
        (ANN, "20200101", 1, 30),
        (BOB, "20200101", 3, 90),
        (BOB, "20200108", 2, 45),
        (CAT, "20200108", 1, 25),
    )
    full_df = portraits.build_core_portrait(visitors_df, WEEKS)
    incremental_df = portraits.build_core_portrait(
        visitors_df,
        Periods.parse("20200108"),
        full_df.filter("start_date = '20200101'"),
    )
    assert_same_rows(incremental_df, full_df.filter("start_date = '20200108'"))


def test_connection_duration_truncates_toward_zero_without_decimal_type(spark):
    duration_pairs = [
        (2000, -1),
        (-2000, 1),
        (999, 999),
        (-999, -999),
        (1000, -1),
        (1500, 500),
        (-1500, -500),
        (1, -2),
    ]
    rows = [
        {"userid": str(user), "endt": duration_ms}
        for user, pair in enumerate(duration_pairs)
        for duration_ms in pair
    ]
    stats_df = stays.compute_daily_stats(
        make_df(
            spark,
            tables.MALL_TRACES,
            rows,
            startt=0,
            part_date="20200101",
            part_mall="mall",
        )
    )
    expected = [
        (str(user), int(sum(pair) / 2000)) for user, pair in enumerate(duration_pairs)
    ]
    assert values(stats_df, "userid", "dura_avg_s") == expected
    assert "decimal" not in stats_df._jdf.queryExecution().optimizedPlan().toString()
