from collections import defaultdict

import pytest

from mallscope.operators import activity, audits, footfall, portraits, visits
from mallscope.periods import Days, Periods
from mallscope.queries import prospects
from mallscope.queries.sql import build_sql_statement
from mallscope.sources import tables
from tests.support import (
    ANN,
    BOB,
    CAT,
    DAN,
    get_executed_plan,
    make_df,
    to_epoch_millis,
    fetch_sql_rows,
    values,
)

WEEKS = Days.parse("20200101", "20200121").weeks(first_weekday=2)
VISIT = {
    "userid": ANN,
    "area": "center",
    "enter": "10:00:00",
    "leave": "11:00:00",
    "timespan": 60,
    "dura_sum_min": 30,
}


def make_connections_df(spark, *connections):
    rows = [
        (
            user,
            (to_epoch_millis(end) - to_epoch_millis(start)) // 1000,
            mall,
            "center",
            to_epoch_millis(start),
            to_epoch_millis(end),
            None,
            "20200101",
        )
        for user, mall, start, end in connections
    ]
    return make_df(spark, tables.TARGET_TRACES, rows)


def test_tags_only_valid_connections_within_opening_hours(spark):
    valid_spans = [("09:00", "09:00:30"), ("19:59:59.999", "21:59:59.999")]
    invalid_spans = [
        ("08:59:59", "09:10"),
        ("21:00", "22:00"),
        ("10:00", "10:00:29.999"),
        ("10:00", "12:00:00.001"),
    ]
    rows = [
        {"startt": to_epoch_millis(start), "endt": to_epoch_millis(end)}
        for start, end in valid_spans + invalid_spans
    ]
    rows += [
        rows[0] | {"userid": f"{ANN} "},
        rows[0] | {"endt": None},
        {"startt": -(2**63), "endt": 2**63 - 1},
    ]
    cell_lookup_df = make_df(
        spark, "baseid string, store string, area string", [("A", "mall", "center")] * 2
    )
    tagged_df = visits.tag_connections(
        make_df(spark, tables.SIGNAL_TRACE, rows, userid=ANN, baseid="A"),
        cell_lookup_df,
    )
    assert values(tagged_df, "dura_sec") == [30, 7200]


def test_rebuild_visits_enforces_min_duration_and_deduplicates_connections(spark):
    connections_df = make_connections_df(
        spark,
        (ANN, "a", "10:00", "10:20"),
        (BOB, "a", "10:00", "10:19:59.999"),
        *[(CAT, "a", "10:00", "10:05"), (CAT, "a", "10:30", "10:35")] * 2,
    )
    assert values(visits.rebuild_visits(connections_df), "userid", "timespan") == [
        (ANN, 20)
    ]


def test_overlap_resolution_favours_next_visit_even_if_it_is_also_dropped(spark):
    connections_df = make_connections_df(
        spark,
        (ANN, "a", "10:00", "11:00"),
        (ANN, "b", "10:20", "11:00"),
        (BOB, "a", "10:00", "11:00"),
        (BOB, "b", "10:19:59", "11:30"),
        (CAT, "a", "10:00", "12:00"),
        (CAT, "b", "10:30", "11:00"),
        (DAN, "a", "10:00", "10:30"),
        (DAN, "b", "10:15", "10:45"),
        (DAN, "c", "10:30", "11:00"),
    )
    expected = [(ANN, "a"), (ANN, "b"), (BOB, "b"), (CAT, "b"), (DAN, "c")]
    assert values(visits.rebuild_visits(connections_df), "userid", "mall") == expected


def test_blacklist_applies_per_mall_from_flagged_week_onward(spark):
    days = [
        "20200101",
        "20200108",
        "20200109",
        "20200110",
        "20200111",
        "20200112",
        "20200115",
    ]
    rows = [{"mall": "work", "part_date": day} for day in days] + [
        {"mall": "other", "part_date": "20200109"}
    ]
    visits_df = make_df(spark, tables.TARGET_VISITS, rows, **VISIT)
    blacklist_df = visits.build_blacklist(visits_df, WEEKS)
    assert values(blacklist_df, "mall", "visit_cnt", "min_date") == [
        ("work", 5, "20200108")
    ]
    assert values(
        visits.summarise_daily_visits(visits_df, WEEKS), "part_date", "mall_list"
    ) == [
        ("20200101", ["work"]),
        ("20200109", ["other"]),
    ]
    last_week_df = visits_df.filter("part_date = '20200115'")
    assert visits.summarise_daily_visits(
        last_week_df, Periods.parse("20200115"), blacklist_df
    ).isEmpty()


def test_weekly_mall_counts_preserve_case_and_punctuation_in_names(spark):
    mall_days = [
        ("[a, b]", "20200101"),
        ("Mall", "20200101"),
        ("mall", "20200102"),
        ("[a, b]", "20200102"),
    ]
    visits_df = make_df(
        spark,
        tables.TARGET_VISITS,
        [{"mall": mall, "part_date": day} for mall, day in mall_days],
        **VISIT,
    )
    weekly_df = visits.summarise_period_visits(
        visits.summarise_daily_visits(visits_df, WEEKS), WEEKS
    )
    assert weekly_df.first().mall_list == {"Mall": 1, "[a, b]": 2, "mall": 1}
    assert values(
        visits.get_top_mall(weekly_df), "mall", "distinct_malls", "visit_share"
    ) == [("[a, b]", 3, 0.5)]


def test_weekly_summary_from_raw_connections_uses_three_shuffles(spark):
    visits_df = visits.rebuild_visits(
        make_connections_df(
            spark, (ANN, "a", "10:00", "11:00"), (BOB, "a", "10:00", "11:00")
        )
    )
    plan = get_executed_plan(
        visits.summarise_period_visits(
            visits.summarise_daily_visits(visits_df, WEEKS), WEEKS
        )
    )
    assert plan.count("Exchange ") == 3


def test_activity_averages_reset_monthly_and_end_six_days_after_last_week(spark):
    counts = {
        "20200120": 10,
        "20200125": 2,
        "20200131": 4,
        "20200201": 6,
        "20200210": 8,
        "20200211": 1,
    }
    daily_df = make_df(
        spark,
        "part_date string, act_d long, userid string",
        list(counts.items()),
        userid=ANN,
    )
    weekly_df = make_df(
        spark,
        "userid string, start_date string, end_date string",
        [(ANN, "20200122", "20200128")],
    )
    assert values(
        activity.compute_prospect_activity(daily_df, weekly_df),
        "part_date",
        "act_w",
        "act_m",
    ) == [
        ("20200125", 6.0, 6.0),
        ("20200131", 3.0, 16 / 3),
        ("20200201", 6.0, 6.0),
        ("20200210", 8.0, 7.0),
    ]


def test_week_spanning_month_boundary_sums_only_first_month_activity(spark):
    week_defaults = {"start_date": "20200129", "mall_cnt": 2, "timespan_mall_avg": 45}
    weekly_df = make_df(spark, tables.VISIT_WEEKLY, [(ANN,), (BOB,)], **week_defaults)
    daily_rows = [
        (ANN, 1, "20200110", "weekday"),
        (ANN, 2, "20200130", "weekday"),
        (ANN, 4, "20200201", "weekend"),
    ]
    daily_rows += [(ANN, 8, "20200203", "weekday"), (BOB, 5, "20200203", "weekday")]
    daily_df = make_df(
        spark,
        "userid string, act_d long, part_date string, part_dtype string",
        daily_rows,
    )
    portrait_df = portraits.build_prospect_portrait(
        weekly_df, daily_df, Periods.parse("20200129")
    )
    assert values(
        portrait_df,
        "userid",
        "duration_m",
        "act_weekday",
        "act_weekend",
        "act_w",
        "act_m",
    ) == [
        (ANN, 90, 5.0, 4.0, 2.0, 3.0),
        (BOB, 90, None, None, None, None),
    ]


def test_sessionize_splits_only_on_gaps_over_twenty_minutes(spark):
    connections_df = make_connections_df(
        spark,
        *[(ANN, "a", "10:00", "12:00")] * 2,
        (ANN, "a", "10:30", "10:31"),
        (ANN, "a", "12:20", "12:30"),
        (ANN, "a", "12:50:00.001", "13:00"),
    )
    assert values(footfall.sessionize(connections_df), "endt", "conn_cnt") == [
        (to_epoch_millis("12:30"), 3),
        (to_epoch_millis("13:00"), 1),
    ]


def test_audit_reports_missing_days_duplicates_and_late_rows(spark):
    valid_row = {
        "userid": ANN,
        "startt": to_epoch_millis("00:00"),
        "endt": to_epoch_millis("00:01"),
        "part_date": "20200101",
    }
    traces_df = make_df(
        spark,
        tables.SIGNAL_TRACE,
        [{}, {}, {"userid": None, "endt": 0}, {"part_date": "20200103"}],
        **valid_row,
    )
    audit_df = audits.audit_daily_traces(traces_df)
    assert values(audit_df, *audit_df.columns) == [
        ("20200101", 3, 1, 1, 1, 1, 0),
        ("20200102", 0, 0, 0, 0, 0, 0),
        ("20200103", 1, 1, 0, 0, 0, 1),
    ]


def test_sketches_count_distinct_users_per_period_at_high_and_low_cardinality(spark):
    # Each day has 20,000 users, half of them also seen the previous day, plus 20,000 rows with a placeholder user ID.
    many_users_df = spark.range(120_000).selectExpr(
        "if(id % 2 = 0, '00000000000', string(id % 40000 DIV 2 + id DIV 40000 * 10000)) AS userid",
        "'big' AS mall",
        "array('20200131', '20200201', '20200205')[int(id DIV 40000)] AS part_date",
    )
    single_user_df = make_df(
        spark,
        "userid string, mall string, part_date string",
        [(ANN, "small", "20200131")] * 3,
    )
    estimates_df = footfall.estimate_distinct_visitors(
        many_users_df.union(single_user_df).selectExpr("*", "'center' AS area")
    )
    assert set(
        values(estimates_df.filter("mall = 'small'"), "conn_cnt", "visitors")
    ) == {(3, 1)}
    assert values(
        estimates_df.filter("mall = 'big' AND period <> 'day'"),
        "period_start",
        "conn_cnt",
        "visitors",
    ) == [
        (start, row_count, pytest.approx(user_count, rel=0.03))
        for start, row_count, user_count in [
            ("20200101", 40_000, 20_001),
            ("20200129", 80_000, 30_001),
            ("20200201", 80_000, 30_001),
            ("20200205", 40_000, 20_001),
        ]
    ]


def test_dwell_quantiles_handle_many_ties_and_single_visit(spark):
    rows = [
        {"timespan": max(minutes, 180), "part_date": "20200101"}
        for minutes in range(1, 301)
    ] * 20
    visits_df = make_df(
        spark,
        tables.TARGET_VISITS,
        [*rows, {"part_date": "20200104"}],
        mall="a",
        **VISIT,
    )
    weekday, weekend = values(
        footfall.compute_dwell_quantiles(visits_df),
        "part_dtype",
        "visit_cnt",
        "p50",
        "p90",
        "p99",
    )
    assert weekday == (
        "weekday",
        6000,
        180,
        pytest.approx(270, abs=1),
        pytest.approx(297, abs=1),
    )
    assert weekend == ("weekend", 1, 60, 60, 60)


def test_visitor_estimates_are_within_tolerance_of_exact_counts(
    spark, sample_dir, sample_db
):
    users_by_group = defaultdict(list)
    calendar = {
        day["part_date"]: day
        for day in fetch_sql_rows(sample_db, build_sql_statement("period_calendar"))
    }
    for row in fetch_sql_rows(sample_db, build_sql_statement("target_traces")):
        for period, start_col in (
            ("day", "part_date"),
            ("week", "start_date"),
            ("month", "month_start"),
        ):
            users_by_group[
                row["mall"], row["area"], period, calendar[row["part_date"]][start_col]
            ].append(row["userid"])
    estimates = prospects.approx_mall_visitors(spark, sample_dir).collect()
    assert sorted(row[:4] for row in estimates) == sorted(users_by_group)
    for row in estimates:
        exact_count = len(set(users_by_group[row[:4]]))
        assert row.conn_cnt == len(users_by_group[row[:4]])
        assert abs(row.visitors - exact_count) <= 0.03 * exact_count


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, sample_db
):
    dwell_times = defaultdict(list)
    day_types = {
        day["part_date"]: day["part_dtype"]
        for day in fetch_sql_rows(sample_db, build_sql_statement("period_calendar"))
    }
    for row in fetch_sql_rows(sample_db, build_sql_statement("target_visits")):
        dwell_times[row["mall"], row["area"], day_types[row["part_date"]]].append(
            row["timespan"]
        )
    quantiles = prospects.approx_dwell_quantiles(spark, sample_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(dwell_times)
    for row in quantiles:
        sorted_times = sorted(dwell_times[row[:3]])
        assert row.visit_cnt == len(sorted_times)
        for name, probability in footfall.QUANTILES.items():
            ranks = [
                rank
                for rank, minutes in enumerate(sorted_times, 1)
                if minutes == row[name]
            ]
            assert (
                min(abs(rank - probability * len(sorted_times)) for rank in ranks)
                <= 0.002 * len(sorted_times) + 1
            )


def test_daily_and_weekly_summaries_aggregate_without_partial_collect_list(spark):
    visit_values = [
        ("b", 30, 10, "20200101"),
        ("a", 45, None, "20200101"),
        ("a", 20, 5, "20200102"),
    ]
    rows = [
        dict(zip(("mall", "timespan", "dura_sum_min", "part_date"), visit))
        for visit in visit_values
    ]
    visits_df = make_df(
        spark,
        tables.TARGET_VISITS,
        rows,
        userid=ANN,
        enter="10:00:00",
        leave="11:00:00",
        area="center",
    )
    weekly_df = visits.summarise_period_visits(
        visits.summarise_daily_visits(visits_df, WEEKS), WEEKS
    )
    totals = values(
        weekly_df,
        "visit_cnt",
        "mall_cnt",
        "timespan_mall_avg",
        "dura_mall_avg",
        "area_center_cnt",
    )
    assert totals == [(2, 3, 28, 5, 3)] and weekly_df.first().mall_list == {
        "a": 2,
        "b": 1,
    }
    assert "partial_collect_list" not in get_executed_plan(weekly_df)
