import pytest

from mallscope.operators import social, voice
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, DAN, make_df, values


def make_counter_defaults(table, value):
    return {
        name: value for name, data_type in table.types.items() if data_type == "bigint"
    } | {"part_month": "202001"}


def test_flags_only_outlier_phone_numbers(spark):
    typical_rows = [
        {"serv_no": f"1200000{n:04}", "calling_cnt": 8 + n % 5} for n in range(100, 140)
    ]
    edge_case_rows = [
        {"serv_no": ANN, "calling_cnt": 100_000},
        {"serv_no": BOB, "calling_dur": 0, "called_cnt": 0},
        {"serv_no": CAT, "home_region_code": "452"},
        {"serv_no": "04510000000"},
        {"serv_no": None},
    ]
    defaults = make_counter_defaults(tables.VOICE_BY_CELL, 10) | {
        "home_region_code": "451"
    }
    stats_df = voice.flag_outliers(
        voice.aggregate_monthly_calls(
            make_df(
                spark, tables.VOICE_BY_CELL, typical_rows + edge_case_rows, **defaults
            )
        )
    )
    assert stats_df.count() == len(typical_rows) + 2
    assert values(stats_df.filter("NOT part_valid"), "userid") == [ANN]
    assert values(
        stats_df.filter(f"userid = '{BOB}'"), "called_avg", "calling_univ"
    ) == [(None, 0.0)]


def test_call_circle_keeps_valid_local_pairs_and_ignores_invalid_dates(spark):
    rows = [
        {"first_call_date": "20200130", "last_call_date": "00000000"},
        {
            "first_call_date": "",
            "last_call_date": "20200202",
            "opp_region_code": "J451",
        },
        {
            "serv_no": BOB,
            "opp_serv_no": ANN,
            "first_call_date": "20200102",
            "last_call_date": "20200101",
        },
        {"opp_serv_no": ANN},
        {"opp_serv_no": CAT},
        {"opp_serv_no": DAN},
        {"opp_region_code": "452"},
        {"opp_region_code": None},
    ]
    defaults = {
        "serv_no": ANN,
        "opp_serv_no": BOB,
        "opp_region_code": "451",
    } | make_counter_defaults(tables.CALL_PAIRS, 2)
    validity_flags = [(ANN, True), (BOB, True), (CAT, False)]
    stats_df = make_df(
        spark,
        "userid string, part_valid boolean, part_month string",
        validity_flags,
        part_month="202001",
    )
    call_circle_df = social.call_circle(
        make_df(spark, tables.CALL_PAIRS, rows, **defaults), stats_df
    )
    assert values(
        call_circle_df,
        "userid",
        "opp_userid",
        "calling_cnt",
        "call_days_span",
        "call_dens",
    ) == [
        (ANN, BOB, 4, 4, 0.5),
        (BOB, ANN, 2, 0, None),
    ]


def test_closeness_ranks_ties_equally_and_null_metrics_last(spark):
    rows = [
        {"opp_userid": BOB},
        {"opp_userid": CAT},
        {"opp_userid": DAN, "calling_cnt": 0, "called_cnt": 0},
    ]
    defaults = make_counter_defaults(tables.CALL_CIRCLE, 100) | {
        "userid": ANN,
        "busy_dur": 0,
        "busy_cnt": 0,
    }
    closeness_df = social.compute_closeness(
        make_df(spark, tables.CALL_CIRCLE, rows, **defaults)
    )
    assert values(
        closeness_df,
        "opp_userid",
        "calling_avg_r",
        "calling_days_r",
        "score_r",
        "call_score",
    ) == [
        (BOB, 1, 1, 1, 1.0),
        (CAT, 1, 1, 2, 1.0),
        (DAN, 3, 1, 3, pytest.approx(2 / (1.8 + 1))),
    ]


def test_social_portrait_assigns_one_dense_rank_per_user(spark):
    memberships = [(ANN, "vip"), (ANN, "target"), (BOB, "vip"), (CAT, "target")]
    cohorts_df = make_df(
        spark,
        "userid string, part_type string, part_month string",
        memberships,
        part_month="202001",
    )
    stats_df = make_df(
        spark,
        tables.VOICE_STATS,
        [(ANN,), (BOB,), (CAT,)],
        **make_counter_defaults(tables.VOICE_STATS, 3),
    )
    pagerank_df = make_df(
        spark,
        tables.SOCIAL_PAGERANK,
        [(ANN, 2.0, 7), (CAT, 1.0, 40)],
        part_month="202001",
    )
    assert values(
        social.build_user_portrait(cohorts_df, stats_df, pagerank_df),
        "userid",
        "rank_l",
        "rank_g",
        "score_cnt",
    ) == [
        (ANN, 1, 7, None),
        (ANN, 1, 7, None),
        (CAT, 2, 40, None),
    ]
