from collections import Counter

import pytest

from mallscope.operators import market, people
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, make_df, values


def test_personal_details_use_latest_account_per_number_and_fill_only_nulls(spark):
    accounts = [
        {"user_id": 9, "cust_id": 1, "serv_no": ANN, "cust_age": 70},
        *[{"user_id": 10, "cust_id": 2, "serv_no": ANN, "cust_gender": ""}] * 2,
        {"user_id": 11, "cust_id": 1, "serv_no": BOB},
        {"user_id": 12, "cust_id": 99, "serv_no": BOB},
        {"user_id": 13, "cust_id": 1, "serv_no": CAT, "city_code": "2302"},
    ]
    subscribers_df = make_df(
        spark, tables.SUBSCRIBER, accounts, city_code="2301", part_month="202001"
    )
    customers_df = make_df(
        spark,
        tables.CUSTOMER_BASE,
        [(1,), (2,), (2,)],
        gender="2",
        age=30,
        part_date="20200101",
    )
    details_df = people.build_personal_details(subscribers_df, customers_df)
    assert values(details_df, "userid", "user_id", "gender", "age") == [
        (ANN, 10, "", 30)
    ]


def test_catchment_uses_most_frequent_home_with_valid_coordinates(spark):
    homes = [
        (ANN, 126.5, 45.83, 9),
        (ANN, 126.5, 45.8, 1),
        (BOB, 9e18, 45.8, 9),
        (BOB, 126.5, 45.8, 1),
        (CAT, 0, 0, 9),
    ]
    catchment_df = market.compute_catchment(
        make_df(
            spark, tables.RESIDENCE_COHORT, homes, part_type="vip", part_month="202001"
        ),
        make_df(spark, tables.MALL_CELL_INFO, [("outlets", "A", 126.5, 45.8)]),
    )
    assert values(catchment_df, "from_km", "user_cnt") == [(0, 1), (2, 1)]


def test_duplicate_home_rows_are_sampled_independently(spark):
    users = [
        {"userid": ANN, "part_type": "vip"},
        {"userid": ANN, "part_type": "target"},
        {"userid": BOB},
    ]
    details_df = make_df(spark, tables.BASIC_INFO_COHORT, users, part_type="vip")
    homes_df = make_df(
        spark, tables.RESIDENCE, [(ANN, 1, 2, 3)] * 1000 + [(None, 1, 2, 3)]
    )
    sample_counts = Counter(
        values(people.sample_users_with_homes(details_df, homes_df), "part_type")
    )
    assert sample_counts == {"vip": 1000, "target": pytest.approx(200, abs=60)}
