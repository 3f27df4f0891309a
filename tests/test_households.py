import random
from datetime import date

from mallscope.operators import households
from mallscope.periods import Periods
from mallscope.plans import personal
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, DAN, make_df, to_epoch_millis, values


def test_home_location_is_site_with_most_nights_with_ties_broken_by_recency(spark):
    cells = [
        ("A", 1.0, 9.0),
        ("A", 2.0, 1.0),
        ("A", 0.0, 0.0),
        ("A2", 1.0, 9.0),
        ("B", 5.0, 5.0),
        ("none", 0.0, 0.0),
    ]
    events = [
        (ANN, "A", "22:00", "20200101"),
        (ANN, "A2", "05:59:59", "20200103"),
        (ANN, "B", "23:00", "20200105"),
        (ANN, "B", "01:00", "20200106"),
        (ANN, "B", "06:00", "20200107"),
        (ANN, "B", "21:59:59", "20200108"),
        (BOB, "A", "23:00", "20200101"),
        (BOB, "B", "23:30", "20200101"),
        (CAT, "none", "23:00", "20200101"),
        ("00000000000", "A", "23:00", "20200101"),
    ]
    rows = [
        (user, cell, to_epoch_millis(time_of_day, day))
        for user, cell, time_of_day, day in events * 2
    ]
    traces_df = make_df(spark, "userid string, baseid string, startt long", rows)
    homes_df = households.infer_home_locations(
        traces_df, make_df(spark, tables.CELL_INFO, cells)
    )
    assert values(homes_df, *homes_df.columns) == [
        (ANN, 1.0, 9.0, 2, 3),
        (BOB, 5.0, 5.0, 1, 1),
    ]


def test_core_customer_is_counted_once_across_shared_families(spark, work):
    week = {"start_date": "20200108", "end_date": "20200114"}
    customers = [
        {"userid": ANN, "cnt_w": 2, "loyalty": 4.0},
        {"userid": BOB, "cnt_w": 1},
    ]
    work.write(
        tables.VIP_PORTRAIT, make_df(spark, tables.VIP_PORTRAIT, customers, **week)
    )
    memberships = [
        ("one", ANN),
        ("one", CAT),
        ("one", CAT),
        ("two", ANN),
        ("two", BOB),
        ("two", CAT),
        ("", ANN),
        ("", DAN),
    ]
    rows = [
        {"family_id": family_id, "serv_no": user_id}
        for family_id, user_id in memberships
    ]
    exclusion_cases = [
        {"offnet_date": date(2020, 1, 14)},
        {"part_date": "20200109"},
        {"part_date": "20200115"},
    ]
    rows += [
        {"family_id": "one", "serv_no": DAN, **overrides}
        for overrides in exclusion_cases
    ]
    work.raw.replace(
        tables.FAMILY_MEMBERS,
        make_df(spark, tables.FAMILY_MEMBERS, rows, part_date="20200114"),
    )

    personal.family_prospects(work, Periods(date(2020, 1, 1), count=2))
    prospects_df = work.read(tables.FAMILY_PROSPECTS)
    assert values(prospects_df, *prospects_df.columns) == [
        (CAT, 2, 4.0, 3, *week.values())
    ]


def compute_family_prospects(spark, memberships, customer_ids):
    week = {"start_date": "20200108", "end_date": "20200114"}
    member_rows = [
        {"family_id": family_id, "serv_no": f"{user_id:011}"}
        for family_id, user_id in memberships
    ]
    vip_rows = [
        {"userid": f"{user_id:011}", "cnt_w": user_id % 3, "loyalty": float(user_id)}
        for user_id in customer_ids
    ]
    return households.family_prospects(
        make_df(spark, tables.FAMILY_MEMBERS, member_rows, part_date="20200114"),
        make_df(
            spark,
            "part_date string, start_date string, end_date string",
            [("20200114",)],
            **week,
        ),
        make_df(spark, tables.VIP_PORTRAIT, vip_rows, **week),
    )


def test_prospects_match_brute_force_for_overlapping_large_and_small_families(spark):
    rng = random.Random(1)
    families = [
        set(rng.sample(range(200), size)) for size in [70, 60, 33, 32, *[3] * 80]
    ]
    customer_ids, expected = set(range(0, 200, 3)), []
    for user_id in sorted({*range(200)} - customer_ids):
        if related_ids := {
            other_id
            for members in families
            if user_id in members
            for other_id in members & customer_ids
        }:
            expected.append(
                (
                    f"{user_id:011}",
                    len(related_ids),
                    max(related_ids),
                    sum(other_id % 3 for other_id in related_ids),
                )
            )
    memberships = [
        (str(family_id), user_id)
        for family_id, members in enumerate(families)
        for user_id in members
    ]
    prospects_df = compute_family_prospects(spark, memberships, customer_ids)
    assert (
        values(prospects_df, "userid", "core_cnt", "loyalty_max", "visit_cnt")
        == expected
    )


def test_large_family_with_overlapping_memberships_avoids_pairwise_join(spark):
    memberships = [
        (family_id, user_id)
        for user_id in range(100_000)
        for family_id in ("firm", str(user_id // 2))
    ]
    prospects_df = compute_family_prospects(spark, memberships, range(0, 100_000, 2))
    assert values(prospects_df.groupBy("core_cnt").count(), "core_cnt", "count") == [
        (50_000, 50_000)
    ]
