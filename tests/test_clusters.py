"""Tests for clusters, cluster profiles and features against hand-computed values."""

import math

import pytest

from mallscope.operators import clusters, features
from mallscope.settings import Settings
from mallscope.sources import tables
from tests.support import make_df, values

WEEK = {"start_date": "20200101", "end_date": "20200107"}
MONTH = {"part_month": "202001"}


def make_cluster_members_df(spark, **cluster_by_user):
    return make_df(spark, tables.VIP_CLUSTERS, list(cluster_by_user.items()), **WEEK)


def make_intention_df(spark, column, **value_by_user):
    rows = [{"userid": user, column: value} for user, value in value_by_user.items()]
    rows.append({"userid": "a", column: 4, "part_type": "target"})
    return make_df(spark, tables.INTENTION_PORTRAIT, rows, part_type="vip", **WEEK)


def test_member_selection_scales_with_group_size_and_breaks_ties_by_userid(spark):
    ages = {"a": 25, "b": 26, "c": 75}
    loyalty = {
        "a1": 9.0,
        "a2": 8.0,
        "a3": 7.0,
        "b1": 3.0,
        "b2": 5.0,
        "b3": 5.0,
        "b4": 4.0,
    }
    loyalty |= {"c1": 3.0, "c2": 4.0, "c3": 4.0, "c4": 6.0, "c5": 2.1}
    # Each user fails one filter, and would otherwise make the first group large enough to yield a member.
    loyalty |= {
        "a lukewarm": 2.0,
        "a no prospect": 9.0,
        "a silent": 9.0,
        "a unknown": 9.0,
        "a minor": 9.0,
    }
    basic_info = [
        {"userid": user, "age": ages[user[0]], "gender": "2" if user[0] == "c" else "1"}
        for user in loyalty
    ]
    basic_info[-2]["gender"], basic_info[-1]["age"] = "3", 17
    user_types = [
        (user, "vip" if user == "a no prospect" else "target") for user in loyalty
    ]
    members_df = clusters.select_cluster_members(
        make_df(
            spark,
            "userid string, loyalty double, start_date string, end_date string",
            [*loyalty.items()],
            **WEEK
        ),
        make_df(
            spark,
            "userid string, part_type string, part_month string",
            user_types,
            **MONTH
        ),
        make_df(
            spark,
            "userid string, part_month string",
            [(user,) for user in loyalty if user != "a silent"],
            **MONTH
        ),
        make_df(spark, tables.BASIC_INFO, basic_info, **MONTH),
    )
    assert values(members_df, "userid", "cid", "gender") == [
        ("b2", 3, "m"),
        ("c2", 10, "w"),
        ("c4", 10, "w"),
    ]


def test_mall_histogram_omits_target_and_excluded_malls(spark):
    malls_by_user = {
        "a": {"north": 2, "outlets annex": 5, "depot east": 1},
        "b": {"north": 1},
        "stranger": {"north": 9},
    }
    rows = [
        {"userid": user, "mall_list": list(malls.items())}
        for user, malls in malls_by_user.items()
    ]
    visits_df = make_df(spark, tables.VISIT_WEEKLY, rows, **WEEK)
    members_df = make_cluster_members_df(spark, a=1, b=1)
    assert values(
        clusters.build_mall_histogram(members_df, visits_df), "mall", "mcnt"
    ) == [("depot east", 1), ("north", 3)]
    assert values(
        clusters.build_mall_histogram(
            members_df, visits_df, Settings(excluded_malls=["depot"])
        ),
        "mall",
    ) == ["north"]


def test_hour_similarity_is_scaled_per_cluster_and_excludes_midnight_and_unknown_hours(
    spark,
):
    hours = dict(zip("abcdefghi", [20, 20, 20, 9, 9, 13, 0, -1, 7]))
    members_df = make_cluster_members_df(spark, **dict.fromkeys("abcdefgh", 1), i=2)
    similarity_df = clusters.compute_hour_similarity(
        members_df, make_intention_df(spark, "act_hour", **hours)
    )
    assert values(similarity_df, "cid", "act_hour", "act_sim") == [
        (1, 9, 0.5),
        (1, 13, 0.0),
        (1, 20, 1.0),
        (2, 7, None),
    ]


def test_contacts_are_limited_to_cluster_members_and_matching_month(spark):
    pairs = [
        ("a", "x", 1, 0.5),
        ("x", "a", 1, 0.9),
        {"userid": "a", "opp_userid": "y", "part_month": "202002"},
    ]
    contacts_df = clusters.contacts(
        make_cluster_members_df(spark, a=3),
        make_df(spark, tables.SOCIAL_DISTANCE, pairs, **MONTH),
    )
    assert values(contacts_df, "userid", "opp_userid", "cid", "social_inti") == [
        ("a", "x", 3, 0.5)
    ]


def test_shopping_profile_average_includes_zeros_and_ignores_nulls(spark):
    scores_df = make_intention_df(
        spark, "shop_score", a=0.0, b=3.0, c=None, e=0.1, f=0.1
    )
    profile_df = clusters.build_shopping_profile(
        make_cluster_members_df(spark, a=1, b=1, c=1, d=1, e=2, f=2), scores_df
    )
    assert values(profile_df, "cid", "shop_avg", "shop_std", "null_score") == [
        (1, 1.5, 1.5, 0.75),
        (2, 0.1, 0.0, 0.0),
    ]


def test_activity_profile_uses_log_scale_and_treats_nulls_as_zero(spark):
    portrait = [{"userid": "a", "act_weekday": math.e**2 - 1}, {"userid": "b"}]
    portrait = make_df(
        spark, tables.TARGET_PORTRAIT, portrait, act_weekend=math.e - 1, **WEEK
    )
    profile_df = clusters.build_activity_profile(
        make_cluster_members_df(spark, a=1, b=1, absent=1), portrait
    )
    (row,) = values(
        profile_df,
        "act_weekday_avg",
        "act_weekday_std",
        "act_weekend_avg",
        "act_weekend_std",
    )
    assert row == pytest.approx((1, 1, 1, 0))


def test_computes_similarity_features_for_members_and_prospects(spark):
    profiles = clusters.ClusterProfiles(
        ages=make_df(
            spark,
            tables.CLUSTER_AGE_SIMILARITY,
            [(2, 20, "w", 0.5), (2, 21, "w", None)],
            **WEEK
        ),
        malls=make_df(
            spark,
            tables.CLUSTER_MALL_HISTOGRAM,
            [(2, "north", 10), (4, "south", 7)],
            **WEEK
        ),
        hours=make_df(spark, tables.CLUSTER_HOUR_SIMILARITY, [(2, 20, 0.25)], **WEEK),
        contacts=make_df(
            spark,
            tables.CLUSTER_SOCIAL_INTIMACY,
            [("x", "full", 2, 0.3), ("y", "full", 4, 0.6)],
            **WEEK
        ),
        shopping=make_df(
            spark, tables.CLUSTER_SHOP_PROFILE, [(2, 2.0, 0.5, 0.25)], **WEEK
        ),
        activity=make_df(
            spark, tables.CLUSTER_ACTIVITY_PROFILE, [(2, 0.5, 0.25, 1.0, 0.0)], **WEEK
        ),
    )
    malls = [("north", 3), ("south", 4), ("outlets", 9)]
    users = [
        {
            "userid": "full",
            "shop_score": 5.0,
            "act_weekday": math.e**2 - 1,
            "mall_list": malls,
        },
        {"userid": "flat ages", "age": 21, "shop_score": 0.0},
        {"userid": "other age", "age": 22},
        {"userid": "midnight", "act_hour": 0},
        {"userid": "no hour", "act_hour": -1},
    ]
    schema = (
        "userid string, cid int, age int, part_type string, act_weekday double, act_weekend double, "
        "mall_list map<string,bigint>, act_hour int, shop_score double, start_date string, end_date string"
    )
    rows = [
        user | {"part_type": part_type}
        for user in users
        for part_type in ("vip", "target")
    ]
    features_df = features.compute_similarity_features(
        make_df(spark, schema, rows, cid=2, age=20, act_hour=20, **WEEK), profiles
    )
    actual = {
        (row.userid, row.part_type): tuple(row[name] for name in features.FEATURES)
        for row in features_df.collect()
    }

    full_features = pytest.approx(
        (2, 2, 0.5, 0.25, 2, 2, None, math.log(1 + 30 / 5), 0.6)
    )
    inactive_features = (0.75, -2 / 3, None, 0, 0)
    assert actual == {
        ("full", "vip"): full_features,
        ("full", "target"): full_features,
        ("flat ages", "vip"): pytest.approx((2, 2, 0, 0.25, *inactive_features)),
        ("flat ages", "target"): pytest.approx((2, 2, None, 0.25, *inactive_features)),
        ("other age", "vip"): pytest.approx((2, 2, 0, 0.25, *inactive_features)),
        ("midnight", "vip"): pytest.approx((2, 2, 0.5, 0, *inactive_features)),
        ("no hour", "vip"): pytest.approx((2, 2, 0.5, 0, *inactive_features)),
    }
