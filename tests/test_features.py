"""Tests for the mall similarity and social similarity features."""

import math

import pytest

from mallscope.operators import clusters, features
from mallscope.sources import tables
from tests.support import ANN, BOB, get_executed_plan, make_df, values

CLUSTER = {"cid": 1, "start_date": "20200101", "end_date": "20200107"}
SUBJECTS_SCHEMA = (
    "part_type string, mall_list map<string,bigint>, userid string, start_date string, end_date string, cid int, "
    "age int, act_weekday double, act_weekend double, act_hour int, shop_score double"
)


def test_mall_and_social_similarity_use_single_sort_merge_join(spark, spark_options):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    defaults = CLUSTER | {"age": 20, "act_hour": 9}
    users_df = make_df(
        spark,
        SUBJECTS_SCHEMA,
        [("vip", {"a": 3, "b": 4}), ("target", {"a": 1})],
        userid=ANN,
        **defaults
    )
    profiles = clusters.ClusterProfiles(
        make_df(spark, tables.CLUSTER_AGE_SIMILARITY, [defaults]),
        make_df(spark, tables.CLUSTER_MALL_HISTOGRAM, [defaults], mall="a", mcnt=5),
        make_df(spark, tables.CLUSTER_HOUR_SIMILARITY, [defaults]),
        make_df(
            spark,
            tables.CLUSTER_SOCIAL_INTIMACY,
            [(BOB, ANN, 1, 0.2), (BOB, ANN, 2, 0.7)],
            **defaults
        ),
        make_df(spark, tables.CLUSTER_SHOP_PROFILE, [defaults], null_score=0.5),
        make_df(
            spark, tables.CLUSTER_ACTIVITY_PROFILE, [defaults], act_weekday_avg=1.0
        ),
    )
    features_df = features.compute_similarity_features(users_df, profiles)
    assert values(features_df, "part_type", "social_sim", "mall_sim") == [
        ("target", 0.7, pytest.approx(math.log(6))),
        ("vip", 0.7, pytest.approx(math.log(4))),
    ]
    assert get_executed_plan(features_df).count("SortMergeJoin") == 1
