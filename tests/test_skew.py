"""Tests that the code paths for hot keys and large lookup tables return the same rows as the default paths.

Size thresholds are lowered so that small inputs exercise those paths.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mallscope.operators import joins, pagerank, people, ranking, social
from mallscope.operators.pagerank import CallGraph
from mallscope.plans.history import HistoryWorkspace
from mallscope.queries.sql import build_sql_statement
from mallscope.sources import tables
from mallscope.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    fetch_sql_rows,
    values,
)


@pytest.fixture
def many_tasks(spark_options):
    spark_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def no_broadcast(spark_options):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, monkeypatch, no_broadcast, how
):
    facts_df = make_df(
        spark,
        "key string, n int",
        [("hot", 1)] * 50 + [("cold", 2), ("unknown", 3), (None, 4)],
    )
    lookup_df = make_df(
        spark,
        "key string, tag string",
        [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.LookupTable(lookup_df, ["key"]).join(facts_df, how)
    )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    salted_df = joins.LookupTable(lookup_df, ["key"]).join(facts_df, how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_salting_and_ranking_preserve_unhashable_columns(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", 1)
    facts_df = spark.range(3).selectExpr(
        "id", "'hot' AS key", "array(map('a', id)) AS notes", "parse_json('1') AS more"
    )
    joined_df = joins.LookupTable(
        make_df(spark, "key string", [("hot",)]), ["key"]
    ).join(facts_df)
    ranked_df = ranking.rank_within(joined_df, ["key"], place=["id desc"])
    assert values(ranked_df, "place", "notes") == [
        (3 - row_id, [{"a": row_id}]) for row_id in (2, 1, 0)
    ]


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, monkeypatch, no_broadcast, many_tasks
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    duplicates_df = spark.range(3200, numPartitions=32).select(
        F.lit("hot").alias("key")
    )
    joined_df = joins.LookupTable(
        make_df(spark, "key string", [("hot",)]), ["key"]
    ).join(duplicates_df)
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 3200 / 3
    )


@pytest.mark.parametrize("limit", [20, 10_000])
def test_ranks_match_brute_force_reference(spark, monkeypatch, many_tasks, limit):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", limit)
    rng = random.Random(1)
    groups = ["hot"] * 400 + ["warm"] * 60 + ["cold"] * 5 + [None] * 30
    # Half of the scores are equal, so the tied rows span several ranges.
    rows = [
        (group, row_id, rng.choice([0.5, 0.5, 0.5, None, 0.0, rng.random()]))
        for row_id, group in enumerate(groups)
    ]
    ranked_df = ranking.rank_within(
        make_df(spark, "key string, id int, score double", rows),
        ["key"],
        shared=["score desc"],
        unique=["score", "id"],
    )

    def get_sort_key(row):
        return -1 if row[2] is None else row[2]

    expected = [
        (
            row[1],
            1
            + sum(
                other[0] == row[0] and get_sort_key(other) > get_sort_key(row)
                for other in rows
            ),
            1
            + sum(
                other[0] == row[0]
                and (get_sort_key(other), other[1]) < (get_sort_key(row), row[1])
                for other in rows
            ),
        )
        for row in rows
    ]
    assert values(ranked_df, "id", "shared", "unique") == expected


def test_top_n_is_exact_for_large_limit(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", 20)
    assert values(ranking.take_top_n(spark.range(200), ["id desc"], 50), "id") == list(
        range(150, 200)
    )


def test_social_distance_matches_sql_with_range_partitioned_ranking(
    spark, sample_dir, sample_db, monkeypatch, many_tasks
):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", 4)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    expected = fetch_sql_rows(sample_db, build_sql_statement("social_distance"))
    assert_same_rows(
        HistoryWorkspace(spark, sample_dir).read(tables.SOCIAL_DISTANCE), expected
    )
    # All pairs are materialized once. Large groups are materialized once per side and once to rank the final score.
    row_counts = [
        df.count()
        for df in materialized_dfs
        if {"userid", "opp_userid"} <= set(df.columns)
    ]
    assert len(row_counts) == 4 and row_counts.count(len(expected)) == 1
    assert sum("_range" in df.columns for df in materialized_dfs) == 3


@pytest.fixture(scope="module")
def graph():
    """Return the edges and damped transition matrix of a graph with a hub, a sink, a closed 2-cycle and random edges."""
    rng = random.Random(2)
    edges = (
        {(0, n) for n in range(1, 40)}
        | {(n, 1) for n in range(2, 40)}
        | {(40, 41), (41, 40), (42, 40)}
    )
    edges |= {(rng.randrange(2, 40), rng.randrange(40)) for _ in range(80)}
    edges = sorted((caller, callee) for caller, callee in edges if caller != callee)
    out_degree = Counter(caller for caller, _ in edges)
    transition_matrix = np.zeros((43, 43))
    for caller, callee in edges:
        transition_matrix[callee, caller] = 0.85 / out_degree[caller]
    return [
        ("202001", f"{caller:02}", f"{callee:02}") for caller, callee in edges
    ], transition_matrix


@pytest.mark.parametrize("shard_edges", [4, 10_000])
def test_pagerank_matches_matrix_iteration(spark, monkeypatch, graph, shard_edges):
    monkeypatch.setattr(pagerank, "SHARD_EDGES", shard_edges)
    edges, transition_matrix = graph
    expected = np.ones(len(transition_matrix))
    for _ in range(12):
        expected = 0.15 + transition_matrix @ expected
    ranked_df = CallGraph(
        make_df(spark, "part_month string, userid string, opp_userid string", edges)
    ).pagerank(12)
    assert [
        score for _, score in values(ranked_df, "userid", "score")
    ] == pytest.approx(expected, rel=1e-12)
    assert values(ranked_df, "userid", "in_d", "out_d")[1] == ("01", 39, 0)


def test_converged_pagerank_solves_linear_system(spark, graph):
    edges, transition_matrix = graph
    result = CallGraph(
        make_df(spark, "part_month string, userid string, opp_userid string", edges)
    ).settle()
    expected = np.linalg.solve(
        np.eye(len(transition_matrix)) - transition_matrix,
        np.full(len(transition_matrix), 0.15),
    )
    assert [
        score for _, score in values(result.scores, "userid", "score")
    ] == pytest.approx(expected, rel=1e-8)
    assert result.last_change <= 1e-8
    assert result.iterations < 60


def test_adaptive_execution_splits_skewed_key_in_large_table_joins(
    spark, spark_options, no_broadcast
):
    spark_options(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    unique_key = "string(12000000000 + id)"
    skewed_key = f"if(id % 3 = 0, '12000000000', {unique_key})"

    def generate_df(table, **expressions):
        column_exprs = {"part_month": "202001"} | expressions
        df = spark.range(20_000, numPartitions=8)
        return materialize(
            table.conform(
                df.selectExpr(
                    *(f"{column_exprs.get(c, 1)} AS {c}" for c in table.columns)
                )
            )
        )

    cohorts_df = generate_df(tables.BASIC_INFO_COHORT, userid=unique_key).select(
        "userid", "part_type", "part_month"
    )
    pairs_df = generate_df(
        tables.CALL_PAIRS,
        serv_no=unique_key,
        opp_serv_no=skewed_key,
        opp_region_code="451",
    )
    for joined_df in (
        social.call_circle(
            pairs_df, generate_df(tables.VOICE_STATS, userid=unique_key)
        ),
        social.build_mutual_portrait(
            cohorts_df,
            generate_df(
                tables.SOCIAL_DISTANCE, userid=skewed_key, opp_userid=unique_key
            ),
        ),
        people.get_cohort_homes(
            cohorts_df,
            generate_df(tables.RESIDENCE, userid=skewed_key, lng="id", days="id"),
        ),
    ):
        assert "skew=true" in get_executed_plan(joined_df)


def test_pagerank_convergence_uses_compact_state_and_scores_months_independently(
    spark, monkeypatch, graph
):
    edges, transition_matrix = graph
    state_schemas = []
    original_snapshot = pagerank.Snapshot
    monkeypatch.setattr(
        pagerank,
        "Snapshot",
        lambda df: state_schemas.append(dict(df.dtypes)) or original_snapshot(df),
    )
    two_months_df = make_df(
        spark,
        "part_month string, userid string, opp_userid string",
        [*edges, ("202002", "00", "01")],
    )
    scores = values(
        CallGraph(two_months_df).settle().scores, "part_month", "userid", "score"
    )
    expected = np.linalg.solve(
        np.eye(len(transition_matrix)) - transition_matrix,
        np.full(len(transition_matrix), 0.15),
    )
    assert [score for *_, score in scores] == pytest.approx(
        [*expected, 0.15, 0.2775], rel=1e-8
    )
    assert all(
        "string" not in schema.values()
        and len(schema) <= 1 + 2 * pagerank.HISTORY_BLOCKS
        for schema in state_schemas
    )
