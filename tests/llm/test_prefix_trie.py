"""Tests for the conversation trie. All inline turns are synthetic test data."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mallscope.llm import prefix_trie, queries
from mallscope.llm.prefix_trie import build_conversation_trie, find_shared_prefixes
from tests.llm.corpus import generate_text, split_words
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns.items()
    }


def brute_force_trie_nodes(conversations):
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def build_node_row(node):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in members[node] if conversations[conv_id] == node
        )
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(members[descendant]) - 1) * len(split_words(descendant[-1][1]))
                for descendant in get_subtree(node)
                if descendant
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, members))


def collect_nodes(report_df):
    return sorted(map(tuple, report_df.collect()))


@pytest.mark.parametrize("shard_turns", [1, 25, 8192])
def test_trie_matches_brute_force_for_any_shard_size(
    spark, monkeypatch, spark_options, shard_turns
):
    spark_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("user", "hi there"),
        ("bot", "hi"),
        (None, "a\tb\nc"),
        ("", None),
        ("use", "rhi"),
    ]
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (conv_id, turn, *rng.choice(messages))
        for conv_id in ids[:200]
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (conv_id, turn, *messages[1]) for conv_id in ids[200:] for turn in (None, 7)
    ]
    rows += (
        [(conv_id, 0, *rng.choice(messages)) for conv_id in ids[:30]]
        + rows[:10]
        + [(None, 0, "user", "nobody's")]
    )
    rows += [
        (conv_id, 0, "user", generate_text(1, 60_000)) for conv_id in (2**62, -(2**62))
    ]
    rng.shuffle(rows)
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.create_map() for name in ("node", "place", "count", "a.b")}
    )
    conv_ids_df = make_df(
        spark, "conv_id long", [(900,), (900,), (-900,), (ids[0],), (None,)]
    )
    expected = brute_force_trie_nodes(
        group_turns_by_conversation(rows) | {900: (), -900: ()}
    )
    assert collect_nodes(queries.build_trie_report(turns_df, conv_ids_df)) == expected


def test_shared_prefixes_match_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 25)
    rng = random.Random(3)
    messages = ["yes", "no", None]
    rows = [
        (conv_id, turn, "user", rng.choice(messages))
        for conv_id in range(-20, 130)
        for turn in range(rng.randint(1, 5))
    ]
    conversations = group_turns_by_conversation(rows) | {500: ()}
    expected = []
    for conv_id, turns in sorted(conversations.items()):
        prefix_len, negated_source_id = max(
            [(0, 0)]
            + [
                (len(commonprefix([turns, conversations[other_id]])), -other_id)
                for other_id in conversations
                if other_id < conv_id
            ]
        )
        is_covered = any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
        expected.append(
            (
                conv_id,
                len(turns),
                prefix_len,
                -negated_source_id if prefix_len else None,
                is_covered,
            )
        )
    prefixes_df = find_shared_prefixes(
        build_conversation_trie(
            make_df(spark, TURNS_SCHEMA, rows), make_df(spark, "conv_id long", [(500,)])
        )
    )
    assert values(prefixes_df, *prefixes_df.columns) == expected


def test_heavily_duplicated_conversation_ids_are_split_into_bounded_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 100)
    trie = build_conversation_trie(
        make_df(
            spark,
            TURNS_SCHEMA,
            [(conv_id, 0, "user", "a b") for conv_id in range(1000)],
        )
    )
    id_chunks = [ids for _, ids in values(trie.ends, "shard", "conv_ids")]
    assert max(map(len, id_chunks)) == 100 and [
        conv_id for ids in id_chunks for conv_id in ids
    ] == list(range(1000))
    nodes = values(trie.nodes, "depth", "n_convs", "n_ends", "saved_tokens")
    assert nodes == [(0, 1000, 0, 1998), (1, 1000, 1000, 1998)]


def test_long_conversation_does_not_require_one_pass_per_level(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'again' AS text"
    )
    nodes_df = build_conversation_trie(turns_df).nodes
    assert values(nodes_df, "depth", "saved_tokens") == [
        (depth, min(20_001 - depth, 20_000)) for depth in range(20_001)
    ]


def test_trie_is_empty_without_conversations(spark):
    assert queries.build_trie_report(make_df(spark, TURNS_SCHEMA, [])).collect() == []
    assert (
        queries.build_trie_report(make_df(spark, TURNS_SCHEMA, [(None,)])).collect()
        == []
    )


def test_shared_prefixes_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert collect_nodes(
        queries.shared_prefixes(spark, sample_dir)
    ) == brute_force_trie_nodes(group_turns_by_conversation(rows))
