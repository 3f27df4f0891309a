"""Build a trie of conversation prefixes to measure how much prefix sharing would save in training.

Conversations are sharded by id. Each shard has an inverted index that maps a position and turn to a bitset of the
conversations with that turn at that position. A depth-first search intersects a node's bitset with these postings
to get its children, their sizes and the conversations that end at it. Nodes are keyed by a digest of their path, so
the per-shard tries can be aggregated into the global trie, and even a very common prefix is only one row per shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mallscope.llm.frames import AliasedInput, settle
from mallscope.operators.joins import LookupTable, join_summary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
# Flush a shard once it reaches this many turns. An empty conversation counts as one, so this also bounds bitset size.
SHARD_TURNS = 8192
# ``enter`` and ``leave`` are the DFS entry and exit times; the node's subtree is visited between them.
_SHARD_NODE_SCHEMA = pa.schema(
    {"node": pa.binary(), "parent": pa.binary()}
    | dict.fromkeys(
        ["depth", "n_words", "shard", "conv_id", "n_convs", "enter", "leave"],
        pa.int64(),
    )
    | {"ends": pa.list_(pa.int64())}
)

# A conversation id and its turns as (digest, word count) pairs.
Conversation = tuple[int, list[tuple[bytes, int]]]


class Trie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per node, and ``ends`` lists the conversations that end at each node.

    A node has its digest ``node``, its ``parent`` digest, its ``depth`` and the ``n_words`` of its last turn.
    ``conv_id`` is the minimum id among its ``n_convs`` conversations, and ``parent_conv_id`` is the parent's minimum.
    ``n_leaves`` counts the leaves in its subtree, which includes the node itself. ``saved_tokens`` is the number of
    words saved across the subtree by storing each shared turn once. Each ``ends`` row is a bounded chunk of
    ``node, shard, conv_ids``; the ids ascend when chunks are ordered by ``shard``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> Trie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct prefix of (role, text) pairs.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped; other columns are
    ignored. ``conversations`` may supply additional ``conv_id`` values, which end at the root if they have no turns.
    With no conversations, the trie has no nodes. A single task holds a conversation's digests, but not its texts.
    """
    rows = _hash_turns(turns)
    if conversations is not None:
        source = AliasedInput(conversations)
        conv_ids = (
            source.rows.select(source["conv_id"].cast("long").alias("conv_id"))
            .dropna()
            .distinct()
        )
        rows = rows.unionByName(conv_ids, allowMissingColumns=True)
    sorted_turns = (
        settle(rows)
        .repartitionByRange("conv_id")
        .sortWithinPartitions("conv_id", "turn", "tie")
    )
    search = partial(_search_shards, shard_turns=SHARD_TURNS)
    shard_nodes = settle(
        sorted_turns.select("conv_id", "digest", "n_words").mapInArrow(
            search, from_arrow_schema(_SHARD_NODE_SCHEMA)
        )
    )

    nodes = shard_nodes.groupBy("node", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.size("ends")).alias("n_ends"),
        F.min("shard").alias("shard"),
        F.min_by("leave", "shard").alias("leave"),
    )
    nodes = settle(nodes)
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    enriched_nodes = join_summary(
        nodes.join(_compute_subtree_totals(shard_nodes, nodes), "node"),
        parents,
        "parent",
        "left",
    )
    metric_columns = [
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "n_words",
        "n_ends",
    ]
    return Trie(
        enriched_nodes.select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", *metric_columns
        ),
        shard_nodes.where(F.size("ends") > 0).select(
            "node", "shard", F.col("ends").alias("conv_ids")
        ),
    )


def find_shared_prefixes(trie: Trie) -> DataFrame:
    """Find the longest prefix that each ``conv_id`` can reuse from an earlier conversation.

    The first ``n_shared`` of its ``n_turns`` are its longest common prefix with any conversation that has a smaller
    id. ``shared_with`` is the smallest such id, or null if nothing is shared. A conversation is ``redundant`` if it
    is a prefix of a longer one or a duplicate of an earlier one. Dropping all of those preserves every trie node.
    """
    # A conversation has the minimum id in every node from its fork onward. One without a fork shares all its turns.
    forks = trie.nodes.where(~F.col("conv_id").eqNullSafe(F.col("parent_conv_id")))
    forks = forks.selectExpr(
        "conv_id", "greatest(depth - 1, 0) AS fork_depth", "parent_conv_id"
    )
    terminal_nodes = trie.nodes.where("n_ends > 0").selectExpr(
        "node", "depth", "n_children", "conv_id AS least"
    )
    conversation_ends = join_summary(trie.ends, terminal_nodes, "node").withColumn(
        "conv_id", F.explode("conv_ids")
    )
    n_shared = F.coalesce("fork_depth", "depth")
    return conversation_ends.join(forks, "conv_id", "left").select(
        "conv_id",
        F.col("depth").alias("n_turns"),
        n_shared.alias("n_shared"),
        F.when(n_shared > 0, F.coalesce("parent_conv_id", "least")).alias(
            "shared_with"
        ),
        F.expr("n_children > 0 OR conv_id <> least").alias("redundant"),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Reduce each turn to a digest and word count, keeping its role and text only where needed as a tiebreaker."""
    source = AliasedInput(turns)
    rows = source.rows.select(
        source["conv_id"].cast("long").alias("conv_id"),
        source["turn"].alias("turn"),
        F.xxhash64(source["conv_id"], source["turn"]).alias("place"),
        F.coalesce(source["role"], F.lit("")).alias("role"),
        source.text.alias("text"),
    ).where("conv_id IS NOT NULL")
    duplicate_positions = LookupTable(
        rows.groupBy("place").count().where("count > 1"), ["place"], salted=False
    )
    content = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return duplicate_positions.join(rows, "left").select(
        "conv_id",
        "turn",
        F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias("tie"),
        F.unhex(F.left(F.sha2(content, 256), F.lit(2 * DIGEST_BYTES))).alias("digest"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )


def _compute_subtree_totals(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's child count, leaf count and saved tokens without a separate pass per level.

    A node's own contribution is assigned to the first shard that contains it. Within each shard a subtree spans a
    contiguous range of DFS times, so its total is the difference of two running sums. These are summed across shards.
    """
    contributions = nodes.select(
        "shard",
        F.col("leave").alias("tick"),
        F.col("parent").alias("node"),
        F.lit(0).alias("sign"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
    )
    bounds = found.selectExpr(
        "shard", "node", "stack(2, enter, -1, leave, 1) AS (tick, sign)"
    )
    running_window = Window.partitionBy("shard").orderBy("tick")
    sum_columns = ("n_leaves", "saved_tokens")
    events = bounds.unionByName(contributions, allowMissingColumns=True)
    events = events.withColumns(
        {
            name: F.col("sign") * F.zeroifnull(F.sum(name).over(running_window))
            for name in sum_columns
        }
    )
    aggregations = [
        F.count_if(F.col("sign") == 0).alias("n_children"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    return events.groupBy("node").agg(*aggregations)


def iter_shard_nodes(shard: list[Conversation]) -> Iterator[tuple]:
    """Yield the nodes of one shard's trie in post-order. Bit ``i`` of a bitset represents conversation ``shard[i]``."""
    postings = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for bit, (_, turns) in enumerate(shard):
        ends_by_depth[len(turns)] |= 1 << bit
        for position, (digest, _) in enumerate(turns):
            postings[position, digest] |= 1 << bit

    all_members, tick = (1 << len(shard)) - 1, 0
    path = [(bytes(DIGEST_BYTES), 0, all_members, tick)]
    unvisited = [all_members & ~ends_by_depth[0]]
    while path:
        tick, depth = tick + 1, len(path) - 1
        if unvisited[-1]:
            digest, n_words = shard[_lowest_set_bit(unvisited[-1])][1][depth]
            child_members = unvisited[-1] & postings[depth, digest]
            unvisited[-1] ^= child_members
            path.append(
                (
                    blake2b(path[-1][0] + digest, digest_size=DIGEST_BYTES).digest(),
                    n_words,
                    child_members,
                    tick,
                )
            )
            unvisited.append(child_members & ~ends_by_depth[depth + 1])
        else:
            (node, n_words, members, entry_tick), _ = path.pop(), unvisited.pop()
            ending_conv_ids = [
                shard[bit][0] for bit in _iter_set_bits(members & ends_by_depth[depth])
            ]
            parent = path[-1][0] if path else None
            min_conv_id = shard[_lowest_set_bit(members)][0]
            yield node, parent, depth, n_words, shard[0][
                0
            ], min_conv_id, members.bit_count(), entry_tick, tick, ending_conv_ids


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _search_shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    def build_node_batch(shard: list[Conversation]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*iter_shard_nodes(shard))],
            _SHARD_NODE_SCHEMA,
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    shard, shard_size = [], 0
    for conv_id, conv_rows in groupby(rows, key=itemgetter(0)):
        shard.append(
            (
                conv_id,
                [
                    (digest, n_words)
                    for _, digest, n_words in conv_rows
                    if digest is not None
                ],
            )
        )
        shard_size += max(len(shard[-1][1]), 1)
        if shard_size >= shard_turns:
            yield build_node_batch(shard)
            shard, shard_size = [], 0
    if shard:
        yield build_node_batch(shard)
