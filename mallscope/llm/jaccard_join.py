"""An exact Jaccard self-join on word shingles that exploits relations between sets to avoid redundant work.

Adapted from Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017):

- Posting lists are split into blocks by set size and position. If a block's first entry fails the position filter,
  the whole block is skipped.
- Highly similar sets form a group (``family``), stored as one leader plus each member's delta from it. Only leaders
  are intersected; a member's intersection sizes are derived from its leader's and from the deltas.

Sets that differ only in shingles found in no other set share a *profile* and are compared once, so exact duplicates
and templated text add no cost. Pairs of other near duplicates are counted in parallel, one *tile* (pair of groups)
at a time, and are never emitted. When only components are needed, tiles between sets already known to be connected
are skipped, so the cost of a large near-duplicate cluster is linear in its size. Shingles and sets are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.frames import (
    MAX_LONG,
    ROW_KEY,
    AliasedInput,
    with_columns_evaluated_once,
    settle,
)
from mallscope.llm.shingles import (
    count_exclusive_shingles,
    rank_shared_shingles,
    with_shingles,
)
from mallscope.operators.components import connected_components
from mallscope.operators.joins import LookupTable, join_summary

# A set with too many exclusive shingles cannot link to any other. The prefilter for such sets counts the fraction
# of all shingles that two linked sets may differ in, plus this margin. It affects performance only.
SCREEN_MARGIN = 0.15
# Approximate limits on members and shingles per profile group. Larger groups are split into parts.
FAMILY_MEMBERS, FAMILY_SHINGLES = 256, 2**17
BLOCK_ENTRIES = 64
# Longer posting lists are salted into buckets (``lane``), each sorted and split into blocks independently.
LANE_ENTRIES = 4096
# Children per node in the tree used to initially connect the parts of a split group.
TREE_FAN_OUT = 16
NO_LARGE_COMPONENT = 0

# Takes profiles and the threshold, and returns links with the output schema of ``_compare``.
LinkSearch = Callable[[DataFrame, Fraction], DataFrame]


def find_jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.
    ``count_links`` adds ``n_links``, the number of other rows directly linked to a row; its cost is quadratic in the
    number of distinct near duplicates in a cluster. A text without words has no links. Duplicate rows link to each
    other like any identical texts. Rows with a null id are included, and a component of only such rows has a null id.
    """
    source = AliasedInput(docs)
    components = _compute_row_components(
        source,
        width,
        threshold,
        _find_all_links if count_links else _find_spanning_links,
    )
    result_columns = {
        "n_shingles": F.col("size"),
        "component_id": F.nullif("head.seniority", F.lit(MAX_LONG)),
    }
    if count_links:
        result_columns["n_links"] = F.col("n_links")
    return source.finish(source.keyed().join(components, ROW_KEY), **result_columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per component (see ``find_jaccard_components``), regardless of input order.

    The row with the smallest id is kept. Ties are broken by the smallest hash of the text, then of the other columns.
    """
    source = AliasedInput(docs)
    representatives = _compute_row_components(
        source, width, threshold, _find_spanning_links
    ).filter(F.col("head") == F.struct(*ROW_KEY))
    return source.finish(
        _deduplicate_rows(source.keyed(), source.tie_breaker).join(
            representatives, ROW_KEY, "left_semi"
        )
    )


def _compute_row_components(
    source: AliasedInput, width: int, threshold: float, find_links: LinkSearch
) -> DataFrame:
    """Return ``size``, ``head`` (the smallest row key in the component) and ``n_links`` for each ``ROW_KEY``.

    ``n_links`` is valid only if ``find_links`` returns every link.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    shingled = with_shingles(
        source.keyed(), source.text, width, 1 - threshold + SCREEN_MARGIN
    )
    shingled = settle(shingled.select(*ROW_KEY, "size", "set_key", "shingles"))
    sets = shingled.filter("size > 0").groupBy("set_key", "size")
    sets = sets.agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW_KEY)).alias("first")
    )
    sets = settle(
        sets.join(count_exclusive_shingles(shingled), "set_key", "left").fillna(
            {"private": 0}
        )
    )

    profiles = settle(_build_shingle_profiles(source, sets, width, threshold_fraction))
    links = find_links(profiles, threshold_fraction)

    roots = connected_components(links.select("profile", "root")).toDF(
        "profile", "root"
    )
    link_stats = links.groupBy("profile").agg(
        F.sum("links").alias("links"), F.max("inward").alias("inward")
    )
    link_stats = join_summary(
        profiles.select("set_key", "profile"),
        link_stats.join(roots, "profile", "left"),
        "profile",
    )
    # If a profile links to itself, its count already includes the current row and its exact duplicates.
    n_links = (
        F.coalesce("links", F.lit(0))
        + F.when(F.col("inward"), 0).otherwise(F.col("copies"))
        - 1
    )
    component_key = F.coalesce("root", "profile", "set_key")
    sets = sets.join(link_stats, "set_key", "left")
    sets = settle(
        sets.select(
            "set_key", "first", n_links.alias("n_links"), component_key.alias("group")
        )
    )
    sets = join_summary(
        sets, sets.groupBy("group").agg(F.min("first").alias("head")), "group"
    )

    components = (
        shingled.select(*ROW_KEY, "size", "set_key")
        .distinct()
        .join(sets, "set_key", "left")
    )
    representative = F.coalesce("head", F.struct(*ROW_KEY))
    return components.select(
        *ROW_KEY,
        "size",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        representative.alias("head"),
    )


def _deduplicate_rows(df: DataFrame, *order: Column) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY, *order)
    )
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def _meets_threshold(overlap: Column, size: Column, bar: Fraction) -> Column:
    return overlap.cast("long") * bar.denominator >= size * bar.numerator


def _build_shingle_profiles(
    source: AliasedInput, sets: DataFrame, width: int, bar: Fraction
) -> DataFrame:
    """Return the sets that share enough shingles to link to another set, with those shingles sorted rarest first."""
    size = F.col("size")
    candidate_sets = sets.filter(_meets_threshold(size - F.col("private"), size, bar))
    texts = _deduplicate_rows(
        source.keyed().select(*ROW_KEY, source.text.alias("text"))
    )
    texts = texts.join(candidate_sets.select("first.*"), ROW_KEY, "left_semi")
    full_sets = settle(
        with_shingles(texts, F.col("text"), width).select("set_key", "shingles")
    )
    profiles = candidate_sets.join(rank_shared_shingles(full_sets), "set_key").filter(
        _meets_threshold(F.size("shared"), size, bar)
    )

    # Prefix filter: two linked sets must have a common shingle in their prefixes.
    prefix_length = (
        F.size("shared") - F.ceil(size * bar.numerator / bar.denominator) + 1
    ).cast("int")
    profiles = with_columns_evaluated_once(
        profiles,
        prefix=prefix_length,
        typical=F.element_at("shared", prefix_length)["frequency"],
    )
    # Near duplicates share the shingles that are about as frequent as the last one in the prefix. Rarer shingles are
    # noise and more frequent ones are boilerplate, so the minimum hash in this range is the grouping key (``kin``).
    informative_shingles = F.filter(
        "shared",
        lambda entry: entry["frequency"].between(
            F.col("typical") / 2, F.col("typical") * 2
        ),
    )
    return profiles.select(
        "set_key",
        "size",
        "copies",
        "prefix",
        F.xxhash64("size", "shared.shingle").alias("profile"),
        F.array_min(informative_shingles["shingle"]).alias("kin"),
        F.col("shared.shingle").alias("shingles"),
    )


def _find_all_links(profiles: DataFrame, bar: Fraction) -> DataFrame:
    """Find all links, counting each exactly once."""
    return _find_links_among_groups(settle(_build_profile_groups(profiles)), bar)


def _find_links_among_groups(families: DataFrame, bar: Fraction) -> DataFrame:
    prefix_index = _build_prefix_index(families, bar)
    return settle(
        _compare(families, _find_candidate_pairs(prefix_index, prefix_index), bar)
    )


def _find_spanning_links(profiles: DataFrame, bar: Fraction) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    A few tiles per part are enough to connect most profiles of a split group. Each resulting large component
    (``crowd``) is partitioned into its own groups. The remaining links are then searched exhaustively, except for
    those within a large component, which cannot change connectivity.
    """
    groups = settle(_build_profile_groups(profiles))
    split_groups = groups.filter("parts > 1")
    if split_groups.isEmpty():
        return _find_links_among_groups(groups, bar)
    initial_links = settle(
        _compare(split_groups, _build_tree_tiles(split_groups, bar), bar)
    )

    regrouped = LookupTable(split_groups.select("kin").distinct(), ["kin"]).join(
        profiles, "left_semi"
    )
    members, large_components = _find_large_components(initial_links)
    regrouped = join_summary(regrouped, members, "profile", "left").withColumn(
        "kin", F.coalesce("crowd", "kin")
    )
    groups = groups.filter("parts = 1").unionByName(
        settle(_build_profile_groups(regrouped))
    )

    component_lookup = LookupTable(
        large_components.withColumn("kin", F.col("crowd")), ["kin"]
    )
    prefix_index = settle(
        component_lookup.join(_build_prefix_index(groups, bar), "left").fillna(
            {"crowd": NO_LARGE_COMPONENT}
        )
    )
    return initial_links.unionByName(
        settle(_compare(groups, _find_cross_component_candidates(prefix_index), bar))
    )


def _build_tree_tiles(split: DataFrame, bar: Fraction) -> DataFrame:
    """Pair each part with itself and its parent in the tree, and add the candidate pairs among tree roots."""
    parent = F.xxhash64("kin", F.expr(f"part div {TREE_FAN_OUT}"))
    tree_pairs = split.select(
        "family", F.explode(F.array_distinct(F.array("family", parent)))
    ).toDF("left", "right")
    root_index = _build_prefix_index(split.filter("part = 0"), bar)
    return tree_pairs.unionByName(
        _find_candidate_pairs(root_index, root_index).filter(
            F.col("left") != F.col("right")
        )
    )


def _find_large_components(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members (``profile, crowd``) and ids (``crowd``) of components too large for one profile group."""
    non_roots = connected_components(links.select("profile", "root")).toDF(
        "profile", "crowd"
    )
    sizes = non_roots.groupBy("crowd").count()
    large_components = LookupTable(
        sizes.filter(F.col("count") >= FAMILY_MEMBERS).select("crowd"), ["crowd"]
    )
    roots = large_components.rows.withColumn("profile", F.col("crowd"))
    return (
        large_components.join(non_roots, "left_semi").unionByName(roots),
        large_components.rows,
    )


def _build_profile_groups(profiles: DataFrame) -> DataFrame:
    """Build size-bounded profile groups whose ``members`` are delta-encoded against the ``leader`` shingles.

    Profiles with the same grouping key (``kin``) are hash-partitioned into ``parts`` groups. Each group has a
    ``part`` index and is identified by ``family``.
    """
    profiles_by_key = (
        profiles.select("kin", "profile", "size").distinct().groupBy("kin")
    )
    part_counts = profiles_by_key.agg(
        F.ceil(
            F.greatest(F.count("*") / FAMILY_MEMBERS, F.sum("size") / FAMILY_SHINGLES)
        ).alias("parts")
    )
    distinct_profiles = profiles.groupBy("kin", "profile", "size", "prefix")
    distinct_profiles = distinct_profiles.agg(
        F.sum("copies").alias("rows"), F.first("shingles").alias("shingles")
    )

    profile_struct = F.struct("profile", "size", "rows", "prefix", "shingles")
    partitioned = join_summary(distinct_profiles, part_counts, "kin").withColumn(
        "part", F.pmod("profile", "parts")
    )
    # Repartition, or the aggregation would reuse the join's partitioning and run all parts of a ``kin`` in one task.
    partitioned = partitioned.withColumn(
        "family", F.xxhash64("kin", "part")
    ).repartition("family")
    grouped = partitioned.groupBy("family", "kin", "part", "parts").agg(
        F.sort_array(F.collect_list(profile_struct)).alias("whole")
    )
    leader = F.col("whole")[0]["shingles"]

    def delta_encode(profile: Column) -> Column:
        return F.struct(
            *(profile[name].alias(name) for name in ("profile", "size", "rows")),
            F.slice(profile["shingles"], 1, profile["prefix"]).alias("prefix"),
            F.array_except(profile["shingles"], leader).alias("added"),
            F.array_except(leader, profile["shingles"]).alias("removed"),
        )

    members = F.transform("whole", delta_encode).alias("members")
    return grouped.select(
        "family", "kin", "part", "parts", leader.alias("leader"), members
    )


def _build_prefix_index(families: DataFrame, bar: Fraction) -> DataFrame:
    """Build an inverted index with ``kin``, minimum ``size`` and ``reach`` per prefix ``shingle`` and ``family``.

    ``reach`` is the size of the largest set that can still match, given the shingles left from this position on.
    """
    members = families.select(
        "family", "kin", F.size("leader").alias("leader_size"), F.inline("members")
    )
    n_shared = F.col("leader_size") + F.size("added") - F.size("removed")
    positions = members.select(
        "family",
        "kin",
        "size",
        n_shared.cast("long").alias("shared"),
        F.posexplode("prefix"),
    )
    n_remaining = F.col("shared") - F.col("pos")
    max_match_size = F.floor(
        n_remaining * (bar.numerator + bar.denominator) / bar.numerator
    ) - F.col("size")
    entries = positions.groupBy(F.col("col").alias("shingle"), "family")
    return entries.agg(
        F.min("kin").alias("kin"),
        F.min("size").alias("size"),
        F.max(max_match_size).alias("reach"),
    )


def _find_candidate_pairs(prefix_index: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the pairs of probe and indexed groups that pass the prefix and position filters, including self-pairs."""
    bucket_counts = (
        prefix_index.groupBy("shingle")
        .agg(F.ceil(F.count("*") / LANE_ENTRIES).alias("lanes"))
        .filter("lanes > 1")
    )
    salted = (
        LookupTable(bucket_counts, ["shingle"])
        .join(prefix_index, "left")
        .withColumn("lane", F.pmod("family", "lanes"))
    )
    position_rank = F.row_number().over(
        Window.partitionBy("shingle", "size", "lane").orderBy(F.desc("reach"), "family")
    )
    blocks = salted.withColumn("block", F.ceil(position_rank / BLOCK_ENTRIES))
    blocks = blocks.groupBy(
        "shingle", F.col("size").alias("block_size"), "lane", "block"
    )
    blocks = blocks.agg(
        F.max("reach").alias("best"),
        F.collect_list(F.struct("reach", "family")).alias("entries"),
    )

    matched_blocks = probes.join(blocks, "shingle").filter(
        "block_size <= least(size, reach) AND size <= best"
    )
    matched_groups = F.filter("entries", lambda entry: entry["reach"] >= F.col("size"))[
        "family"
    ]
    pairs = matched_blocks.select("family", F.explode(matched_groups).alias("partner"))
    return (
        pairs.select(F.least("family", "partner"), F.greatest("family", "partner"))
        .toDF("left", "right")
        .distinct()
    )


def _find_cross_component_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return the candidate pairs that are not within the same large component.

    Each large component has its own posting lists, which are probed only by groups outside it.
    """
    posting_keys = prefix_index.select(
        "shingle", F.col("crowd").alias("owner")
    ).distinct()
    probes = join_summary(prefix_index, posting_keys, "shingle").filter(
        f"crowd = {NO_LARGE_COMPONENT} OR crowd != owner"
    )
    component_index = prefix_index.withColumn("shingle", F.xxhash64("shingle", "crowd"))
    return _find_candidate_pairs(
        component_index, probes.withColumn("shingle", F.xxhash64("shingle", "owner"))
    )


def _compare(families: DataFrame, candidates: DataFrame, bar: Fraction) -> DataFrame:
    """Verify the candidate pairs and return one row per tile and linked ``profile``.

    ``links`` counts the linked rows, ``root`` is the component root within the tile, and ``inward`` flags self-links.
    """
    fields = [
        F.col(f"members.{name}").alias(name)
        for name in ("profile", "size", "rows", "added", "removed")
    ]
    for side in ("left", "right"):
        packed = families.select(
            F.col("family").alias(side),
            F.struct("leader", *fields).alias(f"{side}_family"),
        )
        candidates = candidates.join(packed, side)
    tiles = candidates.select(
        "left_family", F.when(F.col("left") != F.col("right"), F.col("right_family"))
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, bar=bar),
        "profile long, links long, root long, inward boolean",
    )


class ProfileGroup(NamedTuple):
    """A group of profiles, delta-encoded against the leader's shingles.

    Relative to the leader, member ``owners[i]`` adds (sign 1) or removes (sign -1) the shingle ``changed[i]``.
    """

    leader: np.ndarray
    profiles: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    owners: np.ndarray
    changed: np.ndarray
    signs: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> ProfileGroup:
        added = packed["added"].values
        removed = packed["removed"].values
        deltas = pa.concat_arrays([added, removed])
        is_removed, member_indices = np.divmod(
            np.repeat(np.arange(len(deltas)), np.diff(deltas.offsets)), len(added)
        )
        columns = (
            packed[name].values.to_numpy()
            for name in ("leader", "profile", "size", "rows")
        )
        return cls(
            *columns, member_indices, deltas.values.to_numpy(), 1 - 2 * is_removed
        )

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the leader's overlap."""
        return np.bincount(
            self.owners, self.signs * np.isin(self.changed, shingles), len(self.sizes)
        )

    def change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle matrix of delta signs. ``shingles`` must be sorted."""
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        mask = np.isin(self.changed, shingles)
        matrix[self.owners[mask], shingles.searchsorted(self.changed[mask])] = (
            self.signs[mask]
        )
        return matrix


def compute_intersection_sizes(left: ProfileGroup, right: ProfileGroup) -> np.ndarray:
    """Compute intersection sizes for all member pairs by applying member deltas to the left leader's overlaps."""
    leader_overlaps = np.isin(
        left.leader, right.leader, assume_unique=True
    ).sum() + right.gains(left.leader)
    changed_in_both = np.intersect1d(left.changed, right.changed)
    corrections = (
        left.change_matrix(changed_in_both) @ right.change_matrix(changed_in_both).T
    )
    return (leader_overlaps + left.gains(right.leader)[:, None] + corrections).astype(
        np.int64
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], bar: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_packed, right_packed in zip(*batch.columns):
            left = ProfileGroup.unpack(left_packed)
            right = ProfileGroup.unpack(right_packed) if right_packed.is_valid else left
            overlaps = compute_intersection_sizes(left, right)
            links = (
                overlaps * bar.denominator
                >= (left.sizes[:, None] + right.sizes - overlaps) * bar.numerator
            )
            if links.any():
                yield _summarise_tile_links(links, left, right)


def _summarise_tile_links(
    links: np.ndarray, left: ProfileGroup, right: ProfileGroup
) -> pa.RecordBatch:
    """Return one row per linked member on each side of a tile, with its smallest connected left profile as root."""
    left_roots, previous_roots = left.profiles, None
    while not np.array_equal(left_roots, previous_roots):
        right_roots = np.where(links, left_roots[:, None], MAX_LONG).min(axis=0)
        left_roots, previous_roots = (
            np.where(links, right_roots, MAX_LONG).min(axis=1),
            left_roots,
        )
    if left is right:
        sides = [(left.profiles, links @ left.rows, left_roots, links.diagonal())]
        sides.append(
            (left.profiles, np.zeros_like(left.rows), right_roots, links.diagonal())
        )
    else:
        sides = [
            (
                left.profiles,
                links @ right.rows,
                left_roots,
                np.zeros(len(left.rows), bool),
            )
        ]
        sides.append(
            (
                right.profiles,
                left.rows @ links,
                right_roots,
                np.zeros(len(right.rows), bool),
            )
        )
    is_linked = np.append(links.any(axis=1), links.any(axis=0))
    columns = [np.concatenate(column)[is_linked] for column in zip(*sides)]
    return pa.record_batch(columns, ["profile", "links", "root", "inward"])
