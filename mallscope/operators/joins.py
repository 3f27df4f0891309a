"""Helpers for joining a large table to a much smaller one on potentially skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.sources.scratch import Snapshot, materialize

# Measured as compressed Parquet; the in-memory hash table is roughly ten times larger.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALT_BUCKETS = 64
# A Bloom filter block has BLOOM_WORDS 64-bit words, and a key sets one bit per word. The filter is capped at 64 MB.
BLOOM_WORDS = 8
BLOOM_KEYS_PER_BLOCK = 32
BLOOM_MOST_BLOCKS = 2**20


class LookupTable:
    """A lookup table that chooses its join strategy based on its materialized size.

    A table within the size limit is broadcast, which avoids shuffling the large side. Otherwise each key is
    salted into ``SALT_BUCKETS`` buckets, so a hot key such as a busy cell or app does not land in a single task.
    Salting replicates the lookup table once per bucket, so use ``salted=False`` for keys that identify single rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], salted: bool = True):
        snapshot = Snapshot(df)
        self.rows = snapshot.rows
        self._keys, self._salted = list(keys), salted
        self.fits = snapshot.folder.size() <= BROADCAST_LIMIT_BYTES

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` on the left; ``how`` is inner, left, left_semi or left_anti."""
        if self.fits:
            return facts.join(F.broadcast(self.rows), self._keys, how)
        if not self._salted:
            return facts.join(self.rows, self._keys, how)
        # Including the partition ID spreads exact duplicates too, and a retried task gets the same salts.
        salted_facts = facts.withColumn(
            "_salt",
            F.pmod(F.hash(F.spark_partition_id(), row_hash(facts)), SALT_BUCKETS),
        )
        replicated_lookup = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        return salted_facts.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows, using the hashable columns whose names are unique, valid identifiers."""
    lowercase_names = [name.lower() for name in df.columns]
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if name.isidentifier()
        and lowercase_names.count(name.lower()) == 1
        and not re.search("map<|variant", dtype)
    )
    return F.xxhash64(F.lit(0), *hashable_cols)


def prefilter(
    facts: DataFrame, allowed_keys: DataFrame, key: str, also: Sequence[str] = ()
) -> DataFrame:
    """Prefilter ``facts`` by ``allowed_keys`` with a Bloom filter and no shuffle. An exact join must follow.

    The columns in ``also`` must contain an allowed key too. The split-block Bloom filter is an ordinary
    DataFrame, so it is built by an aggregation, probed by a broadcast join, and never leaves the JVM.
    The false positive rate is about 0.1%. Above 33 million keys the filter stops growing and the rate rises to 1%
    at 50 million and 15% at 100 million.
    """
    hashes = materialize(allowed_keys.select(F.xxhash64(key).alias("hash")))
    num_blocks = min(hashes.count() // BLOOM_KEYS_PER_BLOCK + 1, BLOOM_MOST_BLOCKS)

    def get_block_index(hash_expr: str) -> Column:
        return F.expr(f"pmod(xxhash64({hash_expr}), {num_blocks})")

    def build_bit_masks(hash_expr: str) -> dict[str, Column]:
        bit_positions = (
            f"int(shiftright({hash_expr}, {6 * word}) & 63)"
            for word in range(BLOOM_WORDS)
        )
        return {
            f"_word_{word}": F.expr(f"shiftleft(1L, {bit})")
            for word, bit in enumerate(bit_positions)
        }

    words = (
        F.bit_or(mask).alias(word) for word, mask in build_bit_masks("hash").items()
    )
    bloom_filter = F.broadcast(
        hashes.groupBy(get_block_index("hash").alias("_block")).agg(*words)
    )
    for hash_expr in (f"xxhash64({column})" for column in (key, *also)):
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in build_bit_masks(hash_expr).items()
        )
        facts = facts.join(
            bloom_filter,
            reduce(and_, bit_checks, F.col("_block") == get_block_index(hash_expr)),
            "left_semi",
        )
    return facts


def join_summary(
    df: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to a DataFrame whose join key may be skewed.

    Adaptive query execution only splits a skewed partition when both sides come directly from a shuffle, so the
    aggregate is rebalanced instead of reusing its partitioning.
    """
    return df.join(summary.hint("rebalance"), key, how)


def join_period_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a summary that has a fixed number of rows per week or month.

    Its size depends on the number of periods rather than the data volume, so broadcasting is safe. Use a
    ``LookupTable`` instead for anything keyed by data values, such as users, cells or apps.
    """
    return df.join(F.broadcast(summary), list(keys), how)
