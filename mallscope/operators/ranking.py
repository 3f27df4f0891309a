"""Exact, skew-aware ranking within groups of any size.

A window function sorts each group in a single task. That works for one user's contacts, but not for a hotline's
callers or all numbers in a month, so groups above a size threshold are range-partitioned and ranked in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.operators.joins import LookupTable, row_hash
from mallscope.sources.scratch import materialize

LARGE_GROUP_ROWS = 50_000

# Column names, each optionally followed by " desc". Nulls sort as the smallest value.
SortOrder = Sequence[str]
# Takes a DataFrame and named sort orders, like ``GroupRanker.rank``.
RankFunction = Callable[..., DataFrame]


class GroupRanker:
    """Ranks rows grouped by ``keys``. Large groups are detected once, from the DataFrame passed to the constructor.

    If there are any, ranking scans its input twice: once for the large groups and once for the rest. See ``ready``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        large_group_keys = (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > LARGE_GROUP_ROWS)
            .select(*keys)
        )
        lookup = LookupTable(large_group_keys, keys)
        self._large = None if lookup.rows.isEmpty() else lookup

    def rank(self, df: DataFrame, **orders: SortOrder) -> DataFrame:
        """Add one rank column per sort order: 1 plus the number of rows in the group that sort strictly earlier."""
        return self.apply(df, lambda subset, rank_fn: rank_fn(subset, **orders))

    def apply(
        self, df: DataFrame, steps: Callable[[DataFrame, RankFunction], DataFrame]
    ) -> DataFrame:
        """Run multi-step ranking, e.g. by a score derived from earlier ranks, splitting by group size only once."""
        if self._large is None:
            return steps(df, self._in_windows)
        small_groups, large_groups = (
            self._large.join(df, how) for how in ("left_anti", "left_semi")
        )
        return steps(small_groups, self._in_windows).unionByName(
            steps(large_groups, self._in_ranges)
        )

    def ready(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame only if ranking would scan it twice."""
        return df if self._large is None else materialize(df)

    def _in_windows(self, df: DataFrame, **orders: SortOrder) -> DataFrame:
        return _rank_with_window(df, self._keys, orders)

    def _in_ranges(self, df: DataFrame, **orders: SortOrder) -> DataFrame:
        if len(orders) > 1:
            return _rank_stacked_orders(df, self._keys, orders)
        ((rank_col, order),) = orders.items()
        return _rank_with_range_partitions(df, self._keys, order, rank_col)


def rank_within(df: DataFrame, keys: Sequence[str], **orders: SortOrder) -> DataFrame:
    """Rank an expensive DataFrame, materializing it once for both large-group detection and ranking."""
    df = materialize(df)
    return GroupRanker(df, keys).rank(df, **orders)


def take_top_n(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order``, which must have no ties. Large results stay distributed."""
    if count <= LARGE_GROUP_ROWS:
        return df.orderBy(*_parse_sort_order(order)).limit(count)
    ranked = rank_within(df.withColumn("_all", F.lit(0)), ["_all"], _position=order)
    return ranked.filter(F.col("_position") <= count).select(*df.columns)


def _parse_sort_order(order: SortOrder) -> list[Column]:
    return [
        F.desc(term.removesuffix(" desc")) if term.endswith(" desc") else F.asc(term)
        for term in order
    ]


def _rank_with_window(
    df: DataFrame, keys: list[str], orders: dict[str, SortOrder]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    ranks = {
        name: F.rank().over(window.orderBy(*_parse_sort_order(order)))
        for name, order in orders.items()
    }
    return df.withColumns({name: rank.cast("long") for name, rank in ranks.items()})


def _rank_stacked_orders(
    df: DataFrame, keys: list[str], orders: dict[str, SortOrder]
) -> DataFrame:
    """Rank by several sort orders in one range shuffle that carries only the columns needed for ranking.

    The input is materialized once with row IDs, then exploded into one row per sort order, with the other orders'
    sort keys set to null. A single sort on all sort keys then ranks each order's rows independently.
    """
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    sort_keys, combined_order = {}, []
    for index, order in enumerate(orders.values()):
        for term in order:
            column = term.removesuffix(" desc")
            alias = f"_value_{len(sort_keys)}"
            sort_keys[alias] = F.when(F.col("_order") == index, F.col(column))
            combined_order.append(alias + term.removeprefix(column))
    stacked = indexed.withColumn(
        "_order", F.explode(F.lit(list(range(len(orders)))))
    ).withColumns(sort_keys)
    ranked = _rank_with_range_partitions(
        stacked.select("_row", *keys, "_order", *sort_keys),
        [*keys, "_order"],
        combined_order,
        "_standing",
    )
    ranks = (
        F.max(F.when(F.col("_order") == index, F.col("_standing")))
        for index in range(len(orders))
    )
    return indexed.join(
        ranked.groupBy("_row").agg(*ranks).toDF("_row", *orders), "_row"
    ).drop("_row")


def _rank_with_range_partitions(
    df: DataFrame, keys: list[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Rank within each range partition, then offset by the group's row count in preceding partitions."""
    # The trailing hash acts as a salt, spreading a long run of ties across several partitions.
    partitioned = df.repartitionByRange(*keys, *_parse_sort_order(order), row_hash(df))
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    local_ranks = materialize(
        _rank_with_window(partitioned, [*keys, "_range"], {"_place": order})
    )
    offsets = LookupTable(
        _compute_range_offsets(local_ranks, keys, order), [*keys, "_range"]
    )
    rank = F.when(F.col("_place") == 1, F.col("_first_rank")).otherwise(
        F.col("_offset") + F.col("_place")
    )
    return offsets.join(local_ranks).select(*df.columns, rank.alias(rank_col))


def _compute_range_offsets(
    local_ranks: DataFrame, keys: list[str], order: SortOrder
) -> DataFrame:
    """Compute each range's row offset and the rank of its first value, which may tie with rows in earlier ranges."""
    sort_key = F.struct(*(term.removesuffix(" desc") for term in order))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_stats = (
        local_ranks.groupBy(*keys, "_range")
        .agg(
            F.count("*").alias("_size"),
            F.min_by(sort_key, "_place").alias("_first"),
            F.max_by(sort_key, "_place").alias("_last"),
            F.max("_place").alias("_last_place"),
        )
        .withColumn(
            "_offset", F.coalesce(F.sum("_size").over(preceding_window), F.lit(0))
        )
    )
    boundaries = range_stats.selectExpr(
        *keys,
        "_range",
        "_offset",
        "stack(2, true, _first, _offset + 1, false, _last, _offset + _last_place) AS (_opens, _value, _rank)",
    )
    return (
        boundaries.withColumn(
            "_first_rank", F.min("_rank").over(Window.partitionBy(*keys, "_value"))
        )
        .filter("_opens")
        .select(*keys, "_range", "_offset", "_first_rank")
    )
