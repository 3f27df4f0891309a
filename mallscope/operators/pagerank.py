"""PageRank on the monthly call graphs, implemented with joins and aggregations.

Scores are not normalised: each is ``RESET_PROBABILITY`` plus ``DAMPING_FACTOR`` times its incoming contributions.
Dangling nodes (numbers with no outgoing calls) contribute nothing. All months are iterated together.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.joins import LookupTable
from mallscope.sources.scratch import Snapshot, materialize

RESET_PROBABILITY = 0.15
DAMPING_FACTOR = 0.85
# A node with a higher out-degree is a hub; its adjacency list is split into shards of about this size.
SHARD_EDGES = 5_000
HASHED_NODES_PER_TASK = 2_000_000
# Iterations per query plan before the scores are materialized. Each plan shuffles the edges once.
ITERATIONS_PER_PLAN = 10
# When running to convergence, each block of iterations starts from an extrapolation of the last few blocks' results.
ITERATIONS_PER_BLOCK = 6
HISTORY_BLOCKS = 5


@dataclass(frozen=True)
class ConvergenceResult:
    """Converged scores, the iteration count, and the maximum relative change in the last block."""

    scores: DataFrame
    iterations: int
    last_change: float


class CallGraph:
    """A directed graph of distinct edges from ``userid`` to ``opp_userid``, prepared for PageRank.

    Edges are stored as one adjacency list per caller, so an iteration costs a single shuffle of partial
    sums. That also handles skew from high in-degree nodes. High out-degree nodes are sharded.
    Edges with different values in the ``within`` columns belong to separate graphs.
    """

    def __init__(self, edges: DataFrame, within: Sequence[str] = ("part_month",)):
        self._edges = edges
        self._within = within
        self._node = [*within, "userid"]
        endpoints = edges.selectExpr(
            *within, "stack(2, userid, 1, 0, opp_userid, 0, 1) AS (userid, out_d, in_d)"
        )
        self.degrees = materialize(
            endpoints.groupBy(*self._node).agg(
                F.sum("in_d").alias("in_d"), F.sum("out_d").alias("out_d")
            )
        )
        hubs = self.degrees.filter(F.col("out_d") > SHARD_EDGES).select(
            *self._node, "out_d", F.ceil(F.col("out_d") / SHARD_EDGES).alias("shards")
        )
        self._hubs = None if hubs.isEmpty() else LookupTable(hubs, self._node)
        num_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._strategy = (
            "shuffle_hash"
            if self.degrees.count() <= HASHED_NODES_PER_TASK * num_partitions
            else "merge"
        )

    def pagerank(self, iterations: int) -> DataFrame:
        """Return each node's degrees and ``score`` after a fixed number of iterations, starting from a score of 1."""
        if iterations < 1:
            raise ValueError("PageRank needs at least one iteration")
        scores = None
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_PLAN == 0:
                scores = materialize(scores)
            scores = self._iterate(scores)
        return self.degrees.join(scores, self._node, "left").fillna(
            RESET_PROBABILITY, "score"
        )

    def settle(
        self, tolerance: float = 1e-8, max_iterations: int = 500
    ) -> ConvergenceResult:
        """Run PageRank to convergence, where no score's relative change over a block exceeds ``tolerance``.

        Power iteration only shrinks the error by ``DAMPING_FACTOR`` per step. Each block therefore starts from the
        combination of earlier results that minimises the residual (Anderson acceleration), saving about 40% of the
        iterations. Dozens are still needed, so each month and phone number pair is temporarily encoded as an integer ID.
        """
        nodes = materialize(
            self.degrees.select(
                *self._node, F.monotonically_increasing_id().alias("node")
            )
        )
        callees = nodes.withColumnsRenamed({"userid": "opp_userid", "node": "opp_node"})
        edges = self._edges.join(nodes, self._node).join(
            callees, [*self._within, "opp_userid"]
        )
        indexed_graph = CallGraph(
            materialize(edges.selectExpr("node AS userid", "opp_node AS opp_userid")),
            within=(),
        )
        result = indexed_graph._settle(tolerance, max_iterations)
        scores = result.scores.withColumnRenamed("userid", "node").join(nodes, "node")
        return replace(result, scores=scores.select("userid", "score", *self._within))

    def _settle(self, tolerance: float, max_iterations: int) -> ConvergenceResult:
        state = self.degrees.select(*self._node, F.lit(1.0).alias("start"))
        previous_snapshot = None
        for block in range(1, max_iterations // ITERATIONS_PER_BLOCK + 1):
            snapshot = Snapshot(self._run_block(state, block))
            if previous_snapshot is not None:
                previous_snapshot.folder.discard()
            blocks = range(max(block - HISTORY_BLOCKS, 0) + 1, block + 1)
            residual, weights = _compute_residual_and_weights(snapshot.rows, blocks)
            if residual <= tolerance:
                scores = snapshot.rows.selectExpr(
                    *self._node, f"result_{block} AS score"
                )
                return ConvergenceResult(scores, block * ITERATIONS_PER_BLOCK, residual)
            extrapolated_score = sum(
                F.col(f"result_{index}") * weight
                for index, weight in zip(blocks, weights)
            )
            retained_blocks = blocks[1 - HISTORY_BLOCKS :]
            history_cols = [
                f"{prefix}_{index}"
                for index in retained_blocks
                for prefix in ("result", "change")
            ]
            state = snapshot.rows.select(
                *self._node, extrapolated_score.alias("start"), *history_cols
            )
            previous_snapshot = snapshot
        raise RuntimeError(
            f"PageRank did not settle within {max_iterations} iterations"
        )

    @cached_property
    def _links(self) -> DataFrame:
        return materialize(self._callee_lists(self._edges))

    def _callee_lists(self, edges: DataFrame) -> DataFrame:
        callees = F.collect_list("opp_userid").alias("callees")
        if self._hubs is None:
            return edges.groupBy(*self._node).agg(callees, F.count("*").alias("out_d"))
        shard = F.pmod(F.xxhash64("opp_userid"), F.coalesce("shards", F.lit(1))).alias(
            "shard"
        )
        out_degree = F.coalesce(F.max("out_d"), F.count("*")).alias("out_d")
        return (
            self._hubs.join(edges, "left")
            .groupBy(*self._node, shard)
            .agg(callees, out_degree)
        )

    def _iterate(self, scores: DataFrame | None) -> DataFrame:
        """Run one iteration. Nodes with no incoming edges are omitted and implicitly score ``RESET_PROBABILITY``.

        A shuffle hash join on the narrow scores table avoids sorting the adjacency lists in every iteration. The hash
        table cannot spill to disk, so that join is only used when each task's nodes fit in memory.
        """
        if scores is None:
            callers = self._links.withColumn("score", F.lit(1.0))
        elif self._hubs is None:
            callers = self._links.join(scores.hint(self._strategy), self._node, "left")
        else:
            shard = F.explode(
                F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
            ).alias("shard")
            replicated_scores = self._hubs.join(scores, "left").select(
                *self._node, shard, "score"
            )
            callers = self._links.join(
                replicated_scores.hint(self._strategy), [*self._node, "shard"], "left"
            )
        contribution = F.coalesce("score", F.lit(RESET_PROBABILITY)) / F.col("out_d")
        return (
            callers.select(
                *self._within,
                F.explode("callees").alias("userid"),
                contribution.alias("share"),
            )
            .groupBy(*self._node)
            .agg((RESET_PROBABILITY + DAMPING_FACTOR * F.sum("share")).alias("score"))
        )

    def _run_block(self, state: DataFrame, block: int) -> DataFrame:
        """Run one block of iterations from the ``start`` scores, and add its result and residual to the state."""
        scores = state.selectExpr(*self._node, "start AS score")
        for _ in range(ITERATIONS_PER_BLOCK):
            scores = self._iterate(scores)
        result = F.coalesce("score", F.lit(RESET_PROBABILITY))
        # Residuals are only used for the weights and the tolerance check, so single precision is enough.
        block_cols = {
            f"result_{block}": result,
            f"change_{block}": (result - F.col("start")).cast("float"),
        }
        return (
            state.join(scores, self._node, "left")
            .withColumns(block_cols)
            .drop("start", "score")
        )


def _compute_residual_and_weights(
    state: DataFrame, blocks: range
) -> tuple[float, list[float]]:
    """Return the last block's maximum relative residual and the residual-minimising weights, which sum to 1."""
    residual_cols = [f"change_{block}" for block in blocks]
    dot_product_exprs = (
        f"sum({left} * {right})"
        for left, right in itertools.product(residual_cols, residual_cols)
    )
    relative_residuals = state.select(
        *(
            F.try_divide(column, f"result_{blocks[-1]}").alias(column)
            for column in residual_cols
        )
    )
    max_residual, *dot_products = relative_residuals.selectExpr(
        f"max(abs({residual_cols[-1]}))", *dot_product_exprs
    ).first()
    if not max_residual:
        return 0.0, []
    gram = np.array(dot_products).reshape(len(blocks), len(blocks))
    # Later residuals are orders of magnitude smaller; scaling them to unit norm keeps the system numerically stable.
    norms = np.sqrt(np.diag(gram))
    weights = np.linalg.solve(
        gram / np.outer(norms, norms) + 1e-12 * np.eye(len(blocks)), 1 / norms
    )
    weights /= norms
    return max_residual, (weights / weights.sum()).tolist()
