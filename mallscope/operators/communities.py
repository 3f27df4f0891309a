"""Modularity-based community detection on each month's call graph.

Each phone number starts as its own community. In each iteration, a hash selects about half of the communities as merge
targets (``host``). Each of the others merges into its most densely connected target if that increases modularity, and
the graph is contracted. It shrinks by about a third per iteration, until no merge improves modularity. Communities only
merge along edges, so each is connected. The result is independent of row order and of other months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.operators.cohorts import USER_MONTH_KEYS, with_month
from mallscope.operators.components import connected_components
from mallscope.operators.joins import LookupTable, join_period_summary, join_summary
from mallscope.operators.social import get_call_edges, to_undirected_edges
from mallscope.sources.scratch import Snapshot, materialize

# A community's volume is the sum of its members' degrees; month_volume is the sum over all nodes in the month.
_MODULARITY_GAIN_CONDITION = "ties * month_volume > one_volume * other_volume"


def call_communities(call_circle: DataFrame, core_portrait: DataFrame) -> DataFrame:
    """Return each phone number's monthly community, with the community's member and core customer counts."""
    core_customers = (
        with_month(core_portrait)
        .select(*USER_MONTH_KEYS, F.lit(True).alias("is_core"))
        .distinct()
    )
    members = detect_communities(to_undirected_edges(get_call_edges(call_circle))).join(
        core_customers, USER_MONTH_KEYS, "left"
    )
    members = materialize(members.fillna({"is_core": False}))
    community_keys = ["community", "part_month"]
    sizes = members.groupBy(*community_keys).agg(
        F.count("*").alias("member_cnt"), F.count_if("is_core").alias("core_cnt")
    )
    return join_summary(members, sizes, community_keys)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``userid, part_month, tie_cnt`` and ``community`` (its lowest member ID). List each edge only once."""
    edges = materialize(
        edges.selectExpr(
            "part_month", "userid AS one", "opp_userid AS other", "1L AS ties"
        )
    )
    endpoints = edges.select(
        "part_month", F.explode(F.array("one", "other")).alias("userid")
    )
    nodes = materialize(
        endpoints.groupBy(*USER_MONTH_KEYS).agg(F.count("*").alias("tie_cnt"))
    )
    month_volumes = nodes.groupBy("part_month").agg(
        F.sum("tie_cnt").cast("double").alias("month_volume")
    )
    for endpoint in ("one", "other"):
        volumes = nodes.selectExpr(
            "part_month",
            f"userid AS {endpoint}",
            f"double(tie_cnt) AS {endpoint}_volume",
        )
        edges = edges.join(volumes, ["part_month", endpoint])

    graph = Snapshot(join_period_summary(edges, month_volumes, ["part_month"]))
    merge_history = [
        nodes.selectExpr("part_month", "userid AS name", "userid AS host").limit(0)
    ]
    while not graph.rows.filter(_MODULARITY_GAIN_CONDITION).isEmpty():
        merges = LookupTable(
            _select_merges(graph.rows, len(merge_history)),
            ["part_month", "name"],
            salted=False,
        )
        merge_history.append(merges.rows.drop("volume"))
        previous = graph
        graph = Snapshot(_contract_graph(graph.rows, merges))
        previous.folder.discard()

    roots = connected_components(
        reduce(DataFrame.unionByName, merge_history).select(
            _node("name"), _node("host")
        )
    )
    labelled = nodes.join(
        roots.select("node.*", F.col("root.userid").alias("community")),
        USER_MONTH_KEYS,
        "left",
    )
    return labelled.withColumn("community", F.coalesce("community", "userid"))


def _select_merges(graph: DataFrame, iteration: int) -> DataFrame:
    """Return each merging community's ``name``, its merge target (``host``) and their combined ``volume``."""

    def hash_uniform(col_name: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(col_name, F.lit(iteration)), 11) / 2.0**52
        )

    both_directions = "stack(2, one, one_volume, other, other_volume, other, other_volume, one, one_volume)"
    candidates = graph.filter(_MODULARITY_GAIN_CONDITION).selectExpr(
        "*", f"{both_directions} AS (name, volume, host, host_volume)"
    )
    # The merge only increases modularity while the target's volume is below this limit.
    volume_limit = (F.col("ties") * F.col("month_volume") / F.col("volume")).alias(
        "limit"
    )
    sort_key = F.struct(
        F.expr("ties / host_volume"),
        F.xxhash64("name", "host"),
        "host",
        "host_volume",
        volume_limit,
    )
    proposals = candidates.filter(
        (hash_uniform("name") < 1) & (hash_uniform("host") >= 1)
    ).groupBy("part_month", "name", "volume")
    proposals = proposals.agg(F.max(sort_key).alias("best"))
    proposals = materialize(
        proposals.select(
            "part_month",
            "name",
            "volume",
            "best.host",
            "best.host_volume",
            "best.limit",
        )
    )

    # A hub may receive millions of proposals. To avoid a sort, estimate the volume preceding each from its hash.
    target_keys = ["part_month", "host"]
    with_totals = join_summary(
        proposals,
        proposals.groupBy(*target_keys).agg(F.sum("volume").alias("queue")),
        target_keys,
    )
    accepted = with_totals.filter(
        F.col("host_volume") + hash_uniform("name") * (F.col("queue") - F.col("volume"))
        < F.col("limit")
    )
    targets = accepted.groupBy(*target_keys).agg(
        (F.max("host_volume") + F.sum("volume")).alias("volume")
    )
    sources = join_summary(accepted.select(*target_keys, "name"), targets, target_keys)
    return sources.unionByName(targets.withColumn("name", F.col("host")))


def _contract_graph(graph: DataFrame, merges: LookupTable) -> DataFrame:
    for endpoint in ("one", "other"):
        merged_node = F.struct(
            F.coalesce("host", "name").alias("name"),
            F.coalesce("volume", f"{endpoint}_volume").alias("volume"),
        )
        graph = merges.join(
            graph.withColumnRenamed(endpoint, "name"), "left"
        ).withColumn(endpoint, merged_node)
        graph = graph.drop("name", "host", "volume")
    endpoints = {"one": F.least("one", "other"), "other": F.greatest("one", "other")}
    names = (node["name"].alias(endpoint) for endpoint, node in endpoints.items())
    volumes = (
        node["volume"].alias(f"{endpoint}_volume")
        for endpoint, node in endpoints.items()
    )
    grouped_edges = graph.filter("one.name <> other.name").groupBy(
        "part_month", "month_volume", *names, *volumes
    )
    return grouped_edges.agg(F.sum("ties").alias("ties"))


def _node(col_name: str) -> Column:
    return F.struct("part_month", F.col(col_name).alias("userid")).alias(col_name)
