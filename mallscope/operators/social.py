"""The monthly call graph and its closeness and influence metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.numbers import round_for_comparison, harmonic_mean, log_scale
from mallscope.functions.parsing import parse_compact_date, is_mobile_number
from mallscope.operators.cohorts import USER_MONTH_KEYS
from mallscope.operators.pagerank import CallGraph
from mallscope.operators.ranking import GroupRanker, RankFunction, rank_within
from mallscope.operators.standardise import with_z_scores
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

PAGERANK_ITERATIONS = 10
# Region codes of the other local carriers start with a letter that sorts after this one.
OTHER_CARRIER_CODE_THRESHOLD = "I"
# Maps each summed call circle column to its source counter column.
CIRCLE_SUM_COLUMNS = {
    "calling_dur": "calling_dur",
    "calling_cnt": "calling_cnt",
    "called_dur": "called_dur",
    "called_cnt": "called_cnt",
    "busy_dur": "busy_dur",
    "busy_cnt": "busy_call_cnt",
    "idle_dur": "idle_dur",
    "idle_cnt": "idle_call_cnt",
}


def call_circle(
    call_pairs: DataFrame, voice_stats: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate calls to one row per month and directed pair of valid local mobile numbers."""
    region = F.col("opp_region_code")
    span_days = F.datediff(
        F.max(parse_compact_date(F.col("last_call_date"))),
        F.min(parse_compact_date(F.col("first_call_date"))),
    )
    pairs = (
        call_pairs.withColumnsRenamed(
            {"serv_no": "userid", "opp_serv_no": "opp_userid"}
        )
        .filter(is_mobile_number(F.col("userid"), settings.number_length))
        .filter(is_mobile_number(F.col("opp_userid"), settings.number_length))
        .filter("userid <> opp_userid")
        .filter(
            (region == settings.region_code) | (region > OTHER_CARRIER_CODE_THRESHOLD)
        )
        .groupBy("userid", "opp_userid", "part_month")
        .agg(
            *(
                F.sum(source_col).alias(name)
                for name, source_col in CIRCLE_SUM_COLUMNS.items()
            ),
            F.max("call_days").alias("call_days"),
            (span_days + 1).cast("long").alias("call_days_span"),
        )
    )
    # Both sides of these joins are plain shuffles, so AQE can split a skewed partition such as a hotline's.
    valid_users = voice_stats.filter("part_valid").select(*USER_MONTH_KEYS)
    return (
        pairs.join(valid_users, USER_MONTH_KEYS, "left_semi")
        .join(
            valid_users.withColumnRenamed("userid", "opp_userid"),
            ["opp_userid", "part_month"],
            "left_semi",
        )
        .withColumn("call_dens", F.try_divide("call_days", "call_days_span"))
    )


def get_call_edges(call_circle: DataFrame) -> DataFrame:
    """Return directed edges from ``userid`` to ``opp_userid`` with a positive outgoing call count and duration."""
    return call_circle.filter("calling_dur > 0 AND calling_cnt > 0").select(
        "part_month", "userid", "opp_userid"
    )


def to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate each month's pairs regardless of direction, with the smaller number as ``userid``."""
    endpoints = F.least("userid", "opp_userid").alias("userid"), F.greatest(
        "userid", "opp_userid"
    ).alias("opp_userid")
    return pairs.select("part_month", *endpoints).distinct()


def get_graph_nodes(call_circle: DataFrame) -> DataFrame:
    """Return the distinct numbers in each month's call graph without running PageRank."""
    endpoints = F.explode(F.array("userid", "opp_userid")).alias("userid")
    return get_call_edges(call_circle).select(endpoints, "part_month").distinct()


def compute_influence(
    call_circle: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each number's PageRank score, monthly rank by that score, and node degrees."""
    scores = (
        CallGraph(get_call_edges(call_circle))
        .pagerank(iterations)
        .withColumn("standing", round_for_comparison("score"))
    )
    return rank_within(scores, ["part_month"], rank=["standing desc", "userid"]).drop(
        "standing"
    )


def compute_closeness(call_circle: DataFrame) -> DataFrame:
    """Score each pair from 0 to 1 by its rank among both the caller's and the callee's contacts.

    Each side ranks its contacts by mean call duration, call count and days with calls. Peak-hour calls
    are mostly for business, so the first two metrics are weighted by the off-peak fraction.
    """
    off_peak_duration_ratio = 1 - F.try_divide(
        60 * F.col("busy_dur"), F.col("calling_dur") + F.col("called_dur")
    )
    off_peak_call_ratio = 1 - F.try_divide(
        "busy_cnt", F.col("calling_cnt") + F.col("called_cnt")
    )

    def rank_side(pairs: DataFrame, side: str, rank_fn: RankFunction) -> DataFrame:
        metrics = {
            "length": round_for_comparison(
                F.try_divide(
                    F.col(f"{side}_dur") * off_peak_duration_ratio, f"{side}_cnt"
                )
            ),
            "calls": round_for_comparison(F.col(f"{side}_cnt") * off_peak_call_ratio),
        }
        orders = {
            f"{side}_avg_r": ["length desc"],
            f"{side}_cnt_r": ["calls desc"],
            f"{side}_days_r": ["call_days desc", "call_days_span"],
        }
        return rank_fn(pairs.withColumns(metrics), **orders).drop(*metrics)

    def compute_distance(side: str) -> Column:
        return harmonic_mean(f"{side}_avg_r", f"{side}_cnt_r", f"{side}_days_r")

    def rank_contacts(pairs: DataFrame, rank_fn: RankFunction) -> DataFrame:
        scored = (
            rank_side(pairs, "calling", rank_fn)
            .drop(*CIRCLE_SUM_COLUMNS, "call_days", "call_days_span")
            .withColumn(
                "call_score",
                2 / (compute_distance("calling") + compute_distance("called")),
            )
            .withColumn("standing", round_for_comparison("call_score"))
        )
        return rank_fn(scored, score_r=["standing desc", "opp_userid"]).drop("standing")

    caller_ranker = GroupRanker(call_circle, USER_MONTH_KEYS)
    callee_ranker = GroupRanker(call_circle, ["opp_userid", "part_month"])
    # Rank the caller side last so that the final ranking reuses its shuffle.
    pairs = call_circle.drop("idle_dur", "idle_cnt", "call_dens")
    ranked = callee_ranker.apply(
        pairs, lambda subset, rank_fn: rank_side(subset, "called", rank_fn)
    )
    return caller_ranker.apply(caller_ranker.ready(ranked), rank_contacts)


def build_user_portrait(
    cohorts: DataFrame, voice_stats: DataFrame, pagerank: DataFrame
) -> DataFrame:
    """Compute call volume z-scores across cohort members, and their influence ranks globally and among members."""
    talk_time = F.expr(
        "coalesce(calling_avg, 0) * calling_cnt + coalesce(called_avg, 0) * called_cnt"
    )
    users = materialize(
        cohorts.groupBy(*USER_MONTH_KEYS)
        .agg(F.sort_array(F.collect_set("part_type")).alias("types"))
        .join(voice_stats, USER_MONTH_KEYS)
        .join(pagerank, USER_MONTH_KEYS, "left")
        .select(
            *USER_MONTH_KEYS,
            "types",
            talk_time.alias("talk_time"),
            (F.col("calling_cnt") + F.col("called_cnt")).alias("calls"),
            F.col("score").alias("score_pr"),
            F.col("rank").alias("rank_g"),
            F.isnull("rank").alias("outside_graph"),
        )
    )
    # Users outside the graph count toward the statistics but are then dropped; ranking them last avoids rank gaps.
    ranked = GroupRanker(users, ["part_month"]).rank(
        users, rank_l=["outside_graph", "rank_g"]
    )
    volume_metrics = {
        "score_dur": log_scale("talk_time"),
        "score_cnt": log_scale("calls"),
    }
    return (
        with_z_scores(
            ranked.withColumn("part_type", F.explode("types")),
            "part_month",
            volume_metrics,
        )
        .filter("NOT outside_graph")
        .select(
            "userid",
            *volume_metrics,
            "score_pr",
            "rank_l",
            "rank_g",
            "part_type",
            "part_month",
        )
    )


def build_mutual_portrait(cohorts: DataFrame, closeness: DataFrame) -> DataFrame:
    """Return the ``compute_closeness`` scores and ranks for each contact of core customers and prospects."""
    return closeness.join(cohorts, USER_MONTH_KEYS).selectExpr(
        "userid",
        "opp_userid",
        "calling_avg_r AS rank_avg",
        "calling_cnt_r AS rank_cnt",
        "score_r AS rank_dis",
        "call_score AS score_dis",
        "part_type",
        "part_month",
    )
