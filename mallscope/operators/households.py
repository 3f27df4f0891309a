"""Home location inference and family plan prospect discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import DAY_MS, HOUR_MS, day_label_to_date
from mallscope.functions.parsing import is_mobile_number
from mallscope.operators.cohorts import USER_WEEK_KEYS, WEEK_KEYS
from mallscope.operators.joins import LookupTable, join_period_summary, join_summary
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

NIGHT_START_HOUR, NIGHT_HOURS = 22, 8
# Larger families, such as corporate plans, are aggregated rather than joined pairwise.
MAX_SMALL_FAMILY_SIZE = 32


def infer_home_locations(
    traces: DataFrame, cells: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each mobile number's home as the site where it was seen on the most nights (22:00 to 06:00).

    Ties go to the most recently seen site. ``days`` counts nights at that site; ``night_cnt`` counts nights at any site.
    """
    located_cells = cells.filter((F.col("lng") != 0) | (F.col("lat") != 0))
    sites = (
        located_cells.groupBy("baseid")
        .agg(F.min(F.struct("lng", "lat")).alias("site"))
        .select("baseid", "site.*")
    )
    night_aligned_ms = F.try_add(
        "startt", F.lit((settings.utc_offset_hours - NIGHT_START_HOUR) * HOUR_MS)
    )
    night_traces = traces.filter(
        is_mobile_number(F.col("userid"), settings.number_length)
    )
    night_traces = night_traces.filter(
        F.pmod(night_aligned_ms, DAY_MS) < NIGHT_HOURS * HOUR_MS
    )
    stays = (
        LookupTable(sites, ["baseid"])
        .join(
            night_traces.select(
                "userid",
                "baseid",
                "startt",
                F.floor(night_aligned_ms / DAY_MS).alias("night"),
            )
        )
        .groupBy("userid", "lng", "lat")
        .agg(F.collect_set("night").alias("nights"), F.max("startt").alias("last_seen"))
    )
    sort_key = F.struct(
        -F.size("nights"),
        -F.col("last_seen"),
        "lng",
        "lat",
        F.size("nights").alias("days"),
    )
    total_nights = F.size(F.array_distinct(F.flatten(F.collect_set("nights"))))
    homes = stays.groupBy("userid").agg(
        F.min(sort_key).alias("home"), total_nights.alias("night_cnt")
    )
    return homes.select("userid", "home.lng", "home.lat", "home.days", "night_cnt")


def family_prospects(
    memberships: DataFrame,
    snapshots: DataFrame,
    core_portrait: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each week's non-core users who share a family plan with core customers, with those customers' metrics.

    ``snapshots`` maps each week to the ``part_date`` of its memberships. Only small families are joined pairwise.
    Users with the same set of large families (``circle``) are matched as a group, regardless of their small families.
    """

    def is_active(end_col: str) -> Column:
        return F.col(end_col).isNull() | (
            F.col(end_col) > day_label_to_date("end_date")
        )

    family_keys = [*WEEK_KEYS, "family_id"]
    customers = core_portrait.select(
        *USER_WEEK_KEYS, "loyalty", "cnt_w", F.lit(1).alias("core_cnt")
    )
    active_memberships = materialize(
        join_period_summary(memberships, snapshots, ["part_date"])
        .filter(
            (F.col("family_id") != "") & (F.length("serv_no") == settings.number_length)
        )
        .filter(is_active("offnet_date") & is_active("family_dismis_date"))
        .select(F.col("serv_no").alias("userid"), *family_keys)
        .distinct()
        .join(customers, USER_WEEK_KEYS, "left")
    )
    family_sizes = active_memberships.groupBy(*family_keys).agg(
        F.count("*").alias("size"), F.count("core_cnt").alias("customers")
    )
    is_small = F.col("size") <= MAX_SMALL_FAMILY_SIZE
    members = materialize(
        join_summary(
            active_memberships,
            family_sizes.filter("customers > 0 AND customers < size"),
            family_keys,
        )
        .groupBy(*customers.columns)
        .agg(
            F.collect_set(F.when(is_small, F.col("family_id"))).alias("small"),
            F.sort_array(F.collect_set(F.when(~is_small, F.col("family_id")))).alias(
                "circle"
            ),
        )
    )
    core = members.filter("core_cnt = 1")
    non_core = members.filter("core_cnt IS NULL").select(
        *USER_WEEK_KEYS, "small", "circle"
    )
    matches = _aggregate_large_families(non_core, core).unionByName(
        _join_small_families(non_core, core)
    )
    prospects = matches.groupBy(*USER_WEEK_KEYS).agg(*_customer_aggregates())
    return prospects.selectExpr(
        "userid", "core_cnt", "loyalty AS loyalty_max", "cnt_w AS visit_cnt", *WEEK_KEYS
    )


def _customer_aggregates() -> list[Column]:
    return [
        F.sum("core_cnt").alias("core_cnt"),
        F.max("loyalty").alias("loyalty"),
        F.sum("cnt_w").alias("cnt_w"),
    ]


def _aggregate_large_families(non_core: DataFrame, core: DataFrame) -> DataFrame:
    """For each non-core member, aggregate the core customers who share a large family with them."""
    family_id = F.explode("circle").alias("family_id")
    core_groups = (
        core.groupBy(*WEEK_KEYS, "circle")
        .agg(*_customer_aggregates())
        .select("*", family_id)
    )
    group_totals = (
        non_core.select(*WEEK_KEYS, "circle", family_id)
        .distinct()
        .join(
            core_groups.withColumnRenamed("circle", "core_circle"),
            [*WEEK_KEYS, "family_id"],
        )
        .drop("family_id")
        .distinct()
        .groupBy(*WEEK_KEYS, "circle")
        .agg(*_customer_aggregates())
    )
    return join_summary(non_core, group_totals, [*WEEK_KEYS, "circle"]).drop(
        "small", "circle"
    )


def _join_small_families(non_core: DataFrame, core: DataFrame) -> DataFrame:
    """Return one row per non-core member and core customer who share a small family but no large one."""
    family_id = F.explode("small").alias("family_id")
    customers = core.select("*", family_id).withColumnsRenamed(
        {"userid": "customer", "circle": "core_circle"}
    )
    pairs = non_core.select(*USER_WEEK_KEYS, "circle", family_id).join(
        customers, [*WEEK_KEYS, "family_id"]
    )
    pairs = pairs.filter(~F.arrays_overlap("circle", "core_circle"))
    return (
        pairs.select(*USER_WEEK_KEYS, "customer", "core_cnt", "loyalty", "cnt_w")
        .distinct()
        .drop("customer")
    )
