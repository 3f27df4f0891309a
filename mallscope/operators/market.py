"""Management reports aggregated from the portraits: competitor overlap, retention, catchment and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions import geo
from mallscope.functions.clock import day_label_to_date, format_day_label
from mallscope.functions.numbers import integer_divide
from mallscope.operators.clusters import explode_other_mall_visits
from mallscope.operators.cohorts import USER_MONTH_KEYS, USER_WEEK_KEYS
from mallscope.operators.joins import join_period_summary
from mallscope.periods import Periods
from mallscope.settings import DEFAULTS, Settings

RING_WIDTH_KM = 2
CAMPAIGN_BANDS = 5


def compute_competitor_overlap(
    weekly_visits: DataFrame, core_portrait: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each competing mall's weekly visitors and how many of them are core customers of ``own_mall``."""
    core = core_portrait.select(*USER_WEEK_KEYS, F.lit(True).alias("is_core"))
    return (
        explode_other_mall_visits(
            weekly_visits.join(core, USER_WEEK_KEYS, "left"), settings
        )
        .groupBy("mall", "start_date")
        .agg(
            F.count("*").alias("visitor_cnt"),
            F.count("is_core").alias("core_cnt"),
            F.sum(F.when(F.col("is_core"), F.col("cnt")).otherwise(0)).alias(
                "core_visits"
            ),
            (F.count("is_core") / F.count("*")).alias("core_share"),
        )
    )


def compute_retention(core_portrait: DataFrame, periods: Periods) -> DataFrame:
    """Count new, returning, absent and churned customers per period, among those with a loyalty score.

    The portrait must cover ``periods`` and ``periods.previous``.
    """
    period_index = F.greatest(
        periods.number(day_label_to_date("start_date")), F.lit(-1)
    )
    loyal_customers = core_portrait.filter("loyalty IS NOT NULL").withColumn(
        "number", period_index
    )
    # Emit each row twice: once for its own period and once as the next period's prior state.
    states = loyal_customers.selectExpr(
        "userid",
        "stack(2, number, false, cnt_w, number + 1, true, NULL) AS (period, was_loyal, visits)",
    )
    was_loyal = F.col("was_loyal")
    visits = F.col("visits")
    return (
        states.filter(F.col("period").between(0, periods.count - 1))
        .groupBy("userid", "period")
        .agg(F.bool_or(was_loyal).alias("was_loyal"), F.max(visits).alias("visits"))
        .groupBy(periods.bounds("period")["start_date"].alias("start_date"))
        .agg(
            F.count_if(~was_loyal).alias("new_cnt"),
            F.count_if(was_loyal & (visits > 0)).alias("returning_cnt"),
            F.count_if(was_loyal & (visits == 0)).alias("absent_cnt"),
            F.count_if(visits.isNull()).alias("lost_cnt"),
            F.try_divide(
                F.count_if(was_loyal & (visits > 0)), F.count_if(was_loyal)
            ).alias("return_rate"),
        )
    )


def compute_catchment(
    cohort_homes: DataFrame, mapped_cells: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users per month, cohort and distance band from ``own_mall``, using their most frequent home location.

    The mall's position is the centroid of its mapped sites; ``from_km`` is null if it has none.
    """
    sites = (
        mapped_cells.filter(F.col("mall") == settings.own_mall)
        .select("lng", "lat")
        .distinct()
    )
    centroid = (
        sites.agg(F.avg("lng").alias("mall_lng"), F.avg("lat").alias("mall_lat"))
        .first()
        .asDict()
    )
    distance_metres = geo.distance_metres(
        "home.lng", "home.lat", "mall_lng", "mall_lat", settings
    )
    return (
        cohort_homes.filter(geo.is_valid_position(F.col("lng"), F.col("lat")))
        .groupBy(*USER_MONTH_KEYS, "part_type")
        .agg(F.max(F.struct("days", "lng", "lat")).alias("home"))
        .withColumns(
            {name: F.lit(degrees).cast("double") for name, degrees in centroid.items()}
        )
        .groupBy(
            "part_month",
            "part_type",
            (F.floor(distance_metres / (RING_WIDTH_KM * 1000)) * RING_WIDTH_KM).alias(
                "from_km"
            ),
        )
        .agg(F.count("*").alias("user_cnt"))
    )


def compute_conversion(campaigns: DataFrame, core_portrait: DataFrame) -> DataFrame:
    """Count the prospects who visited ``own_mall`` the next week, per campaign week and rank quintile (1 is best).

    Conversion metrics are null until the portrait has data for a later week.
    """
    has_outcome = F.col("start_date") < F.lit(
        core_portrait.agg(F.max("start_date")).first()[0]
    )
    campaign_sizes = campaigns.groupBy("start_date").agg(F.count("*").alias("listed"))
    next_week_visitors = core_portrait.filter("cnt_w > 0").select(
        "userid",
        format_day_label(F.date_sub(day_label_to_date("start_date"), 1)).alias(
            "end_date"
        ),
        F.lit(True).alias("came"),
    )
    band = integer_divide((F.col("campaign_rank") - 1) * CAMPAIGN_BANDS, "listed") + 1
    return (
        join_period_summary(campaigns, campaign_sizes, ["start_date"])
        .join(next_week_visitors, ["userid", "end_date"], "left")
        .groupBy("start_date", band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("prospect_cnt"),
            F.avg("probability").alias("mean_probability"),
            F.when(has_outcome, F.count("came")).alias("converted_cnt"),
            F.when(has_outcome, F.count("came") / F.count("*")).alias(
                "conversion_rate"
            ),
        )
    )
