"""Find call contacts who visit malls together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import parse_time_of_day, month_of
from mallscope.operators.cohorts import USER_MONTH_KEYS
from mallscope.operators.joins import prefilter
from mallscope.operators.social import to_undirected_edges
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

MALL_DAY_KEYS = ["mall", "area", "part_date"]


def exclude_blacklisted_visits(visits: DataFrame, blacklists: DataFrame) -> DataFrame:
    """Drop visits made on or after the date the user was blacklisted at that mall."""
    is_blacklisted = F.expr(
        "userid = listed_user AND mall = listed_mall AND part_date >= start_date"
    )
    blacklist_entries = blacklists.selectExpr(
        "userid AS listed_user", "mall AS listed_mall", "start_date"
    )
    return visits.join(blacklist_entries, is_blacklisted, "left_anti")


def find_companions(
    visits: DataFrame, call_circle: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the joint visit count, overlap in seconds and latest date per month, mall and contact pair.

    Visits are joined through contacts because a self-join on mall would produce far too many pairs.
    A user has at most one visit per mall and day, so each contact adds only a few rows, even for high-degree users.
    """
    time_cols = (
        parse_time_of_day(col_name).alias(col_name) for col_name in ("enter", "leave")
    )
    user_visits = materialize(
        visits.select(
            "userid",
            *MALL_DAY_KEYS,
            *time_cols,
            month_of("part_date").alias("part_month"),
        )
    )
    contact_visits = user_visits.selectExpr(
        "userid AS opp_userid",
        *MALL_DAY_KEYS,
        "enter AS opp_enter",
        "leave AS opp_leave",
    )
    contacts = to_undirected_edges(
        prefilter(call_circle, user_visits, "userid", also=["opp_userid"])
    )
    overlap = F.least("leave", "opp_leave") - F.greatest("enter", "opp_enter")
    return (
        contacts.join(user_visits, USER_MONTH_KEYS)
        .join(contact_visits, ["opp_userid", *MALL_DAY_KEYS])
        .filter(overlap >= settings.together_seconds)
        .groupBy("userid", "opp_userid", "mall", "part_month")
        .agg(
            F.count("*").alias("visit_cnt"),
            F.sum(overlap).alias("together_sec"),
            F.max("part_date").alias("last_date"),
        )
    )
