"""Select marketing audiences from the stored portraits and export them as CSV.

Filters are untrusted input, so they are validated against each portrait's options and converted to column
expressions. They are never interpolated into SQL.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.numbers import round_for_comparison
from mallscope.operators import cohorts, people
from mallscope.operators.ranking import take_top_n
from mallscope.periods import parse_day, parse_month
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables
from mallscope.sources.exports import write_csv
from mallscope.sources.tables import Table

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
BOTH_TYPES = "both"
ALL_USERS = "all"

# Parses a filter string into a predicate on a table. Raises ValueError for invalid input.
FilterBuilder = Callable[[Table, str], Column]


def numeric_filter(column: str) -> FilterBuilder:
    """Return a filter builder for numeric comparisons such as ``>=2`` or ``<0.5``."""

    def build_predicate(table: Table, text: str) -> Column:
        match = re.fullmatch(
            r"\s*(<=|>=|!=|<|>|=)\s*([+-]?[0-9]{1,15}(?:\.[0-9]+)?)\s*", text
        )
        if not match:
            raise ValueError(
                f"{text!r} is not one of {' '.join(COMPARISONS)} followed by a number"
            )
        op, number = match.groups()
        value = (
            round_for_comparison(column)
            if table.types[column] == "double"
            else F.col(column)
        )
        return COMPARISONS[op](value, float(number) if "." in number else int(number))

    return build_predicate


def date_filter(column: str, op: str = "=") -> FilterBuilder:
    """Return a filter builder that compares ``column`` with a ``yyyyMMdd`` date using ``op``."""

    def build_predicate(_: Table, text: str) -> Column:
        parse_day(text)
        return COMPARISONS[op](F.col(column), text)

    return build_predicate


def month(_: Table, text: str) -> Column:
    parse_month(text)
    return F.col("part_month") == text


def cohort_type(_: Table, text: str) -> Column:
    if text not in (*cohorts.COHORT_TYPES, BOTH_TYPES):
        raise ValueError(f"{text!r} is not a type of user")
    return F.lit(True) if text == BOTH_TYPES else F.col("part_type") == text


def gender(_: Table, text: str) -> Column:
    if not text:
        raise ValueError("the gender must be m for men, or any other word for women")
    return F.col("gender") == (people.MALE if text == "m" else people.FEMALE)


@dataclass(frozen=True)
class PortraitSpec:
    """A portrait table, its supported filters and the sort order used when applying a row limit.

    The ``everyone`` table is read instead when all users are requested rather than the cohorts.
    """

    table: Table
    options: Mapping[str, FilterBuilder]
    best_first: Sequence[str]
    everyone: Table | None = None


BASIC_INFO = PortraitSpec(
    tables.BASIC_INFO_COHORT,
    {
        "age": numeric_filter("age"),
        "gender": gender,
        "type": cohort_type,
        "month": month,
    },
    best_first=[],
    everyone=tables.BASIC_INFO,
)
APP_PREFERENCE = PortraitSpec(
    tables.APP_PREFERENCE_PORTRAIT,
    {
        "shop": numeric_filter("shop_score"),
        "pay": numeric_filter("pay_score"),
        "fin": numeric_filter("fin_score"),
        "hour": numeric_filter("act_hour"),
        "type": cohort_type,
        "date": date_filter("part_date"),
    },
    best_first=["shop_score desc"],
)
INTENTION = PortraitSpec(
    tables.INTENTION_PORTRAIT,
    {
        "cnt": numeric_filter("visit_cnt"),
        "visit_incr": numeric_filter("visit_incr"),
        "act_incr": numeric_filter("act_incr"),
        "shop": numeric_filter("shop_score"),
        "shop_incr": numeric_filter("shop_incr"),
        "type": cohort_type,
        "start": date_filter("start_date"),
        "end": date_filter("end_date"),
    },
    best_first=["visit_incr desc"],
)
SOCIAL_MUTUAL = PortraitSpec(
    tables.SOCIAL_MUTUAL_PORTRAIT,
    {"sim": numeric_filter("score_dis"), "type": cohort_type, "month": month},
    best_first=["score_dis desc", "userid", "opp_userid"],
)
SOCIAL_USER = PortraitSpec(
    tables.SOCIAL_USER_PORTRAIT,
    {
        "cnt": numeric_filter("score_cnt"),
        "dur": numeric_filter("score_dur"),
        "pr": numeric_filter("score_pr"),
        "rank": numeric_filter("rank_l"),
        "type": cohort_type,
        "month": month,
    },
    best_first=["rank_l", "part_month", "part_type"],
)
TARGET_PORTRAIT = PortraitSpec(
    tables.TARGET_PORTRAIT,
    {
        "cnt": numeric_filter("cnt_w"),
        "avg": numeric_filter("duration_avg_w"),
        "act": numeric_filter("act_w"),
        "start": date_filter("start_date"),
        "end": date_filter("end_date"),
    },
    best_first=["cnt_w desc"],
)
# These dates need not align with week boundaries: the week containing them is selected.
VIP_PORTRAIT = PortraitSpec(
    tables.VIP_PORTRAIT,
    {
        "cnt": numeric_filter("cnt_w"),
        "avg": numeric_filter("duration_avg_w"),
        "loyalty_cur": numeric_filter("loyalty_cur"),
        "loyalty": numeric_filter("loyalty"),
        "start": date_filter("start_date", "<="),
        "end": date_filter("end_date", ">="),
    },
    best_first=["loyalty desc"],
)
PORTRAITS = (
    BASIC_INFO,
    APP_PREFERENCE,
    INTENTION,
    SOCIAL_MUTUAL,
    SOCIAL_USER,
    TARGET_PORTRAIT,
    VIP_PORTRAIT,
)


def select(
    work: Workspace,
    portrait: PortraitSpec,
    limit: int | None = None,
    **filters: str | Sequence[str],
) -> DataFrame:
    """Return the rows matching all filters. Multiple values for one option are ANDed, which allows range filters."""
    unknown = filters.keys() - portrait.options.keys()
    if unknown:
        raise ValueError(
            f"unknown options {sorted(unknown)}; this portrait has {list(portrait.options)}"
        )
    if limit is not None and (not isinstance(limit, int) or limit < 0):
        raise ValueError(f"the limit must be a number of rows, not {limit!r}")
    filter_values = {
        name: list(values) if isinstance(values, list | tuple) else [values]
        for name, values in filters.items()
    }
    table = portrait.table
    if portrait.everyone and filter_values.get("type") == [ALL_USERS]:
        table, filter_values["type"] = portrait.everyone, []
    predicates = [
        portrait.options[name](table, str(value))
        for name, values in filter_values.items()
        for value in values
    ]

    df = work.read(table)
    for predicate in predicates:
        df = df.filter(predicate)
    if limit is None:
        return df
    return take_top_n(df, [*portrait.best_first, "userid", *table.partition_by], limit)


def export(
    work: Workspace,
    portrait: PortraitSpec,
    folder: str,
    limit: int | None = None,
    in_parts: bool = False,
    **filters: str | Sequence[str],
) -> DataFrame:
    """Overwrite the export in ``folder`` with one CSV file (part files if ``in_parts``) and return the selected rows."""
    return write_csv(
        select(work, portrait, limit, **filters), folder, single_file=not in_parts
    )
