"""Monthly jobs that build social portraits, communities and shopping companions from call records."""

from __future__ import annotations

from mallscope.operators import communities, companions, social, voice
from mallscope.periods import Months, format_day
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables
from mallscope.sources.scope import Between
from mallscope.sources.scratch import materialize


def voice_stats(work: Workspace, months: Months | None = None) -> None:
    """Write call totals per local phone number, with outliers flagged."""
    totals = materialize(
        voice.aggregate_monthly_calls(
            work.read(tables.VOICE_BY_CELL, months), work.settings
        )
    )
    work.write(tables.VOICE_STATS, voice.flag_outliers(totals, work.settings), months)


def call_circle(work: Workspace, months: Months | None = None) -> None:
    """Write the cleaned call pairs."""
    pairs = work.read(tables.CALL_PAIRS, months)
    stats = work.read(tables.VOICE_STATS, months)
    work.write(
        tables.CALL_CIRCLE, social.call_circle(pairs, stats, work.settings), months
    )


def social_pagerank(
    work: Workspace,
    months: Months | None = None,
    iterations: int = social.PAGERANK_ITERATIONS,
) -> None:
    """Write each phone number's PageRank influence score in the call graph."""
    ranks = social.compute_influence(work.read(tables.CALL_CIRCLE, months), iterations)
    work.write(tables.SOCIAL_PAGERANK, ranks, months)


def social_distance(work: Workspace, months: Months | None = None) -> None:
    """Write the closeness score for each call pair."""
    work.write(
        tables.SOCIAL_DISTANCE,
        social.compute_closeness(work.read(tables.CALL_CIRCLE, months)),
        months,
    )


def social_user_portrait(work: Workspace, months: Months | None = None) -> None:
    """Write call volume and influence scores for core customers and prospects."""
    portrait = social.build_user_portrait(
        work.monthly_cohorts(months),
        work.read(tables.VOICE_STATS, months),
        work.read(tables.SOCIAL_PAGERANK, months),
    )
    work.write(tables.SOCIAL_USER_PORTRAIT, portrait, months)


def social_mutual_portrait(work: Workspace, months: Months | None = None) -> None:
    """Write per-contact closeness scores for core customers and prospects."""
    # Materialize first: joining directly after the aggregation would stop Spark from splitting skewed join keys.
    cohorts = materialize(work.monthly_cohorts(months))
    portrait = social.build_mutual_portrait(
        cohorts, work.read(tables.SOCIAL_DISTANCE, months)
    )
    work.write(tables.SOCIAL_MUTUAL_PORTRAIT, portrait, months)


def call_communities(work: Workspace, months: Months | None = None) -> None:
    """Write the call graph's communities, with the core customers who can seed a campaign in each."""
    date_range = months and Between(
        format_day(months.days.first), format_day(months.days.last)
    )
    edges = work.read(tables.CALL_CIRCLE, months)
    customers = work.read(tables.VIP_PORTRAIT, start_date=date_range)
    work.write(
        tables.CALL_COMMUNITIES, communities.call_communities(edges, customers), months
    )


def shopping_companions(work: Workspace, months: Months | None = None) -> None:
    """Write contact pairs with overlapping visits to a mall, excluding its staff and residents."""
    days = months and months.days
    blacklists = work.read(
        tables.VISIT_BLACKLIST, start_date=days and Between(high=format_day(days.last))
    )
    visits = companions.exclude_blacklisted_visits(
        work.read(tables.TARGET_VISITS, days), blacklists
    )
    pairs = companions.find_companions(
        visits, work.read(tables.CALL_CIRCLE, months), work.settings
    )
    work.write(tables.SHOPPING_COMPANIONS, pairs, months)
