"""Read-only reports that return DataFrames built from the stored tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators import (
    apps,
    audits,
    footfall,
    market,
    models,
    people,
    social,
    spending,
    stays,
    visits,
    voice,
)
from mallscope.operators.pagerank import CallGraph
from mallscope.periods import Days, Months, Periods, PeriodsWithPrevious
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables
from mallscope.sources.model_store import load_model
from mallscope.sources.scope import Between
from mallscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Loaded table -> (column for the distinct count, expression summed as a control total).
LOAD_CONTROL_COLUMNS = {
    tables.SIGNAL_TRACE: ("userid", "level"),
    tables.CUSTOMER_BASE: ("cust_id", "age"),
    tables.SUBSCRIBER: ("user_id", "cust_age"),
    tables.VOICE_BY_CELL: ("serv_no", "call_cnt"),
    tables.CALL_PAIRS: ("opp_serv_no", "call_days"),
    tables.VOICE_DAILY: ("serv_no", "toll_call_cnt"),
    tables.MALL_CELL_INFO: ("baseid", "length(baseid)"),
}
INTENTION_CONTROL_COLUMNS = {
    tables.VISIT_BLACKLIST: "visit_cnt",
    tables.VISIT_DAILY: "dura_sum_sum",
    tables.TARGET_ACTIVITY: "act_m",
    tables.TARGET_PORTRAIT: "act_m",
    tables.APP_PREFERENCE_PORTRAIT: "shop_score",
    tables.INTENTION_PORTRAIT: "shop_score",
}


def trace_audit(work: Workspace, days: Days | None = None) -> DataFrame:
    """Return daily trace volumes with counts of duplicate, incomplete and late rows."""
    return audits.audit_daily_traces(
        work.read(tables.SIGNAL_TRACE, days), work.settings
    )


def load_audit(work: Workspace) -> DataFrame:
    """Return row counts, distinct ID counts and control totals per day, month or mall, for source reconciliation."""
    table_audits = []
    for table, (id_col, sum_expr) in LOAD_CONTROL_COLUMNS.items():
        df = work.read(table) if work.raw.exists(table) else table.empty(work.spark)
        (group_col,) = table.partition_by or ["mall"]
        table_audits.append(
            audits.audit_partitions(table.name, df, group_col, id_col, F.expr(sum_expr))
        )
    return reduce(DataFrame.unionByName, table_audits)


def intention_audit(work: Workspace) -> DataFrame:
    """Return row counts, user counts and control totals per day or week for the intention portrait pipeline tables."""
    checks = {}
    for table, sum_col in INTENTION_CONTROL_COLUMNS.items():
        df = work.read(table).withColumn(
            "period", F.col("part_date" if "part_date" in table.types else "start_date")
        )
        checks[table.name] = df, F.sum(F.zeroifnull(sum_col)).cast("double").alias(
            "check_sum"
        )
    return audits.audit_tables(checks, ["period"])


def calendar(work: Workspace, days: Days | None = None) -> DataFrame:
    """Map each trace date to its week and month."""
    return audits.period_calendar(work.read(tables.SIGNAL_TRACE, days), work.settings)


def filter_funnel(work: Workspace, periods: Periods) -> DataFrame:
    """Count the users remaining after the noise and staff filters, per mapped mall and day."""
    return stays.compute_filter_funnel(
        work.read(tables.MALL_DAY_STATS, periods.days), periods, work.settings
    )


def monthly_visitors(work: Workspace, days: Days | None = None) -> DataFrame:
    """Return the valid visitors to the mapped malls per calendar month."""
    return tables.VIP_WEEKLY.conform(
        stays.aggregate_monthly_visitors(
            work.read(tables.MALL_DAY_STATS, days), work.settings
        )
    )


def top_malls(work: Workspace, periods: Periods | None = None) -> DataFrame:
    """Return each prospect's most visited mall."""
    return visits.get_top_mall(work.read(tables.VISIT_WEEKLY, periods))


def cohorts(work: Workspace, months: Months | None = None) -> DataFrame:
    """Return each month's core customers and prospects."""
    return work.monthly_cohorts(months)


def mall_visitors(work: Workspace, days: Days | None = None) -> DataFrame:
    """Return approximate distinct visitor counts per mall by day, week and month."""
    return footfall.estimate_distinct_visitors(
        work.read(tables.TARGET_TRACES, days), work.settings
    )


def dwell_quantiles(work: Workspace, days: Days | None = None) -> DataFrame:
    """Return approximate dwell time quantiles per mall."""
    return footfall.compute_dwell_quantiles(work.read(tables.TARGET_VISITS, days))


def app_scores(work: Workspace, days: Days | None = None) -> DataFrame:
    """Return each user's daily score for every shopping, payment and finance app they used."""
    return apps.compute_app_scores(
        work.read(tables.APP_USAGE_DAILY, days), work.settings
    )


def card_payments(work: Workspace) -> DataFrame:
    """Extract payment notifications from bank SMS messages."""
    return spending.extract_payments(work.read(tables.BANK_SMS))


def card_spending(work: Workspace) -> DataFrame:
    """Return each user's monthly card spending per bank."""
    return spending.aggregate_monthly_spend(card_payments(work))


def sigma_bands(work: Workspace, months: Months | None = None) -> DataFrame:
    """Count the phone numbers that each candidate outlier threshold would exclude."""
    totals = voice.aggregate_monthly_calls(
        work.read(tables.VOICE_BY_CELL, months), work.settings
    )
    return voice.compute_sigma_bands(materialize(totals))


def settled_pagerank(work: Workspace, months: Months | None = None) -> DataFrame:
    """Run PageRank to convergence and return the scores, logging the iteration count and final delta."""
    result = CallGraph(
        social.get_call_edges(work.read(tables.CALL_CIRCLE, months))
    ).settle()
    log.info(
        "PageRank settled after %d iterations; last change %.1e",
        result.iterations,
        result.last_change,
    )
    return result.scores


def feature_importance(work: Workspace, model_folder: str) -> DataFrame:
    """Return the feature importances of a saved random forest."""
    return models.get_feature_importance(
        work.spark, load_model(work.spark, model_folder)
    )


def customer_overview(work: Workspace, periods: Periods) -> DataFrame:
    """Combine all portraits into one weekly record per core customer or prospect."""
    return people.build_customer_overview(
        work.read(tables.VIP_PORTRAIT, periods),
        work.read(tables.TARGET_PORTRAIT, periods),
        work.read(tables.INTENTION_PORTRAIT, periods),
        work.read(tables.SOCIAL_PAGERANK, periods.months),
        work.read(tables.BASIC_INFO, periods.months),
    )


def competitor_overlap(work: Workspace, periods: Periods | None = None) -> DataFrame:
    """Return the overlap between core customers and visitors to competing malls."""
    weekly_visits = work.read(tables.VISIT_WEEKLY, periods)
    core_customers = work.read(tables.VIP_PORTRAIT, periods)
    return market.compute_competitor_overlap(
        weekly_visits, core_customers, work.settings
    )


def retention(work: Workspace, periods: Periods) -> DataFrame:
    """Count new, returning, inactive and churned core customers."""
    return market.compute_retention(
        work.read(tables.VIP_PORTRAIT, PeriodsWithPrevious(periods)), periods
    )


def catchment(work: Workspace, months: Months | None = None) -> DataFrame:
    """Report how far core customers and prospects live from our mall."""
    homes = work.read(tables.RESIDENCE_COHORT, months)
    return market.compute_catchment(
        homes, work.read(tables.MALL_CELL_INFO), work.settings
    )


def campaign_conversion(work: Workspace, periods: Periods) -> DataFrame:
    """Count the prospects on each weekly campaign list who visited the following week, by list rank."""
    core_customers = work.read(
        tables.VIP_PORTRAIT, start_date=Between(low=periods.start_date)
    )
    return market.compute_conversion(
        work.read(tables.CAMPAIGN_LIST, periods), core_customers
    )
