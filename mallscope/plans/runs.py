"""End-to-end pipelines over a date range. An interrupted run resumes where it left off.

Each job overwrites only its own partitions, so retrying an unfinished step is always safe. A completed step and
everything downstream of it are also rerun when its input files, its arguments or the settings change.
To force reprocessing, pass a run ID as ``rerun``: every step then runs again, once for that ID.
Daily results are always preserved for days whose raw records have expired (see ``retention``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.social import PAGERANK_ITERATIONS
from mallscope.periods import (
    DAYS_PER_WEEK,
    Days,
    Months,
    Periods,
    format_day,
    parse_day,
)
from mallscope.plans import (
    calls,
    core_customers,
    ingest,
    interests,
    personal,
    places,
    prospects,
    recommend,
)
from mallscope.plans.lineage import StepInputs
from mallscope.plans.progress import ProgressTracker
from mallscope.plans.retention import get_expired_days, get_unexpired_days
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.sources import feeds, tables
from mallscope.sources.model_store import get_current_version
from mallscope.sources.scratch import freeing_snapshots
from mallscope.sources.tables import Table

log = logging.getLogger(__name__)

WEEKLY_STEP = "weekly_portraits"
TRACE_SOURCES = (tables.SIGNAL_TRACE, tables.MALL_CELL_INFO, tables.CELL_MALL_MATCH)
CORE_TABLES = (
    tables.MALL_TRACES,
    tables.MALL_DAY_STATS,
    tables.VIP_WEEKLY,
    tables.VIP_PORTRAIT,
)
PROSPECT_TABLES = (
    tables.VISIT_BLACKLIST,
    tables.VISIT_DAILY,
    tables.VISIT_WEEKLY,
    tables.TARGET_ACTIVITY,
    tables.TARGET_PORTRAIT,
)
PORTRAITS = (tables.VIP_PORTRAIT, tables.TARGET_PORTRAIT)
APP_TABLES = (
    tables.APP_USAGE_HOURLY,
    tables.APP_USAGE_DAILY,
    tables.APP_PREFERENCE_PORTRAIT,
)
SOCIAL_TABLES = (
    tables.VOICE_STATS,
    tables.CALL_CIRCLE,
    tables.SOCIAL_PAGERANK,
    tables.SOCIAL_DISTANCE,
    tables.SOCIAL_USER_PORTRAIT,
    tables.SOCIAL_MUTUAL_PORTRAIT,
)
# Maps each monthly table to its job and source tables.
MONTHLY_JOBS = {
    tables.VOICE_STATS: (calls.voice_stats, [tables.VOICE_BY_CELL]),
    tables.CALL_CIRCLE: (calls.call_circle, [tables.CALL_PAIRS, tables.VOICE_STATS]),
    tables.SOCIAL_PAGERANK: (calls.social_pagerank, [tables.CALL_CIRCLE]),
    tables.SOCIAL_DISTANCE: (calls.social_distance, [tables.CALL_CIRCLE]),
    tables.SOCIAL_USER_PORTRAIT: (
        calls.social_user_portrait,
        [tables.VOICE_STATS, tables.SOCIAL_PAGERANK, *PORTRAITS],
    ),
    tables.SOCIAL_MUTUAL_PORTRAIT: (
        calls.social_mutual_portrait,
        [tables.SOCIAL_DISTANCE, *PORTRAITS],
    ),
    tables.BASIC_INFO: (
        personal.monthly_basic_info,
        [tables.SUBSCRIBER, tables.CUSTOMER_BASE],
    ),
}


def weekly_portraits(
    work: Workspace, days: Days, weeks_per_step: int = 1, rerun: str | None = None
) -> None:
    """Build the weekly core-customer and prospect portraits from raw traces for the weeks covering ``days``.

    Each step depends on previously stored weeks. Larger steps speed up a backfill but lose more work if interrupted.
    Weeks after the last delivered day are skipped, and a partial week is recomputed as more data arrives.
    A changed day propagates to all later weeks, but only that day's raw traces are reread.
    """

    def run_core_branch(weeks: Periods) -> None:
        daily_tracker = _make_daily_tracker(
            work, tables.MALL_DAY_STATS.name, rerun, inputs
        )
        changed_days = Days.of(daily_tracker.begin(weeks.days.labels))
        run_core_pipeline(work, weeks, changed_days)
        daily_tracker.finish(changed_days.labels)

    def run_prospect_branch(weeks: Periods) -> None:
        _run_mall_visit_pipeline(work, inputs, weeks.days, weeks_per_step, rerun)
        prospects.target_activity(work, weeks.days)
        prospects.target_portrait(work, weeks)

    def run_branches(weeks: Periods) -> None:
        run_concurrently(
            work.spark,
            partial(run_core_branch, weeks),
            partial(run_prospect_branch, weeks),
        )

    for table in (*CORE_TABLES, *PROSPECT_TABLES):
        work.output.create(table)
    inputs = _prepare_trace_inputs(work, days, rerun)
    tracker = _make_sequential_tracker(work, WEEKLY_STEP, rerun, inputs, DAYS_PER_WEEK)
    _run_by_week(
        work,
        tracker,
        _get_delivered_days(work, tables.SIGNAL_TRACE, days),
        weeks_per_step,
        run_branches,
    )


def pending_work(work: Workspace, days: Days | None = None) -> DataFrame:
    """Dry-run the weekly pipeline, returning each pending step, its reason and the number of raw traces to read.

    There is one row per ``step`` and ``period``: a day, a week's start date, or ``all`` for cell matching. The
    ``reason`` is ``new``, ``unfinished``, ``changed`` (input files or settings), or ``follows`` (due to another row).
    An empty result means the weekly portraits are up to date. ``days`` defaults to all delivered days.
    """
    delivered_days = _get_delivered_days(work, tables.SIGNAL_TRACE, days)
    reasons_by_step = {}
    daily_steps = tables.MALL_DAY_STATS.name, tables.TARGET_VISITS.name
    if delivered_days.labels:
        weeks = delivered_days.weeks(work.settings.first_weekday)
        inputs = StepInputs(work, TRACE_SOURCES, weeks.days, remember=False)
        unexpired_days = set(
            get_unexpired_days(work, tables.SIGNAL_TRACE, weeks.days).labels
        )
        cell_match_reasons = reasons_by_step[tables.CELL_MALL_MATCH.name] = (
            _get_cell_match_tracker(work, delivered_days, None).reasons(["all"])
        )
        # Visits are aggregated only for weeks being rerun, and daily steps cover only their weekly step's weeks.
        week_starts = [week.start_date for week in weeks.each()]
        for weekly_step, daily_step in zip(
            (WEEKLY_STEP, tables.VISIT_WEEKLY.name), daily_steps
        ):
            reasons_by_step[weekly_step] = _make_sequential_tracker(
                work, weekly_step, None, inputs, DAYS_PER_WEEK
            ).reasons(week_starts, bool(cell_match_reasons))
            week_starts = list(reasons_by_step[weekly_step])
            candidate_days = [
                day
                for start in week_starts
                for day in Periods.parse(start).days.labels
                if day in unexpired_days
            ]
            reasons_by_step[daily_step] = _make_daily_tracker(
                work, daily_step, None, inputs
            ).reasons(candidate_days, bool(cell_match_reasons))
    entries = [
        (step, *entry)
        for step, reasons in reasons_by_step.items()
        for entry in reasons.items()
    ]
    plan_df = work.spark.createDataFrame(
        entries, "step string, period string, reason string"
    )
    days_to_read = Days.of(period for step, period, _ in entries if step in daily_steps)
    trace_counts_df = (
        work.read(tables.SIGNAL_TRACE, days_to_read).groupBy("part_date").count()
    )
    joined_df = plan_df.join(
        trace_counts_df,
        F.col("step").isin(*daily_steps) & (F.col("period") == F.col("part_date")),
        "left",
    )
    return joined_df.select(*plan_df.columns, F.zeroifnull("count").alias("trace_cnt"))


def daily_activity(
    work: Workspace,
    days: Days | None = None,
    weeks_per_step: int = 8,
    rerun: str | None = None,
) -> None:
    """Incrementally write prospect activity for ``days`` (e.g. yesterday), matching a full-history run.

    Upstream tables are refreshed first: any earlier day whose raw files changed is reread, and visits are
    reaggregated from that week onward. Activity is written only for the requested days that are stale.
    ``days`` defaults to all delivered days. The weekly run reuses the steps completed here.
    """
    for table in PROSPECT_TABLES:
        work.output.create(table)
    requested_days = _get_delivered_days(work, tables.SIGNAL_TRACE, days)
    if not requested_days.labels:
        return
    if days is None:
        # A week's visits determine the prospects for every day of that week, including expired days.
        full_week_days = requested_days.weeks(work.settings.first_weekday).days
        first_day = min(
            [
                format_day(requested_days.first),
                *get_expired_days(work, tables.SIGNAL_TRACE, full_week_days),
            ]
        )
        requested_days = Days(parse_day(first_day), requested_days.last)
    history_days = Days(
        min(_get_delivered_days(work, tables.SIGNAL_TRACE).first, requested_days.first),
        requested_days.last,
    )
    _run_mall_visit_pipeline(
        work,
        _prepare_trace_inputs(work, history_days, rerun),
        history_days,
        weeks_per_step,
        rerun,
    )

    inputs = StepInputs(
        work,
        [tables.TARGET_TRACES, tables.VISIT_WEEKLY],
        prospects.activity_basis(requested_days),
    )
    tracker = _make_daily_tracker(
        work, tables.TARGET_ACTIVITY.name, rerun, inputs, prospects.activity_basis
    )
    if stale_days := tracker.begin(requested_days.labels):
        prospects.target_activity(work, Days.of(stale_days))
        tracker.finish(stale_days)


def core_portraits(work: Workspace, days: Days) -> None:
    """Write the four core-customer tables for the weeks covering ``days``, overwriting only those weeks."""
    with freeing_snapshots():
        run_core_pipeline(work, days.weeks(work.settings.first_weekday))


def app_backfill(
    work: Workspace, days: Days, days_per_step: int = 35, rerun: str | None = None
) -> None:
    """Backfill the app-usage tables and the consumer-interest portrait, continuing from the previous stored day.

    Days after the last delivered day are skipped, because they would be mistaken for days with no activity.
    """
    for table in APP_TABLES:
        work.output.create(table)
    tracker = _make_sequential_tracker(
        work,
        "app_backfill",
        rerun,
        StepInputs(work, [tables.APP_FLOW, *PORTRAITS], days),
        1,
    )
    for labels in tracker.begin_in_order(
        _get_delivered_days(work, tables.APP_FLOW, days).labels, days_per_step
    ):
        with freeing_snapshots():
            if (
                unexpired_days := get_unexpired_days(
                    work, tables.APP_FLOW, Days.of(labels)
                )
            ).labels:
                interests.app_usage(work, unexpired_days)
            interests.app_preference_portrait(work, Days.of(labels))
        tracker.finish(labels)


def intention_portraits(
    work: Workspace,
    days: Days | None = None,
    weeks_per_step: int = 8,
    rerun: str | None = None,
) -> None:
    """Build or refresh the shopping-intention portrait and all its upstream daily and weekly tables.

    ``days`` defaults to all delivered days. Changes are detected automatically by comparing each day's files
    with those last recorded, and only the affected outputs are recomputed.
    """

    def build_intention_tables(weeks: Periods) -> None:
        interests.app_active_hour(work, weeks)
        interests.intention_portrait(work, weeks)

    trace_days = _get_delivered_days(work, tables.SIGNAL_TRACE, days)
    full_week_days = trace_days.weeks(work.settings.first_weekday).days
    weekly_portraits(work, trace_days, weeks_per_step, rerun)
    app_backfill(
        work,
        full_week_days if days else _get_delivered_days(work, tables.APP_FLOW),
        weeks_per_step * DAYS_PER_WEEK,
        rerun,
    )
    work.output.create(tables.INTENTION_PORTRAIT)
    inputs = StepInputs(
        work,
        [tables.APP_USAGE_HOURLY, tables.APP_PREFERENCE_PORTRAIT, *PORTRAITS],
        full_week_days,
    )
    _run_by_week(
        work,
        _make_sequential_tracker(work, "intention", rerun, inputs, DAYS_PER_WEEK),
        trace_days,
        weeks_per_step,
        build_intention_tables,
    )


def call_circles(work: Workspace, months: Months, rerun: str | None = None) -> None:
    """Run the first stage of the social pipeline: call totals and cleaned call pairs."""
    for table in SOCIAL_TABLES:
        work.output.create(table)
    _run_by_month(work, tables.VOICE_STATS, months, rerun)
    _run_by_month(work, tables.CALL_CIRCLE, months, rerun)


def monthly_social(
    work: Workspace,
    months: Months,
    iterations: int = PAGERANK_ITERATIONS,
    rerun: str | None = None,
) -> None:
    """Run the social pipeline from call records to both social portraits, reusing up-to-date tables."""

    def run_pagerank_branch() -> None:
        _run_by_month(
            work, tables.SOCIAL_PAGERANK, months, rerun, iterations=iterations
        )
        _run_by_month(work, tables.SOCIAL_USER_PORTRAIT, months, rerun)

    def run_distance_branch() -> None:
        _run_by_month(work, tables.SOCIAL_DISTANCE, months, rerun)
        _run_by_month(work, tables.SOCIAL_MUTUAL_PORTRAIT, months, rerun)

    call_circles(work, months, rerun)
    run_concurrently(work.spark, run_pagerank_branch, run_distance_branch)


def recommendation(
    work: Workspace, days: Days, weeks_per_step: int = 8, rerun: str | None = None
) -> None:
    """Build the weekly campaign lists from the raw tables, reusing up-to-date tables and the saved model.

    One model is trained on the delivered part of the date range and saved at ``model_folder``.
    """
    work.output.create(tables.CAMPAIGN_LIST)
    delivered_days = _get_delivered_days(work, tables.SIGNAL_TRACE, days)
    model_path = model_folder(work, days)
    if not delivered_days.labels:
        return
    weeks = delivered_days.weeks(work.settings.first_weekday)

    def build_monthly_inputs() -> None:
        call_circles(work, weeks.months, rerun)
        _run_by_month(work, tables.SOCIAL_DISTANCE, weeks.months, rerun)
        _run_by_month(work, tables.BASIC_INFO, weeks.months, rerun)

    def build_features() -> None:
        recommend.vip_clusters(work, weeks)
        recommend.similarity_features(work, weeks)

    def train_model() -> None:
        recommend.train_forest(
            recommend.prepare_training_examples(work, weeks), model_path
        )

    def publish_campaign_lists() -> None:
        recommend.recommend_prospects(work, weeks, model_path)
        recommend.campaign_list(work, weeks)

    def run_full_range_step(
        step: str, action: Callable[[], None], inputs: Sequence[Table], *args: object
    ) -> None:
        """Run a step over the full range, since clustering uses a whole month's cohorts and training uses all weeks."""
        full_month_days = weeks.months.days
        input_version = StepInputs(work, inputs, full_month_days, weeks, *args).version(
            full_month_days
        )
        _run_once(
            ProgressTracker(work, step, rerun, lambda _: input_version),
            _format_date_range(days),
            action,
        )

    run_concurrently(
        work.spark,
        partial(intention_portraits, work, delivered_days, weeks_per_step, rerun),
        build_monthly_inputs,
    )
    behavior_tables = [
        tables.VISIT_WEEKLY,
        tables.INTENTION_PORTRAIT,
        tables.CALL_CIRCLE,
        tables.SOCIAL_DISTANCE,
    ]
    run_full_range_step(
        "features", build_features, [*PORTRAITS, *behavior_tables, tables.BASIC_INFO]
    )
    run_full_range_step("model", train_model, [tables.FEATURES])
    run_full_range_step(
        "campaign_list",
        publish_campaign_lists,
        [tables.FEATURES],
        get_current_version(work.spark, model_path),
    )


def model_folder(work: Workspace, days: Days) -> str:
    """Return the path where the recommendation run saves the random forest trained on ``days``."""
    return (work.output.root / f"models/forest-{_format_date_range(days)}").path


def refresh_core_portrait(work: Workspace, lines: DataFrame) -> None:
    """Ingest redelivered or late-arriving traces and refresh the core-customer tables.

    Daily tables are recomputed for the affected days and weekly visitors for their weeks. The portrait is recomputed
    from the first affected week onward, because loyalty carries forward. Earlier weeks' files are not modified.
    These weeks are also marked as unfinished, so that the next weekly run updates the other pipelines.
    """
    delivered_days = Days.of(
        ingest.load_dated_feed(work.raw, feeds.TRACE, lines).periods
    )
    if not delivered_days.labels:
        return
    # New data may start weeks after the stored portrait ends; loyalty must still decay across the gap.
    stored_end_dates = [
        partition.values["end_date"]
        for partition in work.output.partitions(tables.VIP_PORTRAIT)
    ]
    first_unprocessed_day = (
        parse_day(max(stored_end_dates)) + timedelta(1)
        if stored_end_dates
        else delivered_days.first
    )
    last_day = max(work.raw.periods(tables.SIGNAL_TRACE))
    stale_weeks = Days(
        min(delivered_days.first, first_unprocessed_day), parse_day(last_day)
    ).weeks(work.settings.first_weekday)
    ProgressTracker(work, WEEKLY_STEP).reopen(
        week.start_date for week in stale_weeks.each()
    )

    with freeing_snapshots():
        core_customers.mall_traces(work, delivered_days)
        core_customers.mall_day_stats(work, delivered_days)
        for week in delivered_days.weeks(work.settings.first_weekday).each():
            if set(week.days.dates) & set(delivered_days.dates):
                core_customers.vip_weekly(work, week)
        core_customers.vip_portrait(work, stale_weeks)


def run_core_pipeline(
    work: Workspace, weeks: Periods, changed_days: Days | None = None
) -> None:
    """Run the four core-customer jobs from raw traces to portrait, limiting daily jobs to ``changed_days`` if given."""
    days = get_unexpired_days(work, tables.SIGNAL_TRACE, changed_days or weeks.days)
    if days.labels:
        core_customers.mall_traces(work, days)
        core_customers.mall_day_stats(work, days)
    core_customers.vip_weekly(work, weeks)
    core_customers.vip_portrait(work, weeks)


def _prepare_trace_inputs(work: Workspace, days: Days, rerun: str | None) -> StepInputs:
    """Refresh the cell-to-mall mapping and return both visit pipelines' inputs for the weeks covering ``days``."""

    def match_cells() -> None:
        places.main_malls(work)
        places.cell_mall_match(work)

    _run_once(_get_cell_match_tracker(work, days, rerun), "all", match_cells)
    return StepInputs(work, TRACE_SOURCES, days.weeks(work.settings.first_weekday).days)


def _get_cell_match_tracker(
    work: Workspace, days: Days, rerun: str | None
) -> ProgressTracker:
    """Return the tracker for cell-to-mall matching, which runs once for all days."""
    input_version = StepInputs(
        work, [tables.CELL_INFO, tables.MALLS, tables.MALL_CELL_INFO], days
    ).version(days)
    return ProgressTracker(
        work, tables.CELL_MALL_MATCH.name, rerun, lambda _: input_version
    )


def _run_mall_visit_pipeline(
    work: Workspace,
    inputs: StepInputs,
    days: Days,
    weeks_per_step: int,
    rerun: str | None,
) -> None:
    """Build weekly visits from raw traces. Only changed days are read, but the blacklist affects all later weeks."""

    def rebuild_visits(weeks: Periods) -> None:
        if changed_days := daily_tracker.begin(
            get_unexpired_days(work, tables.SIGNAL_TRACE, weeks.days).labels
        ):
            prospects.target_traces(work, Days.of(changed_days))
            prospects.target_visits(work, Days.of(changed_days))
            daily_tracker.finish(changed_days)
        prospects.visit_summaries(work, weeks)

    daily_tracker = _make_daily_tracker(work, tables.TARGET_VISITS.name, rerun, inputs)
    _run_by_week(
        work,
        _make_sequential_tracker(
            work, tables.VISIT_WEEKLY.name, rerun, inputs, DAYS_PER_WEEK
        ),
        days,
        weeks_per_step,
        rebuild_visits,
    )


def _format_date_range(days: Days) -> str:
    return f"{format_day(days.first)}-{format_day(days.last)}"


def _get_delivered_days(
    work: Workspace, table: Table, days: Days | None = None
) -> Days:
    """Return ``days`` capped at the raw table's latest day, or the table's full date range if omitted."""
    available_days = Days.of(work.raw.periods(table))
    if days is None:
        return Days(available_days.first, available_days.last)
    if available_days.last < days.last:
        log.warning(
            "%s is not delivered through %s; the missing days are left out",
            table.name,
            format_day(days.last),
        )
    return replace(days, last=min(days.last, available_days.last))


def _make_daily_tracker(
    work: Workspace,
    step: str,
    rerun: str | None,
    inputs: StepInputs,
    get_input_days: Callable[[Days], Days] = lambda day: day,
) -> ProgressTracker:
    """Create a tracker that versions each day by its inputs over the range returned by ``get_input_days``."""
    return ProgressTracker(
        work, step, rerun, lambda day: inputs.version(get_input_days(Days.parse(day)))
    )


def _make_sequential_tracker(
    work: Workspace, step: str, rerun: str | None, inputs: StepInputs, length: int
) -> ProgressTracker:
    """Create a tracker for periods of ``length`` days, each keyed by start date and dependent on the previous one."""

    def get_version(label: str) -> str:
        return inputs.version(Periods(parse_day(label), length=length).days)

    return ProgressTracker(
        work,
        step,
        rerun,
        get_version,
        lambda label: format_day(parse_day(label) - timedelta(length)),
    )


def _run_once(tracker: ProgressTracker, label: str, action: Callable[[], None]) -> None:
    if tracker.begin([label]):
        with freeing_snapshots():
            action()
        tracker.finish([label])


def _run_by_week(
    work: Workspace,
    tracker: ProgressTracker,
    days: Days,
    weeks_per_step: int,
    action: Callable[[Periods], None],
) -> None:
    weeks = days.weeks(work.settings.first_weekday).each() if days.labels else []
    for week_starts in tracker.begin_in_order(
        [week.start_date for week in weeks], weeks_per_step
    ):
        with freeing_snapshots():
            action(Periods(parse_day(week_starts[0]), count=len(week_starts)))
        tracker.finish(week_starts)


def _run_by_month(
    work: Workspace,
    table: Table,
    months: Months,
    rerun: str | None,
    **job_kwargs: object,
) -> None:
    """Run a table's job for pending months. Empty months stay unfinished, as their input has probably not arrived."""
    job, sources = MONTHLY_JOBS[table]
    inputs = StepInputs(work, sources, months.days, job_kwargs)
    tracker = ProgressTracker(
        work, table.name, rerun, lambda month: inputs.version(Months.of([month]).days)
    )
    if pending_months := tracker.begin(months.labels):
        with freeing_snapshots():
            job(work, Months.of(pending_months), **job_kwargs)
        written_partitions = work.output.partitions(
            table, Months.of(pending_months).scope
        )
        tracker.finish(
            {partition.values["part_month"] for partition in written_partitions}
        )
