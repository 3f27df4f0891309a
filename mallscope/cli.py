"""The command line: ``mallscope --raw FOLDER --output FOLDER {load,job,run,select,report,stream} ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mallscope.operators import cohorts
from mallscope.operators.social import PAGERANK_ITERATIONS
from mallscope.periods import Days, Months, Periods
from mallscope.plans import (
    calls,
    core_customers,
    delivery,
    ingest,
    interests,
    inventory,
    personal,
    places,
    prospects,
    recommend,
    reports,
    runs,
    selections,
)
from mallscope.plans.workspace import Workspace
from mallscope.session import build_session
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources import feeds, tables
from mallscope.sources.exports import write_csv
from mallscope.sources.feeds import Feed
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import NUM_BUCKETS, CatalogWarehouse
from mallscope.streaming import jobs as streams
from mallscope.streaming.live_table import FILES_PER_BATCH, stream_table


@dataclass(frozen=True)
class Parameter:
    """One keyword argument of a job: the flags that give it, and how its value is made from them."""

    keyword: str
    flags: dict[str, dict[str, Any]]
    value: Callable[[Workspace, Namespace], Any]


def option(keyword: str, help: str, **details: Any) -> Parameter:
    """A parameter that is one flag's value."""
    flag = f"--{keyword.replace('_', '-')}"
    return Parameter(
        keyword,
        {flag: {"help": help, **details}},
        lambda _, args: getattr(args, keyword),
    )


def feed_parameter(feed: Feed) -> Parameter:
    """A loader's lines."""

    def lines(work: Workspace, args: Namespace) -> DataFrame:
        if args.landing:
            return feeds.read_files(work.spark, args.landing, args.named_for)
        return feeds.get_staged_lines(
            work.read(tables.FEED_LINES), feed, args.named_for
        )

    flags = {
        "--landing": {"help": "this feed's files; default: the staging table"},
        "--named-for": {
            "help": "read only files with this text in their name, and miss late lines in others"
        },
    }
    return Parameter("lines", flags, lines)


def stream_parameter(keyword: str, table: Table | None = None) -> Parameter:
    """A streaming job's input: Parquet files of a table, or else text files."""

    def stream(work: Workspace, args: Namespace) -> DataFrame:
        if table is None:
            return feeds.stream_files(work.spark, args.landing, args.files_per_batch)
        return stream_table(work.spark, table, args.landing, args.files_per_batch)

    flags = {
        "--landing": {"required": True, "help": "the folder in which files arrive"},
        "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    }
    return Parameter(keyword, flags, stream)


def _periods(_: Workspace, args: Namespace) -> Periods:
    if args.count < 1:
        raise ValueError("--count must be at least 1")
    previous = Periods.parse(*args.previous) if args.previous else None
    return replace(Periods.parse(args.start, args.end, previous), count=args.count)


WORKSPACE = Parameter("work", {}, lambda work, _: work)
RAW_WAREHOUSE = Parameter("warehouse", {}, lambda work, _: work.raw)
DAYS = Parameter(
    "days",
    {
        "--first": {"required": True, "help": "yyyyMMdd"},
        "--last": {"help": "default: the first day"},
    },
    lambda _, args: Days.parse(args.first, args.last),
)
OPTIONAL_DAYS = Parameter(
    "days",
    {**DAYS.flags, "--first": {"help": "yyyyMMdd; default: all delivered days"}},
    lambda work, args: args.first and DAYS.value(work, args),
)
PERIODS = Parameter(
    "periods",
    {
        "--start": {"required": True, "help": "the period's first day, yyyyMMdd"},
        "--end": {"help": "its last day, if it is not a week"},
        "--count": {
            "type": int,
            "default": 1,
            "help": "consecutive periods to compute",
        },
        "--previous": {
            "nargs": 2,
            "metavar": ("START", "END"),
            "help": "default: the period just before",
        },
    },
    _periods,
)
MONTHS = Parameter(
    "months",
    {"--months": {"required": True, "nargs": "+", "help": "yyyyMM"}},
    lambda _, args: Months.of(args.months),
)
TRAINING_EXAMPLES = Parameter(
    "examples",
    PERIODS.flags,
    lambda work, args: recommend.prepare_training_examples(work, _periods(work, args)),
)
MALL = option("mall", "default: all mapped malls")
OUTPUT_FOLDER = option("folder", "where the files go", required=True)
MODEL_FOLDER = option("model_folder", "where the forest is kept", required=True)
ITERATIONS = option("iterations", "of PageRank", type=int, default=PAGERANK_ITERATIONS)
RERUN = option("rerun", "redo finished steps, once under this name")
MULTI_FILE_OUTPUT = option(
    "in_parts", "write several files side by side instead of one", action="store_true"
)
DELIVERY_ID = option(
    "delivery",
    "the delivery's id; loading under the same id again corrects that delivery",
)
REQUIRED_DELIVERY_ID = option("delivery", "the delivery's id", required=True)
FEED_FILTER = option("only", "these feeds; default: all", nargs="+")
TABLE_NAMES = Parameter(
    "table_names",
    {
        "--table": {
            "nargs": 2,
            "action": "append",
            "metavar": ("FEED", "NAME"),
            "help": "a feed's catalog table",
        }
    },
    lambda _, args: dict(args.table or []),
)
INVENTORY_NAME = option("name", "the inventory's name", required=True)
TRIGGER_INTERVAL = option(
    "interval", "such as '5 minutes'; default: stop when caught up"
)

JOBS = {
    places.export_shop_catalogue: [WORKSPACE, OUTPUT_FOLDER],
    places.export_category_counts: [WORKSPACE, OUTPUT_FOLDER],
    places.export_mall_candidates: [WORKSPACE, OUTPUT_FOLDER],
    places.main_malls: [WORKSPACE],
    places.cell_mall_match: [WORKSPACE],
    core_customers.mall_traces: [WORKSPACE, DAYS, MALL],
    core_customers.mall_day_stats: [WORKSPACE, DAYS, MALL],
    core_customers.vip_weekly: [WORKSPACE, PERIODS, MALL],
    core_customers.vip_portrait: [WORKSPACE, PERIODS],
    prospects.target_traces: [WORKSPACE, DAYS],
    prospects.target_visits: [WORKSPACE, DAYS],
    prospects.visit_blacklist: [WORKSPACE, PERIODS],
    prospects.visit_summaries: [WORKSPACE, PERIODS],
    prospects.connection_counts: [WORKSPACE, DAYS],
    prospects.target_activity: [WORKSPACE, DAYS],
    prospects.target_portrait: [WORKSPACE, PERIODS],
    interests.app_usage: [
        WORKSPACE,
        DAYS,
        option(
            "mode", "tables to write", choices=interests.USAGE_MODES, default="both"
        ),
    ],
    interests.app_active_hour: [WORKSPACE, PERIODS],
    interests.app_preference_portrait: [WORKSPACE, DAYS],
    interests.intention_portrait: [WORKSPACE, PERIODS],
    calls.voice_stats: [WORKSPACE, MONTHS],
    calls.call_circle: [WORKSPACE, MONTHS],
    calls.social_pagerank: [WORKSPACE, MONTHS, ITERATIONS],
    calls.social_distance: [WORKSPACE, MONTHS],
    calls.social_user_portrait: [WORKSPACE, MONTHS],
    calls.social_mutual_portrait: [WORKSPACE, MONTHS],
    calls.call_communities: [WORKSPACE, MONTHS],
    calls.shopping_companions: [WORKSPACE, MONTHS],
    personal.basic_info: [
        WORKSPACE,
        option("snapshot", "the customer snapshot's date, yyyyMMdd", required=True),
    ],
    personal.basic_info_cohort: [WORKSPACE, MONTHS],
    personal.infer_residence: [WORKSPACE, DAYS],
    personal.residence_cohort: [
        WORKSPACE,
        MONTHS,
        option("inferred", "use the inferred homes", action="store_true"),
    ],
    personal.family_prospects: [WORKSPACE, PERIODS],
    personal.export_located_sample: [WORKSPACE, MONTHS, OUTPUT_FOLDER],
    recommend.vip_clusters: [WORKSPACE, PERIODS],
    recommend.similarity_features: [
        WORKSPACE,
        PERIODS,
        option(
            "types",
            "default: both",
            nargs="+",
            choices=cohorts.COHORT_TYPES,
            default=cohorts.COHORT_TYPES,
        ),
    ],
    recommend.train_logistic: [TRAINING_EXAMPLES],
    recommend.train_forest: [TRAINING_EXAMPLES, MODEL_FOLDER],
    recommend.recommend_prospects: [WORKSPACE, PERIODS, MODEL_FOLDER],
    recommend.recommend_without_hindsight: [WORKSPACE, PERIODS],
    recommend.campaign_list: [WORKSPACE, PERIODS],
    ingest.consolidate_trace_days: [
        RAW_WAREHOUSE,
        DAYS,
        option("path_pattern", "a table's path, with {day}", required=True),
    ],
    ingest.export_trace_text: [RAW_WAREHOUSE, DAYS, OUTPUT_FOLDER],
    inventory.take_inventory: [WORKSPACE, INVENTORY_NAME],
}
PIPELINES = {
    runs.weekly_portraits: [
        WORKSPACE,
        DAYS,
        option("weeks_per_step", "default: 1", type=int, default=1),
        RERUN,
    ],
    runs.core_portraits: [WORKSPACE, DAYS],
    runs.daily_activity: [WORKSPACE, OPTIONAL_DAYS, RERUN],
    runs.app_backfill: [WORKSPACE, DAYS, RERUN],
    runs.intention_portraits: [WORKSPACE, OPTIONAL_DAYS, RERUN],
    runs.monthly_social: [WORKSPACE, MONTHS, ITERATIONS, RERUN],
    runs.recommendation: [WORKSPACE, DAYS, RERUN],
    runs.refresh_core_portrait: [WORKSPACE, feed_parameter(feeds.TRACE)],
}
REPORTS = {
    reports.trace_audit: [WORKSPACE, DAYS],
    reports.load_audit: [WORKSPACE],
    inventory.changes_since: [WORKSPACE, INVENTORY_NAME],
    runs.pending_work: [WORKSPACE, OPTIONAL_DAYS],
    ingest.delivered_mall_cells: [RAW_WAREHOUSE],
    reports.intention_audit: [WORKSPACE],
    ingest.external_traces: [
        RAW_WAREHOUSE,
        option("text_folders", "exported or delivered text", nargs="+", required=True),
    ],
    places.province_malls: [WORKSPACE],
    reports.calendar: [WORKSPACE, DAYS],
    reports.filter_funnel: [WORKSPACE, PERIODS],
    reports.monthly_visitors: [WORKSPACE, DAYS],
    reports.top_malls: [WORKSPACE, PERIODS],
    prospects.cell_activity: [WORKSPACE, DAYS],
    reports.cohorts: [WORKSPACE, MONTHS],
    reports.mall_visitors: [WORKSPACE, DAYS],
    reports.dwell_quantiles: [WORKSPACE, DAYS],
    reports.app_scores: [WORKSPACE, DAYS],
    reports.card_payments: [WORKSPACE],
    reports.card_spending: [WORKSPACE],
    reports.sigma_bands: [WORKSPACE, MONTHS],
    reports.settled_pagerank: [WORKSPACE, MONTHS],
    reports.customer_overview: [WORKSPACE, PERIODS],
    recommend.logistic_report: [TRAINING_EXAMPLES],
    recommend.compare_models: [TRAINING_EXAMPLES],
    reports.feature_importance: [WORKSPACE, MODEL_FOLDER],
    reports.competitor_overlap: [WORKSPACE, PERIODS],
    reports.retention: [WORKSPACE, PERIODS],
    reports.catchment: [WORKSPACE, MONTHS],
    reports.campaign_conversion: [WORKSPACE, PERIODS],
}
STREAMS = {
    streams.ingest_traces: [RAW_WAREHOUSE, stream_parameter("lines"), TRIGGER_INTERVAL],
    streams.mall_day_stats: [
        WORKSPACE,
        stream_parameter("traces", tables.SIGNAL_TRACE),
        TRIGGER_INTERVAL,
    ],
    streams.mall_footfall: [
        WORKSPACE,
        stream_parameter("traces", tables.SIGNAL_TRACE),
        TRIGGER_INTERVAL,
    ],
    streams.visit_sessions: [
        WORKSPACE,
        stream_parameter("traces", tables.SIGNAL_TRACE),
        TRIGGER_INTERVAL,
    ],
    streams.app_usage: [
        WORKSPACE,
        stream_parameter("traffic", tables.APP_FLOW),
        TRIGGER_INTERVAL,
    ],
    streams.sms_spend: [
        WORKSPACE,
        stream_parameter("messages", tables.BANK_SMS),
        TRIGGER_INTERVAL,
    ],
}
OTHER_LOAD_JOBS = {
    delivery.load_delivery: [
        WORKSPACE,
        option("folder", "with a subfolder for each feed", required=True),
        FEED_FILTER,
        option("app_flow_month", "file the app traffic under this month, yyyyMM"),
        DELIVERY_ID,
        TABLE_NAMES,
        option("mall", "where the cells were measured; default: the own mall"),
    ],
    ingest.load_app_flow_as_month: [
        RAW_WAREHOUSE,
        feed_parameter(feeds.APP_FLOW),
        option("month", "yyyyMM", required=True),
        DELIVERY_ID,
    ],
    ingest.load_residence: [
        RAW_WAREHOUSE,
        feed_parameter(feeds.RESIDENCE),
        DELIVERY_ID,
    ],
    ingest.load_cell_register: [
        RAW_WAREHOUSE,
        feed_parameter(feeds.CELL_REGISTER),
        DELIVERY_ID,
    ],
    ingest.load_mall_list: [
        RAW_WAREHOUSE,
        feed_parameter(feeds.MALL_LIST),
        DELIVERY_ID,
    ],
    ingest.load_places: [
        RAW_WAREHOUSE,
        option("path", "a CSV file or a folder of them", required=True),
    ],
    ingest.append_mall_cells: [
        RAW_WAREHOUSE,
        feed_parameter(feeds.MALL_CELLS),
        option("mall", "its name", required=True),
        DELIVERY_ID,
    ],
    ingest.withdraw_mall_cells: [RAW_WAREHOUSE, REQUIRED_DELIVERY_ID],
    delivery.withdraw_delivery: [
        WORKSPACE,
        REQUIRED_DELIVERY_ID,
        FEED_FILTER,
        TABLE_NAMES,
    ],
    delivery.accept_delivery: [
        WORKSPACE,
        REQUIRED_DELIVERY_ID,
        FEED_FILTER,
        TABLE_NAMES,
    ],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("mallscope", allow_abbrev=False)
    parser.add_argument("--raw", required=True, help="the folder of raw tables")
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--output", help="the folder of computed tables; default: the raw folder"
    )
    output.add_argument(
        "--namespace",
        help="keep computed tables in this namespace of the catalog instead",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="of new catalog tables that are joined by user",
    )
    parser.add_argument("--settings", help="a TOML file that overrides business rules")
    groups = parser.add_subparsers(required=True)

    def group(
        name: str, help: str, jobs: dict[Callable[..., Any], list[Parameter]]
    ) -> argparse._SubParsersAction:
        commands = groups.add_parser(name, help=help).add_subparsers(
            required=True, metavar="NAME"
        )
        for job, parameters in jobs.items():
            _add_command(
                commands,
                job.__name__.removeprefix("load_"),
                _get_job_summary(job),
                job,
                parameters,
            )
        return commands

    loads = group("load", "load delivered files into a raw table", OTHER_LOAD_JOBS)
    for feed in feeds.DATED_FEEDS:
        parameters = [
            RAW_WAREHOUSE,
            feed_parameter(feed),
            option("period", "one day or month; default: all delivered"),
            DELIVERY_ID,
        ]
        job = partial(ingest.load_dated_feed, feed=feed)
        _add_command(
            loads,
            feed.name,
            f"Replace the delivered periods of {feed.table.name}.",
            job,
            parameters,
        )
    group("job", "compute one table from stored ones", JOBS)
    group("run", "run a whole chain of jobs, or resume it", PIPELINES)
    portraits = group("select", "export users of a portrait as CSV", {})
    for portrait in selections.PORTRAITS:
        filters = [
            option(name, "may be repeated", action="append", default=[])
            for name in portrait.options
        ]
        parameters = [
            WORKSPACE,
            OUTPUT_FOLDER,
            option("limit", "the most rows to export", type=int),
            MULTI_FILE_OUTPUT,
            *filters,
        ]
        job = partial(selections.export, portrait=portrait)
        _add_command(
            portraits,
            portrait.table.name,
            f"Filters: {', '.join(portrait.options)}.",
            job,
            parameters,
        )
    for command in group("report", "write a report as CSV", REPORTS).choices.values():
        command.add_argument(
            "--folder", dest="report_folder", required=True, help="where the files go"
        )
        command.add_argument(
            "--single-file",
            action="store_true",
            help="copy the rows into one file at the end",
        )
    group("stream", "keep a table current from arriving files", STREAMS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mallscope").setLevel(logging.INFO)
    try:
        settings = Settings.from_file(args.settings) if args.settings else DEFAULTS
        spark = build_session()
        output = (
            CatalogWarehouse(spark, args.namespace, args.buckets)
            if args.namespace
            else args.output or args.raw
        )
        work = Workspace(spark, args.raw, output, settings)
        result = args.job(
            **{
                parameter.keyword: parameter.value(work, args)
                for parameter in args.parameters
            }
        )
        if "report_folder" in args:
            write_csv(result, args.report_folder, args.single_file)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    if args.job in STREAMS:
        _await_all([result] if isinstance(result, StreamingQuery) else result)


def _get_job_summary(job: Callable[..., Any]) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_command(
    commands: argparse._SubParsersAction,
    name: str,
    help: str,
    job: Callable[..., Any],
    parameters: list[Parameter],
) -> None:
    command = commands.add_parser(
        name.replace("_", "-"), help=help, description=help, allow_abbrev=False
    )
    for parameter in parameters:
        for flag, details in parameter.flags.items():
            command.add_argument(flag, **details)
    command.set_defaults(job=job, parameters=parameters)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait in turns, so that a failure of any query is raised while the others still run."""
    while not all([query.awaitTermination(1) for query in queries]):
        pass
