"""Ingestion of a full delivery: a landing folder with one subfolder of text files per feed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.plans import ingest
from mallscope.plans.progress import ProgressTracker
from mallscope.plans.replacements import ReplacementLog
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.sources import feeds, tables
from mallscope.sources.files import Location
from mallscope.sources.manifest import Manifest, digest
from mallscope.sources.scratch import freeing_snapshots
from mallscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_delivery(
    work: Workspace,
    folder: str,
    only: Sequence[str] | None = None,
    app_flow_month: str | None = None,
    delivery: str | None = None,
    table_names: Mapping[str, str] | None = None,
    mall: str | None = None,
) -> DataFrame:
    """Load each feed in a delivery into its raw table, and return the load records with line counts per file.

    ``delivery`` is the delivery ID and defaults to the folder path. Reloading with the same ID replaces that
    delivery's mall cells, quarantined lines and load records without affecting those of other deliveries. Completed
    feeds are skipped unless their files or arguments have changed, so an interrupted load is safe to restart.

    With an explicit ID, reloading also restores the days and months that only the previous attempt overwrote, and
    the delivery can be rolled back until it is accepted. Omit the ID for a folder that receives new files daily.

    ``table_names`` maps feeds to target catalog tables or paths; missing tables are created. ``mall`` is where the
    cells were measured and defaults to ``settings.own_mall``. ``only`` selects the feeds to load, and
    ``app_flow_month`` remaps app traffic dates to that month. All lines of an unknown feed are quarantined.
    """
    landing = Location(work.spark, folder)
    if not landing.exists():
        raise FileNotFoundError(f"there is no delivery at {folder}")
    reversible = delivery is not None
    delivery = delivery if reversible else landing.uri_path
    raw = _with_table_sources(work, table_names or {})
    loader_args = {
        feeds.MALL_CELLS.name: [work.settings.own_mall if mall is None else mall]
    }
    if app_flow_month:
        loader_args[feeds.APP_FLOW.name] = [app_flow_month]

    def get_fingerprint(name: str) -> object:
        target = (
            raw.address(feeds.FEEDS_BY_NAME[name].table)
            if name in feeds.FEEDS_BY_NAME
            else None
        )
        return (
            Manifest.of(work.spark, [(landing / name).path]).version(),
            target,
            loader_args.get(name),
        )

    names = sorted(
        name
        for name in landing.names()
        if not name.startswith(("_", ".")) and (not only or name in only)
    )
    fingerprints = dict(
        zip(
            names,
            run_concurrently(
                work.spark, *(partial(get_fingerprint, name) for name in names)
            ),
        )
    )
    progress = ProgressTracker(work, _step(delivery), inputs=fingerprints.get)
    raw.create(tables.LOAD_RECORD)
    for name in progress.begin(names):
        with freeing_snapshots():
            lines = feeds.read_files(work.spark, (landing / name).path)
            loader = _get_loader(raw, name, bool(app_flow_month), reversible)
            report = loader(lines, *loader_args.get(name, []), delivery=delivery)
            row_count = (
                raw.read(feeds.FEEDS_BY_NAME[name].table).count()
                if name in feeds.FEEDS_BY_NAME
                else 0
            )
            metadata = {
                "feed": F.lit(name),
                "table_cnt": F.lit(row_count),
                "delivery": F.lit(delivery),
            }
            raw.replace(
                tables.LOAD_RECORD,
                report.files.withColumns(metadata),
                {"delivery": [delivery], "feed": [name]},
            )
        progress.finish([name])
    return raw.read(tables.LOAD_RECORD, {"delivery": [delivery]}).drop("delivery")


def withdraw_delivery(
    work: Workspace,
    delivery: str,
    only: Sequence[str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> None:
    """Roll back a delivery that was loaded with an explicit ID.

    Restores the rows it overwrote and deletes its mall cells, quarantined lines and load records. Days reloaded or
    modified since then are left unchanged. ``only`` selects the feeds; ``table_names`` must match the original load.
    """
    raw = _with_table_sources(work, table_names or {})
    empty_df = tables.FEED_LINES.empty(work.spark).select("file_name", "line")
    for name in _get_feeds_to_roll_back(raw, delivery, only):
        ProgressTracker(work, _step(delivery)).reopen([name])
        raw.replace(
            tables.LOAD_RECORD,
            tables.LOAD_RECORD.empty(work.spark),
            {"delivery": [delivery], "feed": [name]},
        )
        loader_args = [work.settings.own_mall] if name == feeds.MALL_CELLS.name else []
        with freeing_snapshots():
            _get_loader(raw, name, redated=False, reversible=True)(
                empty_df, *loader_args, delivery=delivery
            )


def accept_delivery(
    work: Workspace,
    delivery: str,
    only: Sequence[str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> list[str]:
    """Finalize a delivery and return the backup folders that are now safe to delete."""
    raw = _with_table_sources(work, table_names or {})
    obsolete_backups = []
    for name, feed in feeds.FEEDS_BY_NAME.items():
        if not only or name in only:
            replacement_log = ReplacementLog(raw, feed.table)
            replacement_log.accept(delivery)
            obsolete_backups += replacement_log.spare_copies()
    for folder in obsolete_backups:
        log.info("no longer needed: %s", folder)
    return obsolete_backups


def _step(delivery: str) -> str:
    return f"delivery_{digest(delivery)}"


def _get_feeds_to_roll_back(
    raw: Warehouse, delivery: str, only: Sequence[str] | None
) -> list[str]:
    """Return the feeds of a complete or interrupted delivery, raising if any cannot be rolled back."""
    raw.create(tables.LOAD_RECORD)
    delivery_filter = {"delivery": [delivery]}
    valid_counts = dict(
        raw.read(tables.LOAD_RECORD, delivery_filter)
        .groupBy("feed")
        .sum("good_cnt")
        .collect()
    )
    overwrite_feeds = feeds.FEEDS_BY_NAME.keys() - {feeds.MALL_CELLS.name}
    restorable = {
        name
        for name in overwrite_feeds
        if ReplacementLog(raw, feeds.FEEDS_BY_NAME[name].table).parts_of(delivery)
    }
    recorded = {
        partition.values["feed"]
        for partition in raw.partitions(tables.LOAD_RECORD, delivery_filter)
    }
    if not (
        names := sorted(
            name for name in recorded | restorable if not only or name in only
        )
    ):
        raise ValueError(f"nothing is loaded under the id {delivery!r}")
    if irreversible := [
        name
        for name in names
        if valid_counts.get(name) and name in overwrite_feeds - restorable
    ]:
        raise ValueError(
            f"{', '.join(irreversible)} of {delivery!r} is final or in another table, and cannot be withdrawn"
        )
    return names


def _with_table_sources(work: Workspace, table_names: Mapping[str, str]) -> Warehouse:
    if unknown_feeds := sorted(table_names.keys() - feeds.FEEDS_BY_NAME.keys()):
        raise ValueError(f"there is no feed {', '.join(unknown_feeds)}")
    overrides = {
        feeds.FEEDS_BY_NAME[feed].table.name: name for feed, name in table_names.items()
    }
    return Warehouse(
        work.spark, work.raw.root.path, {**work.settings.table_sources, **overrides}
    )


def _get_loader(
    raw: Warehouse, name: str, redated: bool, reversible: bool
) -> Callable[..., ingest.LoadReport]:
    custom_loaders = {
        feeds.RESIDENCE.name: ingest.load_residence,
        feeds.CELL_REGISTER.name: ingest.load_cell_register,
        feeds.MALL_LIST.name: ingest.load_mall_list,
    }
    if redated:
        custom_loaders[feeds.APP_FLOW.name] = ingest.load_app_flow_as_month
    if name == feeds.MALL_CELLS.name:
        return partial(ingest.append_mall_cells, raw)
    if name in custom_loaders:
        return partial(custom_loaders[name], raw, reversible=reversible)
    if name in feeds.FEEDS_BY_NAME:
        return partial(
            ingest.load_dated_feed,
            raw,
            feeds.FEEDS_BY_NAME[name],
            reversible=reversible,
        )
    return partial(ingest.reject_unknown_feed, raw, name)
