"""Input lineage tracking, used to detect stale results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from mallscope.periods import Days, format_day
from mallscope.plans.retention import with_expired_files
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.sources.manifest import Manifest, digest, lookup_version
from mallscope.sources.scope import Between, PartitionFilter
from mallscope.sources.tables import Table

log = logging.getLogger(__name__)


class StepInputs:
    """A step's dependencies over a date range: its input tables' current files, the settings and its arguments.

    Each table is listed once, regardless of how many periods are queried. ``remember`` records the files for use after
    they expire; read-only callers that compute nothing from these files must disable it.
    """

    def __init__(
        self,
        work: Workspace,
        tables: Sequence[Table],
        days: Days,
        *arguments: object,
        remember: bool = True,
    ):
        self._work = work
        self._arguments = arguments
        self._remember = remember
        self._manifests = run_concurrently(
            work.spark, *(partial(self._listed, table, days) for table in tables)
        )

    def version(self, days: Days) -> str:
        """Return a digest of the inputs for the given days and their weeks and months."""
        versions = [manifest.version(self._scope(days)) for manifest in self._manifests]
        return digest(self._work.settings, self._arguments, versions)

    def _listed(self, table: Table, days: Days) -> Manifest:
        manifest = self._work.home_of(table).manifest(table, self._scope(days))
        return with_expired_files(
            self._work, table, Days(days.first, days.last), manifest, self._remember
        )

    def _scope(self, days: Days) -> PartitionFilter:
        first = format_day(days.first)
        last = format_day(days.last)
        return {
            "part_date": Between(first, last),
            "start_date": Between(
                days.weeks(self._work.settings.first_weekday).start_date, last
            ),
            "part_month": Between(first[:6], last[:6]),
        }


def refresh_daily_partitions(
    work: Workspace,
    table: Table,
    source: Table,
    days: Days,
    transform: Callable[[DataFrame], DataFrame],
) -> Days:
    """Recompute stale daily partitions from the matching partitions of ``source`` and return the refreshed days.

    Each row is written with its partition's ``source_version``, which keeps data and version in sync. A partition is
    stale if that version differs from the current source files, including when it was deleted from either table.
    """
    warehouse, stale_days = work.home_of(source), days
    current_versions = warehouse.manifest(source, days.scope).versions(
        "part_date", days.labels
    )
    if (
        warehouse.exists(source)
        and (stored := work.read_if_stored(table, days)) is not None
    ):
        stored_versions = dict(
            stored.select("part_date", "source_version").distinct().collect()
        )
        # An empty partition has no stored version and needs no refresh while its source is also empty.
        missing_days = (
            work.read(source, Days.of(current_versions.keys() - stored_versions.keys()))
            .select("part_date")
            .distinct()
        )
        changed_days = [
            day
            for day, version in stored_versions.items()
            if version != current_versions[day]
        ]
        stale_days = Days.of(changed_days + [day for (day,) in missing_days.collect()])
        if not stale_days.labels:
            return stale_days
    df = transform(work.read(source, stale_days)).withColumn(
        "source_version", lookup_version("part_date", current_versions)
    )
    work.write(table, df, stale_days)
    log.info(
        "%s derived from %s for %s",
        table.name,
        source.name,
        ", ".join(stale_days.labels),
    )
    return stale_days
