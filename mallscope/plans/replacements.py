"""Partition overwrites with rollback support.

A faulty delivery may contain days that its correction does not, such as misdated ones. Existing rows are therefore
backed up before a delivery overwrites a partition (``part``: a day, a month or an entire unpartitioned table). New
partitions need no backup. A rollback leaves each partition as if only the other deliveries had been loaded.

Rows are copied before the log entry that references them is written, and every copy is idempotent, so an interrupted
load or rollback can safely be retried.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.audits import fingerprints
from mallscope.sources.appends import get_metadata_dir
from mallscope.sources.folder_table import name_digest
from mallscope.sources.manifest import digest
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WHOLE_TABLE = "all"
# Partition -> delivery (oldest first) -> fingerprint of its rows, or None while the write is in progress.
Loads = dict[str, dict[str, str | None]]


class ReplacementLog:
    """Track the deliveries that overwrote a table's partitions, with backups of the rows each one replaced.

    A delivery's own rows are at a ``location``: the backup of the partition's next delivery, or the live table if None.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        folder = get_metadata_dir(warehouse, "_replacements", table)
        self._records = Warehouse(warehouse.spark, folder.path)
        self._note = folder / "loads.json"
        self._displaced = Table(
            "displaced",
            f"{table.ddl}, delivery string, part string",
            ("delivery", "part"),
        )
        self._loads: Loads = (
            json.loads(self._note.read_text()) if self._note.exists() else {}
        )

    @contextmanager
    def made_by(
        self, delivery: str, partitions: Collection[str], only: str | None = None
    ) -> Iterator[None]:
        """Track an overwrite of ``partitions``, restoring any others this delivery replaced (or just ``only``)."""
        self._warehouse.create(self._table)
        self._records.create(self._displaced)
        self._take_back(
            delivery,
            [
                partition
                for partition in self.parts_of(delivery)
                if only in (None, partition)
            ],
            partitions,
        )
        if to_back_up := sorted(set(partitions) - set(self.parts_of(delivery))):
            self._put(delivery, to_back_up, self._rows(None, to_back_up))
        self._mark(delivery, dict.fromkeys(partitions))
        yield
        self._mark(delivery, self._fingerprints(None, partitions))

    def accept(self, delivery: str) -> None:
        """Commit a delivery and the earlier deliveries to its partitions, so they can no longer be rolled back."""
        for partition in self.parts_of(delivery):
            history = list(self._loads[partition])
            for name in history[: history.index(delivery) + 1]:
                self._forget(name, [partition])

    def spare_copies(self) -> list[str]:
        """Return the paths of orphaned backups that can no longer be restored. They are not deleted automatically."""
        referenced = {
            (name_digest(name), partition)
            for partition, deliveries in self._loads.items()
            for name in deliveries
        }
        backups = self._records.partitions(self._displaced)
        return [
            backup.path
            for backup in backups
            if tuple(backup.values.values()) not in referenced
        ]

    def parts_of(self, delivery: str) -> list[str]:
        """Return the partitions for which a delivery can still be rolled back."""
        return sorted(
            partition
            for partition, deliveries in self._loads.items()
            if delivery in deliveries
        )

    def _take_back(
        self, delivery: str, partitions: Collection[str], redelivered: Collection[str]
    ) -> None:
        """Roll back a delivery by restoring its backups, unless its rows have since been modified externally."""
        partitions_by_location = defaultdict(list)
        for partition in partitions:
            history = [*self._loads[partition], None]
            partitions_by_location[history[history.index(delivery) + 1]].append(
                partition
            )
        for location, candidates in partitions_by_location.items():
            current_fingerprints = self._fingerprints(location, candidates)
            unchanged = {
                partition
                for partition in candidates
                if self._loads[partition][delivery]
                in (None, current_fingerprints[partition])
            }
            if changed := sorted(set(candidates) - unchanged):
                log.warning(
                    "%s was changed after %r, and is not restored for %s",
                    self._table.name,
                    delivery,
                    changed,
                )
            retained = unchanged & set(redelivered) if location is None else set()
            if to_restore := sorted(unchanged - retained):
                self._put(location, to_restore, self._rows(delivery, to_restore))
            self._forget(delivery, sorted(set(candidates) - retained))

    def _rows(self, location: str | None, partitions: Collection[str]) -> DataFrame:
        if location is not None:
            return self._records.read(
                self._displaced, {"delivery": [location], "part": partitions}
            ).drop("delivery")
        df = self._warehouse.read(
            self._table, dict.fromkeys(self._table.partition_by, partitions)
        )
        return df.withColumn(
            "part", F.coalesce(*self._table.partition_by, F.lit(WHOLE_TABLE))
        )

    def _put(
        self, location: str | None, partitions: Collection[str], df: DataFrame
    ) -> None:
        if location is None:
            self._warehouse.replace(
                self._table, df, dict.fromkeys(self._table.partition_by, partitions)
            )
        else:
            backup = df.withColumn("delivery", F.lit(location))
            self._records.replace(
                self._displaced, backup, {"delivery": [location], "part": partitions}
            )

    def _fingerprints(
        self, location: str | None, partitions: Collection[str]
    ) -> dict[str, str]:
        rows = (
            fingerprints(self._rows(location, partitions), "part").collect()
            if partitions
            else []
        )
        return dict.fromkeys(partitions, digest()) | {
            partition: digest(*stats) for partition, *stats in rows
        }

    def _mark(
        self, delivery: str, partition_fingerprints: dict[str, str | None]
    ) -> None:
        for partition, fingerprint in partition_fingerprints.items():
            self._loads.setdefault(partition, {})[delivery] = fingerprint
        self._save()

    def _forget(self, delivery: str, partitions: Collection[str]) -> None:
        for partition in partitions:
            del self._loads[partition][delivery]
        self._save()

    def _save(self) -> None:
        self._note.replace_text(
            json.dumps(
                {
                    partition: deliveries
                    for partition, deliveries in self._loads.items()
                    if deliveries
                }
            )
        )
