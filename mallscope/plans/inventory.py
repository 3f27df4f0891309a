"""Inventories of the date-partitioned raw tables, used to detect data changes from deliveries and rewrites.

An inventory has one row per non-empty day or month partition, holding its file version and a fingerprint of its rows.
Files covered by any stored inventory are not rescanned, so every inventory after the first is incremental.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators import audits
from mallscope.plans.workspace import Workspace
from mallscope.session import run_concurrently
from mallscope.sources import feeds, tables
from mallscope.sources.manifest import lookup_version
from mallscope.sources.scratch import freeing_snapshots, materialize
from mallscope.sources.tables import Table

log = logging.getLogger(__name__)


def take_inventory(work: Workspace, name: str) -> None:
    """Save the current state of the raw tables as a named inventory, overwriting any with the same name."""
    with freeing_snapshots():
        inventory = materialize(_build_current_inventory(work).hint("rebalance"))
        work.write(
            tables.INVENTORY,
            inventory.withColumn("inventory", F.lit(name)),
            inventory=name,
        )


def changes_since(work: Workspace, name: str) -> DataFrame:
    """Return the raw partitions added, removed, changed or rewritten unchanged since the named inventory."""
    baseline = work.read(tables.INVENTORY, inventory=name)
    if baseline.isEmpty():
        log.warning(
            "the inventory %r is empty or was never taken, so everything counts as added",
            name,
        )
    return audits.diff_inventories(baseline, _build_current_inventory(work))


def _build_current_inventory(work: Workspace) -> DataFrame:
    stored = work.read_if_stored(tables.INVENTORY)
    known = (tables.INVENTORY.empty(work.spark) if stored is None else stored).drop(
        "inventory"
    )
    raw_tables = (
        feed.table for feed in feeds.DATED_FEEDS if work.raw.exists(feed.table)
    )
    inventories = run_concurrently(
        work.spark,
        *(partial(_build_table_inventory, work, table, known) for table in raw_tables),
    )
    return reduce(DataFrame.unionByName, inventories, known.limit(0))


def _build_table_inventory(
    work: Workspace, table: Table, known: DataFrame
) -> DataFrame:
    (partition_col,) = table.partition_by
    current_versions = work.raw.manifest(table).versions(
        partition_col, work.raw.periods(table)
    )
    version = lookup_version("part", current_versions)
    unchanged = known.filter(
        (F.col("table_name") == table.name) & (F.col("file_version") == version)
    ).distinct()
    partitions_to_scan = current_versions.keys() - {
        partition for (partition,) in unchanged.select("part").collect()
    }
    fingerprints = audits.fingerprints(
        work.raw.read(table, {partition_col: sorted(partitions_to_scan)}), partition_col
    )
    return unchanged.unionByName(
        fingerprints.withColumns(
            {"table_name": F.lit(table.name), "file_version": version}
        )
    )
