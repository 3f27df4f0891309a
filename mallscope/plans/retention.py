"""Retention handling for raw tables, whose records expire while their derived tables are kept.

A day with no rows is *expired* if it is outside the table's ``raw_retention_days``, counted back from the latest day.
Expiry is not treated as an input change: derived data is kept and downstream steps continue to use it. Any other day
that loses its rows is treated as deleted, and its derived data is deleted too.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

from mallscope.periods import Days
from mallscope.plans.workspace import Workspace
from mallscope.sources.manifest import Manifest
from mallscope.sources.tables import Table


def get_expired_days(work: Workspace, table: Table, days: Days) -> set[str]:
    """Return the expired subset of ``days``. Only days outside the retention window are scanned."""
    if table.name not in work.settings.raw_retention_days:
        return set()
    cutoff = Days.of(work.raw.periods(table)).last - timedelta(
        work.settings.raw_retention_days[table.name]
    )
    candidate_days = replace(days, last=min(days.last, cutoff))
    days_with_data = (
        work.read(table, candidate_days).select("part_date").distinct().collect()
        if candidate_days.labels
        else []
    )
    return set(candidate_days.labels) - {day for (day,) in days_with_data}


def get_unexpired_days(work: Workspace, table: Table, days: Days) -> Days:
    """Return the subset of ``days`` that can still be recomputed from the raw table."""
    expired = get_expired_days(work, table, days)
    return Days.of(set(days.labels) - expired) if expired else days


def with_expired_files(
    work: Workspace, table: Table, days: Days, manifest: Manifest, save_state: bool
) -> Manifest:
    """Return the table's manifest for ``days``, using the last recorded files for expired days.

    The files of unexpired days are recorded only if ``save_state`` is true.
    """
    if table.name not in work.settings.raw_retention_days:
        return manifest
    state_file = work.output.root / f"_progress/{table.name}_files.json"
    previous_state = json.loads(state_file.read_text()) if state_file.exists() else {}
    fingerprints = defaultdict(list)
    for partition_values, fingerprint in manifest.folders:
        fingerprints[partition_values.get("part_date")].append(fingerprint)
    state = previous_state | {
        day: fingerprints[day] for day in get_unexpired_days(work, table, days).labels
    }
    if save_state and state != previous_state:
        state_file.replace_text(json.dumps(state))
    dated_entries = [
        ({"part_date": day}, fingerprint)
        for day in days.labels
        for fingerprint in state.get(day, [])
    ]
    return Manifest(
        [({}, fingerprint) for fingerprint in fingerprints[None]] + dated_entries
    )
