"""Tests that inventories distinguish data changes from file rewrites and scan only new files."""

import pytest

from mallscope.operators import audits
from mallscope.periods import Days
from mallscope.plans.inventory import changes_since, take_inventory
from mallscope.plans.workspace import Workspace
from mallscope.settings import Settings
from mallscope.sources import tables
from mallscope.sources.warehouse import CatalogWarehouse, MissingTableError
from tests.support import make_df, values

TRACES = tables.SIGNAL_TRACE


def make_traces_df(spark, ids_by_day):
    """Build January traces from a mapping of day of month to (SIM card, device) ID pairs."""
    rows = [
        (*ids, f"202001{day:02}") for day, pairs in ids_by_day.items() for ids in pairs
    ]
    return make_df(
        spark,
        TRACES,
        [dict(zip(("iccid1", "iccid2", "part_date"), row)) for row in rows],
    )


@pytest.mark.parametrize("named", [False, True])
def test_detects_all_change_types_and_scans_only_new_files(
    spark, tmp_path, namespace, monkeypatch, named
):
    output = CatalogWarehouse(spark, namespace) if named else f"{tmp_path}/out"
    settings = Settings(
        table_sources={TRACES.name: f"{namespace}.traces"} if named else {}
    )
    work = Workspace(spark, f"{tmp_path}/raw", output, settings)
    initial_ids = {
        1: ["ab"],
        2: ["ab", "cd"],
        3: ["ab", "ab", "cd"],
        4: [("a", None)],
        5: ["ab"],
    }
    work.raw.replace(TRACES, make_traces_df(spark, initial_ids))
    take_inventory(work, "一月/1")

    updated_ids = {2: ["cd", "ab"], 3: ["ab", "cd", "cd"], 4: [(None, "a")], 6: ["ab"]}
    work.raw.replace(
        TRACES,
        make_traces_df(spark, updated_ids),
        Days.parse("20200102", "20200106").scope,
    )
    scanned_row_counts = []
    original_fingerprints = audits.fingerprints
    monkeypatch.setattr(
        audits,
        "fingerprints",
        lambda df, partition: scanned_row_counts.append(df.count())
        or original_fingerprints(df, partition),
    )
    assert values(
        changes_since(work, "一月/1"), "part", "status", "before_cnt", "row_cnt"
    ) == [
        ("20200101", "unchanged", 1, 1),
        ("20200102", "rewritten", 2, 2),
        ("20200103", "changed", 3, 3),
        ("20200104", "changed", 1, 1),
        ("20200105", "removed", 1, 0),
        ("20200106", "added", 0, 1),
    ]
    take_inventory(work, "一月/1")
    assert values(changes_since(work, "一月/1"), "status") == ["unchanged"] * 5
    assert scanned_row_counts == [7, 7, 0]


def test_all_partitions_are_reported_as_added_after_empty_inventory(spark, work):
    with pytest.raises(MissingTableError):
        changes_since(work, "start")
    take_inventory(work, "start")
    work.raw.replace(
        tables.SUBSCRIBER,
        make_df(spark, tables.SUBSCRIBER, [(1,), (1,)], part_month="202001"),
    )
    assert [tuple(row) for row in changes_since(work, "start").collect()] == [
        ("subscriber", "202001", "added", 0, 2)
    ]
