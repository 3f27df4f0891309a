"""Tests that a file change updates the version of its own partition only."""

import os

import pytest

from mallscope.periods import Days
from mallscope.plans import inventory, prospects
from mallscope.plans.workspace import Workspace
from mallscope.settings import Settings
from mallscope.sources import tables
from mallscope.sources.manifest import Manifest
from mallscope.sources.warehouse import Warehouse
from tests.support import ANN, get_file_mtimes, make_df, values

DAYS = ["20200101", "20200102"]


def make_traces_df(spark, level=1):
    return make_df(
        spark,
        tables.SIGNAL_TRACE,
        [{"part_date": day, "level": level} for day in DAYS * 3],
    ).repartition(3)


def versions(warehouse):
    manifest = warehouse.manifest(tables.SIGNAL_TRACE, Days.of(DAYS).scope)
    return [manifest.version({"part_date": [day]}) for day in DAYS]


def bump_mtime(file):
    mtime = file.stat().st_mtime
    file.write_bytes(file.read_bytes())
    os.utime(file, (mtime + 1, mtime + 1))


@pytest.mark.parametrize("named", [False, True])
def test_same_size_rewrite_changes_only_its_partition_version(
    spark, tmp_path, namespace, named
):
    warehouse = Warehouse(
        spark, str(tmp_path), {"signal_trace": f"{namespace}.traces"} if named else {}
    )
    warehouse.replace(tables.SIGNAL_TRACE, make_traces_df(spark))
    before = versions(warehouse)
    files = [file for file in get_file_mtimes(tmp_path) if DAYS[1] in str(file)]
    assert len(files) > 1 and versions(warehouse) == before
    for file in files:
        bump_mtime(file)
        after = versions(warehouse)
        assert after[0] == before[0] and after[1] != before[1]
        before = after


def make_catalog_workspace(spark, tmp_path, namespace, folders):
    """Create a workspace with traces in a catalog table that has a custom location for each daily partition."""
    name = f"{namespace}.traces"
    work = Workspace(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out", Settings({"signal_trace": name})
    )
    work.raw.create(tables.SIGNAL_TRACE)
    for day, folder in zip(DAYS, folders):
        spark.sql(
            f"ALTER TABLE {name} ADD PARTITION (part_date = '{day}') LOCATION '{tmp_path / folder}'"
        )
    work.raw.overwrite_partitions(tables.SIGNAL_TRACE, make_traces_df(spark))
    return work


@pytest.mark.parametrize(
    "folders",
    [["2020/01/01", "100% new/02"], [f"part_date={day}" for day in reversed(DAYS)]],
)
def test_partition_values_come_from_catalog_not_path(
    spark, tmp_path, namespace, folders
):
    warehouse = make_catalog_workspace(spark, tmp_path, namespace, folders).raw
    before = versions(warehouse)
    assert (
        warehouse.manifest(tables.SIGNAL_TRACE, {"part_date": DAYS[:1]}).version()
        == before[0]
    )
    bump_mtime(min(get_file_mtimes(tmp_path / folders[1])))
    after = versions(warehouse)
    assert after[0] == before[0] and after[1] != before[1]


def test_location_change_affects_only_that_partition(spark, tmp_path, namespace):
    def set_location_and_get_changes(folder):
        spark.sql(
            f"ALTER TABLE {namespace}.traces PARTITION (part_date = '{DAYS[1]}') SET LOCATION '{folder}'"
        )
        return values(inventory.changes_since(work, "before"), "part", "status")

    work = make_catalog_workspace(spark, tmp_path, namespace, ["first", "second"])
    inventory.take_inventory(work, "before")
    make_traces_df(spark, level=2).drop("part_date").write.parquet(
        f"{tmp_path}/corrected"
    )
    assert set_location_and_get_changes(tmp_path / "corrected") == [
        (DAYS[0], "unchanged"),
        (DAYS[1], "changed"),
    ]
    assert set_location_and_get_changes(tmp_path / "missing") == [
        (DAYS[0], "unchanged"),
        (DAYS[1], "removed"),
    ]


def test_redefining_view_changes_all_versions_without_file_changes(
    spark, tmp_path, namespace
):
    def get_view_versions(condition):
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.chosen AS SELECT * FROM {namespace}.traces WHERE {condition}"
        )
        return versions(
            Warehouse(spark, str(tmp_path), {"signal_trace": f"{namespace}.chosen"})
        )

    make_traces_df(spark).write.partitionBy("part_date").saveAsTable(
        f"{namespace}.traces"
    )
    before = get_view_versions("level > 0")
    assert get_view_versions("level > 0") == before
    assert not set(get_view_versions("level > 1")) & set(before)


def test_view_without_files_is_versioned_by_row_content(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"signal_trace": "viewed_traces"})
    make_traces_df(spark).createOrReplaceTempView("viewed_traces")
    before = versions(warehouse)
    make_traces_df(spark).union(
        make_traces_df(spark, 2).filter(f"part_date = '{DAYS[1]}'")
    ).createOrReplaceTempView("viewed_traces")
    after = versions(warehouse)
    assert after[0] == before[0] and after[1] != before[1]


def test_version_tracks_renamed_and_nested_files_but_ignores_hidden_files(
    spark, tmp_path
):
    def get_version():
        return Manifest.of(spark, [str(folder)]).version({"part_date": DAYS})

    folder = tmp_path / "landing [1]*"
    (folder / "inner").mkdir(parents=True)
    (folder / "inner/a.txt").write_text("line")
    before = get_version()
    (folder / "_SUCCESS").write_text("done")
    assert get_version() == before != Manifest().version()
    (folder / "inner/a.txt").rename(folder / "inner/b.txt")
    assert get_version() != before


def test_daily_activity_reflects_changes_to_earlier_partitions(spark, work):
    def write_connections(day, count):
        traces_df = make_df(
            spark, tables.TARGET_TRACES, [(ANN,)] * count, part_date=day
        )
        work.write(tables.TARGET_TRACES, traces_df, Days.parse(day))

    def compute_jan_3_mean():
        prospects.target_activity(work, Days.parse("20200103"))
        return values(work.read(tables.TARGET_ACTIVITY), "act_m")

    week = {"start_date": DAYS[0], "end_date": "20200107"}
    work.write(
        tables.VISIT_WEEKLY, make_df(spark, tables.VISIT_WEEKLY, [(ANN,)], **week)
    )
    write_connections("20200101", 2)
    write_connections("20200103", 4)
    assert compute_jan_3_mean() == [3.0]
    mtimes = get_file_mtimes(work.output.location(tables.CONNECTION_COUNTS).path)
    assert (
        compute_jan_3_mean() == [3.0]
        and get_file_mtimes(work.output.location(tables.CONNECTION_COUNTS).path)
        == mtimes
    )

    write_connections("20200101", 6)
    assert compute_jan_3_mean() == [5.0]
    write_connections("20200102", 2)
    assert prospects.connection_counts(
        work, Days.parse("20200101", "20200105")
    ).labels == ["20200102"]
    write_connections("20200101", 0)
    assert compute_jan_3_mean() == [3.0]
    assert (
        prospects.connection_counts(work, Days.parse("20200101", "20200105")).labels
        == []
    )
    work.write(
        tables.CONNECTION_COUNTS,
        tables.CONNECTION_COUNTS.empty(spark),
        Days.parse("20200102"),
    )
    assert compute_jan_3_mean() == [3.0]
