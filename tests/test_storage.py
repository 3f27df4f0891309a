import csv
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mallscope.periods import Days
from mallscope.sources import exports, feeds, scratch, tables
from mallscope.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    ANN,
    BOB,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
    make_df,
    values,
)

STATS = tables.MALL_DAY_STATS


def make_stats_df(spark, *rows):
    return make_df(
        spark,
        STATS,
        [dict(zip(("userid", "part_date", "part_mall"), row)) for row in rows],
    )


def test_scoped_replace_clears_stale_partitions_and_preserves_those_out_of_scope(
    spark, warehouse
):
    warehouse.replace(
        STATS,
        make_stats_df(
            spark,
            (ANN, "20200101", "a"),
            (ANN, "20200102", "a"),
            (ANN, "20200102", "b"),
        ),
    )
    scope = {**Days.parse("20200101", "20200102").scope, "part_mall": ["a"]}
    warehouse.replace(STATS, make_stats_df(spark, (BOB, "20200101", "a")), scope)
    assert values(warehouse.read(STATS), "userid", "part_date", "part_mall") == [
        (ANN, "20200102", "b"),
        (BOB, "20200101", "a"),
    ]


def test_any_mall_name_is_a_valid_partition_value(spark, warehouse):
    names = ["", "007", "a/b=c", "50% off*", "{x}", "东街" * 100, "a:b", "_x", "a,b"]
    warehouse.replace(
        STATS, make_stats_df(spark, *((ANN, "20200101", name) for name in names))
    )
    assert values(warehouse.read(STATS, {"part_mall": names}), "part_mall") == sorted(
        names
    )
    assert len(warehouse.read(STATS, {"part_mall": ["007"]}).inputFiles()) == 1
    assert all(str(file).isascii() for file in get_file_mtimes(warehouse.root.path))
    warehouse.replace(STATS, STATS.empty(spark), {"part_mall": names[:-1]})
    assert values(warehouse.read(STATS), "part_mall") == names[-1:]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace(STATS, make_stats_df(spark, (ANN, "20200101", "a")))
    df = make_stats_df(
        spark, (BOB, "20200101", "a"), (None, "20200101", "a")
    ).repartition(2)
    with pytest.raises(Exception, match="task lost"):
        warehouse.replace(
            STATS,
            df.withColumn("userid", F.coalesce("userid", F.raise_error("task lost"))),
        )
    assert values(warehouse.read(STATS), "userid") == [ANN]


def test_scoped_read_lists_only_matching_partitions(spark, warehouse):
    warehouse.replace(
        STATS, make_stats_df(spark, (ANN, "20200101", "a"), (ANN, "20200102", "a"))
    )
    (file,) = warehouse.read(STATS, Days.parse("20200102").scope).inputFiles()
    assert "part_date=20200102" in file
    assert warehouse.read(STATS, Days.parse("20200103").scope).isEmpty()


def test_single_file_table_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, spark_options
):
    spark_options({"spark.sql.maxMetadataStringLength": "1000"})
    traces_df = Warehouse(spark, sample_dir).read(
        tables.SIGNAL_TRACE, Days.parse("20200102").scope
    )
    plan = get_executed_plan(traces_df.select("userid"))
    assert "GreaterThanOrEqual(part_date,20200102)" in plan
    assert "ReadSchema: struct<userid:string,part_date:string>" in plan


def test_partitioned_write_to_unpartitioned_table_is_rejected(spark, warehouse):
    df = make_stats_df(spark, (ANN, "20200101", "a"))
    df.write.parquet(warehouse.location(STATS).path)
    with pytest.raises(ValueError, match="divided by"):
        warehouse.replace(STATS, df)


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(MissingTableError, match="mall_day_stats"):
        warehouse.read(STATS)
    warehouse.create(STATS)
    assert (
        warehouse.read(STATS).columns == STATS.columns
        and warehouse.read(STATS).isEmpty()
    )


def test_stored_tables_can_be_queried_in_sql(spark, work):
    work.write(STATS, make_stats_df(spark, (ANN, "20200101", "a")))
    assert work.create_views() == [STATS.name]
    assert values(
        spark.sql("SELECT * FROM mall_day_stats WHERE part_mall = 'a'"), "userid"
    ) == [ANN]


def test_snapshots_are_written_to_shared_scratch_dir(spark):
    snapshot = scratch.Snapshot(spark.range(3))
    assert snapshot.folder.path.startswith(scratch.get_shared_scratch_dir(spark))
    assert values(snapshot.rows, "id") == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_scratch_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_scratch_dir(session)


def test_text_export_round_trips_and_overwrites_by_day(spark, tmp_path):
    rows = [
        ('"quoted', "", None, " pad ", "汉", -5, None, 3, "20200101"),
        ("a|b\r\nc", *"wxyz", 1, 2, 3, "20200102"),
    ]
    traces_df = make_df(spark, tables.SIGNAL_TRACE, rows * 2)
    exports.write_text(traces_df, feeds.TRACE, str(tmp_path))
    exports.write_text(
        traces_df.filter("part_date = '20200101'"), feeds.TRACE, str(tmp_path)
    )

    lines = values(exports.read_text_lines(spark, feeds.TRACE, str(tmp_path)), "line")
    assert lines[0] == '20200101|"quoted||\\N| pad |汉|-5|\\N|3'
    assert_same_rows(
        exports.read_text_table(spark, feeds.TRACE, str(tmp_path)),
        traces_df.replace("a|b\r\nc", "a b  c"),
    )


def test_empty_text_export_round_trips(spark, tmp_path):
    exports.write_text(tables.SIGNAL_TRACE.empty(spark), feeds.TRACE, str(tmp_path))
    assert exports.read_text_table(spark, feeds.TRACE, str(tmp_path)).isEmpty()


def test_single_file_export_is_standard_csv_and_overwrites_previous_export(
    spark, tmp_path
):
    exports.write_csv(spark.range(100), str(tmp_path))
    exports.write_csv(
        make_df(spark, "name string", [('say "hi", 你好 ',)] * 2).repartition(2),
        str(tmp_path),
        True,
    )
    (file,) = tmp_path.glob("*.csv")
    assert list(csv.reader(file.read_text(encoding="utf-8").splitlines())) == [
        ["name"],
        *[['say "hi", 你好 ']] * 2,
    ]


@pytest.mark.parametrize(("single_file", "files"), [(True, 1), (False, 4)])
def test_csv_export_writes_single_file_or_part_files(
    spark, tmp_path, single_file, files
):
    exported_df = exports.write_csv(
        spark.range(100_000, numPartitions=4), str(tmp_path), single_file
    )
    parts = [file.read_text().split() for file in get_file_mtimes(tmp_path)]
    assert [part[0] for part in parts] == ["id"] * files
    assert sorted(int(line) for part in parts for line in part[1:]) == values(
        exported_df, "id"
    )


def test_single_file_export_merges_part_files_from_all_tasks(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_csv = DataFrameWriter.csv

    def csv_spy(writer, *args, **kwargs):
        partition_counts.append(writer._df.rdd.getNumPartitions())
        original_csv(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    df = spark.range(1000, numPartitions=4).withColumn('a "b", c', F.lit("two\nlines"))
    exported_df = exports.write_csv(df, str(tmp_path), True)
    (file,) = tmp_path.glob("*.csv")
    expected = [
        df.columns,
        *([str(row_id), text] for row_id, text in exported_df.collect()),
    ]
    assert list(csv.reader(file.read_text().splitlines(keepends=True))) == expected
    assert max(partition_counts) == 4 and (tmp_path / "_SUCCESS").exists()


def test_empty_single_file_export_includes_header(spark, tmp_path):
    exports.write_csv(spark.range(0), str(tmp_path), True)
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["id\n"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="notes.txt"):
        exports.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
