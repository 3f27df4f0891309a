"""Test table source overrides, catalog tables and the opening hours calendar."""

import pytest
from pyspark.sql import functions as F

from mallscope.operators import stays
from mallscope.periods import Days, Periods
from mallscope.plans import recommend, runs
from mallscope.plans.workspace import Workspace
from mallscope.settings import OpeningRule, Settings
from mallscope.sources import tables
from mallscope.sources.warehouse import CatalogWarehouse, Warehouse
from tests.support import (
    ANN,
    BOB,
    get_file_mtimes,
    get_executed_plan,
    make_df,
    to_epoch_millis,
    values,
)


def test_last_matching_rule_sets_opening_hours_with_minute_precision(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        'opening_calendar = [{hours = "10:30-19:00", first = "20200125"},'
        '{hours = "closed", first = "20200125", last = "20200126", mall = "outlets"}]'
    )
    cases = {
        ("20200124", "outlets", "09:00:00", "21:59:59"): True,
        ("20200125", "other", "10:30:00", "18:59:59"): True,
        ("20200125", "other", "10:29:59", "12:00:00"): False,
        ("20200125", "other", "12:00:00", "19:00:00"): False,
        ("20200126", "outlets", "12:00:00", "13:00:00"): False,
        ("20200127", "outlets", "12:00:00", "13:00:00"): True,
    }
    columns = ("part_date", "part_mall", "enter", "leave")
    rows = [dict(zip(columns, case)) for case in cases]
    stats_df = make_df(
        spark,
        tables.MALL_DAY_STATS,
        rows,
        userid=ANN,
        dura=60,
        dura_avg=1,
        base_uniq_cnt=2,
    )
    valid_df = stats_df.filter(
        stays.is_shopping_day(Settings.from_file(str(tmp_path / "rules.toml")))
    )
    assert values(valid_df, *columns) == [
        case for case, expected in cases.items() if expected
    ]


@pytest.mark.parametrize(
    "rule", [("10-19",), ("19:00-10:00",), ("closed", "2020-01-25")]
)
def test_rejects_malformed_opening_rules(rule):
    with pytest.raises(ValueError):
        OpeningRule(*rule)


def test_catalog_rerun_overwrites_only_requested_week(spark, tmp_path):
    def register_traces_view(*visits):
        rows = [
            {
                "userid": user,
                "baseid": cell,
                "part_date": day,
                "startt": to_epoch_millis("10:00", day),
            }
            for day, user in visits
            for cell in "AB"
        ]
        rows = [row | {"endt": row["startt"] + 3_600_000} for row in rows]
        make_df(spark, tables.SIGNAL_TRACE, rows).createOrReplaceTempView(
            "network_traces"
        )

    make_df(
        spark, tables.MALL_CELL_INFO, [("outlets", "A"), ("outlets", "B")]
    ).write.parquet(f"{tmp_path}/mapped")
    settings = Settings(
        table_sources={
            "signal_trace": "network_traces",
            "mall_cell_info": f"{tmp_path}/mapped",
        }
    )
    spark.sql(f"CREATE NAMESPACE portraits LOCATION '{tmp_path}/portraits'")
    workspace = Workspace(
        spark, f"{tmp_path}/raw", CatalogWarehouse(spark, "portraits"), settings
    )
    register_traces_view(("20200101", ANN), ("20200108", BOB))
    runs.core_portraits(workspace, Days.parse("20200101", "20200114"))
    register_traces_view(("20200102", BOB))
    runs.core_portraits(workspace, Days.parse("20200101"))

    stored_rows = values(
        spark.table("portraits.mall_day_stats"), "part_date", "userid", "part_mall"
    )
    assert stored_rows == [("20200102", BOB, "outlets"), ("20200108", BOB, "outlets")]
    with pytest.raises(ValueError, match="not written"):
        workspace.raw.replace(tables.SIGNAL_TRACE, tables.SIGNAL_TRACE.empty(spark))


def make_traces_df(spark, *rows):
    return make_df(
        spark,
        tables.SIGNAL_TRACE,
        [{"userid": user, "part_date": day} for user, day in rows],
    )


def test_catalog_write_preserves_table_location_format_and_column_order(
    spark, tmp_path, namespace
):
    table_name = f"{namespace}.traces"
    table = tables.SIGNAL_TRACE
    initial_df = make_traces_df(
        spark, (ANN, "20200101"), (ANN, "20200102"), (ANN, "20200103")
    ).withColumn("note", F.lit("old"))
    initial_df.select(*reversed(initial_df.columns)).write.partitionBy(
        "part_date"
    ).saveAsTable(table_name, "orc")
    spark.sql(
        f"ALTER TABLE {table_name} ADD PARTITION (part_date = '20200104') LOCATION '{tmp_path}/elsewhere'"
    )
    first_day_mtimes = get_file_mtimes(tmp_path / "catalog/traces/part_date=20200101")

    warehouse = Warehouse(spark, f"{tmp_path}/raw", {table.name: table_name})
    overwrite_scope = Days.parse("20200102", "20200104").scope
    warehouse.replace(
        table,
        make_traces_df(spark, (BOB, "20200102"), (BOB, "20200104")),
        overwrite_scope,
    )
    stored_rows = values(spark.table(table_name), "part_date", "userid", "note")
    assert stored_rows == [
        ("20200101", ANN, "old"),
        ("20200102", BOB, None),
        ("20200104", BOB, None),
    ]
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_file_mtimes(tmp_path).items()
        and get_file_mtimes(tmp_path / "elsewhere")
    )
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )

    warehouse.replace(table, table.empty(spark), overwrite_scope)
    assert values(spark.table(table_name), "part_date") == ["20200101"]


def test_scoped_write_lists_only_affected_catalog_partitions(
    spark, tmp_path, namespace, monkeypatch
):
    table = tables.SIGNAL_TRACE
    date_range = Days.parse("20200120", "20200201")
    warehouse = Warehouse(spark, str(tmp_path), {table.name: f"{namespace}.traces"})
    warehouse.replace(
        table, make_traces_df(spark, *((ANN, day) for day in date_range.labels))
    )
    listed_partitions, original_sql = [], spark.sql

    def spy_on_sql(query, *args):
        result_df = original_sql(query, *args)
        if query.startswith("SHOW PARTITIONS"):
            listed_partitions.extend(name for (name,) in result_df.collect())
        return result_df

    monkeypatch.setattr(spark, "sql", spy_on_sql)
    warehouse.replace(
        table,
        make_traces_df(spark, (BOB, "20200201")),
        Days.parse("20200131", "20200202").scope,
    )
    assert listed_partitions == ["part_date=20200131", "part_date=20200201"]
    assert values(warehouse.read(table), "part_date", "userid")[-2:] == [
        ("20200130", ANN),
        ("20200201", BOB),
    ]
    assert len(warehouse.partitions(table, date_range.scope)) == len(date_range.labels)


def test_rejects_write_to_catalog_table_with_mismatched_partitioning(
    spark, tmp_path, namespace
):
    make_traces_df(spark, (ANN, "20200101")).write.saveAsTable(f"{namespace}.flat")
    warehouse = Warehouse(spark, str(tmp_path), {"signal_trace": f"{namespace}.flat"})
    with pytest.raises(ValueError, match="divided by part_date"):
        warehouse.overwrite_partitions(
            tables.SIGNAL_TRACE, make_traces_df(spark, (BOB, "20200102"))
        )
    assert values(spark.table(f"{namespace}.flat"), "userid") == [ANN]


def test_partition_pruning_handles_special_characters_and_only_written_partitions_are_registered(
    spark, tmp_path, namespace
):
    catalog = CatalogWarehouse(spark, namespace)
    table = tables.MALL_DAY_STATS
    malls = ["outlets", "东街", "it's ${x}? a\\b/c=d", ""]
    catalog.replace(
        table,
        make_df(
            spark, table, [{"part_mall": mall} for mall in malls], part_date="20200101"
        ),
    )
    unregistered_path = (
        f"{catalog.location(table).path}/part_date=20200109/part_mall=stray"
    )
    make_df(spark, table, [(ANN,)]).drop(*table.partition_by).write.parquet(
        unregistered_path
    )
    scope = {"part_date": ["20200102"], "part_mall": malls[:1]}
    catalog.replace(
        table,
        make_df(spark, table, [{"part_mall": malls[0]}], part_date="20200102"),
        scope,
    )

    catalog_df = spark.table(catalog.address(table))
    assert catalog_df.columns == table.columns and catalog_df.count() == 5
    for mall in malls[:3]:
        filtered_df = catalog_df.filter(
            (F.col("part_mall") == mall) & (F.col("part_date") == "20200101")
        )
        assert len(filtered_df.inputFiles()) == 1 and values(
            filtered_df, "part_mall"
        ) == [mall]
    assert all(str(file).isascii() for file in get_file_mtimes(tmp_path))
    catalog.replace(table, table.empty(spark), scope)
    assert spark.table(catalog.address(table)).count() == 4


def test_star_join_of_bucketed_tables_avoids_shuffle(
    spark, tmp_path, namespace, spark_options, monkeypatch
):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    workspace = Workspace(
        spark, str(tmp_path), CatalogWarehouse(spark, namespace, buckets=3)
    )
    defaults = {
        "start_date": "20200101",
        "end_date": "20200107",
        "part_month": "202001",
        "part_type": "vip",
    }
    for table in tables.ALL_TABLES:
        if table.bucket_by:
            workspace.write(
                table,
                make_df(
                    spark,
                    table,
                    [(ANN,), (BOB,)],
                    cid=3,
                    age=30,
                    gender="1",
                    **defaults,
                ),
            )
        elif table.name.startswith("cluster_"):
            workspace.output.create(table)
    plans = []
    original_materialize = recommend.materialize
    monkeypatch.setattr(
        recommend,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    recommend.similarity_features(workspace, Periods.parse("20200101"))
    assert plans[0].count("SortMergeJoin") == 4 and "Exchange" not in plans[0]
    assert values(workspace.read(tables.FEATURES), "userid") == [ANN, BOB]
