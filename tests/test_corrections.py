"""Tests for corrected and withdrawn deliveries. All input lines, including malformed ones, are synthetic."""

import pytest

from mallscope import cli
from mallscope.plans import ingest
from mallscope.plans.delivery import load_delivery
from mallscope.sources import feeds, tables
from mallscope.sources.appends import DeliveryLog
from mallscope.sources.warehouse import Warehouse
from tests.support import get_file_mtimes, make_df, values

CELLS = tables.MALL_CELL_INFO


def make_cells_df(spark, cell_ids):
    return make_df(
        spark, CELLS, [("outlets", cell_id, 1.0, 2.0) for cell_id in cell_ids]
    )


def write_landing_file(landing_dir, path, *lines):
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_text("".join(f"{line}\n" for line in lines))
    return str(landing_dir)


def test_corrected_file_replaces_only_its_own_cells_and_quarantined_lines(
    spark, work, tmp_path
):
    work.raw.replace(CELLS, make_cells_df(spark, "AB"))
    mtimes_before = get_file_mtimes(work.raw.location(CELLS).path)
    write_landing_file(tmp_path / "one", "trace/t.txt", "first junk")
    write_landing_file(tmp_path / "two", "trace/t.txt", "second junk")
    load_delivery(
        work,
        write_landing_file(
            tmp_path / "one", "mall_cells/c.csv", "A,1,2", "X,1,2", "bad"
        ),
    )
    load_delivery(
        work,
        write_landing_file(tmp_path / "two", "mall_cells/c.csv", "A,1,2", "X,1,2"),
        delivery="二月/2",
    )
    assert (
        mtimes_before.items() <= get_file_mtimes(work.raw.location(CELLS).path).items()
    )

    load_delivery(
        work,
        write_landing_file(
            tmp_path / "one", "mall_cells/c.csv", "C,1,2", "X,1,2", "bap"
        ),
    )
    assert values(work.read(CELLS), "baseid") == list("AABCXX")
    assert values(work.read(tables.QUARANTINE), "line") == [
        "bap",
        "first junk",
        "second junk",
    ]
    ingest.withdraw_mall_cells(work.raw, "二月/2")
    assert values(work.read(CELLS), "baseid") == list("ABCX")
    assert values(ingest.delivered_mall_cells(work.raw), "baseid") == list("CX")


def test_correction_without_valid_lines_removes_previously_delivered_cells(
    spark, warehouse, tmp_path
):
    warehouse.replace(CELLS, make_cells_df(spark, "A"))
    DeliveryLog(warehouse, CELLS).replace("one", make_cells_df(spark, "AX"))
    ingest.append_mall_cells(
        warehouse,
        feeds.read_files(spark, write_landing_file(tmp_path / "in", "c.csv")),
        "outlets",
        "one",
    )
    assert values(warehouse.read(CELLS), "baseid") == ["A"]


@pytest.mark.parametrize(
    ("corrected", "writes_done"), [("AX", 1), ("AX", 2), ("X", 1), ("X", 2)]
)
def test_next_delivery_recovers_from_failure_between_writes(
    spark, warehouse, monkeypatch, corrected, writes_done
):
    warehouse.replace(CELLS, make_cells_df(spark, "AB"))
    DeliveryLog(warehouse, CELLS).replace("one", make_cells_df(spark, "A"))
    allowed_writes = iter(range(writes_done))

    def inject_failure(write):
        def write_or_fail(self, table, df, *scope):
            if next(allowed_writes, None) is None:
                # An interrupted overwrite has already truncated its table.
                write(self, table, df.limit(0), *scope)
                raise RuntimeError("stopped")
            write(self, table, df, *scope)

        return write_or_fail

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        for method_name in ("replace", "append"):
            patch.setattr(
                Warehouse, method_name, inject_failure(getattr(Warehouse, method_name))
            )
        DeliveryLog(warehouse, CELLS).replace("one", make_cells_df(spark, corrected))
    DeliveryLog(warehouse, CELLS).replace("two", make_cells_df(spark, "X"))
    DeliveryLog(warehouse, CELLS).replace("one", make_cells_df(spark, corrected))
    assert values(warehouse.read(CELLS), "baseid") == sorted(f"AB{corrected}X")


def test_delivery_to_catalog_tables_can_be_reassigned_to_another_mall(
    spark, tmp_path, namespace
):
    make_cells_df(spark, "A").write.saveAsTable(f"{namespace}.cells")
    write_landing_file(
        tmp_path / "in", "voice_daily/v.txt", "20200101|07|n|l|c|b|1|2|3|4|5|6|7|8|9|10"
    )
    landing_dir = write_landing_file(
        tmp_path / "in", "mall_cells/c.csv", "A,1,2", "B,1,2"
    )

    def load(mall):
        table_args = f"--table mall_cells {namespace}.cells --table voice_daily {namespace}.calls"
        cli.main(
            f"--raw {tmp_path}/raw load delivery --folder {landing_dir} --delivery 7 {table_args} --mall {mall}".split()
        )
        return values(spark.table(f"{namespace}.cells"), "mall", "baseid")

    assert load("wrong") == [("outlets", "A"), ("wrong", "A"), ("wrong", "B")]
    assert load("outlets") == [("outlets", "A"), ("outlets", "A"), ("outlets", "B")]
    mtimes_before = get_file_mtimes(tmp_path)
    assert len(load("outlets")) == 3 and get_file_mtimes(tmp_path) == mtimes_before
    assert values(spark.sql(f"SHOW PARTITIONS {namespace}.calls"), "partition") == [
        "part_date=20200101"
    ]


def test_landing_file_is_read_only_once(spark, warehouse, tmp_path, monkeypatch):
    landing_dir = write_landing_file(
        tmp_path / "in", "t.txt", "20200101|||u|||1|2|3", "junk"
    )
    original_materialize = ingest.materialize

    def materialize_then_corrupt_file(df):
        materialized_df = original_materialize(df)
        write_landing_file(tmp_path / "in", "t.txt", "spoilt")
        return materialized_df

    monkeypatch.setattr(ingest, "materialize", materialize_then_corrupt_file)
    report = ingest.load_dated_feed(
        warehouse, feeds.TRACE, feeds.read_files(spark, landing_dir)
    )
    assert values(report.files, "file_name", "line_cnt", "good_cnt", "bad_cnt") == [
        ("t.txt", 2, 1, 1)
    ]
    assert values(warehouse.read(tables.SIGNAL_TRACE), "userid") == ["u"]
    assert values(warehouse.read(tables.QUARANTINE), "line") == ["junk"]
