"""Tests for the feed loaders. All input lines, including malformed ones, are synthetic."""

from datetime import date

import pytest

from mallscope.periods import Days
from mallscope.plans import delivery, ingest
from mallscope.plans.progress import ProgressTracker
from mallscope.sources import feeds, tables
from tests.support import assert_same_rows, get_file_mtimes, make_df, values


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a helper that writes files, given as lists of lines, to a new landing directory and reads them."""

    def write_and_read_files(period=None, **files):
        landing_dir = tmp_path_factory.mktemp("landing zone")
        for name, lines in files.items():
            (landing_dir / f"{name}.txt").write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
        return feeds.read_files(spark, str(landing_dir), period)

    return write_and_read_files


def read_table_values(warehouse, table):
    return values(warehouse.read(table), *table.columns)


def test_delivery_overwrites_its_partitions_and_quarantines_invalid_lines(
    warehouse, deliver
):
    initial_lines = [
        f"{day}|a|b|old|c|d|1|2|3" for day in ("20200101", "20200102", "20200103")
    ]
    ingest.load_dated_feed(warehouse, feeds.TRACE, deliver(first=initial_lines))
    valid_line = '20200101|"a||new | c|d|+1|-2|3'
    invalid_lines = {
        "": "wrong number of fields",
        "20200102|a|b|u|c|d|1|2|3|": "wrong number of fields",
        "20200230|a|b|u|c|d|1|2|3": "bad part_date",
        "20200102|a|b|u|c|d| 1|2|3": "bad startt",
        "20200102|a|b|u|c|d|1|2|2147483648": "bad level",
    }
    for _ in range(2):
        report = ingest.load_dated_feed(
            warehouse,
            feeds.TRACE,
            deliver(second=[valid_line, valid_line, *invalid_lines]),
        )
        assert report == ingest.LoadReport(
            good_lines=2, bad_lines=5, periods=["20200101"]
        )
        assert read_table_values(warehouse, tables.SIGNAL_TRACE) == [
            *[('"a', "", "new ", " c", "d", 1, -2, 3, "20200101")] * 2,
            *(
                ("a", "b", "old", "c", "d", 1, 2, 3, day)
                for day in ("20200102", "20200103")
            ),
        ]
        quarantined = values(
            warehouse.read(tables.QUARANTINE), "file_name", "line", "problem"
        )
        assert quarantined == sorted(
            ("second.txt", line, problem) for line, problem in invalid_lines.items()
        )


def test_single_day_load_reads_only_matching_files_and_writes_only_its_partition(
    warehouse, deliver
):
    lines_df = deliver(
        "20200101",
        trace_20200101=["20200101|||u|||1|2|3", "20200105|||stray|||1|2|3"],
        trace_20200102=["20200102|||u|||1|2|3"],
    )
    report = ingest.load_dated_feed(warehouse, feeds.TRACE, lines_df, "20200101")
    assert report == ingest.LoadReport(1, 1, ["20200101"])
    assert values(warehouse.read(tables.SIGNAL_TRACE), "part_date") == ["20200101"]


@pytest.mark.parametrize("files", [{}, {"empty": []}, {"junk": ["junk"]}])
def test_delivery_without_valid_lines_loads_nothing(warehouse, deliver, files):
    assert (
        ingest.load_dated_feed(warehouse, feeds.TRACE, deliver(**files)).periods == []
    )
    assert read_table_values(warehouse, tables.SIGNAL_TRACE) == []


def test_daily_call_counters_map_to_table_columns_by_name(warehouse, deliver):
    ingest.load_dated_feed(
        warehouse,
        feeds.VOICE_DAILY,
        deliver(calls=["20200101|07|n|l|c|b|1|2|3|4|5|6|7|8|9|10"]),
    )
    assert read_table_values(warehouse, tables.VOICE_DAILY) == [
        ("07", *"nlcb", 1, 2, 3, 4, 5, 6, 8, 9, 7, 10, "20200101")
    ]


def test_address_containing_delimiters_is_reassembled(warehouse, deliver):
    trailing_fields = "firm|198001|01|zh|CN|1"
    lines = [
        f"20200101|1|n|c|k|street|{trailing_fields}|40",
        f"20200101|2|n|c|k|a||b|c|{trailing_fields}|",
        f"20200101|3|n|c|k|{trailing_fields}|40",
        f"20200101|4|n|c|k|street|{trailing_fields}|n/a",
        "20200101|5",
    ]
    ingest.load_dated_feed(warehouse, feeds.CUSTOMER, deliver(customers=lines))
    assert values(
        warehouse.read(tables.CUSTOMER_BASE), "cust_id", "cust_addr", "unit_name", "age"
    ) == [
        (1, "street", "firm", 40),
        (2, "a//b/c", "firm", None),
    ]


def test_invalid_family_dates_become_null_without_dropping_row(warehouse, deliver):
    ingest.load_dated_feed(
        warehouse,
        feeds.FAMILY,
        deliver(family=["20200101|f|c|k|u|n|1|0||0|2015-01-31|2015-02-30"]),
    )
    dates = values(
        warehouse.read(tables.FAMILY_MEMBERS),
        "offnet_date",
        "family_create_date",
        "family_dismis_date",
    )
    assert dates == [(None, date(2015, 1, 31), None)]


@pytest.mark.parametrize(
    ("feed", "width"),
    [
        (feeds.VOICE_MONTHLY, 26),
        (feeds.CALL_PAIRS, 24),
        (feeds.SUBSCRIBER, 10),
        (feeds.SMS_SETTLEMENT, 7),
    ],
)
def test_monthly_feeds_preserve_field_order_and_leading_zeros(
    warehouse, deliver, feed, width
):
    fields = [f"0{position}" for position in range(1, width)]
    lines = ["|".join([month, *fields]) for month in ("202003", "202013")]
    ingest.load_dated_feed(warehouse, feed, deliver(month=lines))
    typed_values = (
        field if data_type == "string" else int(field)
        for field, data_type in zip(fields, feed.table.types.values())
    )
    assert read_table_values(warehouse, feed.table) == [(*typed_values, "202003")]


def test_app_traffic_is_remapped_to_same_day_of_target_month(warehouse, deliver):
    lines = [
        "u|1.5|C1|app|n/a|45.5|07|20190705",
        "u|1|C1|app|1|2|07|20190731",
        "u|1|C1|app|1|2|07|20190732",
    ]
    assert (
        ingest.load_app_flow_as_month(
            warehouse, deliver(july=lines), "202002"
        ).bad_lines
        == 2
    )
    assert read_table_values(warehouse, tables.APP_FLOW) == [
        ("u", None, "C1", "app", None, 45.5, "07", "20200205")
    ]


def test_residence_load_trims_fields_and_writes_summary(warehouse, deliver):
    lines = [
        " u\t| 126.5 |45.8|\t3|surplus",
        "u|126.6|45.7|3",
        "v|126.6|45.7|5",
        "w|east|45.7|3",
        "w|1|2",
    ]
    ingest.load_residence(warehouse, deliver(homes=lines))
    assert read_table_values(warehouse, tables.RESIDENCE) == [
        ("u", 126.5, 45.8, 3),
        ("u", 126.6, 45.7, 3),
        ("v", 126.6, 45.7, 5),
    ]
    assert read_table_values(warehouse, tables.RESIDENCE_SUMMARY) == [
        (None, 3, 2),
        (3, 2, 1),
        (5, 1, 1),
    ]


def test_cell_register_load_deduplicates_cells(warehouse, deliver):
    line_prefix = ",,,,,,,2301,,,,, 126.5 ,45.8,"
    ingest.load_cell_register(
        warehouse,
        deliver(
            cells=[
                f"{line_prefix}A",
                f"{line_prefix}A,more",
                line_prefix,
                line_prefix[:-1],
            ]
        ),
    )
    assert read_table_values(warehouse, tables.CELL_INFO) == [
        ("A", 126.5, 45.8, "2301")
    ]


def test_mall_list_load_skips_header(warehouse, deliver):
    lines = [",".join(tables.MALL_LIST.columns), "商城,a;b,,126.5,45.8,1,b,c,中心"]
    ingest.load_mall_list(warehouse, deliver(malls=lines))
    assert read_table_values(warehouse, tables.MALL_LIST) == [
        ("商城", "a;b", "", 126.5, 45.8, 1, "b", "c", "中心")
    ]
    assert read_table_values(warehouse, tables.MALLS) == [
        ("商城", "a;b", "", 126.5, 45.8, 1)
    ]


def test_loads_points_of_interest_from_quoted_csv(warehouse, tmp_path):
    (tmp_path / "places.csv").write_text('"A ""B"", C",a;b,[],126.5,north,1\n')
    ingest.load_places(warehouse, str(tmp_path / "places.csv"))
    assert read_table_values(warehouse, tables.POI) == [
        ('A "B", C', "a;b", "[]", 126.5, None, 1)
    ]


def test_append_mall_cells_strips_byte_order_mark(spark, warehouse, deliver):
    warehouse.replace(
        tables.MALL_CELL_INFO,
        make_df(spark, tables.MALL_CELL_INFO, [("outlets", "A", 1.0, 2.0)]),
    )
    lines = [feeds.BYTE_ORDER_MARK + line for line in ("A,1,2 ", "B,1,2", ",1,2")]
    ingest.append_mall_cells(warehouse, deliver(cells=lines), "outlets")
    assert read_table_values(warehouse, tables.MALL_CELL_INFO) == [
        ("outlets", cell, 1.0, 2.0) for cell in "AAB"
    ]


def test_consolidates_daily_tables_across_month_boundary_and_reports_missing_days(
    spark, warehouse, tmp_path
):
    days = ["20200131", "20200131", "20200202"]
    traces_df = make_df(
        spark, tables.SIGNAL_TRACE, [{"part_date": day} for day in days]
    )
    for day in set(days):
        traces_df.filter(f"part_date = '{day}'").withColumnRenamed(
            "part_date", "day"
        ).write.parquet(f"{tmp_path}/t{day}")
    path_template = f"{tmp_path}/t{{day}}"
    assert (
        ingest.consolidate_trace_days(warehouse, path_template, Days.parse("20200131"))
        == []
    )
    assert ingest.consolidate_trace_days(
        warehouse, path_template, Days.parse("20200131", "20200202")
    ) == ["20200201"]
    assert_same_rows(warehouse.read(tables.SIGNAL_TRACE), traces_df)


def test_single_day_load_accepts_matching_lines_regardless_of_file_name(
    warehouse, deliver
):
    lines_df = deliver(
        t_20200101=["20200101|||u|||1|2|3"],
        t_late=["20200101|||late|||1|2|3", "20200102|||u|||1|2|3"],
    )
    assert ingest.load_dated_feed(
        warehouse, feeds.TRACE, lines_df, "20200101"
    ) == ingest.LoadReport(2, 0, ["20200101"])
    assert values(warehouse.read(tables.SIGNAL_TRACE), "userid") == ["late", "u"]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (ingest.load_residence, tables.RESIDENCE),
        (ingest.load_cell_register, tables.CELL_INFO),
        (ingest.load_mall_list, tables.MALL_LIST),
    ],
)
def test_full_refresh_without_valid_lines_preserves_existing_rows(
    spark, warehouse, deliver, load, table
):
    warehouse.replace(table, make_df(spark, table, [("kept",)]))
    assert load(warehouse, deliver(junk=["junk"])).bad_lines == 1
    assert [row[0] for row in read_table_values(warehouse, table)] == ["kept"]


def test_trace_export_round_trips_and_external_read_keeps_malformed_lines(
    spark, warehouse, tmp_path
):
    traces_df = make_df(
        spark, tables.SIGNAL_TRACE, [("a", "", None, "c", "d", 1, None, 3, "20200101")]
    )
    warehouse.replace(tables.SIGNAL_TRACE, traces_df)
    assert_same_rows(ingest.export_trace_text(warehouse, f"{tmp_path}/text"), traces_df)
    (tmp_path / "more.txt").write_text("\nday|||u||| 1|2.0|2147483648|surplus\n")
    external_df = ingest.external_traces(
        warehouse, [f"{tmp_path}/text", f"{tmp_path}/more.txt"]
    )
    assert values(external_df, "part_date", "userid", "startt", "endt", "level") == [
        ("", None, None, None, None),
        ("20200101", None, 1, None, 3),
        ("day", "u", None, None, None),
    ]


def test_delivery_reconciles_line_counts_and_appends_cells_idempotently(
    work, tmp_path, monkeypatch
):
    def write_landing_file(path, *lines):
        (tmp_path / "delivery" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "delivery" / path).write_text(
            "".join(f"{line}\n" for line in lines)
        )

    def load():
        return sorted(
            map(tuple, delivery.load_delivery(work, f"{tmp_path}/delivery").collect())
        )

    def fail_before_recording_progress(
        tracker, labels, original_finish=ProgressTracker.finish
    ):
        if labels == ["mall_cells"]:
            raise RuntimeError("stopped")
        original_finish(tracker, labels)

    write_landing_file("mall_cells/a.csv", "A,1,2", "A,1,2", "")
    write_landing_file("trace/day 1+2.txt", "20200101|||u|||1|2|3")
    write_landing_file("Trace/x.txt", "20200101|||u|||1|2|3")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ProgressTracker, "finish", fail_before_recording_progress)
        load()
    expected = [
        ("Trace", "x.txt", 1, 0, 1, 0),
        ("mall_cells", "a.csv", 3, 2, 1, 2),
        ("trace", "day 1+2.txt", 1, 1, 0, 1),
    ]
    assert load() == expected
    mtimes_before = get_file_mtimes(work.raw.root.path)
    assert load() == expected and get_file_mtimes(work.raw.root.path) == mtimes_before

    write_landing_file("mall_cells/b.csv", "B,3,4")
    assert ("mall_cells", "b.csv", 1, 1, 0, 3) in load()
    assert values(work.read(tables.MALL_CELL_INFO), "baseid") == ["A", "A", "B"]
