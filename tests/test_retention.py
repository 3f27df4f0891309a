"""Tests that derived tables are preserved when raw partitions expire."""

from dataclasses import replace

import pytest

from mallscope.periods import Days
from mallscope.plans import runs
from mallscope.plans.retention import get_expired_days
from mallscope.settings import Settings
from mallscope.sources import tables
from tests.support import ANN, make_df, values
from tests.test_changed_inputs import FIRST_WEEK, write_core_customers


def empty(work, table, start_date, end_date=None):
    work.raw.replace(
        table, table.empty(work.spark), Days.parse(start_date, end_date).scope
    )


@pytest.mark.parametrize("retention", [{"signal_trace": 0}, {"malls": 30}])
def test_rejects_invalid_retention_settings(retention):
    with pytest.raises(ValueError, match="retention"):
        Settings(raw_retention_days=retention)


def test_rerun_preserves_usage_for_expired_days_and_drops_it_for_deleted_days(
    spark, work
):
    rows = [{"part_date": day} for day in FIRST_WEEK.labels]
    work.raw.replace(
        tables.APP_FLOW,
        make_df(
            spark, tables.APP_FLOW, rows, userid=ANN, flow=5, appid="C874", hour="9"
        ),
    )
    write_core_customers(work, ANN)
    runs.app_backfill(work, FIRST_WEEK)
    for day in ("20200101", "20200104", "20200105"):
        empty(work, tables.APP_FLOW, day)
    assert get_expired_days(work, tables.APP_FLOW, FIRST_WEEK) == set()

    work.settings = replace(work.settings, raw_retention_days={"app_flow": 3})
    assert get_expired_days(work, tables.APP_FLOW, FIRST_WEEK) == {
        "20200101",
        "20200104",
    }
    runs.app_backfill(work, FIRST_WEEK, rerun="again")
    expected_days = [day for day in FIRST_WEEK.labels if day != "20200105"]
    assert values(work.read(tables.APP_USAGE_DAILY), "part_date") == expected_days
