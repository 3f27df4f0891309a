import pytest

from mallscope.periods import Days, Months, Periods
from mallscope.settings import Settings
from mallscope.sources.scope import matches_partition


def test_date_range_crosses_month_boundary():
    assert Days.parse("20200228", "20200301").labels == [
        "20200228",
        "20200229",
        "20200301",
    ]


@pytest.mark.parametrize(
    "bounds", [("20200230",), ("2020-01-01",), ("2020W011",), ("20200102", "20200101")]
)
def test_rejects_invalid_date_ranges(bounds):
    with pytest.raises(ValueError):
        Days.parse(*bounds)


def test_rejects_invalid_months():
    with pytest.raises(ValueError):
        Months.of(["202013"])


def test_non_contiguous_days_exclude_gaps():
    days = Days.of(["20200105", "20200101"])
    assert days.labels == ["20200101", "20200105"]
    assert not matches_partition(days.scope, {"part_date": "20200103"})
    assert Days.of([]).labels == []


def test_weeks_cover_date_range_and_map_to_start_month():
    weeks = Days.parse("20200128", "20200204").weeks(first_weekday=2)
    assert [(week.start_date, week.end_date) for week in weeks.each()] == [
        ("20200122", "20200128"),
        ("20200129", "20200204"),
    ]
    assert weeks.months.labels == ("202001",)
    assert weeks.previous.start_date == "20200115"


def test_multi_week_scope_excludes_partition_spanning_entire_range():
    scope = Days.parse("20200101", "20200114").weeks(first_weekday=2).scope
    assert matches_partition(scope, {"start_date": "20200108", "end_date": "20200114"})
    assert not matches_partition(
        scope, {"start_date": "20200101", "end_date": "20200114"}
    )


@pytest.mark.parametrize(
    ("end", "limit"), [(None, 4), ("20200101", 1), ("20200107", 4), ("20200131", 16)]
)
def test_visit_limit_scales_with_period_length(end, limit):
    assert Periods.parse("20200101", end).visit_limit(weekly_limit=4) == limit


def test_settings_file_overrides_defaults_and_rejects_unknown_keys(tmp_path):
    file = tmp_path / "rules.toml"
    file.write_text("closing_hour = 19\nstay_minutes = [10, 300]\n")
    assert Settings.from_file(file) == Settings(closing_hour=19, stay_minutes=[10, 300])
    file.write_text("closing_time = 19\n")
    with pytest.raises(ValueError, match="closing_time"):
        Settings.from_file(file)


@pytest.mark.parametrize(
    "override", [{"own_area": "harbour"}, {"app_classes": {"games": ["C1"]}}]
)
def test_settings_reject_names_without_matching_column(override):
    with pytest.raises(ValueError, match="must be named"):
        Settings(**override)
