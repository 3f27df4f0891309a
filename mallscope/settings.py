"""Business rules for a deployment: its city, its mall and the thresholds that separate shoppers from noise."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

# Main district bounding boxes as (west, east, south, north) in degrees. Where boxes overlap, the first match is used.
DISTRICTS = {
    "songbei": (126.457, 126.565, 45.795, 45.837),
    "shida": (126.550, 126.605, 45.680, 45.895),
    "center": (126.522, 126.707, 45.691, 45.801),
}

# Network-assigned IDs of the shopping, payment and finance apps that are scored.
APP_CLASSES = {
    "shop": ("C874", "C1655", "C65307", "C1006", "C632", "C923", "W142", "C66988"),
    "pay": ("C1167", "C65816", "C4518"),
    "fin": ("C66739", "C222343", "C968"),
}

CLOSED = "closed"
EXPIRING_TABLES = ("signal_trace", "app_flow")


@dataclass(frozen=True)
class OpeningRule:
    """Opening ``hours`` such as ``10:30-19:00``, or ``closed``, over an inclusive date range, for one mall or all."""

    hours: str
    first: str = "00000101"
    last: str = "99991231"
    mall: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{8}-[0-9]{8}", f"{self.first}-{self.last}") or str(
            self.last
        ) < str(self.first):
            raise ValueError(
                f"{self.first} to {self.last} is not a range of days written yyyyMMdd"
            )
        time_pattern = "[0-2][0-9]:[0-5][0-9]"
        if self.hours != CLOSED and not (
            re.fullmatch(f"{time_pattern}-{time_pattern}", self.hours)
            and range(*self.seconds)
        ):
            raise ValueError(
                f"opening hours must be written like 10:30-19:00 or as {CLOSED}, not {self.hours!r}"
            )

    @property
    def seconds(self) -> tuple[int, ...]:
        """Opening and closing times in seconds since midnight."""
        times = ["00:00"] * 2 if self.hours == CLOSED else self.hours.split("-")
        return tuple(int(time[:2]) * 3600 + int(time[3:]) * 60 for time in times)


@dataclass(frozen=True)
class Settings:
    """Configurable business rules and their defaults. Pairs are inclusive ranges unless noted otherwise."""

    # Maps raw tables outside the raw directory to their path or their name in the session catalog.
    table_sources: Mapping[str, str] = field(default_factory=dict)
    # Retention in days for signal_trace and app_flow; unlimited by default. It does not affect results, so it is
    # excluded from the repr that runs use to detect changed settings.
    raw_retention_days: Mapping[str, int] = field(default_factory=dict, repr=False)

    # Location.
    own_mall: str = "outlets"
    own_area: str = "songbei"
    city_code: str = "2301"
    region_code: str = "451"
    utc_offset_hours: int = 8
    metres_per_degree_lng: float = 77521.0
    metres_per_degree_lat: float = 111195.0
    districts: Mapping[str, Sequence[float]] = field(default_factory=DISTRICTS.copy)
    number_length: int = 11

    # Calendar. Weekdays are numbered from Monday = 0; the closing hour is exclusive.
    first_weekday: int = 2
    opening_hour: int = 9
    closing_hour: int = 22
    # Overrides for these hours. If several rules match a mall and date, the last takes precedence.
    opening_calendar: Sequence[OpeningRule] = ()

    # Matching radio sites to malls.
    site_reach_metres: float = 300.0
    site_near_metres: float = 180.0
    site_close_metres: float = 100.0
    sites_per_mall: int = 5

    # Daily stay thresholds for malls whose cells were surveyed on site.
    stay_minutes: Sequence[int] = (20, 600)
    stay_min_cells: int = 2
    stay_min_mean_connection_minutes: int = 1
    weekly_visit_limit: int = 4

    # Visit thresholds for malls whose cells were matched by distance.
    connection_seconds: Sequence[int] = (30, 7200)
    visit_minutes: Sequence[int] = (20, 360)
    visit_connected_seconds_above: int = 600
    visit_spacing_seconds: int = 1200
    # Minimum visit overlap for two contacts to count as visiting a mall together.
    together_seconds: int = 1200

    # Loyalty scoring: points for one, two, and three or more visits in a week, and the weekly decay factor.
    visit_points: Sequence[float] = (2.0, 3.0, 3.5)
    loyalty_decay: float = 0.5
    loyalty_floor: float = 0.3

    # Apps and calls.
    app_classes: Mapping[str, Sequence[str]] = field(default_factory=APP_CLASSES.copy)
    # Score traffic beyond two standard deviations at the opposite end of the scale instead of clamping it.
    reverse_extreme_app_scores: bool = False
    # In the intention portrait, use the week's total dwell time as the duration of each visit in that week.
    intention_by_weekly_total: bool = False
    outlier_deviations: float = 3.0

    # Core-customer clusters. Age bands are defined by their upper bounds.
    youngest_age: int = 18
    age_band_ends: Sequence[int] = (25, 35, 45, 60, 75)
    cluster_percent: int = 60
    # Name prefixes of malls to exclude from visit comparisons, in addition to own_mall.
    excluded_malls: Sequence[str] = ()

    def __post_init__(self) -> None:
        # District and app class names appear in column names, so only their bounding boxes and apps are configurable.
        if not {*self.districts, self.own_area} <= DISTRICTS.keys():
            raise ValueError(f"districts must be named {', '.join(DISTRICTS)}")
        if not self.app_classes.keys() <= APP_CLASSES.keys():
            raise ValueError(f"classes of apps must be named {', '.join(APP_CLASSES)}")
        if any(
            table not in EXPIRING_TABLES or days < 1
            for table, days in self.raw_retention_days.items()
        ):
            raise ValueError(
                f"a retention is at least one day, for {' or '.join(EXPIRING_TABLES)}"
            )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load overrides from a TOML file. Reject unknown keys so that typos do not silently fall back to defaults."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        unknown_keys = overrides.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        try:
            calendar = tuple(
                OpeningRule(**rule) for rule in overrides.pop("opening_calendar", ())
            )
        except TypeError as error:
            raise ValueError(
                f"an opening rule in {path} takes hours, first, last and mall"
            ) from error
        return cls(**overrides, opening_calendar=calendar)


DEFAULTS = Settings()
