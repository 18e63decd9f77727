"""Run configuration (state, years, weather elements) and static domain lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

POLL_MINUTES = 15
POLL_HOURS = POLL_MINUTES / 60
POLLS_PER_DAY = 24 * 60 // POLL_MINUTES

# A county-day is significant when strictly more than this share of its customers is out at once.
SIGNIFICANT_SHARE = 0.05

# In counties with fewer customers than this, a single fault can make a day significant.
SIZABLE_CUSTOMERS = 1000

# Feed coverage was sparse before this year, which biases all rates downward.
WELL_COVERED_SINCE = 2018

# Yearly customer counts relative to the 2022 baseline, keyed by state name.
GROWTH_FACTORS: Mapping[str, Mapping[int, float]] = {
    "Texas": {
        2014: 0.89,
        2015: 0.90,
        2016: 0.92,
        2017: 0.93,
        2018: 0.95,
        2019: 0.97,
        2020: 0.98,
        2021: 0.99,
        2022: 1.00,
        2023: 1.02,
    }
}

# Weather elements kept by default, and those that stations report in tenths of a unit.
ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "AWND")
ELEMENTS_IN_TENTHS = ("TMAX", "TMIN", "TAVG", "TOBS", "PRCP", "AWND", "WSF2", "WSF5")

# Storm event types grouped by category. Unlisted types map to OTHER_CATEGORY.
STORM_CATEGORIES: Mapping[str, tuple[str, ...]] = {
    "tornado": ("Tornado",),
    "thunderstorm_wind": ("Thunderstorm Wind",),
    "hail": ("Hail",),
    "winter_storm": (
        "Winter Storm",
        "Winter Weather",
        "Ice Storm",
        "Blizzard",
        "Heavy Snow",
        "Cold/Wind Chill",
        "Extreme Cold/Wind Chill",
        "Frost/Freeze",
        "Sleet",
    ),
    "hurricane": (
        "Hurricane",
        "Hurricane (Typhoon)",
        "Tropical Storm",
        "Tropical Depression",
    ),
    "flood": ("Flash Flood", "Flood", "Coastal Flood"),
    "high_wind": ("High Wind", "Strong Wind"),
    "heat": ("Heat", "Excessive Heat"),
    "wildfire": ("Wildfire",),
    "lightning": ("Lightning",),
}
OTHER_CATEGORY = "other"

# Values of the station map's `source` column: matched by county boundary or by nearest centroid.
BOUNDARY_SOURCE = "fcc"
CENTROID_SOURCE = "centroid"


@dataclass(frozen=True)
class State:
    """The state identifiers used in the source data: name, postal code and FIPS code."""

    name: str
    postal: str
    fips: str


TEXAS = State("Texas", "TX", "48")
TEXAS_AND_NEIGHBORS = (
    TEXAS,
    State("Oklahoma", "OK", "40"),
    State("New Mexico", "NM", "35"),
    State("Arkansas", "AR", "05"),
    State("Louisiana", "LA", "22"),
)


@dataclass(frozen=True)
class Study:
    """The scope of a run. `years` selects the yearly source files and the panel's date range."""

    state: State = TEXAS
    years: range = range(2014, 2024)
    elements: tuple[str, ...] = ELEMENTS
    growth_factors: Mapping[str, Mapping[int, float]] = field(
        default_factory=lambda: GROWTH_FACTORS
    )
    significant_share: float = SIGNIFICANT_SHARE

    def __post_init__(self) -> None:
        if not self.years or self.years.step != 1:
            raise ValueError(
                f"years must be one or more consecutive years, got {self.years}"
            )
        if not self.elements:
            raise ValueError("at least one weather element is needed")
        if self.significant_share < 0:
            raise ValueError(
                f"significant_share cannot be negative, got {self.significant_share}"
            )

    @property
    def first_held_out_year(self) -> int:
        """The start of the holdout period (the last two years). Models train on earlier years."""
        return self.years[-1] - 1


DEFAULT_STUDY = Study()
