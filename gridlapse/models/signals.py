"""Feature definitions for the county-day models. Each feature is a named group of numeric terms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    sin,
    transform,
)

from gridlapse.config import WELL_COVERED_SINCE
from gridlapse.functions.numbers import finite_or_null, finite_or_zero
from gridlapse.operators.history import county_date_window
from gridlapse.operators.panel import has_outage
from gridlapse.operators.storms import category_columns

# Control features make counties and years comparable; they are not causes of outages.
CONTROL_FEATURE_GROUP = "county"

# Temperature (degrees C) and wind speed (m/s) above which the grid comes under strain.
_HEAT_THRESHOLD = 35
_WIND_THRESHOLD = 7


class FeatureSpec(NamedTuple):
    group: str
    name: str
    terms: list[Column]


def _log_scale(value: Column | str) -> Column:
    """Apply log1p to dampen outliers while preserving order. Null and negative values become 0."""
    return log1p(greatest(value, lit(0)))


def baseline_features() -> list[FeatureSpec]:
    """Return the features known in advance: seasonality, county size and feed coverage period."""
    angle = col("month") * (2 * math.pi / 12)
    fourier_terms = [fn(angle * harmonic) for harmonic in (1, 2) for fn in (sin, cos)]
    return [
        FeatureSpec("season", "time_of_year", fourier_terms),
        FeatureSpec(
            CONTROL_FEATURE_GROUP, "customers", [_log_scale("total_customers")]
        ),
        FeatureSpec(
            CONTROL_FEATURE_GROUP, "feed_coverage", [col("year") >= WELL_COVERED_SINCE]
        ),
    ]


def same_day_features() -> list[FeatureSpec]:
    """Return same-day weather and storm features. Rows with null or non-finite weather are kept."""
    max_temp, min_temp, rain, wind = map(
        finite_or_null, map(col, ("tmax", "tmin", "prcp", "awnd"))
    )
    return [
        FeatureSpec("weather", "heat", [_log_scale(max_temp - _HEAT_THRESHOLD)]),
        FeatureSpec("weather", "frost", [_log_scale(-min_temp)]),
        FeatureSpec("weather", "rain", [_log_scale(rain), isnull(rain)]),
        FeatureSpec("weather", "snow", [_log_scale("snow"), _log_scale("snwd")]),
        FeatureSpec(
            "weather",
            "wind",
            [_log_scale(wind), _log_scale(wind - _WIND_THRESHOLD), isnull(wind)],
        ),
        *[
            FeatureSpec("storm", f"{name}_report", [col(name)])
            for name in category_columns()
        ],
        FeatureSpec("storm", "further_reports", [_log_scale(col("total_events") - 1)]),
        FeatureSpec("storm", "damage", [_log_scale("total_damage")]),
    ]


def lagged_features() -> list[FeatureSpec]:
    """Return county history features through the previous day. Requires `with_trends` columns."""
    county_window = county_date_window()
    history_window = county_window.rowsBetween(Window.unboundedPreceding, -1)
    outage_days, non_outage_days = (
        count_if(cond).over(history_window) for cond in (has_outage(), ~has_outage())
    )
    log_odds = log((outage_days + 1) / (non_outage_days + 1))

    def lag(column: str, days: int = 1) -> Column:
        return F.lag(column, days).over(county_window)

    return [
        FeatureSpec(
            "history", "last_two_days", [lag("outage_flag"), lag("outage_flag", 2)]
        ),
        FeatureSpec("history", "last_peak", [_log_scale("previous_peak")]),
        FeatureSpec("history", "last_duration", [_log_scale(lag("outage_hours"))]),
        FeatureSpec("history", "last_month", [col("outage_days_30d")]),
        FeatureSpec("history", "long_run_odds", [log_odds]),
        FeatureSpec(
            "history", "last_weather", [lag("any_storm"), _log_scale(lag("prcp"))]
        ),
    ]


def build_feature_array(feature_specs: Sequence[FeatureSpec]) -> Column:
    """Assemble all terms in order into an array of doubles, with 0 for null or non-finite values."""
    terms = [term.cast("double") for spec in feature_specs for term in spec.terms]
    return transform(array(*terms), finite_or_zero)
