"""Join outage, weather and storm data by county and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

COUNTY_DAY_KEYS = ["fips_code", "date"]


def join_county_days(
    panel: DataFrame, weather: DataFrame, storms: DataFrame
) -> DataFrame:
    """Left join weather and storm data to the panel on county and date.

    A missing report means no storm, so storm flags and totals default to 0. A missing observation
    means the weather is unknown, so weather columns stay null. `max_magnitude` also stays null.
    """
    weather_columns, storm_columns = (
        [name for name in df.columns if name not in COUNTY_DAY_KEYS]
        for df in (weather, storms)
    )
    return (
        panel.join(weather, COUNTY_DAY_KEYS, "left")
        .join(storms, COUNTY_DAY_KEYS, "left")
        .fillna(0, subset=[name for name in storm_columns if name != "max_magnitude"])
        .select(*panel.columns, *weather_columns, *storm_columns)
    )
