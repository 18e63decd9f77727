"""Reports relating storms and weather to outages.

`county_days` is the outage panel with one row per FIPS code and date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    isnotnull,
    lit,
    max_by,
    pmod,
    rank,
    row_number,
    stddev_pop,
    try_divide,
    try_subtract,
    unix_date,
    when,
    year,
)

from gridlapse.config import ELEMENTS, POLL_HOURS, SIGNIFICANT_SHARE
from gridlapse.functions.codes import lookup
from gridlapse.functions.numbers import is_finite, percent, snap_to_zero, sum_as_decimal
from gridlapse.functions.times import season
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.operators.panel import has_outage, is_significant
from gridlapse.operators.storm_windows import NO_STORM
from gridlapse.operators.storms import category_columns, get_latest_revisions
from gridlapse.operators.weather import element_columns

# Band widths in degrees Celsius (tmax, tmin), mm (prcp) and m/s (awnd).
BAND_WIDTHS = {"tmax": 5, "tmin": 5, "prcp": 10, "awnd": 2}

_COLLINEARITY_THRESHOLD = 0.999


def storm_lift(
    county_days: DataFrame, storm_days: DataFrame, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return the significant-day rate per storm category and its lift over the no-storm rate."""
    labels = [when(col(name) == 1, name) for name in category_columns()]
    flagged = storm_days.select(
        *COUNTY_DAY_KEYS, array_compact(array(*labels)).alias("categories")
    )
    rate = col("significant_pct")
    # The unpartitioned window is small: one row per category.
    baseline = F.max(when(col("category") == NO_STORM, rate)).over(Window.partitionBy())
    return (
        county_days.join(flagged, COUNTY_DAY_KEYS, "left")
        .withColumn("category", explode(coalesce("categories", lit([NO_STORM]))))
        .groupBy("category")
        .agg(
            count("*").alias("county_days"),
            count_if(is_significant(share)).alias("significant_days"),
            percent(count_if(is_significant(share)), count("*")).alias(
                "significant_pct"
            ),
            avg("max_customers_out").alias("mean_peak"),
        )
        .withColumn("lift", try_divide(rate, baseline))
    )


def apportioned_damage(located_events: DataFrame) -> DataFrame:
    """Allocate damage and casualties by county, year and category, preserving statewide totals.

    Only the latest revision of each event is used, with amounts split equally across its counties.
    """
    measures = {"damage": "total_damage", "injuries": "injuries", "deaths": "deaths"}
    group_keys = ["fips_code", "year", "category"]
    events_with_year = located_events.withColumn("year", year("begin_time"))
    return (
        get_latest_revisions(events_with_year, "year", "category", *measures.values())
        .withColumn("counties", count("*").over(Window.partitionBy("event_id")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("events"),
            *[
                F.sum(col(src) / col("counties")).alias(name)
                for name, src in measures.items()
            ],
        )
    )


def _varies(name: str) -> Column:
    """Check that a column is non-constant. Min and max avoid the rounding error of variance."""
    return F.min(name) < F.max(name)


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null where `corr` would divide by zero."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(_varies(x) & _varies(y), try_divide(covar_pop(x, y), stddev_product))


def _unpivot_elements(
    county_days: DataFrame, weather: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        county_days.join(weather, COUNTY_DAY_KEYS)
        .unpivot(
            ["date", "outage_flag", "outage_pct"], list(columns), "element", "value"
        )
        .where(isnotnull("value"))
    )


def weather_correlation(
    county_days: DataFrame, weather: DataFrame, elements: Sequence[str] = ELEMENTS
) -> DataFrame:
    """Correlate each weather element with the outage fraction, per season and overall."""
    return (
        _unpivot_elements(county_days, weather, element_columns(elements))
        .withColumn("season", explode(array(season(col("date")), lit("all"))))
        .groupBy("element", "season")
        .agg(
            count("*").alias("county_days"),
            snap_to_zero(_correlation("value", "outage_pct")).alias("correlation"),
        )
    )


def _band_start(value: Column, width: Column) -> Column:
    """Round `value` down to a multiple of `width`; return null if that does not fit a bigint."""
    limit = 2.0**63
    in_range = value.between(-limit, limit) & ((value < limit) | (value % width != 0))
    return when(in_range, try_subtract(floor(value), pmod(floor(value), width)))


def weather_bands(
    county_days: DataFrame,
    weather: DataFrame,
    widths: Mapping[str, int] = BAND_WIDTHS,
    share: float = SIGNIFICANT_SHARE,
) -> DataFrame:
    """Bin each weather element into fixed-width bands and compute outage rates per band.

    Values are rounded first so floating-point error does not push a mean across a band boundary.
    Values that cannot be binned, such as infinities, are counted under a null `band_start`.
    """
    band = _band_start(F.round("value", 6), lookup(col("element"), widths))
    return (
        _unpivot_elements(county_days, weather, list(widths))
        .groupBy("element", band.alias("band_start"))
        .agg(
            count("*").alias("county_days"),
            count_if(has_outage()).alias("outage_days"),
            count_if(is_significant(share)).alias("significant_days"),
        )
        .withColumn("significant_pct", percent("significant_days", "county_days"))
    )


def weather_sensitivity(
    county_days: DataFrame, weather: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit a least-squares regression of the outage fraction on rain and wind for each county.

    The normal equations are solved from covariances, so all counties are fitted in one aggregation.
    The fit is null where either predictor is constant or the two are collinear.
    """
    rain, wind, target = "prcp", "awnd", "outage_pct"
    cov = covar_pop
    is_solvable = F.abs(_correlation(rain, wind)) <= _COLLINEARITY_THRESHOLD
    determinant = when(
        is_solvable, cov(rain, rain) * cov(wind, wind) - cov(rain, wind) ** 2
    )
    rain_slope, wind_slope = (
        try_divide(
            cov(x, target) * cov(z, z) - cov(z, target) * cov(rain, wind), determinant
        )
        for x, z in ((rain, wind), (wind, rain))
    )
    explained_variance = rain_slope * cov(rain, target) + wind_slope * cov(wind, target)
    fit_stats = {
        "intercept": avg(target) - rain_slope * avg(rain) - wind_slope * avg(wind),
        "prcp_slope": rain_slope,
        "awnd_slope": wind_slope,
        "r2": when(
            _varies(target), try_divide(explained_variance, cov(target, target))
        ),
    }
    return (
        county_days.join(weather.dropna(subset=[rain, wind]), COUNTY_DAY_KEYS)
        .groupBy("fips_code")
        .agg(
            count("*").alias("days"),
            *[expr.alias(name) for name, expr in fit_stats.items()],
        )
        .where(col("days") >= min_days)
        .withColumns({name: snap_to_zero(col(name)) for name in fit_stats})
    )


def temperature_spells(
    county_days: DataFrame,
    weather: DataFrame,
    share: float = SIGNIFICANT_SHARE,
    min_days: int = 3,
) -> DataFrame:
    """Summarize outages during heat and cold spells of at least `min_days` consecutive days.

    A day qualifies if fewer than 10% of the county's values are more extreme. A day without a
    finite value ends a spell. Each window partition has one row per calendar day of a county.
    """
    sign = when(col("kind") == "heat", 1).otherwise(-1)
    severity = sign * F.round("value", 6)
    window = Window.partitionBy("fips_code", "kind")
    more_extreme_count = rank().over(window.orderBy(severity.desc())) - 1
    temperatures = [col("tmax").alias("heat"), col("tmin").alias("cold")]
    return (
        county_days.join(weather, COUNTY_DAY_KEYS)
        .unpivot(county_days.columns, temperatures, "kind", "value")
        .where(is_finite(col("value")))
        .withColumn("extreme", more_extreme_count * 10 < count("*").over(window))
        .where("extreme")
        .withColumn(
            "mild_days", unix_date("date") - row_number().over(window.orderBy("date"))
        )
        .groupBy("fips_code", "kind", "mild_days")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            max_by(F.round("value", 6), severity).alias("extreme_temp"),
            count_if(is_significant(share)).cast("int").alias("significant_days"),
            F.max("max_customers_out").alias("peak_customers_out"),
            (sum_as_decimal("sum_customers_out") * POLL_HOURS).alias("customer_hours"),
        )
        .where(col("days") >= min_days)
        .drop("mild_days")
    )
