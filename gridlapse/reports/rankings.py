"""County and day rankings by outage frequency and severity. The input is the outage panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from gridlapse.config import SIGNIFICANT_SHARE, SIZABLE_CUSTOMERS, WELL_COVERED_SINCE
from gridlapse.functions.numbers import percent, round_half_even
from gridlapse.operators.frames import top_k
from gridlapse.operators.panel import has_outage, is_significant

_COUNTY_KEY = ("fips_code", "county")
_FREQUENCY_COLUMNS = (
    "significant_days",
    "total_days",
    "outage_pct_days",
    "avg_max_customers",
)


def _day_counts(share: float) -> list[Column]:
    significant_days = count_if(is_significant(share)).alias("significant_days")
    return [significant_days, count("*").alias("total_days")]


def county_year_rates(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Return the percentage of significant days per county and year."""
    return (
        panel.groupBy(*_COUNTY_KEY, "year")
        .agg(*_day_counts(share))
        .withColumn("outage_pct_days", percent("significant_days", "total_days"))
    )


def county_year_heatmap(
    panel: DataFrame, years: range, k: int = 30, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Pivot `county_year_rates` by year for the top `k` counties by overall rate."""
    year_columns = {
        f"y{year}": F.max(
            when(col("year") == year, col("outage_pct_days")).otherwise(0.0)
        )
        for year in years
    }
    overall_rate = F.sum("significant_days") / F.sum("total_days")
    pivoted = (
        county_year_rates(panel, share)
        .groupBy(*_COUNTY_KEY)
        .agg(
            overall_rate.alias("overall"),
            *[expr.alias(name) for name, expr in year_columns.items()],
        )
    )
    ranked = top_k(pivoted, k, [desc("overall"), "county", "fips_code"])
    return ranked.select(*_COUNTY_KEY, "rank", *year_columns)


def county_frequency(
    panel: DataFrame, by: Sequence[str] = (), share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return each county's significant-day count, percentage and mean positive daily peak.

    The percentage is rounded to two decimal places.
    """
    peak = col("max_customers_out")
    mean_peak = coalesce(avg(when(peak > 0, peak)), lit(0.0))
    rate = round_half_even(percent("significant_days", "total_days"), 2)
    return (
        panel.groupBy(*_COUNTY_KEY, *by)
        .agg(*_day_counts(share), mean_peak.alias("avg_max_customers"))
        .withColumn("outage_pct_days", rate)
    )


def most_frequent(
    panel: DataFrame, years: range, k: int = 20, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return the top `k` counties by significant-day rate, for all years and well-covered years."""
    start_years = [year for year in years if year in (years[0], WELL_COVERED_SINCE)]
    cohorts = panel.withColumn("since_year", explode(lit(start_years))).where(
        col("year") >= col("since_year")
    )
    frequency = county_frequency(cohorts, ["since_year"], share)
    ranked = top_k(
        frequency, k, [desc("outage_pct_days"), *_COUNTY_KEY], by=["since_year"]
    )
    return ranked.select("since_year", "rank", *_COUNTY_KEY, *_FREQUENCY_COLUMNS)


def top_sizable_by_frequency(
    panel: DataFrame,
    min_customers: int = SIZABLE_CUSTOMERS,
    k: int = 20,
    share: float = SIGNIFICANT_SHARE,
) -> DataFrame:
    """Return the top `k` counties by significant-day rate with at least `min_customers` customers.

    Very small counties are excluded because one downed line can reach the significance threshold.
    """
    eligible = panel.where(col("total_customers") >= min_customers)
    frequency = county_frequency(eligible, ["total_customers"], share)
    ranked = top_k(frequency, k, [desc("outage_pct_days"), *_COUNTY_KEY])
    return ranked.select("rank", *_COUNTY_KEY, *_FREQUENCY_COLUMNS, "total_customers")


def top_counties_by_burden(panel: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` counties by customers out, summed over all readings."""
    burden = panel.groupBy(*_COUNTY_KEY).agg(
        F.sum("sum_customers_out").alias("total_customers_out"),
        count_if(has_outage()).alias("outage_days"),
    )
    ranked = top_k(burden, k, [desc("total_customers_out"), *_COUNTY_KEY])
    return ranked.select("rank", *burden.columns)


def top_days_by_peak(panel: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` county-days by peak customers out."""
    daily_peaks = panel.select(*_COUNTY_KEY, "date", "max_customers_out", "outage_pct")
    ranked = top_k(
        daily_peaks, k, [desc("max_customers_out"), "fips_code", "date", "county"]
    )
    return ranked.select("rank", *daily_peaks.columns)
