"""Yearly and monthly outage reports. The input is the outage panel unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, year

from gridlapse.config import POLL_HOURS, SIGNIFICANT_SHARE
from gridlapse.functions.numbers import is_finite, percent, sum_as_decimal
from gridlapse.operators.distributions import MEDIAN, describe, describe_counts
from gridlapse.operators.frames import for_each_key
from gridlapse.operators.panel import has_outage, is_significant
from gridlapse.runtime import materialize


def covered_years(panel: DataFrame) -> DataFrame:
    """Return unscaled outage frequency and severity percentages for years with known coverage."""
    outage_fraction = col("outage_pct")
    coverage_bounds = [
        F.max(name).alias(name) for name in ("coverage_min", "coverage_max")
    ]
    value_counts = materialize(
        panel.where(col("coverage_available") == 1)
        .groupBy("year", outage_fraction.alias("value"))
        .agg(
            count("*").alias("weight"),
            F.sum("outage_flag").alias("outage_days"),
            *coverage_bounds,
        )
    )
    severity = describe_counts(value_counts.where(col("value") > 0), ["year"], MEDIAN)
    yearly_stats = value_counts.groupBy("year").agg(
        F.sum("weight").alias("county_days"),
        (F.sum("outage_days") / F.sum("weight")).alias("outage_share"),
        F.max("value").alias("outage_pct"),
        *coverage_bounds,
    )
    fractions = {
        "pct_days_with_outage": col("outage_share"),
        "avg_outage_pct_on_outage_days": coalesce("mean", lit(0.0)),
        "median_outage_pct_on_outage_days": coalesce("median", lit(0.0)),
        "max_outage_pct": outage_fraction,
        "coverage_min": col("coverage_min"),
        "coverage_max": col("coverage_max"),
    }
    return yearly_stats.join(severity, "year", "left").select(
        "year",
        "county_days",
        *[(value * 100).alias(name) for name, value in fractions.items()],
    )


def coverage_scaled_hours(
    readings: DataFrame, coverage: DataFrame, years: range
) -> DataFrame:
    """Return observed customer-hours per year, with estimates scaled to full feed coverage.

    The low and high estimates are each null unless that year's corresponding coverage bound is
    positive and finite.
    """
    hours = col("customer_hours")

    def scale_by_coverage(bound: str) -> Column:
        return when((col(bound) > 0) & is_finite(col(bound)), hours / col(bound))

    total_hours = (sum_as_decimal("customers_out") * POLL_HOURS).alias("customer_hours")
    return (
        for_each_key(
            readings.groupBy(year("date").alias("year")).agg(total_hours), "year", years
        )
        .fillna(0.0)
        .join(coverage.drop("state"), "year", "left")
        .withColumn("scaled_hours_low", scale_by_coverage("coverage_max"))
        .withColumn("scaled_hours_high", scale_by_coverage("coverage_min"))
    )


def monthly_frequency(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Return counts and rates of outage and significant days per calendar month, across years."""
    return (
        panel.groupBy("month")
        .agg(
            count("*").alias("county_days"),
            count_if(has_outage()).alias("outage_days"),
            count_if(is_significant(share)).alias("significant_days"),
        )
        .withColumn("outage_day_pct", percent("outage_days", "county_days"))
        .withColumn("significant_day_pct", percent("significant_days", "county_days"))
    )


def monthly_severity(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Return the median daily peak on significant days, for each calendar month that has any."""
    significant_days = panel.where(is_significant(share))
    return describe(significant_days, col("max_customers_out"), ["month"]).select(
        "month",
        col("count").alias("significant_days"),
        col("median").alias("median_max_customers_out"),
    )
