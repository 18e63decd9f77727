"""Frequency, duration and impact statistics for outage days. The input is the outage panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    try_divide,
)

from gridlapse.config import POLLS_PER_DAY, SIGNIFICANT_SHARE
from gridlapse.functions.numbers import percent
from gridlapse.operators.distributions import box_plot, describe, histogram
from gridlapse.operators.frames import aggregate_as_rows, for_each_key, sample_rows
from gridlapse.operators.outages import DAILY_KEY
from gridlapse.operators.panel import has_outage, is_significant
from gridlapse.reports.calendar import monthly_frequency
from gridlapse.reports.rankings import top_counties_by_burden

HISTOGRAM_BINS = 50


def _impact_ratio() -> Column:
    """Return the daily total-to-peak ratio: 1 for a single spike, 96 for a steady all-day outage."""
    return try_divide("sum_customers_out", "max_customers_out")


def _rename_summary_columns(
    summary: DataFrame, count_alias: str, unit: str, stats: list[str]
) -> DataFrame:
    renamed = [col(stat).alias(f"{stat}_{unit}") for stat in stats]
    return summary.select(col("count").alias(count_alias), *renamed)


def days_per_county_year(panel: DataFrame) -> DataFrame:
    """Return the median and mean outage-day count across county-years with at least one."""
    yearly_counts = (
        panel.where(has_outage()).groupBy("fips_code", "county", "year").count()
    )
    summary = describe(yearly_counts, col("count"))
    return _rename_summary_columns(
        summary, "county_years", "outage_days", ["median", "mean"]
    )


def duration_stats(panel: DataFrame) -> DataFrame:
    """Return the median, mean, p75, p90 and maximum duration in hours on outage days."""
    quantiles = {"median": 0.5, "p75": 0.75, "p90": 0.9}
    summary = describe(
        panel.where(has_outage()), col("outage_hours"), quantiles=quantiles
    )
    return _rename_summary_columns(
        summary, "outage_days", "hours", ["median", "mean", "p75", "p90", "max"]
    )


def duration_histogram(panel: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return a histogram of outage days by duration in hours."""
    binned = histogram(panel.where(has_outage()), col("outage_hours"), bins)
    return binned.withColumnRenamed("count", "county_days")


def duration_boxes(panel: DataFrame) -> DataFrame:
    """Return yearly box-plot statistics for duration in hours on outage days."""
    box_stats = box_plot(panel.where(has_outage()), col("outage_hours"), ["year"])
    return box_stats.withColumnRenamed("count", "outage_days")


def impact_stats(panel: DataFrame) -> DataFrame:
    """Return the median, mean and range of the uncapped impact ratio on outage days."""
    summary = describe(panel.where(has_outage()), _impact_ratio())
    return _rename_summary_columns(
        summary, "outage_days", "ratio", ["median", "mean", "min", "max"]
    )


def impact_histogram(panel: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return a histogram of outage days by impact ratio.

    The ratio is capped at `POLLS_PER_DAY` because duplicate readings can push it higher.
    """
    capped_ratio = least(_impact_ratio(), lit(POLLS_PER_DAY))
    binned = histogram(panel.where(has_outage()), capped_ratio, bins)
    return binned.withColumnRenamed("count", "county_days")


def day_sample(panel: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """Return a deterministic sample of outage days for plotting the peak against the total."""
    outage_days = panel.where(has_outage()).select(
        *DAILY_KEY, "max_customers_out", "sum_customers_out"
    )
    return sample_rows(outage_days, DAILY_KEY, size, seed)


def class_balance(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Count positive and negative days for any, significant and covered-year outages."""
    has_coverage = col("coverage_available") == 1
    measures = {
        "outage": (count_if(has_outage()), count("*")),
        "significant": (count_if(is_significant(share)), count("*")),
        "outage_covered": (
            count_if(has_outage() & has_coverage),
            count_if(has_coverage),
        ),
    }
    class_rows = [
        {
            "measure": lit(measure),
            "flag": lit(label),
            "county_days": day_count,
            "pct": percent(day_count, total),
        }
        for measure, (positives, total) in measures.items()
        for label, day_count in enumerate((total - positives, positives))
    ]
    return aggregate_as_rows(panel, class_rows)


def typical_day(panel: DataFrame) -> DataFrame:
    """Return the median and mean peak, duration and percentage affected on outage days."""
    measures = ["max_customers_out", "outage_hours", "outage_pct"]
    unpivoted = (
        panel.where(has_outage())
        .withColumn("outage_pct", col("outage_pct") * 100)
        .unpivot([], measures, "measure", "value")
    )
    summary = describe(unpivoted, col("value"), ["measure"])
    return for_each_key(summary, "measure", measures).select(
        "measure", "median", "mean"
    )


def panel_totals(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Summarize panel size, date range, outage and significant days, and max peak in one row."""
    row_count = count("*")
    outage_days = count_if(has_outage())
    significant_days = count_if(is_significant(share))
    return panel.agg(
        row_count.alias("panel_rows"),
        count_distinct("fips_code").alias("counties"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        outage_days.alias("outage_days"),
        percent(outage_days, row_count).alias("outage_day_pct"),
        significant_days.alias("significant_days"),
        percent(significant_days, row_count).alias("significant_day_pct"),
        F.max("max_customers_out").alias("largest_peak"),
    )


def headline_figures(panel: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Return `panel_totals` plus the top county by burden and top month by outage-day rate."""
    top_month = (
        monthly_frequency(panel).orderBy(desc("outage_day_pct"), "month").limit(1)
    )
    return panel_totals(panel, share).withColumns(
        {
            "top_burden_fips": top_counties_by_burden(panel, 1)
            .select("fips_code")
            .scalar(),
            "top_outage_month": top_month.select("month").scalar(),
        }
    )
