"""Outage panel analysis queries: rankings, seasonality, durations and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.plans.builds import OUTAGE_PANEL, write_table
from gridlapse.plans.datasets import Datasets
from gridlapse.plans.report_pack import write_report_pack
from gridlapse.reports import calendar, outage_days, rankings
from gridlapse.runtime import scratch_folder


def _panel(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return Datasets.from_tables(spark, data_dir, study).outage_panel


def _load_sparse_panel(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return Datasets.from_tables(spark, data_dir, study).sparse_panel


def outage_report_pack(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the panel and its reports, and return the headline figures."""
    output_dir = scratch_folder(spark, "reports")
    panel = write_table(_panel(spark, data_dir, study), output_dir, OUTAGE_PANEL)
    return write_report_pack(panel, output_dir, study)


def county_year_outage_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the percentage of days with a significant outage by county and year."""
    panel = _panel(spark, data_dir, study)
    return rankings.county_year_rates(panel, share=study.significant_share)


def county_year_heatmap(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot the percentage of significant outage days by year for the 30 most affected counties."""
    panel = _panel(spark, data_dir, study)
    return rankings.county_year_heatmap(
        panel, study.years, share=study.significant_share
    )


def top_counties_by_frequency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the 20 counties most often over 5% without power, for all years and since 2018."""
    panel = _panel(spark, data_dir, study)
    return rankings.most_frequent(panel, study.years, share=study.significant_share)


def top_sizable_counties(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank counties with at least 1,000 customers by significant outage frequency."""
    panel = _panel(spark, data_dir, study)
    return rankings.top_sizable_by_frequency(panel, share=study.significant_share)


def top_burden_counties(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the five counties with the highest cumulative outage burden."""
    return rankings.top_counties_by_burden(_panel(spark, data_dir, study))


def top_peak_days(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ten county-days with the highest peak number of customers without power."""
    return rankings.top_days_by_peak(_panel(spark, data_dir, study))


def covered_year_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize outage frequency and severity for each year with known feed coverage."""
    return calendar.covered_years(_panel(spark, data_dir, study))


def monthly_outage_frequency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return monthly percentages of county-days with any outage and with a significant outage."""
    panel = _panel(spark, data_dir, study)
    return calendar.monthly_frequency(panel, share=study.significant_share)


def monthly_outage_severity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the median daily peak on significant outage days by month."""
    sparse_panel = _load_sparse_panel(spark, data_dir, study)
    return calendar.monthly_severity(sparse_panel, share=study.significant_share)


def outage_days_per_county_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the median and mean number of outage days per county-year."""
    return outage_days.days_per_county_year(_load_sparse_panel(spark, data_dir, study))


def outage_duration_stats(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the median, mean, upper percentiles and maximum of daily outage hours."""
    return outage_days.duration_stats(_load_sparse_panel(spark, data_dir, study))


def outage_duration_histogram(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a histogram of daily outage hours with 50 equal-width bins."""
    return outage_days.duration_histogram(_load_sparse_panel(spark, data_dir, study))


def outage_duration_box_by_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return box plot statistics for daily outage hours by year."""
    return outage_days.duration_boxes(_load_sparse_panel(spark, data_dir, study))


def impact_ratio_stats(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the daily total-to-peak ratio: low for spikes, high for sustained outages."""
    return outage_days.impact_stats(_load_sparse_panel(spark, data_dir, study))


def impact_ratio_histogram(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a histogram of daily total-to-peak ratios, capped at 96, with 50 equal-width bins."""
    return outage_days.impact_histogram(_load_sparse_panel(spark, data_dir, study))


def outage_day_sample(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a reproducible random sample of 10,000 outage days."""
    return outage_days.day_sample(_load_sparse_panel(spark, data_dir, study))


def outage_class_balance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the class balance of outage and significant days, overall and in covered years."""
    panel = _panel(spark, data_dir, study)
    return outage_days.class_balance(panel, share=study.significant_share)


def outage_day_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the median and mean of peak, hours and percentage affected on outage days."""
    return outage_days.typical_day(_load_sparse_panel(spark, data_dir, study))
