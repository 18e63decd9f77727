"""Generate the full set of outage reports in one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.plans.builds import write_table
from gridlapse.reports import calendar, outage_days, rankings
from gridlapse.runtime import map_concurrently

HEADLINE = "headline_figures"


def get_report_builders(
    study: Study = DEFAULT_STUDY,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each report name to the function that builds it from the panel."""
    years = study.years
    share = study.significant_share
    return {
        HEADLINE: partial(outage_days.headline_figures, share=share),
        "county_year_heatmap": partial(
            rankings.county_year_heatmap, years=years, share=share
        ),
        "top_counties_by_frequency": partial(
            rankings.most_frequent, years=years, share=share
        ),
        "outage_days_per_county_year": outage_days.days_per_county_year,
        "outage_duration_stats": outage_days.duration_stats,
        "outage_duration_histogram": outage_days.duration_histogram,
        "outage_duration_box_by_year": outage_days.duration_boxes,
        "covered_year_summary": calendar.covered_years,
        "impact_ratio_stats": outage_days.impact_stats,
        "impact_ratio_histogram": outage_days.impact_histogram,
        "outage_day_sample": outage_days.day_sample,
        "monthly_outage_frequency": partial(calendar.monthly_frequency, share=share),
        "monthly_outage_severity": partial(calendar.monthly_severity, share=share),
        "outage_class_balance": partial(outage_days.class_balance, share=share),
        "outage_day_summary": outage_days.typical_day,
    }


def write_report_pack(
    panel: DataFrame, output_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write all report tables and return the headline figures.

    Each report scans the panel separately, so pass a persisted panel to avoid recomputing it.
    """
    builders = get_report_builders(study)
    reports = map_concurrently(
        panel.sparkSession,
        lambda name: write_table(builders[name](panel), output_dir, name),
        builders,
    )
    return dict(zip(builders, reports, strict=True))[HEADLINE]
