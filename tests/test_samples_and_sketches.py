"""Test that random samples and approximate aggregates stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gridlapse.queries.analysis import outage_day_sample
from gridlapse.queries.outages import approx_outage_quantiles
from gridlapse.queries.outages_sql import (
    COUNTED_READINGS,
    OUTAGE_DAILY_PANEL,
    OUTAGE_DAILY_ROLLUP,
)
from gridlapse.queries.weather import approx_station_activity
from gridlapse.reports.outage_days import day_sample
from tests.comparing import assert_same_rows, run_sql, sql_rows

OUTAGE_DAYS_SQL = f"""
SELECT fips_code, county, date, max_customers_out, sum_customers_out
FROM ({OUTAGE_DAILY_PANEL}) WHERE outage_flag = 1
"""


def test_sample_returns_all_rows_for_small_population(spark, odd_dir):
    assert_same_rows(
        outage_day_sample(spark, odd_dir), run_sql(odd_dir, OUTAGE_DAYS_SQL)
    )


def test_sample_is_uniform_and_deterministic(generated, generated_dir):
    population = sql_rows(generated_dir, OUTAGE_DAYS_SQL)
    panel_df = generated.outage_panel
    sample = set(day_sample(panel_df, 3000).collect())
    assert len(sample) == 3000 and sample <= set(population)
    assert sample == set(day_sample(panel_df.repartition(3), 3000).collect())
    assert sample != set(day_sample(panel_df, 3000, seed=1).collect())
    for key_func in (lambda row: row[0], lambda row: row[2].year):
        sample_counts = Counter(map(key_func, sample))
        for key, group_size in Counter(map(key_func, population)).items():
            assert (
                abs(sample_counts[key] / len(sample) - group_size / len(population))
                <= 0.025
            )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    measures_sql = f"""
        SELECT 'reading', year(date), customers_out FROM ({COUNTED_READINGS}) UNION ALL
        SELECT 'daily_peak', year(date), max_customers_out FROM ({OUTAGE_DAILY_ROLLUP})"""
    values_by_group = defaultdict(list)
    for measure, year, value in sql_rows(data_dir, measures_sql):
        if value > 0:
            values_by_group[measure, year].append(value)

    rows = sorted(approx_outage_quantiles(spark, data_dir).collect())
    expected_keys = [
        (*group, percentile)
        for group in sorted(values_by_group)
        for percentile in (50, 75, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected_keys
    assert rows == sorted(rows, key=lambda row: (row.measure, row.year, row.estimate))
    for measure, year, percentile, n, estimate in rows:
        values = np.array(values_by_group[measure, year])
        quantile = percentile / 100
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.002) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.002) * n - 1


def test_station_estimates_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(file_year::VARCHAR, 'all'), count(*), count(DISTINCT station_id),
               count(DISTINCT (station_id, date))
        FROM weather_obs WHERE station_id IS NOT NULL AND date IS NOT NULL
        GROUP BY ROLLUP (file_year) ORDER BY 1"""
    estimates = sorted(approx_station_activity(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, sql_rows(data_dir, exact_counts_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
