"""Test reports on small synthetic inputs against values calculated by hand or with NumPy."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_date, year

from gridlapse.operators import episodes
from gridlapse.operators.coupling import compute_county_correlations
from gridlapse.operators.history import TREND_COLUMNS, major_event_days, with_trends
from gridlapse.operators.storm_windows import attribute_episodes
from gridlapse.reports import calendar, hazards, rankings
from gridlapse.reports.input_audits import find_feed_gaps, station_bias
from tests.sample_tables import create_df, create_input_df, make_outage_reading

START = datetime(2021, 1, 1)
ONE_YEAR = range(2021, 2022)


def _get_date(day_offset: int) -> date:
    return START.date() + timedelta(day_offset)


def _get_poll_time(slot_offset: float) -> datetime:
    return START + slot_offset * timedelta(minutes=15)


def _panel(spark, **peaks_by_county):
    """Build a panel of consecutive days with 100 customers per county and each daily peak lasting one hour."""
    rows = [
        (fips, _get_date(i), peak)
        for fips, peaks in peaks_by_county.items()
        for i, peak in enumerate(peaks)
    ]
    peak = col("max_customers_out")
    county_days_df = create_df(
        spark, rows, fips_code="string", date="date", max_customers_out="bigint"
    )
    return county_days_df.withColumns(
        {
            "county": col("fips_code"),
            "year": year("date"),
            "sum_customers_out": peak * 4,
            "outage_flag": (peak > 0).cast("int"),
            "outage_pct": peak / 100,
            "outage_hours": lit(1.0),
            "total_customers": lit(100),
            "total_customers_adj": lit(100.0),
        }
    )


def _create_weather_df(spark, fips="a", **elements):
    rows = [
        (fips, _get_date(i), *values)
        for i, values in enumerate(zip(*elements.values()))
    ]
    return create_df(
        spark,
        rows,
        fips_code="string",
        date="date",
        **dict.fromkeys(elements, "double"),
    )


def _create_readings_df(spark, **counts):
    rows = [
        (fips, _get_poll_time(i), n)
        for fips, series in counts.items()
        for i, n in enumerate(series)
    ]
    schema = {
        "fips_code": "string",
        "run_start_time": "timestamp_ntz",
        "customers_out": "bigint",
    }
    return create_df(spark, rows, **schema).withColumn(
        "date", to_date("run_start_time")
    )


def _create_located_storms_df(spark, rows):
    key_schema = {"event_id": "bigint", "source_file": "string", "fips_code": "string"}
    storms_df = create_df(
        spark, rows, **key_schema, begin_time="timestamp_ntz", total_damage="double"
    )
    return storms_df.withColumns(
        {"category": lit("hail"), "injuries": lit(3), "deaths": lit(0)}
    )


def test_weather_sensitivity_matches_least_squares_fit(spark):
    rng = np.random.default_rng(1)
    rain, wind = rng.random((2, 40)) * 10
    peaks = (2 * rain + wind + rng.random(40) * 9).astype(int)
    weather_df = _create_weather_df(spark, prcp=rain, awnd=wind)
    weather_df = weather_df.union(
        _create_weather_df(spark, "b", prcp=rain, awnd=2 * rain)
    )
    fits_df = hazards.weather_sensitivity(_panel(spark, a=peaks, b=peaks), weather_df)
    fitted_row, collinear_row = sorted(fits_df.collect())
    design_matrix = np.column_stack([np.ones(40), rain, wind])
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design_matrix, peaks / 100)
    assert fitted_row[1:] == pytest.approx(
        (40, *coefficients, 1 - residual_ss / 40 / np.var(peaks / 100))
    )
    assert collinear_row == ("b", 40, None, None, None, None)


def test_weather_correlation_by_season(spark):
    rng = np.random.default_rng(2)
    max_temps = rng.random(90)
    peaks = rng.integers(0, 50, 90)
    weather_df = _create_weather_df(spark, tmax=max_temps, snow=np.zeros(90))
    correlations = hazards.weather_correlation(
        _panel(spark, a=peaks), weather_df, ["TMAX", "SNOW"]
    ).collect()
    correlations = {row[:2]: row[2:] for row in correlations}
    for season, days in {
        "winter": slice(59),
        "spring": slice(59, 90),
        "all": slice(90),
    }.items():
        expected = len(max_temps[days]), np.corrcoef(max_temps[days], peaks[days])[0, 1]
        assert correlations["tmax", season] == pytest.approx(expected)
        assert correlations["snow", season] == (expected[0], None)


def test_weather_bands_handle_boundary_and_extreme_values(spark):
    max_temps = [
        -0.1,
        0.0,
        4.9999996,
        9.0,
        5e18,
        -(2.0**63),
        1e19,
        math.inf,
        math.nan,
        None,
    ]
    peaks = [0, 5, 6, 0, 0, 0, 0, 9, 0, 9]
    bands_df = hazards.weather_bands(
        _panel(spark, a=peaks), _create_weather_df(spark, tmax=max_temps), {"tmax": 5}
    )
    assert {row.band_start: row[2:] for row in bands_df.collect()} == {
        -5: (1, 0, 0, 0.0),
        0: (1, 1, 0, 0.0),
        5: (2, 1, 1, 50.0),
        5 * 10**18: (1, 0, 0, 0.0),
        None: (4, 1, 1, 25.0),
    }


def test_apportioned_damage_splits_only_latest_revision_across_counties(spark):
    revised_rows = [(1, "v2", fips, START, 90.0) for fips in "aabc"]
    storms_df = _create_located_storms_df(
        spark, [(1, "v1", "d", START, 1e6), *revised_rows, (2, "v1", "a", START, 5.0)]
    )
    assert sorted(
        hazards.apportioned_damage(storms_df).drop("year", "category").collect()
    ) == [
        ("a", 2, 35.0, 4.0, 0.0),
        ("b", 1, 30.0, 1.0, 0.0),
        ("c", 1, 30.0, 1.0, 0.0),
    ]


def test_concurrent_peak_sums_deduplicated_county_readings(spark):
    readings = [
        ("10:00", 30, "1"),
        ("10:05", 40, "1"),
        ("10:14", 25, "3"),
        ("10:00", -9, "5"),
    ]
    readings += [("11:00", 65, "1"), ("09:00", 60, "3")]
    rows = [
        make_outage_reading(f"2021-01-01 {time_of_day}", count, fips)
        for time_of_day, count, fips in readings
    ]
    peaks_df = episodes.find_concurrent_peaks(
        create_input_df(spark, "outage_readings", rows)
    )
    assert peaks_df.collect() == [("TEXAS", _get_date(0), 65, _get_poll_time(40), 2)]


def test_trends_use_only_preceding_days(spark):
    trends_df = with_trends(_panel(spark, a=[14, 0, 3, *[0] * 30])).orderBy("date")
    trends = trends_df.select(*TREND_COLUMNS).collect()
    assert trends[:3] == [(None, None, 0, None), (14, 14.0, 1, 1), (0, 7.0, 1, 2)]
    assert trends[7:9] == [(0, 17 / 7, 2, 7), (0, 3 / 7, 2, 8)]
    assert [row.outage_days_30d for row in trends[30:]] == [2, 1, 1]


def test_major_event_day_exceeds_log_normal_threshold(spark):
    peaks = [0, *[1, 2] * 15, 90]
    log_saidi = np.log([peak * 60 / 200 for peak in peaks[1:]])
    (event,) = major_event_days(_panel(spark, a=peaks, b=[0] * 32)).collect()
    assert event == (
        _get_date(31),
        1,
        27.0,
        pytest.approx(np.exp(log_saidi.mean() + 2.5 * log_saidi.std(ddof=1))),
    )


def test_feed_gaps_extend_to_study_boundaries(spark):
    observed_dates_df = create_df(
        spark, [(_get_date(n),) for n in (-5, 2, 3, 3, 5, 400)], date="date"
    )
    assert sorted(find_feed_gaps(observed_dates_df, ONE_YEAR).collect()) == [
        (_get_date(0), _get_date(1), 2),
        (_get_date(4), _get_date(4), 1),
        (_get_date(6), _get_date(364), 359),
    ]


def test_rankings_break_ties_by_lowest_fips_then_earliest_date(spark):
    panel_df = _panel(spark, c=[9, 9], b=[9, 9], a=[9, 0], d=[0, 9])

    def collect_by_rank(ranking_df, *columns):
        return ranking_df.orderBy("rank").select("fips_code", *columns).collect()

    assert collect_by_rank(rankings.top_counties_by_burden(panel_df, 3)) == [
        ("b",),
        ("c",),
        ("a",),
    ]
    assert collect_by_rank(rankings.most_frequent(panel_df, ONE_YEAR, 3)) == [
        ("b",),
        ("c",),
        ("a",),
    ]
    peak_days = [("a", _get_date(0)), ("b", _get_date(0)), ("b", _get_date(1))]
    assert collect_by_rank(rankings.top_days_by_peak(panel_df, 3), "date") == peak_days


def test_customer_hours_do_not_overflow_when_sum_exceeds_bigint(spark):
    levels_df = episodes.compute_slot_levels(
        _create_readings_df(spark, a=[9 * 10**18] * 2)
    )
    for result_df in (
        episodes.find_episodes(levels_df),
        episodes.aggregate_deduplicated_days(levels_df),
    ):
        assert result_df.select("hours", "customer_hours").collect() == [(0.5, 4.5e18)]


def test_restoration_time_uses_first_slot_meeting_threshold_or_episode_end(spark):
    readings_df = _create_readings_df(
        spark, a=[2, 25, 13, 12, 25, 3, 2, 9, 0, 7], b=[40] * 200 + [20]
    )
    restoration_df = episodes.compute_restoration_times(
        episodes.compute_slot_levels(readings_df)
    )
    assert sorted(restoration_df.drop("end_time", "peak_time").collect()) == [
        ("a", _get_poll_time(0), 25, 0.5, 1.25),
        ("a", _get_poll_time(9), 7, 0.25, 0.25),
        ("b", _get_poll_time(0), 40, 50.0, 50.25),
    ]


def test_attributes_episode_to_nearest_storm_before_peak(spark):
    episodes_df = episodes.find_episodes(
        episodes.compute_slot_levels(_create_readings_df(spark, a=[4, 4, 8, 4], b=[4]))
    )
    start_slots = {1: -96.01, 2: -96, 5: -1, 4: -1, 3: 1, 6: 2, 7: 2.01}
    storm_rows = [
        (event_id, "v2", "a", _get_poll_time(slot), 0.0)
        for event_id, slot in start_slots.items()
    ]
    storms_df = _create_located_storms_df(
        spark, [*storm_rows, *storm_rows, (7, "v1", "b", START, 0.0)]
    )
    assert sorted(attribute_episodes(episodes_df, storms_df).collect()) == [
        ("a", START, 5.0, 5, 4, "hail", 0.25),
        ("b", START, 1.0, 0, None, "none", None),
    ]


def test_county_correlations_use_full_time_series(spark):
    series = {
        "b": [5, 0, 2, 7, 0, 1, 0],
        "a": [1, 3, -4, 9, 0, 0, 0],
        "c": [0, 0, 0, 0, 0, 0, 8],
    }
    levels_df = episodes.compute_slot_levels(_create_readings_df(spark, **series))
    a, b = (np.pad(np.maximum(series[fips], 0), (0, 365 * 96 - 7)) for fips in "ab")
    expected = ("a", "b", 0.5, 2 / 5, pytest.approx(np.corrcoef(a, b)[0, 1]))
    assert compute_county_correlations(
        levels_df, ONE_YEAR, block_slots=3
    ).collect() == [expected]


def test_coverage_scaling_uses_only_valid_bounds_from_same_year(spark):
    bounds_schema = {"coverage_min": "double", "coverage_max": "double"}
    coverage_df = create_df(
        spark, [(2021, 0.0, 0.5), (2022, 0.5, math.inf)], year="int", **bounds_schema
    )
    readings_df = _create_readings_df(spark, a=[10, -2])
    hours_df = calendar.coverage_scaled_hours(
        readings_df, coverage_df, range(2020, 2023)
    )
    assert sorted(hours_df.drop(*bounds_schema).collect()) == [
        (2020, 0.0, None, None),
        (2021, 2.0, 4.0, None),
        (2022, 0.0, None, 0.0),
    ]


def test_temperature_spell_requires_three_consecutive_extreme_days(spark):
    max_temps = [41, 40, 40, math.inf, 40, 40, *np.linspace(10, 30, 35)]
    weather_df = _create_weather_df(
        spark, tmax=max_temps, tmin=[i % 7 for i in range(41)]
    )
    spells_df = hazards.temperature_spells(
        _panel(spark, a=[5, 6, *[0] * 39]), weather_df
    )
    assert spells_df.collect() == [
        ("a", "heat", _get_date(0), _get_date(2), 3, 41.0, 1, 6, 11.0)
    ]


def test_station_bias_uses_leave_one_out_median(spark):
    daily_temps = [
        {"p": 1, "q": 1, "r": 4, "s": 9},
        {"p": 0, "q": 2, "r": 8},
        {"p": 5, "q": math.inf},
    ]
    rows = [
        (station, "a", _get_date(i), temps[station])
        for i, temps in enumerate(daily_temps)
        for station in temps
    ]
    schema = {
        "station_id": "string",
        "fips_code": "string",
        "date": "date",
        "tmax": "double",
    }
    bias_df = station_bias(
        create_df(spark, [*rows, ("t", "b", _get_date(0), 3)], **schema), ["TMAX"]
    )
    assert sorted(bias_df.drop("element", "fips_code").collect()) == [
        ("p", 3, 2, -4.0, 4.0, 5.0),
        ("q", 2, 2, -2.5, 2.5, 3.0),
        ("r", 2, 2, 5.0, 5.0, 7.0),
        ("s", 1, 1, 8.0, 8.0, 8.0),
        ("t", 1, 0, None, None, None),
    ]
