"""Test the physical plan properties that queries over large inputs need in order to scale."""

import re

import pytest

from gridlapse import Datasets, RawFolder
from gridlapse.config import ELEMENTS
from gridlapse.operators import frames
from gridlapse.operators.episodes import find_episodes, compute_slot_levels
from gridlapse.operators.storm_windows import outage_response
from gridlapse.operators.storms import aggregate_county_storms
from gridlapse.operators.weather import deduplicate_observations
from gridlapse.plans.builds import check_station_days
from gridlapse.reports.calendar import covered_years
from gridlapse.reports.input_audits import count_reading_quality_issues
from gridlapse.reports.sketches import outage_sizes, station_estimates
from tests.comparing import assert_same_rows
from tests.sample_tables import make_edge_case_rows, write_raw_folder


@pytest.fixture
def plan(capsys):
    def get_validated_plan(df):
        df.select("*").explain("formatted")
        # Ignore subqueries: a scalar subquery returns one row, so it always ends in one partition.
        plan_text = capsys.readouterr().out.partition("===== Subqueries")[0]
        assert not re.search(
            "CartesianProduct|NestedLoop|Python|Pandas|SinglePartition", plan_text
        )
        return plan_text

    return get_validated_plan


def _count_table_scans(plan_text, table_name):
    return plan_text.count(f"{table_name}.parquet")


def test_rollup_pushes_down_filters_and_preaggregates_before_single_shuffle(
    generated, plan
):
    plan_text = plan(generated.outage_rollup)
    assert re.search(
        r"PushedFilters:.*EqualTo\(state,Texas\).*file_year,2014", plan_text
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1
        and "partial_max" in plan_text
    )


def test_feature_table_does_not_rescan_fact_tables(generated, plan):
    plan_text = plan(generated.features)
    assert not any(
        _count_table_scans(plan_text, t)
        for t in ("outage_readings", "weather_obs", "storm_events")
    )


def test_storms_are_scanned_once_with_narrative_column_pruned(generated, plan):
    plan_text = plan(aggregate_county_storms(generated.located_storms))
    assert _count_table_scans(plan_text, "storm_events") == 1
    assert "event_narrative" not in plan_text and "EqualTo(state,TEXAS)" in plan_text


def test_observations_are_scanned_once_and_deduplicated_without_sort(generated, plan):
    plan_text = plan(generated.observed_days(generated.listed_station_map))
    assert _count_table_scans(plan_text, "weather_obs") == 1
    assert "In(element" in plan_text and "obs_time" not in plan_text
    assert (
        "partial_min_by" in plan_text
        and "SortAggregate" not in plan_text
        and "Window" not in plan_text
    )


def test_raw_observations_push_down_filters_and_deduplicate_without_sort(
    spark, tmp_path, odd, plan
):
    raw_datasets = Datasets(
        RawFolder(spark, write_raw_folder(tmp_path, **make_edge_case_rows()))
    )
    observed_days_df = raw_datasets.observed_days(odd.listed_station_map)
    assert re.search(r"PushedFilters:.*In\(element", plan(observed_days_df))
    assert "PushedFilters: []" not in plan(observed_days_df)
    for deduplicated_df in (
        observed_days_df,
        deduplicate_observations(raw_datasets.source("weather_obs"), ELEMENTS),
    ):
        assert "partial_min_by" in plan(deduplicated_df) and "Sort" not in plan(
            deduplicated_df
        )


def test_exceeding_row_limit_skips_broadcast_with_same_result(
    odd, plan, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    within_limit_df = odd.observed_days(odd.listed_station_map)
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 1)
    over_limit_df = odd.observed_days(odd.listed_station_map)
    assert "Broadcast" in plan(within_limit_df) and "Broadcast" not in plan(
        over_limit_df
    )
    assert_same_rows(over_limit_df, within_limit_df)


def test_outage_response_semi_join_matches_with_and_without_broadcast(
    odd, plan, setting
):
    broadcast_result = outage_response(odd.located_storms, odd.readings).toArrow()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_df = outage_response(odd.located_storms, odd.readings)
    assert "LeftSemi" in plan(shuffled_df) and "Broadcast" not in plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_result)


def test_station_mapping_does_not_require_broadcast(generated, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan(generated.place(generated.listed_stations))
    assert (
        "Broadcast" not in plan_text
        and _count_table_scans(plan_text, "station_catalog") == 1
    )


def test_nearest_centroid_lookup_avoids_shuffle(generated, plan):
    assert not re.search("Join|Exchange|Aggregate", plan(generated.centroid_map))


def test_sparse_panel_does_not_generate_date_spine(odd, plan):
    assert "Generate" not in plan(odd.sparse_panel)
    assert_same_rows(odd.sparse_panel, odd.outage_panel.where("outage_intervals > 0"))


def test_covered_years_does_not_recompute_panel(generated, plan):
    assert "Generate" not in plan(covered_years(generated.outage_panel))


def test_station_days_are_read_back_from_parquet(generated, plan):
    plan_text = plan(check_station_days(generated).table)
    assert (
        "Scan parquet" in plan_text
        and "ExistingRDD" not in plan_text
        and not _count_table_scans(plan_text, "weather_obs")
    )


def test_overall_station_estimate_reuses_yearly_sketches(generated, capsys):
    estimates_df = station_estimates(generated.source("weather_obs"))
    estimates_df.collect()
    estimates_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_episodes_quantiles_and_quality_audit_scan_readings_once(generated, plan):
    assert (
        _count_table_scans(plan(outage_sizes(generated.readings)), "outage_readings")
        == 1
    )
    assert (
        _count_table_scans(
            plan(find_episodes(compute_slot_levels(generated.readings))),
            "outage_readings",
        )
        == 1
    )
    assert (
        _count_table_scans(
            plan(count_reading_quality_issues(generated.source("outage_readings"))),
            "outage_readings",
        )
        == 1
    )
