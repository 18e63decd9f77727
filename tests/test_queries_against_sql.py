"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from gridlapse.queries import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    hazards,
    hazards_sql,
    outages,
    outages_sql,
    stations,
    stations_sql,
    storms,
    storms_sql,
    weather,
    weather_sql,
)
from tests.comparing import assert_same_rows, run_sql

_SQL_MODULE_BY_QUERY_MODULE = {
    outages: outages_sql,
    stations: stations_sql,
    weather: weather_sql,
    storms: storms_sql,
    analysis: analysis_sql,
    hazards: hazards_sql,
    audits: audits_sql,
}
SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in _SQL_MODULE_BY_QUERY_MODULE.items()
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
} | {
    outages.outage_panel_csv_export: outages_sql.OUTAGE_DAILY_PANEL,
    analysis.outage_report_pack: analysis_sql.HEADLINE_FIGURES,
}

# Together, these queries cover every operator that must handle empty input.
_EMPTY_INPUT_QUERIES = [
    analysis.outage_report_pack,
    analysis.outage_class_balance,
    analysis.outage_day_summary,
    analysis.outage_duration_histogram,
    analysis.outage_duration_stats,
    audits.ingest_funnel,
    audits.output_column_profile,
    audits.source_file_sync,
    hazards.storm_outage_response,
    outages.outage_panel_csv_export,
    stations.centroid_distance_stats,
    stations.mapping_agreement,
    storms.storm_fanout_audit,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_generated_data(spark, generated_dir, query):
    assert_same_rows(
        query(spark, generated_dir), run_sql(generated_dir, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, query):
    expected = run_sql(odd_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize("query", _EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_input(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, SQL_BY_QUERY[query]))
