"""Explicit schemas for the inputs and the tables exchanged as CSV. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

INPUTS: Mapping[str, ColumnTypes] = {
    "outage_readings": {
        "fips_code": "string",
        "county": "string",
        "state": "string",
        "customers_out": "string",
        "run_start_time": "timestamp_ntz",
        "file_year": "int",
    },
    "county_customers": {"county_fips": "string", "customers": "bigint"},
    "coverage_history": {
        "year": "string",
        "state": "string",
        "min_pct_covered": "double",
        "max_pct_covered": "double",
    },
    "station_catalog": {"line_no": "bigint", "line": "string"},
    "weather_obs": {
        "obs_seq": "bigint",
        "station_id": "string",
        "date": "string",
        "element": "string",
        "value": "double",
        "m_flag": "string",
        "q_flag": "string",
        "s_flag": "string",
        "obs_time": "string",
        "file_year": "int",
    },
    "county_centroids": {
        "fips_code": "string",
        "name": "string",
        "lat": "double",
        "lng": "double",
    },
    "county_polygons": {
        "fips_code": "string",
        "county_name": "string",
        "rings": "array<array<struct<lon:double,lat:double>>>",
    },
    "storm_events": {
        "event_id": "bigint",
        "state": "string",
        "state_fips": "string",
        "cz_type": "string",
        "cz_fips": "string",
        "begin_date_time": "string",
        "event_type": "string",
        "magnitude": "double",
        "damage_property": "string",
        "damage_crops": "string",
        "injuries_direct": "string",
        "deaths_direct": "string",
        "event_narrative": "string",
        "source_file": "string",
    },
    "zone_crosswalk": {
        "state": "string",
        "zone": "string",
        "cwa": "string",
        "name": "string",
        "state_zone": "string",
        "county": "string",
        "fips": "string",
        "time_zone": "string",
        "fe_area": "string",
        "lat": "double",
        "lon": "double",
    },
    "file_manifest": {"name": "string", "size": "bigint", "download_url": "string"},
    "landed_files": {"name": "string", "size": "bigint"},
}

OUTAGE_PANEL: ColumnTypes = {
    "fips_code": "string",
    "county": "string",
    "date": "date",
    "max_customers_out": "bigint",
    "sum_customers_out": "bigint",
    "outage_intervals": "bigint",
    "outage_hours": "double",
    "outage_flag": "int",
    "total_customers": "bigint",
    "year": "int",
    "coverage_min": "double",
    "coverage_max": "double",
    "coverage_available": "int",
    "growth_factor": "double",
    "total_customers_adj": "double",
    "outage_pct": "double",
    "month": "int",
    "day_of_week": "int",
    "day_of_year": "int",
}

STATION_MAPPING: ColumnTypes = {
    "station_id": "string",
    "lat": "double",
    "lon": "double",
    "fips_code": "string",
    "county_name": "string",
}

# Provenance columns are added at read time; the raw files do not contain them.
_PROVENANCE_COLUMNS = ("obs_seq", "file_year", "source_file")


def raw_file_schema(table_name: str) -> ColumnTypes:
    """Return an input table's schema without the provenance columns."""
    return {
        name: dtype
        for name, dtype in INPUTS[table_name].items()
        if name not in _PROVENANCE_COLUMNS
    }


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
