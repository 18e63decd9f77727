"""DuckDB SQL for the ingestion and data quality audits."""

from gridlapse.queries.fields_sql import count
from gridlapse.queries.outages_sql import (
    COUNTED_READINGS,
    COVERAGE_BY_YEAR,
    CUSTOMER_COUNTS,
    OUTAGE_DAILY_PANEL,
    OUTAGE_DAILY_ROLLUP,
)
from gridlapse.queries.stations_sql import PERIODS, STATION_COUNTY_MAP
from gridlapse.queries.storms_sql import FILED_REPORTS, STORM_COUNTY_DAILY
from gridlapse.queries.weather_sql import KEPT_OBSERVATIONS, WEATHER_COUNTY_DAILY

PROCESSED_TABLES = {
    "outage_daily_panel": OUTAGE_DAILY_PANEL,
    "station_county_map": STATION_COUNTY_MAP,
    "weather_county_daily": WEATHER_COUNTY_DAILY,
    "storm_county_daily": STORM_COUNTY_DAILY,
}

SOURCE_FILE_SYNC = """
SELECT name, download_url, m.size AS listed_size, l.size AS landed_size,
       CASE WHEN m.size IS NULL THEN 'missing_upstream' WHEN m.size = l.size THEN 'current'
            ELSE 'pending' END AS status,
       m.size / 1048576 AS size_mib, coalesce(sum(m.size) OVER (), 0) / 1048576 AS total_mib
FROM (
    SELECT 'eaglei_outages_' || range || '.csv' AS name FROM range(2014, 2023)
    UNION ALL SELECT unnest(['MCC.csv', 'coverage_history.csv', 'DQI.csv']))
LEFT JOIN file_manifest m USING (name)
LEFT JOIN landed_files l USING (name)
"""

INGEST_FUNNEL = f"""
WITH tallies AS (
    SELECT 'outage' AS source, file_year, count(*) AS seen,
           count(*) FILTER (state = 'Texas') AS kept
    FROM outage_readings GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weather' AS source, file_year, count(*) AS seen FROM weather_obs GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weather' AS source, file_year, count(*) AS kept FROM ({KEPT_OBSERVATIONS}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'storm' AS source, file_year, cz_type, count(*) AS seen,
           count(*) FILTER (state = 'TEXAS') AS kept
    FROM ({FILED_REPORTS}) GROUP BY ALL
)
SELECT k.source, period, coalesce(sum(seen), 0)::BIGINT AS rows_read,
       coalesce(sum(kept), 0)::BIGINT AS rows_kept,
       CASE WHEN k.source = 'storm' THEN coalesce(sum(kept) FILTER (cz_type = 'C'), 0) END::BIGINT
           AS county_events,
       CASE WHEN k.source = 'storm' THEN coalesce(sum(kept) FILTER (cz_type = 'Z'), 0) END::BIGINT
           AS zone_events
FROM (SELECT period, unnest(['outage', 'weather', 'storm']) AS source FROM ({PERIODS})) k
LEFT JOIN tallies t ON t.source = k.source AND file_year BETWEEN 2014 AND 2023
                   AND period IN (file_year::VARCHAR, 'all')
GROUP BY k.source, period
"""

READING_QUALITY_AUDIT = f"""
SELECT file_year, count(*) AS readings,
       count(*) FILTER (
           fips_code IS NULL OR county IS NULL OR state IS NULL OR run_start_time IS NULL
       ) AS null_key_rows,
       count(*) - count({count("customers_out")}) AS unreadable_counts,
       count(*) FILTER (run_start_time <> time_bucket(INTERVAL 15 MINUTE, run_start_time))
           AS off_grid_rows,
       count(*) FILTER (year(run_start_time) <> file_year) AS other_year_rows,
       count(*) FILTER (nth_copy > 1) AS exact_repeats,
       count(*) FILTER (nth_of_key > 1 AND fips_code IS NOT NULL AND run_start_time IS NOT NULL)
           AS repeated_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_year, fips_code, run_start_time) AS nth_of_key,
           row_number() OVER (
               PARTITION BY file_year, fips_code, run_start_time, county, state, customers_out
           ) AS nth_copy
    FROM outage_readings)
GROUP BY file_year
"""

FEED_SILENCES = f"""
SELECT min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
FROM (
    SELECT date, date - (row_number() OVER (ORDER BY date))::INT AS run
    FROM (SELECT range::DATE AS date FROM range(DATE '2014-01-01', '2024-01-01', INTERVAL 1 DAY))
    ANTI JOIN ({COUNTED_READINGS}) USING (date))
GROUP BY run
"""

COVERAGE_YEAR_AUDIT = f"""
SELECT year, postal IS NOT NULL AS listed, coverage_min, coverage_max,
       (coverage_min IS NOT NULL)::INT AS coverage_available
FROM (SELECT range::INT AS year FROM range(2014, 2024))
LEFT JOIN (SELECT * FROM ({COVERAGE_BY_YEAR}) WHERE postal = 'TX') USING (year)
"""

CUSTOMER_MATCH_RATE = f"""
SELECT count(*) AS panel_rows, count(total_customers) AS matched_rows,
       100 * matched_rows / nullif(panel_rows, 0) AS matched_pct,
       count(DISTINCT fips_code) FILTER (total_customers IS NULL) AS unmatched_counties
FROM ({OUTAGE_DAILY_PANEL})
"""

COUNTY_SOURCE_GAPS = f"""
SELECT fips_code, coalesce(spellings, 0) AS spellings, coalesce(reading_days, 0) AS reading_days,
       coalesce(stations, 0) AS stations, coalesce(weather_days, 0) AS weather_days,
       coalesce(storm_days, 0) AS storm_days, total_customers
FROM (
    SELECT fips_code, count(DISTINCT county) AS spellings, count(DISTINCT date) AS reading_days
    FROM ({OUTAGE_DAILY_ROLLUP}) GROUP BY 1)
FULL JOIN (SELECT fips_code, count(*) AS stations FROM ({STATION_COUNTY_MAP}) GROUP BY 1)
    USING (fips_code)
FULL JOIN (SELECT fips_code, count(*) AS storm_days FROM ({STORM_COUNTY_DAILY}) GROUP BY 1)
    USING (fips_code)
LEFT JOIN (SELECT fips_code, count(*) AS weather_days FROM ({WEATHER_COUNTY_DAILY}) GROUP BY 1)
    USING (fips_code)
LEFT JOIN ({CUSTOMER_COUNTS}) USING (fips_code)
"""


def _column_profile_sql(name: str, table: str) -> str:
    return f"""
SELECT '{name}' AS table_name, column_name, position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
       row_count, non_null
FROM (SELECT *, row_number() OVER ()::INT AS position FROM (DESCRIBE {table}))
JOIN (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({table}))
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null
) USING (column_name)
"""


OUTPUT_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*table) for table in PROCESSED_TABLES.items()
)


def _table_summary_sql(name: str, table: str) -> str:
    date_expr = "NULL::DATE" if table == STATION_COUNTY_MAP else "date"
    return f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
       count(DISTINCT fips_code) AS counties, min({date_expr}) AS first_date, max({date_expr}) AS last_date
FROM ({table})
"""


PROCESSED_TABLE_SUMMARY = " UNION ALL ".join(
    _table_summary_sql(*table) for table in PROCESSED_TABLES.items()
)
