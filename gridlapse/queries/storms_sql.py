"""DuckDB SQL for the storm tables."""

from gridlapse.config import STORM_CATEGORIES
from gridlapse.queries.fields_sql import count, parse_dollars, zero_pad, nan_to_null

NAMED_CATEGORIES = sorted(STORM_CATEGORIES)
CATEGORIES = sorted([*STORM_CATEGORIES, "other"])

FILED_REPORTS = r"""
SELECT *, try_cast(regexp_extract(
    source_file, '^StormEvents_details-ftp_v1\.0_d(\d{4})_c.*\.csv$', 1) AS INT) AS file_year
FROM storm_events WHERE file_year BETWEEN 2014 AND 2023
"""

_TEXAS_REPORTS = rf"""
SELECT event_id, source_file,
       CASE WHEN regexp_full_match(begin_date_time, '\d\d?-[A-Za-z]{{3}}-\d\d \d\d?:\d\d?:\d\d?')
            THEN try_strptime(begin_date_time, '%d-%b-%y %H:%M:%S') END AS begin_time,
       event_type, {nan_to_null("magnitude")} AS magnitude,
       {parse_dollars("damage_property")} AS damage_property, {parse_dollars("damage_crops")} AS damage_crops,
       {parse_dollars("damage_property")} + {parse_dollars("damage_crops")} AS total_damage,
       coalesce({count("injuries_direct")}, 0) AS injuries,
       coalesce({count("deaths_direct")}, 0) AS deaths,
       cz_type, {zero_pad("state_fips", 2)} AS state_code, {zero_pad("cz_fips", 3)} AS area_code
FROM ({FILED_REPORTS}) WHERE state = 'TEXAS'
"""

STORM_EVENTS_TYPED = (
    f"SELECT * EXCLUDE (cz_type, state_code, area_code) FROM ({_TEXAS_REPORTS})"
)

_TEXAS_ZONES = f"""
SELECT {zero_pad('"zone"', 3)} AS area_code, {zero_pad("fips")} AS fips_code
FROM zone_crosswalk WHERE state = 'TX'
"""

_CATEGORY = " ".join(
    f"WHEN list_contains({list(event_types)}, event_type) THEN '{name}'"
    for name, event_types in STORM_CATEGORIES.items()
)

STORM_EVENTS_LOCATED = f"""
WITH reports AS ({_TEXAS_REPORTS})
SELECT event_id, source_file, cz_type, fips_code, begin_time, event_type,
       CASE {_CATEGORY} ELSE 'other' END AS category, magnitude, total_damage, injuries, deaths
FROM (
    SELECT *, state_code || area_code AS fips_code FROM reports WHERE cz_type = 'C'
    UNION ALL BY NAME
    SELECT * FROM reports JOIN ({_TEXAS_ZONES}) USING (area_code) WHERE cz_type = 'Z')
WHERE fips_code IS NOT NULL AND begin_time IS NOT NULL
"""

_FLAGS = ", ".join(
    f"bool_or(category = '{name}')::INT AS {name}" for name in CATEGORIES
)

STORM_COUNTY_DAILY = f"""
SELECT fips_code, begin_time::DATE AS date, {_FLAGS},
       count(event_type) AS total_events, max(magnitude) AS max_magnitude,
       sum(total_damage) AS total_damage, sum(injuries)::BIGINT AS total_injuries,
       sum(deaths)::BIGINT AS total_deaths, greatest({", ".join(NAMED_CATEGORIES)}) AS any_storm
FROM ({STORM_EVENTS_LOCATED}) GROUP BY 1, 2
"""

CATEGORY_DAYS = f"""
SELECT DISTINCT fips_code, begin_time::DATE AS date, category FROM ({STORM_EVENTS_LOCATED})
"""

STORM_CATEGORY_COVERAGE = f"""
SELECT category, count(date) AS county_days
FROM (SELECT unnest({NAMED_CATEGORIES}) AS category) LEFT JOIN ({CATEGORY_DAYS}) USING (category)
GROUP BY category
"""

STORM_DAMAGE_APPORTIONED = f"""
WITH latest AS (
    SELECT DISTINCT * FROM ({STORM_EVENTS_LOCATED})
    QUALIFY source_file = max(source_file) OVER (PARTITION BY event_id)
),
shares AS (SELECT event_id, 1 / count(DISTINCT fips_code) AS part FROM latest GROUP BY ALL)
SELECT fips_code, year(begin_time)::INT AS year, category, count(DISTINCT event_id) AS events,
       sum(total_damage * part) AS damage, sum(injuries * part) AS injuries,
       sum(deaths * part) AS deaths
FROM latest JOIN shares USING (event_id) GROUP BY 1, 2, 3
"""

STORM_FANOUT_AUDIT = f"""
WITH reports AS ({_TEXAS_REPORTS}), zones AS ({_TEXAS_ZONES}),
zoned AS (SELECT * FROM reports WHERE cz_type = 'Z')
SELECT (SELECT count(*) FROM reports WHERE cz_type = 'C') AS county_events,
       (SELECT count(*) FROM zoned) AS zone_events,
       count(*) AS expanded_rows,
       (SELECT count(*) FROM zoned) - count(DISTINCT event_id) AS unmatched,
       (SELECT count(*) FROM zoned ANTI JOIN zones USING (area_code)) AS unknown_zone_reports
FROM zoned JOIN zones USING (area_code)
"""

CROSSWALK_CARDINALITY = f"""
SELECT count(*) AS pairs, count(DISTINCT area_code) AS zones, count(DISTINCT fips_code) AS counties
FROM ({_TEXAS_ZONES})
"""
