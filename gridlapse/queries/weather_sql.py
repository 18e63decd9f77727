"""DuckDB SQL queries for the weather tables."""

from gridlapse.queries.stations_sql import STATION_COUNTY_MAP

KEPT_OBSERVATIONS = f"""
SELECT o.*, fips_code,
       CASE WHEN regexp_full_match(o.date, '[0-9]{{8}}') AND o.date >= '0001'
            THEN try_strptime(o.date, '%Y%m%d')::DATE END AS day
FROM weather_obs o JOIN ({STATION_COUNTY_MAP}) USING (station_id)
WHERE file_year BETWEEN 2014 AND 2023 AND coalesce(q_flag, '') = ''
  AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND')
"""

WEATHER_STATION_DAILY = f"""
SELECT station_id, day AS date, fips_code,
       max(value) FILTER (element = 'TMAX') / 10 AS tmax,
       max(value) FILTER (element = 'TMIN') / 10 AS tmin,
       max(value) FILTER (element = 'PRCP') / 10 AS prcp,
       max(value) FILTER (element = 'SNOW') AS snow,
       max(value) FILTER (element = 'SNWD') AS snwd,
       max(value) FILTER (element = 'AWND') / 10 AS awnd
FROM (
    SELECT * FROM ({KEPT_OBSERVATIONS}) WHERE day IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY station_id, day, element ORDER BY obs_seq) = 1)
GROUP BY station_id, day, fips_code
"""

WEATHER_COUNTY_DAILY = f"""
SELECT fips_code, date, count(DISTINCT station_id) AS station_count,
       avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp,
       avg(snow) AS snow, avg(snwd) AS snwd, avg(awnd) AS awnd
FROM ({WEATHER_STATION_DAILY}) GROUP BY ALL
"""

WEATHER_BY_ELEMENT = f"""
SELECT fips_code, date, station_count,
       unnest(['tmax', 'tmin', 'prcp', 'snow', 'snwd', 'awnd']) AS element,
       unnest([tmax, tmin, prcp, snow, snwd, awnd]) AS value
FROM ({WEATHER_COUNTY_DAILY})
"""

WEATHER_ELEMENT_COMPLETENESS = f"""
SELECT element, count(date) AS county_days, count(value) AS filled_days,
       100 * filled_days / nullif(county_days, 0) AS filled_pct,
       avg(station_count) AS mean_stations
FROM (SELECT unnest(['tmax', 'tmin', 'prcp', 'snow', 'snwd', 'awnd']) AS element)
LEFT JOIN ({WEATHER_BY_ELEMENT}) USING (element)
GROUP BY element
"""

WEATHER_DATES_SET_ASIDE = f"""
SELECT fips_code, date AS date_text, count(*) AS observations
FROM ({KEPT_OBSERVATIONS}) WHERE day IS NULL AND NOT isnan(value) GROUP BY ALL
"""

STATION_BIAS_AUDIT = f"""
WITH measured AS (
    SELECT * FROM (
        SELECT station_id, fips_code, date,
               unnest(['tmax', 'tmin', 'prcp', 'snow', 'snwd', 'awnd']) AS element,
               unnest([tmax, tmin, prcp, snow, snwd, awnd]) AS value
        FROM ({WEATHER_STATION_DAILY}))
    WHERE isfinite(value)
),
deviations AS (
    SELECT own.station_id, own.element, own.fips_code, own.value - median(peer.value) AS deviation
    FROM measured own LEFT JOIN measured peer
      ON peer.fips_code = own.fips_code AND peer.date = own.date AND peer.element = own.element
     AND peer.station_id <> own.station_id
    GROUP BY 1, 2, 3, own.date, own.value
)
SELECT station_id, element, fips_code, count(*) AS days, count(deviation) AS compared_days,
       avg(deviation) AS bias, avg(abs(deviation)) AS mean_abs_deviation,
       max(abs(deviation)) AS max_abs_deviation
FROM deviations GROUP BY ALL
"""
