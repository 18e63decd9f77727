"""DuckDB SQL that relates outages to weather and storm events."""

from gridlapse.queries.outages_sql import (
    COUNTED_READINGS,
    COUNTY_DAYS,
    OUTAGE_DAILY_PANEL,
    OUTAGE_EPISODES,
)
from gridlapse.queries.storms_sql import (
    CATEGORIES,
    CATEGORY_DAYS,
    STORM_COUNTY_DAILY,
    STORM_EVENTS_LOCATED,
)
from gridlapse.queries.weather_sql import WEATHER_BY_ELEMENT, WEATHER_COUNTY_DAILY

_STORM_TOTALS = (
    "total_events",
    "total_damage",
    "total_injuries",
    "total_deaths",
    "any_storm",
)
_ZERO_FILLED = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in (*CATEGORIES, *_STORM_TOTALS)
)

COUNTY_DAY_FEATURES = f"""
SELECT * REPLACE ({_ZERO_FILLED})
FROM ({OUTAGE_DAILY_PANEL})
LEFT JOIN ({WEATHER_COUNTY_DAILY}) USING (fips_code, date)
LEFT JOIN ({STORM_COUNTY_DAILY}) USING (fips_code, date)
"""

STORM_CATEGORY_OUTAGE_LIFT = f"""
WITH rates AS (
    SELECT coalesce(s.category, 'none') AS category, count(*) AS county_days,
           count(*) FILTER (outage_pct > 0.05) AS significant_days,
           100 * significant_days / county_days AS significant_pct,
           avg(max_customers_out) AS mean_peak
    FROM ({COUNTY_DAYS}) LEFT JOIN ({CATEGORY_DAYS}) s USING (fips_code, date) GROUP BY 1
)
SELECT *, significant_pct / (SELECT nullif(significant_pct, 0) FROM rates WHERE category = 'none')
    AS lift
FROM rates
"""

STORMS_WITH_READINGS = f"""
SELECT s.*, run_start_time, customers_out
FROM (SELECT DISTINCT event_id, fips_code, begin_time FROM ({STORM_EVENTS_LOCATED})) s
LEFT JOIN (SELECT * FROM ({COUNTED_READINGS}) WHERE customers_out > 0) r
  ON r.fips_code = s.fips_code
 AND run_start_time >= begin_time - INTERVAL 6 HOUR
 AND run_start_time < begin_time + INTERVAL 24 HOUR
"""

STORM_OUTAGE_RESPONSE = f"""
SELECT event_id, fips_code, begin_time,
       coalesce(max(customers_out) FILTER (run_start_time < begin_time), 0) AS peak_before,
       coalesce(max(customers_out) FILTER (run_start_time >= begin_time), 0) AS peak_after,
       first(run_start_time ORDER BY customers_out DESC, run_start_time)
           FILTER (run_start_time >= begin_time) AS peak_time
FROM ({STORMS_WITH_READINGS}) GROUP BY ALL
"""

_WEATHER_DAYS = f"""
SELECT * FROM ({COUNTY_DAYS}) JOIN ({WEATHER_BY_ELEMENT}) USING (fips_code, date)
WHERE value IS NOT NULL
"""

WEATHER_OUTAGE_CORRELATION = f"""
SELECT element, coalesce(quarter, 'all') AS season, count(*) AS county_days,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT outage_pct) > 1
            THEN corr(value, outage_pct) END AS correlation
FROM (
    SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month <= 5 THEN 'spring'
                   WHEN month <= 8 THEN 'summer' ELSE 'autumn' END AS quarter
    FROM ({_WEATHER_DAYS}))
GROUP BY element, ROLLUP (quarter)
"""

OUTAGE_RATE_BY_WEATHER_BAND = f"""
SELECT element, try_cast(whole - (whole % width + width) % width AS BIGINT) AS band_start,
       count(*) AS county_days, sum(outage_flag)::BIGINT AS outage_days,
       count(*) FILTER (outage_pct > 0.05) AS significant_days,
       100 * significant_days / county_days AS significant_pct
FROM (SELECT *, try_cast(floor(round(value, 6)) AS HUGEINT) AS whole FROM ({_WEATHER_DAYS}))
JOIN (VALUES ('tmax', 5), ('tmin', 5), ('prcp', 10), ('awnd', 2)) w(element, width) USING (element)
GROUP BY 1, 2
"""

COUNTY_WEATHER_SENSITIVITY = f"""
WITH moments AS (
    SELECT fips_code, count(*) AS days, avg(prcp) AS rain, avg(awnd) AS wind,
           avg(outage_pct) AS share, stddev(prcp) AS rain_sd, stddev(awnd) AS wind_sd,
           stddev(outage_pct) AS share_sd, count(DISTINCT outage_pct) > 1 AS varies,
           if(varies, corr(prcp, outage_pct), 0) AS r_rain,
           if(varies, corr(awnd, outage_pct), 0) AS r_wind,
           CASE WHEN count(DISTINCT prcp) > 1 AND count(DISTINCT awnd) > 1
                 AND abs(corr(prcp, awnd)) <= 0.999 THEN corr(prcp, awnd) END AS r
    FROM ({COUNTY_DAYS}) JOIN ({WEATHER_COUNTY_DAILY}) USING (fips_code, date)
    WHERE prcp IS NOT NULL AND awnd IS NOT NULL GROUP BY fips_code HAVING count(*) >= 30
),
slopes AS (
    SELECT *, (r_rain - r * r_wind) / (1 - r * r) * share_sd / rain_sd AS prcp_slope,
              (r_wind - r * r_rain) / (1 - r * r) * share_sd / wind_sd AS awnd_slope
    FROM moments
)
SELECT fips_code, days, share - prcp_slope * rain - awnd_slope * wind AS intercept,
       prcp_slope, awnd_slope,
       CASE WHEN varies THEN
           (r_rain * r_rain + r_wind * r_wind - 2 * r * r_rain * r_wind) / (1 - r * r) END AS r2
FROM slopes
"""

OUTAGE_STORM_ATTRIBUTION = f"""
SELECT e.fips_code, start_time, customer_hours, count(event_id) OVER episode AS candidate_storms,
       event_id, coalesce(s.category, 'none') AS category,
       epoch(start_time - begin_time) / 3600 AS lag_hours
FROM ({OUTAGE_EPISODES}) e LEFT JOIN (
    SELECT DISTINCT event_id, fips_code, begin_time, category FROM ({STORM_EVENTS_LOCATED})
    QUALIFY source_file = max(source_file) OVER (PARTITION BY event_id)
) s ON s.fips_code = e.fips_code AND begin_time BETWEEN start_time - INTERVAL 24 HOUR AND peak_time
WINDOW episode AS (PARTITION BY e.fips_code, start_time)
QUALIFY row_number() OVER (episode ORDER BY abs(lag_hours), begin_time, event_id) = 1
"""

TEMPERATURE_SPELL_OUTAGES = f"""
WITH days AS (
    SELECT *, if(element = 'tmax', 'heat', 'cold') AS kind, round(value, 6) AS degrees,
           if(element = 'tmax', -degrees, degrees) AS mildness
    FROM ({_WEATHER_DAYS}) WHERE element IN ('tmax', 'tmin') AND isfinite(value)
),
extreme AS (
    SELECT * FROM days WINDOW county AS (PARTITION BY fips_code, kind)
    QUALIFY 10 * (rank() OVER (county ORDER BY mildness) - 1) < count(*) OVER county
)
SELECT fips_code, kind, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       arg_min(degrees, mildness) AS extreme_temp,
       (count(*) FILTER (outage_pct > 0.05))::INT AS significant_days,
       max(max_customers_out) AS peak_customers_out, sum(sum_customers_out) / 4 AS customer_hours
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY fips_code, kind ORDER BY date))::INT AS run
    FROM extreme)
GROUP BY fips_code, kind, run HAVING count(*) >= 3
"""
