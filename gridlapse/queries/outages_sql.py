"""DuckDB SQL for the outage tables."""

from gridlapse.queries.fields_sql import count, zero_pad, nan_to_null

CLEAN_READINGS = f"""
SELECT state, {zero_pad("fips_code")} AS fips_code, county, run_start_time, file_year,
       run_start_time::DATE AS date, coalesce({count("customers_out")}, 0) AS customers_out,
       time_bucket(INTERVAL 15 MINUTE, run_start_time) AS slot
FROM outage_readings
WHERE fips_code IS NOT NULL AND run_start_time IS NOT NULL
"""

COUNTED_READINGS = f"""
SELECT * FROM ({CLEAN_READINGS})
WHERE state = 'Texas' AND file_year BETWEEN 2014 AND 2023 AND county IS NOT NULL
"""

_DAILY_MEASURES = """
max(customers_out) AS max_customers_out, sum(customers_out)::BIGINT AS sum_customers_out,
count(*) AS outage_intervals, count(*) * 0.25::DOUBLE AS outage_hours
"""

OUTAGE_DAILY_ROLLUP = f"""
SELECT fips_code, county, date, {_DAILY_MEASURES} FROM ({COUNTED_READINGS}) GROUP BY ALL
"""

CUSTOMER_COUNTS = f"""
SELECT {zero_pad("county_fips")} AS fips_code, max(customers) AS total_customers
FROM county_customers GROUP BY 1
"""

COVERAGE_BY_YEAR = rf"""
SELECT state AS postal,
       CASE WHEN regexp_full_match(h.year, '\d{{4}}') THEN h.year::INT
            WHEN regexp_full_match(h.year, '\d{{4}}-\d\d-\d\d')
                THEN year(try_strptime(h.year, '%Y-%m-%d'))
            WHEN regexp_full_match(h.year, '\d\d?/\d\d?/\d{{4}}')
                THEN year(try_strptime(h.year, '%m/%d/%Y'))
            WHEN regexp_full_match(h.year, '\d\d?/\d\d?/\d\d')
                THEN 2000 + year(try_strptime(h.year, '%m/%d/%y')) % 100
       END::INT AS year,
       {nan_to_null("min_pct_covered")} AS coverage_min,
       {nan_to_null("max_pct_covered")} AS coverage_max
FROM coverage_history h
"""


def _panel(states: str, end_year: int) -> str:
    return f"""
WITH states(state, postal) AS (VALUES {states}),
counted AS (
    SELECT * FROM ({CLEAN_READINGS}) JOIN states USING (state)
    WHERE file_year BETWEEN 2014 AND {end_year} AND county IS NOT NULL
),
daily AS (SELECT state, fips_code, date, {_DAILY_MEASURES} FROM counted GROUP BY ALL),
grid AS (
    SELECT *, year(date)::INT AS year FROM (
        SELECT *, unnest(generate_series(
            DATE '2014-01-01', DATE '{end_year}-12-31', INTERVAL 1 DAY))::DATE AS date
        FROM (SELECT DISTINCT state, postal, fips_code, county FROM counted))
),
filled AS (
    SELECT state, fips_code, county, date,
           coalesce(max_customers_out, 0) AS max_customers_out,
           coalesce(sum_customers_out, 0) AS sum_customers_out,
           coalesce(outage_intervals, 0) AS outage_intervals,
           coalesce(outage_hours, 0) AS outage_hours,
           coalesce(max_customers_out > 0, false)::INT AS outage_flag,
           total_customers, year, coverage_min, coverage_max,
           (coverage_min IS NOT NULL)::INT AS coverage_available,
           coalesce(CASE WHEN state = 'Texas' THEN
               [0.89, 0.90, 0.92, 0.93, 0.95, 0.97, 0.98, 0.99, 1.00, 1.02][year - 2013]
           END, 1)::DOUBLE AS growth_factor
    FROM grid
    LEFT JOIN daily USING (state, fips_code, date)
    LEFT JOIN ({CUSTOMER_COUNTS}) USING (fips_code)
    LEFT JOIN ({COVERAGE_BY_YEAR}) USING (postal, year)
)
SELECT *, round_even(total_customers * growth_factor, 0) AS total_customers_adj,
       CASE WHEN total_customers_adj > 0 THEN max_customers_out / total_customers_adj
            ELSE 0 END AS outage_pct,
       month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
       dayofyear(date)::INT AS day_of_year
FROM filled
"""


_TEXAS = "('Texas', 'TX')"
_NEIGHBORS = (
    "('Oklahoma', 'OK'), ('New Mexico', 'NM'), ('Arkansas', 'AR'), ('Louisiana', 'LA')"
)

OUTAGE_DAILY_PANEL = f"SELECT * EXCLUDE (state) FROM ({_panel(_TEXAS, 2023)})"

MULTI_STATE_OUTAGE_PANEL = _panel(f"{_TEXAS}, {_NEIGHBORS}", 2024)

COUNTY_DAYS = f"SELECT DISTINCT * EXCLUDE (county) FROM ({OUTAGE_DAILY_PANEL})"

_LEVELS = f"""
SELECT fips_code, slot, max(customers_out) AS level FROM ({COUNTED_READINGS})
GROUP BY ALL HAVING level > 0
"""

OUTAGE_DAILY_DEDUPLICATED = f"""
SELECT fips_code, slot::DATE AS date, max(level) AS peak_customers_out, count(*) / 4 AS hours,
       sum(level) / 4 AS customer_hours
FROM ({_LEVELS}) GROUP BY ALL
"""

OUTAGE_EPISODES = f"""
WITH levels AS ({_LEVELS}),
runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY fips_code ORDER BY slot) * INTERVAL 15 MINUTE
        AS run
    FROM levels
)
SELECT fips_code, min(slot) AS start_time, max(slot) + INTERVAL 15 MINUTE AS end_time,
       count(*) / 4 AS hours, max(level) AS peak_customers_out,
       first(slot ORDER BY level DESC, slot) AS peak_time, sum(level) / 4 AS customer_hours
FROM runs GROUP BY fips_code, run
"""

OUTAGE_RESTORATION_TIMES = f"""
SELECT e.fips_code, start_time, end_time, peak_customers_out, peak_time,
       epoch(coalesce(min(slot) FILTER (level <= peak_customers_out // 2), end_time) - peak_time)
           / 3600 AS hours_to_50_pct,
       epoch(coalesce(min(slot) FILTER (level <= peak_customers_out // 10), end_time) - peak_time)
           / 3600 AS hours_to_90_pct
FROM ({OUTAGE_EPISODES}) e
LEFT JOIN ({_LEVELS}) l ON l.fips_code = e.fips_code AND slot > peak_time AND slot < end_time
GROUP BY 1, 2, 3, 4, 5
"""

COUNTY_OUTAGE_COUPLING = f"""
WITH levels AS (
    SELECT fips_code, slot, level::DOUBLE AS level, count(*) OVER county AS slots,
           sum(level) OVER county / 350592 AS mean,
           sqrt(sum(pow(level, 2)) OVER county / 350592 - mean * mean) AS deviation
    FROM ({_LEVELS}) WHERE year(slot) BETWEEN 2014 AND 2023
    WINDOW county AS (PARTITION BY fips_code)
)
SELECT a.fips_code AS fips_a, b.fips_code AS fips_b, count(*) / 4 AS shared_hours,
       count(*) / (max(a.slots + b.slots) - count(*)) AS overlap,
       (sum(a.level * b.level) / 350592 - max(a.mean * b.mean)) / max(a.deviation * b.deviation)
           AS correlation
FROM levels a JOIN levels b ON a.slot = b.slot AND a.fips_code < b.fips_code GROUP BY 1, 2
"""

COVERAGE_SCALED_OUTAGES = f"""
SELECT year, coalesce(hours, 0) AS customer_hours, coverage_min, coverage_max,
       CASE WHEN coverage_max > 0 AND isfinite(coverage_max) THEN customer_hours / coverage_max END
           AS scaled_hours_low,
       CASE WHEN coverage_min > 0 AND isfinite(coverage_min) THEN customer_hours / coverage_min END
           AS scaled_hours_high
FROM (SELECT range::INT AS year FROM range(2014, 2024))
LEFT JOIN (
    SELECT year(date)::INT AS year, sum(customers_out) / 4 AS hours
    FROM ({COUNTED_READINGS}) GROUP BY 1) USING (year)
LEFT JOIN (SELECT * FROM ({COVERAGE_BY_YEAR}) WHERE postal = 'TX') USING (year)
"""

STATE_CONCURRENT_PEAKS = f"""
WITH levels AS (
    SELECT upper(trim(r.state, ' ')) AS state, fips_code, slot,
           greatest(max(customers_out), 0) AS level
    FROM ({CLEAN_READINGS}) r WHERE r.state IS NOT NULL GROUP BY 1, 2, 3
),
totals AS (
    SELECT state, slot, sum(level)::BIGINT AS total, count(*) FILTER (level > 0) AS counties
    FROM levels GROUP BY ALL
)
SELECT state, slot::DATE AS date, total AS peak_customers_out, slot AS peak_time,
       counties AS counties_out
FROM totals
QUALIFY row_number() OVER (PARTITION BY state, slot::DATE ORDER BY total DESC, slot) = 1
"""

SIGNIFICANT_OUTAGE_STREAKS = f"""
SELECT fips_code, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       max(max_customers_out) AS peak_customers_out, max(outage_pct) AS peak_outage_pct
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY fips_code ORDER BY date))::INT AS run
    FROM ({COUNTY_DAYS}) WHERE outage_pct > 0.05)
GROUP BY fips_code, run
"""

OUTAGE_ROLLING_TRENDS = f"""
SELECT fips_code, date, max_customers_out,
       lag(max_customers_out) OVER days AS previous_peak,
       avg(max_customers_out) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_peak_7d,
       coalesce(sum(outage_flag) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::INT
           AS outage_days_30d,
       (date - max(CASE WHEN outage_pct > 0.05 THEN date END)
           OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT
           AS days_since_significant
FROM ({COUNTY_DAYS})
WINDOW days AS (PARTITION BY fips_code ORDER BY date)
"""

COUNTY_RELIABILITY_INDICES = f"""
WITH yearly AS (
    SELECT fips_code, year, sum(sum_customers_out) / 4 AS customer_hours,
           CASE WHEN total_customers_adj > 0 THEN customer_hours / total_customers_adj END
               AS hours_per_customer
    FROM ({COUNTY_DAYS}) GROUP BY fips_code, year, total_customers_adj
)
SELECT *,
       CASE WHEN hours_per_customer IS NOT NULL THEN 1 + (
           SELECT count(*) FROM yearly other
           WHERE other.year = own.year AND other.hours_per_customer > own.hours_per_customer
       ) END::INT AS year_rank,
       customer_hours - lag(customer_hours) OVER (PARTITION BY fips_code ORDER BY year)
           AS customer_hours_change
FROM yearly own
"""

MAJOR_EVENT_DAYS = f"""
SELECT *, exp(avg(ln(minutes_per_customer)) OVER ()
              + 2.5 * stddev(ln(minutes_per_customer)) OVER ()) AS threshold
FROM (
    SELECT date, count(*) FILTER (outage_pct > 0.05) AS significant_counties,
           15 * sum(sum_customers_out) / sum(total_customers_adj) AS minutes_per_customer
    FROM ({COUNTY_DAYS}) WHERE total_customers_adj > 0
    GROUP BY date HAVING minutes_per_customer > 0)
QUALIFY minutes_per_customer > threshold
"""
