"""DuckDB reference SQL for the outage panel reports."""

from gridlapse.queries.outages_sql import OUTAGE_DAILY_PANEL

_PANEL = f"""(
SELECT *, (outage_pct > 0.05)::INT AS significant,
       sum_customers_out / nullif(max_customers_out, 0) AS impact_ratio
FROM ({OUTAGE_DAILY_PANEL}))
"""

_OUTAGE_DAYS = f"(SELECT * FROM {_PANEL} WHERE outage_flag = 1)"

COUNTY_YEAR_OUTAGE_RATES = f"""
SELECT fips_code, county, year, sum(significant)::BIGINT AS significant_days,
       count(*) AS total_days, avg(significant) * 100 AS outage_pct_days
FROM {_PANEL} GROUP BY ALL
"""

_YEAR_COLUMNS = ", ".join(
    f"avg(significant) FILTER (year = {year}) * 100 AS y{year}"
    for year in range(2014, 2024)
)

COUNTY_YEAR_HEATMAP = f"""
SELECT fips_code, county,
       row_number() OVER (ORDER BY avg(significant) DESC, county, fips_code)::INT AS rank,
       {_YEAR_COLUMNS}
FROM {_PANEL} GROUP BY fips_code, county QUALIFY rank <= 30
"""

_FREQUENCY = """
fips_code, county, sum(significant)::BIGINT AS significant_days, count(*) AS total_days,
round_even(significant_days / total_days * 100 * 100, 0) / 100 AS outage_pct_days,
coalesce(avg(max_customers_out) FILTER (max_customers_out > 0), 0) AS avg_max_customers
"""

TOP_COUNTIES_BY_FREQUENCY = f"""
SELECT since_year, row_number() OVER (
           PARTITION BY since_year ORDER BY outage_pct_days DESC, fips_code, county)::INT AS rank,
       * EXCLUDE (since_year)
FROM (
    SELECT since_year, {_FREQUENCY}
    FROM {_PANEL} JOIN (SELECT unnest([2014, 2018]) AS since_year) ON year >= since_year
    GROUP BY since_year, fips_code, county)
QUALIFY rank <= 20
"""

TOP_SIZABLE_COUNTIES = f"""
SELECT row_number() OVER (ORDER BY outage_pct_days DESC, fips_code, county)::INT AS rank, *
FROM (
    SELECT {_FREQUENCY}, total_customers FROM {_PANEL} WHERE total_customers >= 1000
    GROUP BY fips_code, county, total_customers)
QUALIFY rank <= 20
"""

TOP_BURDEN_COUNTIES = f"""
SELECT row_number() OVER (ORDER BY sum(sum_customers_out) DESC, fips_code, county)::INT AS rank,
       fips_code, county, sum(sum_customers_out)::BIGINT AS total_customers_out,
       sum(outage_flag)::BIGINT AS outage_days
FROM {_PANEL} GROUP BY fips_code, county QUALIFY rank <= 5
"""

TOP_PEAK_DAYS = f"""
SELECT row_number() OVER (ORDER BY max_customers_out DESC, fips_code, date, county)::INT AS rank,
       fips_code, county, date, max_customers_out, outage_pct
FROM {_PANEL} QUALIFY rank <= 10
"""

COVERED_YEAR_SUMMARY = f"""
SELECT year, count(*) AS county_days, avg(outage_flag) * 100 AS pct_days_with_outage,
       coalesce(avg(outage_pct) FILTER (outage_pct > 0), 0) * 100 AS avg_outage_pct_on_outage_days,
       coalesce(median(outage_pct) FILTER (outage_pct > 0), 0) * 100
           AS median_outage_pct_on_outage_days,
       max(outage_pct) * 100 AS max_outage_pct,
       min(coverage_min) * 100 AS coverage_min, min(coverage_max) * 100 AS coverage_max
FROM {_PANEL} WHERE coverage_available = 1 GROUP BY year
"""

MONTHLY_OUTAGE_FREQUENCY = f"""
SELECT month, count(*) AS county_days, sum(outage_flag)::BIGINT AS outage_days,
       sum(significant)::BIGINT AS significant_days, avg(outage_flag) * 100 AS outage_day_pct,
       avg(significant) * 100 AS significant_day_pct
FROM {_PANEL} GROUP BY month
"""

MONTHLY_OUTAGE_SEVERITY = f"""
SELECT month, count(*) AS significant_days, median(max_customers_out) AS median_max_customers_out
FROM {_PANEL} WHERE significant = 1 GROUP BY month
"""

OUTAGE_DAYS_PER_COUNTY_YEAR = f"""
SELECT count(*) AS county_years, median(n) AS median_outage_days, avg(n) AS mean_outage_days
FROM (SELECT count(*) AS n FROM {_OUTAGE_DAYS} GROUP BY fips_code, county, year)
"""

OUTAGE_DURATION_STATS = f"""
SELECT count(*) AS outage_days, median(outage_hours) AS median_hours,
       avg(outage_hours) AS mean_hours, quantile_cont(outage_hours, 0.75) AS p75_hours,
       quantile_cont(outage_hours, 0.9) AS p90_hours, max(outage_hours) AS max_hours
FROM {_OUTAGE_DAYS}
"""


def _histogram_sql(value: str) -> str:
    return f"""
WITH observed AS (SELECT {value} AS x FROM {_OUTAGE_DAYS}),
bins AS (
    SELECT unnest(range(50))::INT AS bin, low, high FROM (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low,
               max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM observed HAVING count(*) > 0)
)
SELECT bin, low + bin * (high - low) / 50 AS bin_start,
       low + (bin + 1) * (high - low) / 50 AS bin_end, count(x) AS county_days
FROM bins LEFT JOIN observed ON bin = least(floor((x - low) * 50 / (high - low)), 49)
GROUP BY bin, low, high
"""


OUTAGE_DURATION_HISTOGRAM = _histogram_sql("outage_hours")

IMPACT_RATIO_HISTOGRAM = _histogram_sql("least(impact_ratio, 96)")

OUTAGE_DURATION_BOX_BY_YEAR = f"""
SELECT year, count(*) AS outage_days, q1, median(outage_hours) AS median, q3,
       least(min(outage_hours) FILTER (inside), q1) AS whisker_low,
       greatest(max(outage_hours) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT year, outage_hours,
           quantile_cont(outage_hours, 0.25) OVER (PARTITION BY year) AS q1,
           quantile_cont(outage_hours, 0.75) OVER (PARTITION BY year) AS q3,
           outage_hours BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM {_OUTAGE_DAYS})
GROUP BY year, q1, q3
"""

IMPACT_RATIO_STATS = f"""
SELECT count(*) AS outage_days, median(impact_ratio) AS median_ratio,
       avg(impact_ratio) AS mean_ratio, min(impact_ratio) AS min_ratio,
       max(impact_ratio) AS max_ratio
FROM {_OUTAGE_DAYS}
"""

OUTAGE_CLASS_BALANCE = f"""
SELECT measure, flag, count(date) AS county_days,
       100 * count(date) / nullif(sum(count(date)) OVER (PARTITION BY measure), 0) AS pct
FROM (
    SELECT *, unnest([0, 1]) AS flag
    FROM (SELECT unnest(['outage', 'significant', 'outage_covered']) AS measure)
) LEFT JOIN (
    SELECT date, unnest(['outage', 'significant', 'outage_covered']) AS measure,
           unnest([outage_flag, significant, if(coverage_available = 1, outage_flag, NULL)]) AS flag
    FROM {_PANEL}
) USING (measure, flag)
GROUP BY measure, flag
"""

OUTAGE_DAY_SUMMARY = f"""
SELECT unnest(['max_customers_out', 'outage_hours', 'outage_pct']) AS measure,
       unnest([median(max_customers_out), median(outage_hours), median(outage_pct) * 100])
           AS median,
       unnest([avg(max_customers_out), avg(outage_hours), avg(outage_pct) * 100]) AS mean
FROM {_OUTAGE_DAYS}
"""

HEADLINE_FIGURES = f"""
WITH panel AS {_PANEL}
SELECT count(*) AS panel_rows, count(DISTINCT fips_code) AS counties,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (outage_flag = 1) AS outage_days, avg(outage_flag) * 100 AS outage_day_pct,
       count(*) FILTER (significant = 1) AS significant_days,
       avg(significant) * 100 AS significant_day_pct, max(max_customers_out) AS largest_peak,
       (SELECT fips_code FROM panel GROUP BY fips_code, county
        ORDER BY sum(sum_customers_out) DESC, fips_code LIMIT 1) AS top_burden_fips,
       (SELECT month FROM panel GROUP BY month
        ORDER BY avg(outage_flag) DESC, month LIMIT 1) AS top_outage_month
FROM panel
"""
