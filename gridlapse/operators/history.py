"""County-day time series: streaks, rolling metrics, yearly reliability and major events.

The input panel has one row per FIPS code and date. A county's window partition therefore holds
one row per calendar day, regardless of the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    log,
    row_number,
    stddev,
    unix_date,
    when,
)

from gridlapse.config import POLL_HOURS, POLL_MINUTES, SIGNIFICANT_SHARE
from gridlapse.operators.panel import has_outage, is_significant
from gridlapse.runtime import materialize

TREND_COLUMNS = (
    "previous_peak",
    "mean_peak_7d",
    "outage_days_30d",
    "days_since_significant",
)


def county_date_window() -> WindowSpec:
    """Return a window partitioned by county and ordered by date."""
    return Window.partitionBy("fips_code").orderBy("date")


def significant_streaks(
    county_days: DataFrame, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return one row per county and maximal run of consecutive significant outage days."""
    return (
        county_days.where(is_significant(share))
        .withColumn(
            "quiet_days", unix_date("date") - row_number().over(county_date_window())
        )
        .groupBy("fips_code", "quiet_days")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("max_customers_out").alias("peak_customers_out"),
            F.max("outage_pct").alias("peak_outage_pct"),
        )
        .drop("quiet_days")
    )


def with_trends(county_days: DataFrame, share: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Add `TREND_COLUMNS`, using only prior days to avoid data leakage in forecasts."""
    county_window = county_date_window()
    prior_days_window = county_window.rowsBetween(Window.unboundedPreceding, -1)
    last_significant = F.max(when(is_significant(share), col("date"))).over(
        prior_days_window
    )
    # Subtracting two running sums costs one step per row; a sliding window frame would cost 30.
    outage_days = [
        count_if(has_outage()).over(
            county_window.rowsBetween(Window.unboundedPreceding, end_offset)
        )
        for end_offset in (-1, -31)
    ]
    return county_days.withColumns(
        {
            "previous_peak": lag("max_customers_out").over(county_window),
            "mean_peak_7d": avg("max_customers_out").over(
                county_window.rowsBetween(-7, -1)
            ),
            "outage_days_30d": (outage_days[0] - outage_days[1]).cast("int"),
            "days_since_significant": datediff("date", last_significant),
        }
    )


def reliability_indices(county_days: DataFrame) -> DataFrame:
    """Compute outage hours per customer by county and year, with rank and year-over-year change."""
    hours = col("customer_hours")
    customers = col("customers")
    hours_per_customer = col("hours_per_customer")
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(hours_per_customer.desc_nulls_last())
    )
    prior_year_hours = lag(hours).over(Window.partitionBy("fips_code").orderBy("year"))
    return (
        county_days.groupBy("fips_code", "year")
        .agg(
            (F.sum("sum_customers_out") * POLL_HOURS).alias("customer_hours"),
            F.max("total_customers_adj").alias("customers"),
        )
        .withColumn("hours_per_customer", when(customers > 0, hours / customers))
        .withColumn("customer_hours_change", hours - prior_year_hours)
        .select(
            "fips_code",
            "year",
            hours,
            hours_per_customer,
            when(hours_per_customer.isNotNull(), rank).alias("year_rank"),
            "customer_hours_change",
        )
    )


def major_event_days(
    county_days: DataFrame, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return days whose statewide outage minutes per customer exceed the major event threshold.

    Uses the IEEE 1366 2.5 beta method with one threshold for the whole period: 2.5 standard
    deviations above the mean of the daily logarithms. Excludes counties with no customer count.
    """
    minutes = col("minutes_per_customer")
    customer_minutes = F.sum("sum_customers_out") * POLL_MINUTES
    daily = materialize(
        county_days.where(col("total_customers_adj") > 0)
        .groupBy("date")
        .agg(
            count_if(is_significant(share)).alias("significant_counties"),
            (customer_minutes / F.sum("total_customers_adj")).alias(
                "minutes_per_customer"
            ),
        )
        .where(minutes > 0)
    )
    threshold = daily.agg(exp(avg(log(minutes)) + 2.5 * stddev(log(minutes))))
    return daily.withColumn("threshold", threshold.scalar()).where(
        minutes > col("threshold")
    )
