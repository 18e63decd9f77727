"""The dense county-day outage panel: every observed county on every day of the study."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    dayofyear,
    explode,
    format_string,
    isnotnull,
    lit,
    month,
    rint,
    sequence,
    weekday,
    when,
)

from gridlapse.config import SIGNIFICANT_SHARE, State
from gridlapse.functions.codes import lookup, pad_code
from gridlapse.functions.numbers import flag, nan_to_null
from gridlapse.functions.times import days_of_year, in_years, parse_year
from gridlapse.operators.outages import DAILY_MEASURES, merge_rollups
from gridlapse.runtime import get_parallelism
from gridlapse.schemas import OUTAGE_PANEL

_DAY_KEY = ["state", "fips_code", "date"]


def has_outage() -> Column:
    """True for panel rows where at least one customer was without power."""
    return col("outage_flag") == 1


def is_significant(share: float = SIGNIFICANT_SHARE) -> Column:
    """True for panel rows whose peak exceeds `share` of the county's customers."""
    return col("outage_pct") > share


def customer_counts(customers: DataFrame) -> DataFrame:
    """Return `total_customers` per padded FIPS code, taking the maximum for duplicate codes."""
    return customers.groupBy(pad_code("county_fips").alias("fips_code")).agg(
        F.max("customers").alias("total_customers")
    )


def coverage_by_year(history: DataFrame, states: Sequence[State]) -> DataFrame:
    """Return feed coverage bounds per state name and year. Duplicate keys fail the query."""
    parsed = history.select(
        lookup(col("state"), {state.postal: state.name for state in states}).alias(
            "state"
        ),
        parse_year(col("year")).alias("year"),
        nan_to_null(col("min_pct_covered")).alias("low"),
        nan_to_null(col("max_pct_covered")).alias("high"),
    ).dropna(subset=["state", "year"])
    error_message = format_string(
        "%s has %d coverage rows for %d", "state", "rows", "year"
    )
    return (
        parsed.groupBy("state", "year")
        .agg(
            count("*").alias("rows"),
            F.max("low").alias("coverage_min"),
            F.max("high").alias("coverage_max"),
        )
        .where(assert_true(col("rows") == 1, error_message).isNull())
        .drop("rows")
    )


def growth_factor(
    year: Column, growth_factors: Mapping[str, Mapping[int, float]]
) -> Column:
    """Look up the growth factor for the row's `state` and `year`, defaulting to 1.0."""
    state = col("state")
    factors = [
        when(state == name, lookup(year, by_year))
        for name, by_year in growth_factors.items()
    ]
    return coalesce(*factors, lit(1.0))


def adjusted_customers(factor: Column) -> Column:
    """Scale `total_customers` by the year's growth factor, rounding half to even."""
    return rint(col("total_customers") * factor)


def outage_fraction(customers_out: Column, adjusted_total: Column) -> Column:
    """Return the uncapped fraction of customers out, or 0 if the customer count is unknown."""
    return when(adjusted_total > 0, customers_out / adjusted_total).otherwise(0.0)


def build_panel(
    rollup: DataFrame,
    customers: DataFrame,
    coverage: DataFrame,
    years: range,
    growth_factors: Mapping[str, Mapping[int, float]],
) -> DataFrame:
    """Join a rollup keyed by state to a full date spine, zero-filling days without readings.

    `customers` and `coverage` come from `customer_counts` and `coverage_by_year`. Each county name
    variant gets its own rows with the FIPS code's combined measures; drop `county` from the rollup
    to get one row per code and day. The rollup is read twice, so materialize it first.
    """
    county_years = (
        _distinct_counties(rollup)
        .join(customers, "fips_code", "left")
        .withColumn("year", explode(sequence(lit(years[0]), lit(years[-1]))))
    )
    return _with_daily_metrics(
        _with_yearly_metrics(county_years, coverage, growth_factors)
        .withColumn("date", explode(days_of_year(col("year"))))
        .join(merge_rollups(rollup, _DAY_KEY), _DAY_KEY, "left")
        .fillna(0, subset=list(DAILY_MEASURES))
    )


def build_sparse_panel(
    rollup: DataFrame,
    customers: DataFrame,
    coverage: DataFrame,
    years: range,
    growth_factors: Mapping[str, Mapping[int, float]],
) -> DataFrame:
    """Build only the `build_panel` rows that have readings, without generating a date spine."""
    county_days = (
        merge_rollups(rollup.where(in_years(F.year("date"), years)), _DAY_KEY)
        .join(
            _distinct_counties(rollup).join(customers, "fips_code", "left"),
            ["state", "fips_code"],
        )
        .withColumn("year", F.year("date"))
    )
    return _with_daily_metrics(
        _with_yearly_metrics(county_days, coverage, growth_factors)
    )


def _distinct_counties(rollup: DataFrame) -> DataFrame:
    """Return distinct counties, repartitioned so the later explode by date runs in parallel."""
    key_columns = [
        name for name in ("state", "fips_code", "county") if name in rollup.columns
    ]
    repartitioned = rollup.select(*key_columns).repartition(
        get_parallelism(rollup.sparkSession), "fips_code"
    )
    return repartitioned.distinct()


def _with_yearly_metrics(
    df: DataFrame,
    coverage: DataFrame,
    growth_factors: Mapping[str, Mapping[int, float]],
) -> DataFrame:
    return (
        df.join(coverage, ["state", "year"], "left")
        .withColumn("growth_factor", growth_factor(col("year"), growth_factors))
        .withColumn("total_customers_adj", adjusted_customers(col("growth_factor")))
    )


def _with_daily_metrics(county_days: DataFrame) -> DataFrame:
    peak = col("max_customers_out")
    panel = county_days.withColumns(
        {
            "outage_flag": flag(peak > 0),
            "outage_pct": outage_fraction(peak, col("total_customers_adj")),
            "coverage_available": flag(isnotnull("coverage_min")),
            "month": month("date"),
            "day_of_week": weekday("date"),
            "day_of_year": dayofyear("date"),
        }
    )
    return panel.select(
        "state", *[name for name in OUTAGE_PANEL if name in panel.columns]
    )
