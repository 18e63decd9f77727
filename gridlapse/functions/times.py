"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    find_in_set,
    floor,
    get,
    lit,
    lower,
    lpad,
    make_date,
    regexp_replace,
    sequence,
    split_part,
    substring,
    substring_index,
    when,
)

from gridlapse.config import POLL_MINUTES

MICROS_PER_HOUR = 3_600_000_000

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_SEASON_NAMES = ("winter", "spring", "summer", "autumn")

# Storm start times look like 15-FEB-21 06:00:00. Two-digit years 69-99 map to the 1900s.
_STORM_TIME_PATTERN = (
    r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]\z"
)
_CENTURY_PIVOT_YEAR = "69"

# Some outage files use month-first timestamps, like 1/6/2014 0:15:00 or 1/6/14 0:15.
_MONTH_FIRST_TIME_PATTERN = (
    r"\A *(\d\d?)/(\d\d?)/(\d{%d})((?: \d\d?:\d\d(?::\d\d)?)?) *\z"
)

# Using 0001-01-01 as the epoch keeps offsets non-negative, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SLOT_INTERVAL = f"INTERVAL {POLL_MINUTES} MINUTES"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from string components; null if the date is invalid."""
    return when(year != "0000", concat_ws("-", year, month, day).try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date; null if malformed or invalid."""
    parsed_date = _try_make_date(
        text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    return when(text.rlike(r"\A[0-9]{8}\z"), parsed_date)


def parse_reading_time(text: Column) -> Column:
    """Parse an ISO or month-first timestamp, reading two-digit years as 20yy; null if invalid."""
    with_century = regexp_replace(text, _MONTH_FIRST_TIME_PATTERN % 2, "$1/$2/20$3$4")
    iso = regexp_replace(with_century, _MONTH_FIRST_TIME_PATTERN % 4, "$3-$1-$2$4")
    return when(text.contains("/"), iso).otherwise(text).try_cast("timestamp_ntz")


def parse_storm_time(text: Column) -> Column:
    """A time like `15-FEB-21 06:00:00`; null for other text and for impossible times."""
    day = substring_index(text, "-", 1)
    year_and_time = substring_index(text, "-", -1)
    month_name = lower(substring(substring_index(text, "-", 2), -3, 3))
    month = find_in_set(month_name, lit(_MONTHS))
    short_year = substring(year_and_time, 1, 2)
    year = concat(
        when(short_year >= _CENTURY_PIVOT_YEAR, "19").otherwise("20"), short_year
    )
    iso = concat_ws(
        " ", concat_ws("-", year, month, day), substring_index(text, " ", -1)
    )
    return when(text.rlike(_STORM_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_year(text: Column) -> Column:
    """Extract the year from `2018`, `2018-01-01`, `1/1/2018` or `1/1/18`; null otherwise."""
    month, day, year = (split_part(text, lit("/"), lit(i)) for i in (1, 2, 3))
    return (
        when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))
        .when(
            text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.year(text.try_cast("date"))
        )
        .when(
            text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"),
            F.year(_try_make_date(lpad(year, 4, "20"), month, day)),
        )
    )


def in_years(year: Column, years: range) -> Column:
    """Build a year range filter that supports Parquet predicate pushdown and partition pruning."""
    return year.between(years[0], years[-1])


def days_of_year(year: Column) -> Column:
    """Return an array of every date in the year."""
    return sequence(make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31)))


def month_number(time_column: str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return F.year(time_column) * 12 + F.month(time_column) - 1


def season(date: Column) -> Column:
    """Return the meteorological season; winter is December to February."""
    return get(lit(list(_SEASON_NAMES)), floor(F.month(date) % 12 / 3).cast("int"))


def slot_number(time_column: str) -> Column:
    """Return the index of the polling interval that contains the timestamp."""
    return expr(f"(`{time_column}` - {_ORIGIN}) DIV {_SLOT_INTERVAL}")


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of the polling interval with index `slot`."""
    return expr(_ORIGIN) + slot * expr(_SLOT_INTERVAL)


def to_micros(time_column: str) -> Column:
    """Convert a wall-clock timestamp to microseconds since 0001-01-01."""
    return expr(f"(`{time_column}` - {_ORIGIN}) DIV {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 0001-01-01 to a timestamp; the inverse of `to_micros`."""
    return expr(_ORIGIN) + micros * expr(_MICROSECOND)
