"""Numeric parsing for unvalidated strings, and rounding rules for reports.

Every cast is guarded by a regex: a plain Spark cast would accept `7d`, `NaN` or a tab-padded
number, and would raise on other malformed input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnan,
    lit,
    rint,
    substring_index,
    try_divide,
    when,
)

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_SCIENTIFIC = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
_LEADING_DIGIT_DECIMAL = r"[+-]?[0-9]++\.?[0-9]*+"

# Dollar amount suffixes: thousand, million, billion. Lowercase suffixes are not recognized.
_DOLLAR_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}

_ZERO_TOLERANCE = 1e-9


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    """Normalize NaN to null, because Spark orders NaN above every number."""
    return when(~isnan(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string without an exponent as a double; null for any other input."""
    return when(_matches_pattern(text, _DECIMAL), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero; null if malformed or out of range."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    double_value = text.try_cast("double")
    return when(_matches_pattern(text, _LEADING_DIGIT_DECIMAL), integer_part).when(
        _matches_pattern(text, _SCIENTIFIC) & (F.abs(double_value) < 2.0**63),
        double_value.try_cast("bigint"),
    )


def parse_count_or_zero(text: Column) -> Column:
    """Apply `parse_count`, defaulting to 0 for null or unparseable input."""
    return coalesce(parse_count(text), lit(0))


def parse_dollars(text: Column) -> Column:
    """Parse a dollar amount such as `750` or `2.50K`; null if malformed, infinite on overflow."""
    suffixes = "".join(_DOLLAR_MULTIPLIERS)
    scales = [
        when(text.contains(suffix), scale)
        for suffix, scale in _DOLLAR_MULTIPLIERS.items()
    ]
    number = btrim(text, lit(f"{suffixes} ")).try_cast("double")
    dollars = number * coalesce(*scales, lit(1.0))
    return when(_matches_pattern(text, f"{_SCIENTIFIC}[{suffixes}]?"), dollars)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def sum_as_decimal(column: str) -> Column:
    """Sum a bigint column as a decimal to avoid overflow without losing precision."""
    return F.sum(col(column).cast("decimal(28,0)"))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage; null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in double arithmetic. `bround` uses decimal and differs near ties."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def snap_to_zero(value: Column) -> Column:
    """Zero out floating-point cancellation error, whose sign depends on row order."""
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
