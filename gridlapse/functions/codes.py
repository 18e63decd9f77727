"""Helpers for geographic codes, which are stored as strings to preserve leading zeros."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    length,
    lit,
    lpad,
    try_element_at,
    when,
)

STATE_WIDTH = 2
LOCAL_WIDTH = 3
FIPS_WIDTH = STATE_WIDTH + LOCAL_WIDTH


def pad_code(column: str, width: int = FIPS_WIDTH) -> Column:
    """Left-pad a code with zeros. Unlike plain `lpad`, this never truncates longer codes."""
    return when(length(column) < width, lpad(column, width, "0")).otherwise(col(column))


def build_county_fips(state_column: str, county_column: str) -> Column:
    """Concatenate state and county codes into a five-digit FIPS code; null if either is null."""
    return concat(
        pad_code(state_column, STATE_WIDTH), pad_code(county_column, LOCAL_WIDTH)
    )


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small map literal; null if the key is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*[lit(x) for pair in mapping.items() for x in pair]), key
    )
