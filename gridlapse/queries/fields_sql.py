"""DuckDB expression builders for parsing and cleaning fields, shared by the `_sql` modules."""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMBER = _DECIMAL + "([eE][+-]?[0-9]+)?"


def zero_pad(expr: str, width: int = 5) -> str:
    """Return SQL that left-pads a string with zeros to at least `width` characters."""
    return f"(repeat('0', greatest({width} - length({expr}), 0)) || {expr})"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string (no exponent) as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *{_DECIMAL} *') THEN ({expr})::DOUBLE END"


def count(expr: str) -> str:
    """Return SQL that parses a numeric string and truncates it to a bigint, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *{_NUMBER} *')
        THEN try_cast(trunc(try_cast({expr} AS DOUBLE)) AS BIGINT) END"""


def parse_dollars(expr: str) -> str:
    """Return SQL that parses a dollar amount with an optional K/M/B suffix, defaulting to 0."""
    amount_expr = f"""try_cast(rtrim({expr}, 'KMB ') AS DOUBLE) * CASE right(rtrim({expr}, ' '), 1)
        WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e0 END"""
    return f"""CASE WHEN regexp_full_match({expr}, ' *{_NUMBER}[KMB]? *') AND isfinite({amount_expr})
        THEN {amount_expr} ELSE 0e0 END"""


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"
