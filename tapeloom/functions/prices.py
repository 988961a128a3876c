"""Parse quote price strings such as ``41.2``, ``2 318.500`` or ``7.35(c)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

# A plain cast would also accept "nan", "inf", "64d" and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def strip_price_marker(text: Column) -> Column:
    """Return the text before any parenthesized marker, with spaces removed."""
    return replace(substring_index(text, "(", 1), lit(" "), lit(""))


def parse_float(text: Column) -> Column:
    """Parse the text as a 32-bit float, returning null if it is malformed and infinity on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float"))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Uses two simple comparisons to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def extract_price_marker(text: Column) -> Column:
    """Extract the trailing marker, if any: ``c`` (convertible or cum dividend) or ``s`` (subscription right)."""
    return when(text.endswith("(c)"), "c").when(text.endswith("(s)"), "s")
