"""Parse timestamps from snapshot file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
    try_make_timestamp_ntz,
    when,
)

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_PATTERN = (
    f"({'|'.join(_MONTHS)})(?:uary|ruary|ch|il|e|y|ust|t|tember|ober|ember)?"
)
_DAY_PATTERN = r"(\d\d?)(?:st|nd|rd|th)?"
_WEEKDAY_PATTERN = r"\A[ _-]*(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? +)?"

# (pattern, replacement) pairs that normalize each date format to "year month day|". The first match wins.
_DATE_LAYOUTS = (
    (r"(\d{4})[-_ ](\d\d?)[-_ ](\d\d?)(?!\d)", "$1 $2 $3|"),
    (rf"(\d{{4}})[-_ ]?{_MONTH_PATTERN}[-_ ]?(\d\d?)(?!\d)", "$1 $2 $3|"),
    (r"(\d{4})(\d\d)(\d\d)", "$1 $2 $3|"),
    (r"(0?[1-9]|1[0-2])[-_ ](\d\d?)[-_ ](\d{4})(?!\d)", "$3 $1 $2|"),
    (r"(\d\d)[-_ ](\d\d?)[-_ ](\d{4})(?!\d)", "$3 $2 $1|"),
    (rf"{_DAY_PATTERN}[-_ ]?{_MONTH_PATTERN},?[-_ ]?(\d{{4}})(?!\d)", "$3 $2 $1|"),
    (rf"{_MONTH_PATTERN}[-_ ]?{_DAY_PATTERN},?[-_ ](\d{{4}})(?!\d)", "$3 $1 $2|"),
    (rf"{_MONTH_PATTERN} +{_DAY_PATTERN} (\d\d?:.+) (\d{{4}})\z", "$4 $1 $2|$3"),
)
_TIME_PATTERN = r"(\d\d?)(?:[-:_h]?(\d\d)(?:[-:_m]?(\d\d)(?:,\d+)?s?|m)?|h)? *([ap]m)?"
_TIMEZONE_PATTERN = r"(?: *(?:z|utc|gmt|ces?t|[+-]\d\d:?\d\d))?"
_NORMALIZED_DATETIME_PATTERN = rf"\A(\d{{4}}) (\w+) (\d+)\|(?:[-_ ,t]*(?:at +)?{_TIME_PATTERN}{_TIMEZONE_PATTERN})? *\z"


def strict_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null for other formats or invalid values."""
    return when(
        text.rlike(rf"\A(?!0000){_DATETIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def has_standard_format(name_suffix: Column) -> Column:
    """Check that the text after the feed name is a space, a microsecond timestamp and an optional extension."""
    return name_suffix.rlike(rf"\A {_DATETIME_PATTERN}\.\d{{6}}(?:\.|\z)")


def lenient_time(text: Column) -> Column:
    """Parse a timestamp in any common format, returning null if it is unrecognized or invalid.

    Dates may be year-first, compact or use English month names. ``03-04-2020`` is parsed month-first,
    falling back to day-first if the month is out of range. Missing time fields default to 0. A time
    zone is accepted but ignored, since the archive stores wall-clock times.
    """
    cleaned = regexp_replace(lower(text), _WEEKDAY_PATTERN, "")
    normalized = coalesce(
        *(
            when(
                cleaned.rlike(rf"\A{pattern}"),
                regexp_replace(cleaned, rf"\A{pattern}", replacement),
            )
            for pattern, replacement in _DATE_LAYOUTS
        )
    )
    # Bind the normalized text to a lambda variable so its expression isn't duplicated for each field.
    parsed = transform(array(normalized), _parse_normalized_timestamp)[0]
    return coalesce(strict_time(text), parsed)


def _parse_normalized_timestamp(rewritten: Column) -> Column:
    year, month, day, hour, minute, second, am_pm = (
        regexp_extract(rewritten, _NORMALIZED_DATETIME_PATTERN, group)
        for group in range(1, 8)
    )
    month = coalesce(month.try_cast("int"), array_position(lit(list(_MONTHS)), month))
    year, day, hour, minute, second = (
        concat(lit("0"), digits).cast("int")
        for digits in (year, day, hour, minute, second)
    )
    pm_offset = when(am_pm == "pm", 12).otherwise(0)
    hour = when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    timestamp = try_make_timestamp_ntz(
        year, month.cast("int"), day, hour, minute, second
    )
    return when((year > 0) & (second < 60), timestamp)
