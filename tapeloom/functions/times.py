"""Calendar periods and tumbling windows. All functions are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, lit, struct, trunc, window

PERIODS = ("day", "week", "month", "quarter", "year")


def day_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def date_literal(day: date) -> Column:
    """Build a date literal. ``F.lit`` fails for years before 1000, which mistyped timestamps can produce."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(date_col: str, days: Iterable[date]) -> Column:
    """Check whether the date column's value is in ``days``."""
    # A single SQL expression needs only one JVM call, even for years of dates.
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"`{date_col}` IN ({date_literals})") if date_literals else lit(False)


def period_start(time_col: str, period: str) -> Column:
    """Truncate a timestamp column to the first day of its period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return day_of(time_col) if period == "day" else trunc(day_of(time_col), period)


def explode_periods(time_col: str, periods: Sequence[str]) -> Column:
    """Return a generator expression that emits one ``(period, period_start)`` row per period type."""
    period_structs = [
        struct(
            lit(period).alias("period"),
            period_start(time_col, period).alias("period_start"),
        )
        for period in periods
    ]
    return inline(array(*period_structs))


def tumbling_window(time_col: str, duration: timedelta) -> Column:
    """Return the ``(start, end)`` of the tumbling window that contains each timestamp."""
    if duration <= timedelta(0):
        raise ValueError(f"a slot needs a positive length, not {duration}")
    return window(time_col, f"{duration // timedelta(microseconds=1)} microseconds")
