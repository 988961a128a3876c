"""Generic DataFrame helpers."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tapeloom.functions.times import day_of


def days_in(rows: DataFrame, time: str = "ts") -> list[date]:
    """Return the sorted distinct dates in a time column. The result is bounded by the calendar, so it is safe to collect."""
    return sorted(
        day for (day,) in rows.select(day_of(time)).dropna().distinct().collect()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
