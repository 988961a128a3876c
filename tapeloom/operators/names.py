"""Company name history and linking of symbols by shared names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, max_by, zeroifnull

from tapeloom.functions.symbols import normalize_name
from tapeloom.functions.times import day_of
from tapeloom.operators.components import find_connected_components
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.series import apply_series_window
from tapeloom.operators.skew import skew_aware_join
from tapeloom.storage.scratch import materialize


def name_periods(quotes: DataFrame) -> DataFrame:
    """Build each symbol's name history as versioned periods from ``valid_from`` up to ``valid_to`` (SCD type 2).

    Within each day, runs of the same name are first collapsed to their first row, leaving about one
    row per symbol and day. Only those rows are windowed over the symbol's full history.
    """
    name_starts = materialize(_get_daily_name_starts(quotes))
    changes = apply_series_window(
        name_starts, ["symbol"], ["ts"], _with_previous_name, lookback=1
    ).filter(_is_name_change())
    periods = apply_series_window(
        changes.select(*name_starts.columns),
        ["symbol"],
        ["ts"],
        _with_valid_to,
        lookahead=1,
    )
    return periods.select(
        "symbol",
        col("position").alias("version"),
        "name",
        col("ts").alias("valid_from"),
        "valid_to",
    )


def group_linked_symbols(*listings: DataFrame) -> DataFrame:
    """Group symbols that are transitively linked by shared names, given tables of ``symbol`` and ``name``.

    Symbols that share a name are each linked to the minimum symbol rather than pairwise, so even a
    very common name adds only one edge per symbol.
    """
    symbol_names = materialize(
        union_by_name(*(df.select("symbol", "name") for df in listings))
        .filter(col("symbol").isNotNull())
        .distinct()
        .withColumn("name", normalize_name(col("name")))
    )
    named_symbols = symbol_names.filter(col("name") != "")
    min_symbols = named_symbols.groupBy("name").agg(
        F.min("symbol").alias("first_bearer")
    )
    roots = find_connected_components(
        skew_aware_join(named_symbols, min_symbols, "name", "inner").drop("name")
    )

    members = (
        symbol_names.select("symbol")
        .distinct()
        .join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("group_symbol"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_symbol")).count()
    return skew_aware_join(members, non_root_counts, "group_symbol").select(
        "symbol", "group_symbol", (1 + zeroifnull("count")).alias("group_size")
    )


def _get_daily_name_starts(quotes: DataFrame) -> DataFrame:
    """Return ``(symbol, name, ts)`` for each symbol's first name of the day and any intraday name changes.

    On most days a symbol has a single name, so an aggregation is enough. Only quotes from days with
    multiple names are shuffled and sorted.
    """
    named_quotes = quotes.filter(col("symbol").isNotNull() & col("name").isNotNull())
    named_quotes = named_quotes.select(
        "symbol", day_of("ts").alias("day"), "ts", "seq", "name"
    )
    normalized_name = normalize_name(col("name"))
    daily_names = materialize(
        named_quotes.groupBy("symbol", "day", "name")
        .agg(F.min("ts").alias("ts"))
        .groupBy("symbol", "day")
        .agg(
            F.min(normalized_name).alias("name"),
            F.min("ts").alias("ts"),
            (F.min(normalized_name) < F.max(normalized_name)).alias("mixed"),
        )
    )
    multi_name_quotes = skew_aware_join(
        named_quotes,
        daily_names.filter("mixed").select("symbol", "day"),
        ["symbol", "day"],
        "left_semi",
    )
    names_by_ts = multi_name_quotes.groupBy("symbol", "day", "ts").agg(
        max_by(normalized_name, "seq").alias("name")
    )
    lagged_names = apply_series_window(
        names_by_ts,
        ["symbol", "day"],
        ["ts"],
        _with_previous_name,
        lookback=1,
        sized_by=named_quotes,
    )
    multi_name_starts = lagged_names.filter(_is_name_change())
    return union_by_name(daily_names.filter(~col("mixed")), multi_name_starts).select(
        "symbol", "name", "ts"
    )


def _with_previous_name(names: DataFrame, series: WindowSpec) -> DataFrame:
    return names.withColumn("previous", lag("name").over(series))


def _with_valid_to(changes: DataFrame, series: WindowSpec) -> DataFrame:
    return changes.withColumn("valid_to", lead("ts").over(series))


def _is_name_change() -> Column:
    return ~col("name").eqNullSafe(col("previous"))
