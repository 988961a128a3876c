"""Moving averages, Bollinger bands and the screens built on them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    product,
    struct,
    when,
)

from tapeloom.operators.closes import company_history_window
from tapeloom.operators.rolling import (
    DEFAULT_BAND_CONFIG,
    BandConfig,
    with_moving_statistics,
)
from tapeloom.operators.series import apply_series_window

# Treat averages as equal within this fraction of the slow average, to ignore floating-point noise.
_LEVEL_TOLERANCE = 1e-6


def with_bands(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    bands: BandConfig = DEFAULT_BAND_CONFIG,
) -> DataFrame:
    """Add ``position``, ``deviation`` and the three Bollinger bands to series of any length."""
    return apply_series_window(
        df,
        keys,
        order_by,
        partial(bands.add_to, value=value),
        lookback=bands.length - 1,
    )


def with_daily_bands(
    closes: DataFrame, key: str = "cid", bands: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Add ``deviation`` and the three Bollinger bands to a table with one ``close`` per key and date."""
    return bands.add_to(closes, Window.partitionBy(key).orderBy("date"), "close")


def find_breakouts(
    closes: DataFrame, bands: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Find runs of consecutive closes that are outside their Bollinger bands on the same side."""
    window = company_history_window()
    close = col("close")
    is_run_start = ~col("side").eqNullSafe(lag("side").over(window))
    return (
        _with_band_side(closes, bands)
        .withColumn("start_date", F.max(when(is_run_start, col("date"))).over(window))
        .dropna(subset="side")
        .groupBy("cid", "start_date", "side")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            when(col("side") == "above", F.max(close))
            .otherwise(F.min(close))
            .alias("extreme_close"),
        )
        .select("cid", "start_date", "end_date", "side", "n_days", "extreme_close")
    )


def backtest_band_strategy(
    closes: DataFrame, bands: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Return the trades from buying after a close below the lower band and selling after one above the upper.

    Signals execute at the next close, so a position is held if and only if the latest prior close outside the bands
    was below them, which a window function can compute. A position that is never ``sold`` exits at the last close.
    """
    window = company_history_window()
    latest_side = last("side", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    price_point = struct("date", "close")
    gross_return = col("exit.close") / col("close")
    return (
        _with_band_side(closes, bands)
        .withColumns(
            {
                "held": latest_side.eqNullSafe("below"),
                "end": F.max(price_point).over(Window.partitionBy("cid")),
            }
        )
        .withColumn("was_held", lag("held", default=False).over(window))
        .filter(col("held") != col("was_held"))
        .withColumn("sale", lead(price_point).over(window))
        .filter("held")
        .withColumn("exit", coalesce("sale", "end"))
        .select(
            "cid",
            col("date").alias("entry_date"),
            col("close").alias("entry_price"),
            col("exit.date").alias("exit_date"),
            col("exit.close").alias("exit_price"),
            col("sale").isNotNull().alias("sold"),
            (gross_return - 1).alias("trade_return"),
            product(gross_return).over(window).alias("growth"),
        )
    )


def find_crossovers(
    closes: DataFrame, fast_length: int = 10, slow_length: int = 20
) -> DataFrame:
    """Find the dates on which the fast moving average crosses the slow one."""
    window = company_history_window()
    spread = col("fast") - col("slow")
    return (
        closes.transform(
            with_moving_statistics, window, "close", fast_length, mean="fast"
        )
        .transform(with_moving_statistics, window, "close", slow_length, mean="slow")
        .filter(F.abs(spread) > _LEVEL_TOLERANCE * col("slow"))
        .withColumn("side", when(spread > 0, "up").otherwise("down"))
        .withColumn("previous_side", lag("side").over(window))
        .filter(col("side") != col("previous_side"))
        .select("cid", "date", "side", "fast", "slow")
    )


def _with_band_side(closes: DataFrame, bands: BandConfig) -> DataFrame:
    """Add ``side``: ``above`` or ``below`` if the close is strictly outside its bands, otherwise null."""
    close = col("close")
    side = when(close > col("upper_band"), "above").when(
        close < col("lower_band"), "below"
    )
    return with_daily_bands(closes, bands=bands).withColumn(
        "side", when(col("deviation") > 0, side)
    )
