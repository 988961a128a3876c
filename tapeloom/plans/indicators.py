"""Jobs that compute technical indicators and stock screens over each company's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeloom.functions.prices import finite_or_null, is_finite
from tapeloom.functions.symbols import is_known_company
from tapeloom.operators import closes, indicators
from tapeloom.operators.rolling import BAND_COLUMNS, DEFAULT_BAND_CONFIG, BandConfig
from tapeloom.operators.smoothing import compute_macd
from tapeloom.sources.dataset import read_table


def bollinger_bands(
    spark: SparkSession, data_dir: str, band_config: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Compute the moving average, rolling standard deviation and Bollinger bands for each daily close."""
    bars = read_table(spark, data_dir, "daystocks").filter(is_known_company(col("cid")))
    return _compute_band_series(
        bars.select("cid", "date", finite_or_null(col("close")).alias("close")),
        "close",
        band_config,
    )


def tick_bands(
    spark: SparkSession, data_dir: str, band_config: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Compute the moving average, rolling standard deviation and Bollinger bands over each company's ticks."""
    ticks = read_table(spark, data_dir, "stocks").select("cid", "date", "value")
    return _compute_band_series(
        ticks.filter(is_known_company(col("cid")) & is_finite(col("value"))),
        "value",
        band_config,
    )


def band_breakouts(
    spark: SparkSession, data_dir: str, band_config: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Find runs of consecutive closes outside the Bollinger bands."""
    return indicators.find_breakouts(_read_daily_closes(spark, data_dir), band_config)


def band_backtest(
    spark: SparkSession, data_dir: str, band_config: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Backtest a strategy that buys below the lower Bollinger band and sells above the upper band."""
    return indicators.backtest_band_strategy(
        _read_daily_closes(spark, data_dir), band_config
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 10-period and 20-period moving averages of the close cross."""
    return indicators.find_crossovers(_read_daily_closes(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages, MACD and signal line from daily closes."""
    return compute_macd(_read_daily_closes(spark, data_dir))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, rolling volatility and cumulative growth for each close."""
    return closes.compute_return_metrics(_read_daily_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown and its recovery date."""
    return closes.compute_max_drawdowns(_read_daily_closes(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all companies to one trading calendar by forward-filling missing closes."""
    bars = read_table(spark, data_dir, "daystocks")
    return closes.forward_fill_closes(
        closes.get_daily_closes(bars), closes.build_trading_calendar(bars)
    )


def _read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.get_daily_closes(read_table(spark, data_dir, "daystocks"))


def _compute_band_series(
    df: DataFrame, value: str, band_config: BandConfig
) -> DataFrame:
    bands_df = indicators.with_bands(df, ["cid"], ["date", value], value, band_config)
    return bands_df.select("cid", "position", "date", value, "deviation", *BAND_COLUMNS)
