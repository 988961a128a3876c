"""Jobs that derive prices, IDs and OHLCV bars directly from raw quotes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeloom.functions.symbols import market_id_for_symbol
from tapeloom.operators.charts import DEFAULT_ALIASES
from tapeloom.operators.companies import with_company_id
from tapeloom.operators.facts import (
    PRICE_COLUMNS,
    build_intraday_bars,
    build_named_daily_bars,
    downcast_types,
)
from tapeloom.operators.indicators import with_daily_bands
from tapeloom.operators.quotes import with_price
from tapeloom.operators.rolling import BAND_COLUMNS
from tapeloom.sources.dataset import read_table, read_tables


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote's price string as a 32-bit float, or null if it is invalid."""
    return with_price(read_table(spark, data_dir, "raw_quotes")).select("seq", "price")


def attach_company_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each quote's company ID, which is null for unknown symbols."""
    enriched = with_company_id(*read_tables(spark, data_dir, "raw_quotes", "companies"))
    return enriched.select("seq", "symbol", "cid")


def compact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast each quote's IDs and price to smaller types, listing the columns that overflow."""
    downcast = downcast_types(*read_tables(spark, data_dir, "raw_quotes", "companies"))
    return downcast.select("seq", "cid", "mid", "price", "overflowed")


def hourly_bars(
    spark: SparkSession, data_dir: str, interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build intraday OHLCV bars per symbol, with a default interval of one hour."""
    bars = build_intraday_bars(read_table(spark, data_dir, "raw_quotes"), interval)
    return bars.withColumnRenamed("start", "hour_start")


def quotes_to_candles(
    spark: SparkSession,
    data_dir: str,
    aliases: Sequence[str] = DEFAULT_ALIASES,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Build daily candles with Bollinger bands from raw quotes, without writing intermediate tables."""
    quotes, markets = read_tables(spark, data_dir, "raw_quotes", "markets")
    selected_markets = markets.filter(col("alias").isin(list(aliases))).select(
        col("id").alias("mid"), "alias"
    )
    bars = build_named_daily_bars(quotes).filter(col("date").between(start, end))
    return (
        with_daily_bands(bars, "symbol")
        .join(selected_markets, market_id_for_symbol(col("symbol")) == col("mid"))
        .select(
            "symbol", "date", "name", "alias", *PRICE_COLUMNS, "volume", *BAND_COLUMNS
        )
    )
