"""Audit jobs that check consistency across feeds and between warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeloom.operators import audits
from tapeloom.operators.closes import find_trading_gaps, build_trading_calendar
from tapeloom.sources.dataset import read_table, read_tables


def feed_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the savings-plan feed's price differs from the other feeds' latest price."""
    return audits.count_price_conflicts(read_table(spark, data_dir, "raw_quotes"))


def cumulative_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volumes that look cumulative, which would inflate the totals in daily bars."""
    return audits.volume_accumulation(read_table(spark, data_dir, "raw_quotes"))


def corrected_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per symbol, correcting for duplicate quotes, overlapping feeds and cumulative volumes."""
    return audits.traded_volumes(read_table(spark, data_dir, "raw_quotes"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ticks and bars whose company or market is missing."""
    fact_tables = {
        name: read_table(spark, data_dir, name) for name in ("stocks", "daystocks")
    }
    return audits.count_orphan_facts(
        fact_tables, *read_tables(spark, data_dir, "companies", "markets")
    )


def reconcile_ticks_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticks with daily bars to detect partial and duplicate loads."""
    return audits.reconcile_ticks_with_bars(
        *read_tables(spark, data_dir, "stocks", "daystocks")
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days on which a company has no bar, due to trading halts or missing data."""
    bars = read_table(spark, data_dir, "daystocks")
    return find_trading_gaps(bars, build_trading_calendar(bars))
