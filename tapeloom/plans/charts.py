"""Jobs that process chart requests and prepare series for plotting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tapeloom.operators import charts
from tapeloom.operators.companies import enrich_with_company, get_listed_companies
from tapeloom.operators.facts import roll_up_bars
from tapeloom.sources.dataset import read_table, read_tables


def candlestick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars and Bollinger bands for each candlestick chart request."""
    requested_companies = _read_requested_companies(
        spark, data_dir, charts.is_candle_request()
    )
    return charts.candles(requested_companies, read_table(spark, data_dir, "daystocks"))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volumes for each candlestick chart request."""
    requested_companies = _read_requested_companies(
        spark, data_dir, charts.is_candle_request()
    )
    return charts.volumes(requested_companies, read_table(spark, data_dir, "daystocks"))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticks of the requested companies for each line chart request."""
    requested_companies = _read_requested_companies(
        spark, data_dir, ~charts.is_candle_request()
    )
    return charts.build_price_lines(
        requested_companies, read_table(spark, data_dir, "stocks")
    )


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the company names available for charting and flag the default."""
    return charts.list_company_name_options(read_table(spark, data_dir, "companies"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars into weekly and monthly bars."""
    return roll_up_bars(read_table(spark, data_dir, "daystocks"))


def thinned_price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each company's price series to at most four points per week, preserving its shape."""
    return charts.downsample_lines(read_table(spark, data_dir, "stocks"))


def enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks of listed companies, enriched with company and market attributes."""
    return enrich_with_company(
        read_table(spark, data_dir, "stocks"),
        _read_listed_companies(spark, data_dir),
        "symbol",
        "name",
        "alias",
    )


def enriched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars of listed companies, enriched with company and market attributes."""
    bars = read_table(spark, data_dir, "daystocks")
    return enrich_with_company(
        bars, _read_listed_companies(spark, data_dir), "symbol", "name", "alias"
    )


def _read_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_listed_companies(*read_tables(spark, data_dir, "companies", "markets"))


def _read_requested_companies(
    spark: SparkSession, data_dir: str, style_filter: Column
) -> DataFrame:
    requests = read_table(spark, data_dir, "chart_requests").filter(style_filter)
    return charts.resolve_requested_companies(
        requests, _read_listed_companies(spark, data_dir)
    )
