"""Build the datasets for candlestick, volume and line charts.

A *selection* is a DataFrame with one row per chart series: ``request_id``, ``cid``, the company's
``name``, ``start_date`` and ``end_date``. A single query plan serves any number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    explode,
    inline,
    min_by,
    size,
    struct,
)

from tapeloom.functions.prices import finite_or_null, is_finite
from tapeloom.functions.symbols import is_known_company
from tapeloom.functions.times import period_start
from tapeloom.operators.facts import PRICE_COLUMNS, with_finite_prices
from tapeloom.operators.indicators import with_bands
from tapeloom.operators.rolling import BAND_COLUMNS, DEFAULT_BAND_CONFIG, BandConfig
from tapeloom.operators.series import with_global_row_number, apply_series_window
from tapeloom.operators.skew import skew_aware_join
from tapeloom.storage.scratch import materialize

# The chart style value for candlesticks, and the default markets for a new chart.
CANDLE_STYLE = "Chandelier"
DEFAULT_ALIASES = ("amsterdam", "bruxelle", "paris")

_SERIES_KEYS = ["request_id", "cid"]


def is_candle_request() -> Column:
    """Return whether a request is for a candlestick chart. Any other style, or null, means a line chart."""
    return col("chart_style").eqNullSafe(CANDLE_STYLE)


def resolve_requested_companies(
    requests: DataFrame, listed_companies: DataFrame
) -> DataFrame:
    """Resolve each request's ``company_names`` and ``market_aliases`` into a selection.

    Names must match exactly, and null or empty aliases match every market. The selection is materialized
    so that its actual size determines whether it is broadcast in joins with the fact tables.
    """
    requested_names = requests.withColumn(
        "name", explode(array_distinct("company_names"))
    )
    aliases = col("market_aliases")
    return materialize(
        skew_aware_join(
            listed_companies.select("name", "cid", "alias"),
            requested_names.drop("company_names"),
            "name",
            "inner",
        )
        .filter(
            aliases.isNull()
            | (size(aliases) == 0)
            | array_contains(aliases, col("alias"))
        )
        .select(*_SERIES_KEYS, "name", "start_date", "end_date")
    )


def candles(
    selection: DataFrame, bars: DataFrame, band_config: BandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Return daily candles with bands. Bands use only bars in the date range, so they are null for the first rows."""
    requested_bars = with_finite_prices(
        _get_requested_bars(selection, bars.drop("volume"))
    )
    bars_with_bands = with_bands(
        requested_bars,
        _SERIES_KEYS,
        ["date", "close", "open", "high", "low"],
        "close",
        band_config,
    )
    return bars_with_bands.select(
        *_SERIES_KEYS, "position", "name", "date", *PRICE_COLUMNS, *BAND_COLUMNS
    )


def volumes(selection: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the daily volumes plotted below the candles."""
    requested_bars = _get_requested_bars(
        selection, bars.select("cid", "date", "volume")
    )
    return apply_series_window(requested_bars, _SERIES_KEYS, ["date", "volume"]).select(
        *_SERIES_KEYS, "position", "name", "date", "volume"
    )


def build_price_lines(selection: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return all ticks of the selected companies, numbered in time order.

    Line charts ignore the date range, so each company's ticks are read and sorted once for all requests.
    """
    points = ticks.select("cid", "date", finite_or_null(col("value")).alias("value"))
    requested_points = materialize(
        skew_aware_join(points, selection.select("cid").distinct(), "cid", "left_semi")
    )
    lines = apply_series_window(requested_points, ["cid"], ["date", "value"])
    return skew_aware_join(
        lines, selection.select(*_SERIES_KEYS, "name"), "cid", "inner"
    ).select(*_SERIES_KEYS, "position", "name", "date", "value")


def downsample_lines(ticks: DataFrame, period: str = "week") -> DataFrame:
    """Keep only the first, last, minimum and maximum point per company and period (M4 downsampling)."""
    value = col("value")
    point = struct("date", "value")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct(value, "date")),
        min_by(point, struct(-value, "date")),
    )
    return (
        ticks.filter(is_known_company(col("cid")) & is_finite(value))
        .groupBy("cid", period_start("date", period))
        .agg(array_distinct(m4_points).alias("corners"))
        .select("cid", inline("corners"))
    )


def list_company_name_options(companies: DataFrame) -> DataFrame:
    """Return the selectable company names, numbered in id order, with the first flagged as the default."""
    numbered = with_global_row_number(companies.select("id", "name"), ["id"])
    return numbered.withColumn("is_default", col("position") == 1)


def _get_requested_bars(selection: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per series and bar. The date filter applies only if both bounds are set."""
    start = col("start_date")
    end = col("end_date")
    return (
        skew_aware_join(bars, selection, "cid", "inner")
        .filter(start.isNull() | end.isNull() | col("date").between(start, end))
        .drop("start_date", "end_date")
    )
