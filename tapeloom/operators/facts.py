"""Fact tables: ticks and OHLCV (open, high, low, close, volume) bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from tapeloom.functions.columns import exact_sum, true_condition_names
from tapeloom.functions.prices import finite_or_null, is_finite
from tapeloom.functions.symbols import is_known_company
from tapeloom.functions.times import day_of, explode_periods, tumbling_window
from tapeloom.operators.companies import with_company_id
from tapeloom.operators.quotes import (
    first_timestamped_value,
    aggregate_last_quotes,
    last_timestamped_value,
    timestamped_value,
    with_price,
    with_raw_price,
)
from tapeloom.operators.skew import skew_aware_join

PRICE_COLUMNS = ("open", "high", "low", "close")
MAX_VOLUME = 2**63 - 1


def ticks(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Build tick table rows, one per quote with a positive volume."""
    traded_quotes = quotes.filter(col("volume") > 0).select(
        "ts", "symbol", "last_raw", "volume"
    )
    return with_price(with_company_id(traded_quotes, companies)).select(
        col("ts").alias("date"), "cid", col("price").alias("value"), "volume"
    )


def partial_bars(quotes: DataFrame, period_col: str, period_start: Column) -> DataFrame:
    """Aggregate partial bars per symbol and period, keeping the timestamps of the ``first`` and ``last`` price.

    ``period_col`` names the output column that holds ``period_start``. All quotes are included,
    regardless of volume. Partial bars from separate batches can be merged.
    """
    quotes = quotes.filter(col("symbol").isNotNull()).withColumn(
        period_col, period_start
    )
    return _summarize(quotes, ["symbol"], period_col).drop("ts", "seq")


def merge_partial_bars(
    partials: DataFrame, period_col: str, *extra_keys: str
) -> DataFrame:
    """Merge partial bars, giving the same result as aggregating all the underlying quotes at once."""
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "high": F.max,
        "low": F.min,
        "volume": F.sum,
        "n_quotes": F.sum,
    }
    grouped = partials.filter(col("symbol").isNotNull()).groupBy(
        "symbol", period_col, *extra_keys
    )
    return grouped.agg(*(func(name).alias(name) for name, func in agg_funcs.items()))


def finalize_bars(partials: DataFrame, period_col: str, *extra_keys: str) -> DataFrame:
    """Convert partial bars to OHLCV bars, keeping periods whose total volume is positive and fits in 64 bits."""
    open_close_cols = {"open": col("first.price"), "close": col("last.price")}
    return (
        partials.filter(col("volume").between(1, MAX_VOLUME))
        .withColumns({**open_close_cols, "volume": col("volume").try_cast("bigint")})
        .select("symbol", period_col, *extra_keys, *PRICE_COLUMNS, "volume", "n_quotes")
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Build one bar per symbol and traded ``date``."""
    return finalize_bars(partial_bars(quotes, "date", day_of("ts")), "date")


def build_partial_daily_bars(quotes: DataFrame, *extra_keys: str) -> DataFrame:
    """Build partial bars grouped by symbol (including null), ``date``, ``name`` and any extra keys.

    Each row keeps the ``ts`` and ``seq`` of its last quote, so names can be resolved from the same scan.
    """
    return _summarize(
        quotes.withColumn("date", day_of("ts")), ["symbol", "name", *extra_keys], "date"
    )


def build_named_daily_bars(quotes: DataFrame) -> DataFrame:
    """Build ``daily_bars`` with each symbol's latest name, dropping symbols that have none."""
    partials = build_partial_daily_bars(quotes).repartition("symbol")
    named_partials = partials.withColumn(
        "name",
        F.max(timestamped_value("name")).over(Window.partitionBy("symbol"))["name"],
    )
    return finalize_bars(
        merge_partial_bars(named_partials.dropna(subset="name"), "date", "name"),
        "date",
        "name",
    )


def build_intraday_bars(quotes: DataFrame, interval: timedelta) -> DataFrame:
    """Build one bar per symbol and traded tumbling window of length ``interval``, keyed by its ``start``."""
    return finalize_bars(
        partial_bars(quotes, "start", tumbling_window("ts", interval)["start"]), "start"
    )


def to_bar_table_rows(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Key daily bars by company id. The id is joined after aggregation, so unknown symbols keep separate bars."""
    return with_company_id(bars, companies).select(
        "date", "cid", "open", "close", "high", "low", "volume"
    )


def build_company_bars(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Build bar table rows, one per symbol and traded day."""
    return to_bar_table_rows(daily_bars(quotes), companies)


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices in stored bars with null."""
    return bars.withColumns(
        {price_col: finite_or_null(col(price_col)) for price_col in PRICE_COLUMNS}
    )


def roll_up_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up stored daily bars into longer periods, deduplicating each company's days by highest volume."""

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("date"))

    return (
        with_finite_prices(bars.filter(is_known_company(col("cid"))))
        .groupBy("cid", "date")
        .agg(F.max(struct("volume", "close", "open", "high", "low")).alias("bar"))
        .select("cid", "date", "bar.*", explode_periods("date", periods))
        .groupBy("cid", "period", "period_start")
        .agg(
            min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_days"),
        )
    )


def downcast_types(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a 16-bit ``cid``, an 8-bit ``mid`` and a 32-bit ``price`` to each quote.

    Out-of-range values become null, and their column names are listed in ``overflowed``.
    """
    company_lookup = (
        companies.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(F.min("id").alias("cid"), min_by("mid", "id").alias("mid"))
    )
    enriched = with_raw_price(skew_aware_join(quotes, company_lookup, "symbol"))
    range_checks = {
        "cid": col("cid").between(-(2**15), 2**15 - 1),
        "mid": col("mid").between(-(2**7), 2**7 - 1),
        "price": is_finite(col("price")),
    }
    target_types = {"cid": "smallint", "mid": "tinyint", "price": "float"}
    downcast_cols = {
        name: when(range_checks[name], col(name)).cast(dtype)
        for name, dtype in target_types.items()
    }
    overflowed = true_condition_names(
        {name: ~in_range for name, in_range in range_checks.items()}
    )
    return enriched.withColumns({**downcast_cols, "overflowed": overflowed})


def _summarize(quotes: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Aggregate one partial bar per group and period, with the ``ts`` and ``seq`` of its last quote."""
    return aggregate_last_quotes(
        with_price(quotes),
        keys,
        period_col,
        first_timestamped_value("price", period_col).alias("first"),
        last_timestamped_value("price", period_col).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        exact_sum("volume").alias("volume"),
        count("*").alias("n_quotes"),
    )
