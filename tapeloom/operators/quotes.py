"""Price parsing and basic aggregations for quotes.

A quote has ``feed``, ``ts``, ``symbol``, ``name``, ``last_raw`` and ``volume``. Its ``seq``, a
bigint, breaks ties between quotes with the same timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, shiftleft, struct, when

from tapeloom.functions.columns import evaluate_once
from tapeloom.functions.prices import (
    strip_price_marker,
    parse_float,
    finite_or_null,
    is_finite,
)
from tapeloom.functions.times import day_of

# Packs 1.5 days of seconds and 70 trillion sequence numbers into a positive 64-bit integer.
_SECOND_BITS, _SEQ_BITS = 17, 46

# SQL templates that decode each sort key into the time since the period start and ``seq``.
_WIDE_SEQ_EXPR = f"bigint(pmod({{key}} + {2**63}BD, {2**64}BD) - {2**63}BD)"
_KEY_DECODE_EXPRS = {
    "_narrow": (
        f"INTERVAL 1 SECOND * shiftright({{key}}, {_SEQ_BITS})",
        f"{{key}} & {2**_SEQ_BITS - 1}",
    ),
    "_wide": (
        f"INTERVAL 1 MICROSECOND * (({{key}} - {_WIDE_SEQ_EXPR}) div {2**64}BD)",
        _WIDE_SEQ_EXPR,
    ),
}


def with_raw_price(quotes: DataFrame) -> DataFrame:
    """Add ``price`` parsed from ``last_raw``: null if malformed, infinite on overflow."""
    stripped_df = quotes.withColumn("price", strip_price_marker(col("last_raw")))
    return stripped_df.withColumn("price", evaluate_once(parse_float(col("price"))))


def with_price(quotes: DataFrame) -> DataFrame:
    """Add ``price`` parsed from ``last_raw`` as a 32-bit float, or null if malformed or not finite."""
    return with_raw_price(quotes).withColumn("price", finite_or_null(col("price")))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``price`` and keep only the quotes where it is finite."""
    return with_raw_price(quotes).filter(is_finite(col("price")))


def timestamped_value(column: str) -> Column:
    """Return a ``(ts, seq, column)`` struct, or null if ``column`` is null.

    Aggregate it with ``min`` to get the first value, or with ``max`` to get the last.
    """
    return when(col(column).isNotNull(), struct("ts", "seq", column))


def aggregate_last_quotes(
    quotes: DataFrame, keys: Sequence[str], period: str, *extra_aggs: Column
) -> DataFrame:
    """Return the ``ts`` and ``seq`` of the last quote per group and period, using hash aggregation to avoid a sort.

    ``period`` names the column holding the start of each quote's period. ``extra_aggs`` may use
    ``first_timestamped_value`` and ``last_timestamped_value``.

    Hash aggregation requires a fixed-width sort key. Most quotes have a whole-second timestamp and a small
    ``seq``, which fit in 64 bits. Only the rest use the more expensive 38-digit decimal key. The two keys
    are aggregated separately and their results compared at the end.
    """
    elapsed = col("ts") - col(period).cast("timestamp_ntz")
    seq = col("seq")
    elapsed_seconds = elapsed.cast("bigint")
    fits_narrow_key = (
        (elapsed == elapsed_seconds.cast("interval second"))
        & elapsed_seconds.between(0, 2**_SECOND_BITS - 1)
        & seq.between(0, 2**_SEQ_BITS - 1)
    )
    wide_key = (elapsed.cast("decimal(18,6)") * 10**6).cast("decimal(18,0)") * expr(
        f"{2**64}BD"
    ) + seq
    return (
        quotes.withColumn(
            "_narrow",
            when(fits_narrow_key, shiftleft(elapsed_seconds, _SEQ_BITS) + seq),
        )
        .withColumn("_wide", when(col("_narrow").isNull(), wide_key))
        .groupBy(*keys, period)
        .agg(greatest(*_decode_key_extremes("max", period)).alias("_last"), *extra_aggs)
        .select("*", "_last.ts", "_last.seq")
        .drop("_last")
    )


def first_timestamped_value(column: str, period: str) -> Column:
    """Return the earliest ``timestamped_value`` of a fixed-width column, for use in ``aggregate_last_quotes``."""
    return least(*_decode_key_extremes("min", period, column))


def last_timestamped_value(column: str, period: str) -> Column:
    """Return the latest ``timestamped_value`` of a fixed-width column, for use in ``aggregate_last_quotes``."""
    return greatest(*_decode_key_extremes("max", period, column))


def get_daily_symbol_names(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Apply ``aggregate_last_quotes`` per symbol, name, feed and ``date``, which is enough to track name changes."""
    return aggregate_last_quotes(
        quotes.withColumn("date", day_of("ts")),
        ["symbol", "name", "feed"],
        "date",
        *extra_aggs,
    )


def _decode_key_extremes(
    agg_func: str, period: str, column: str | None = None
) -> list[Column]:
    """Decode the ``min`` or ``max`` of each sort key as ``(ts, seq, column)``, ignoring nulls in ``column``."""
    decoded_structs = []
    for key, (elapsed_expr, seq_expr) in _KEY_DECODE_EXPRS.items():
        order_expr = f"if({column} IS NULL, NULL, {key})" if column else key
        agg_expr = f"{agg_func}({order_expr})"
        value_field = (
            f", {agg_func}_by({column}, {order_expr}) AS {column}" if column else ""
        )
        fields = f"CAST({period} AS timestamp_ntz) + {elapsed_expr} AS ts, {seq_expr} AS seq{value_field}".format(
            key=agg_expr
        )
        decoded_structs.append(expr(f"if({agg_expr} IS NULL, NULL, struct({fields}))"))
    return decoded_structs
