"""Approximate aggregations using fixed-size sketches, built per task and merged in a small shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from tapeloom.functions.times import day_of, explode_periods, period_start
from tapeloom.operators.companies import enrich_with_company

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 kB.
_DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with m entries has a maximum error of this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_active_symbols(
    quotes: DataFrame, periods: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Return the exact tick count and approximate number of distinct traded symbols per feed and period.

    Sketches are built once per day and merged for longer periods.
    """
    # Hash symbols first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), _DISTINCT_SKETCH_BITS)
    # Union the sketch with itself: without a union, the estimate depends on the input row order.
    n_symbols = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return (
        quotes.filter(col("symbol").isNotNull() & (col("volume") > 0))
        .groupBy("feed", day_of("ts").alias("day"))
        .agg(count("*").alias("n_ticks"), sketch.alias("sketch"))
        .select("*", explode_periods("day", periods))
        .groupBy("feed", "period", "period_start")
        .agg(F.sum("n_ticks").alias("n_ticks"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "feed", "period", "period_start", "n_ticks", n_symbols.alias("n_symbols")
        )
    )


def estimate_volume_quantiles(
    ticks: DataFrame,
    listed_companies: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate tick volume percentiles per market and month, with a relative rank error of at most ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("volume", probabilities, math.ceil(1 / rank_error))
    return (
        enrich_with_company(ticks.filter(col("volume") > 0), listed_companies, "mid")
        .groupBy("mid", period_start("date", "month").alias("month"))
        .agg(
            count("*").alias("n_ticks"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_symbols(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the most frequent symbols (heavy hitters) in each feed, with estimated quote counts.

    Every symbol with at least ``min_share`` of its feed's quotes is reported, and none with under half that.
    The sketch is sized for a maximum error of 20% of ``min_share``, and the cutoff is 75% of ``min_share``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 5))
    top_symbols = expr(
        f"approx_top_k(symbol, {math.ceil(2 / min_share)}, {max_items_tracked})"
    )
    return (
        quotes.filter(col("symbol").isNotNull())
        .groupBy("feed")
        .agg(top_symbols.alias("leaders"), count("*").alias("feed_quotes"))
        .select("feed", inline("leaders").alias("symbol", "n_quotes"), "feed_quotes")
        .filter(col("n_quotes") >= 0.75 * min_share * col("feed_quotes"))
    )
