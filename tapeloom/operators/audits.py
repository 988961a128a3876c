"""Cross-row data quality checks: feed consistency, tick-to-bar reconciliation and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tapeloom.functions.feeds import SAVINGS_PLAN_FEED
from tapeloom.functions.prices import finite_or_null
from tapeloom.functions.symbols import UNKNOWN_COMPANY_ID, is_known_company
from tapeloom.functions.times import day_of, tumbling_window
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.quotes import filter_priced_quotes
from tapeloom.operators.series import apply_series_window
from tapeloom.operators.skew import skew_aware_join

# Wider time buckets replicate fewer quotes into the next bucket; narrower ones spread a hot symbol
# over more partitions.
_TOLERANCES_PER_BUCKET = 6


def count_price_conflicts(
    quotes: DataFrame,
    feed: str = SAVINGS_PLAN_FEED,
    tolerance: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count, per symbol and day, how often ``feed`` differs from the other feeds' latest price within ``tolerance``.

    This is an as-of join, implemented as a window over both sides instead of a pairwise join. Quotes are
    bucketed by time, and prices near the end of a bucket are replicated into the next.
    """
    is_audited = col("audited_price").isNotNull()
    ts = col("ts")
    symbol_sides = quotes.select("symbol", col("feed") == feed).distinct()
    shared_symbols = (
        symbol_sides.groupBy("symbol")
        .count()
        .filter(col("count") == 2)
        .select("symbol")
    )
    prices_by_ts = (
        filter_priced_quotes(
            skew_aware_join(quotes, shared_symbols, "symbol", "left_semi")
        )
        .groupBy(
            "symbol",
            "ts",
            when(col("feed") == feed, col("price")).alias("audited_price"),
        )
        .agg(count("*").alias("n_quotes"), max_by("price", "seq").alias("price"))
    )
    overlaps_next_bucket = ~is_audited & (ts + tolerance >= col("slot.end"))
    buckets = when(overlaps_next_bucket, array("slot.start", "slot.end")).otherwise(
        array("slot.start")
    )
    bucket_window = Window.partitionBy("symbol", "slot").orderBy("ts", "audited_price")
    latest_reference = last(when(~is_audited, struct("ts", "price")), ignorenulls=True)
    price_diff = F.abs(col("price").cast("double") - col("other.price").cast("double"))
    return (
        prices_by_ts.withColumn(
            "slot", tumbling_window("ts", _TOLERANCES_PER_BUCKET * tolerance)
        )
        .withColumn("slot", explode(buckets))
        .withColumn(
            "other",
            latest_reference.over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(is_audited & (col("other.ts") + tolerance >= ts))
        .groupBy("symbol", day_of("ts").alias("day"))
        .agg(
            F.sum("n_quotes").alias("n_pairs"),
            F.sum(when(price_diff > 0, col("n_quotes")).otherwise(0)).alias(
                "n_different"
            ),
            F.max(price_diff).alias("max_gap"),
        )
    )


def volume_accumulation(quotes: DataFrame) -> DataFrame:
    """Check, per symbol and feed, whether volume looks cumulative, i.e. never decreases within a day.

    If so, ``closing_volume`` is the actual traded volume, and the bars' ``summed_volume`` overstates it.
    """
    totals = [
        F.sum(name).alias(name)
        for name in ("n_steps", "n_falls", "summed_volume", "closing_volume")
    ]
    return (
        _summarize_daily_volume_changes(quotes)
        .groupBy("symbol", "feed")
        .agg(*totals)
        .withColumn("looks_cumulative", (col("n_steps") > 0) & (col("n_falls") == 0))
    )


def traded_volumes(quotes: DataFrame, min_steps: int = 10) -> DataFrame:
    """Return the ``volume`` per symbol and day without double counting, along with its source ``feed``.

    Resent quotes are deduplicated, and cumulative volumes use the day's closing value. A feed is treated
    as cumulative for a symbol if its volume never decreased over at least ``min_steps`` intraday steps.
    Feeds that carry the same symbol report the same trades, so only the one with the highest volume is used.
    """
    feed_window = Window.partitionBy("symbol", "feed")
    is_cumulative = (F.sum("n_steps").over(feed_window) >= min_steps) & (
        F.sum("n_falls").over(feed_window) == 0
    )
    volume = when(col("is_cumulative"), col("closing_volume")).otherwise(
        col("summed_volume")
    )
    return (
        _summarize_daily_volume_changes(quotes)
        .withColumn("is_cumulative", is_cumulative)
        .groupBy("symbol", "day")
        .agg(
            F.max(struct(volume.alias("volume"), "feed", "is_cumulative")).alias(
                "fullest"
            )
        )
        .select("symbol", "day", "fullest.*")
    )


def count_orphan_facts(
    fact_tables: Mapping[str, DataFrame], companies: DataFrame, markets: DataFrame
) -> DataFrame:
    """Count, per table, day and reason, facts that can't be charted for lack of a matching company or market."""
    facts = union_by_name(
        *(
            df.select(
                lit(name).alias("table_name"),
                day_of("date").alias("day"),
                "cid",
                "volume",
            )
            for name, df in fact_tables.items()
        )
    )
    has_market = coalesce(col("mid").isin(markets.select("id")), lit(False))
    company_lookup = companies.select(
        col("id").alias("cid"), has_market.alias("has_market")
    )
    reason = (
        when(~col("has_market"), "no_market")
        .when(col("cid").isNull(), "null_cid")
        .when(col("cid") == UNKNOWN_COMPANY_ID, "ambiguous")
        .otherwise("no_company")
    )
    return (
        skew_aware_join(facts, company_lookup, "cid")
        .filter(~col("has_market").eqNullSafe(True))
        .groupBy("table_name", "day", reason.alias("reason"))
        .agg(count("*").alias("n_rows"), zeroifnull(F.sum("volume")).alias("volume"))
    )


def reconcile_ticks_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the stored ticks and bars, and return a reconciliation ``status`` per company and day."""

    def summarize(
        df: DataFrame, fact_type: str, low_col: str, high_col: str
    ) -> DataFrame:
        return (
            df.filter(is_known_company(col("cid")))
            .groupBy("cid", day_of("date").alias("day"))
            .agg(
                count("*").alias(f"n_{fact_type}s"),
                F.sum("volume").alias(f"{fact_type}_volume"),
                F.min(finite_or_null(col(low_col))).alias(f"{fact_type}_low"),
                F.max(finite_or_null(col(high_col))).alias(f"{fact_type}_high"),
            )
        )

    metric_columns = ["n_ticks", "n_bars", "tick_volume", "bar_volume"]
    is_out_of_range = (col("tick_low") < col("bar_low")) | (
        col("tick_high") > col("bar_high")
    )
    status = (
        when(col("n_bars") == 0, "no_bar")
        .when(col("n_ticks") == 0, "no_ticks")
        .when(col("n_bars") > 1, "several_bars")
        .when(col("tick_volume") != col("bar_volume"), "volume_differs")
        .when(is_out_of_range, "price_outside")
        .otherwise("ok")
    )
    return (
        summarize(ticks, "tick", "value", "value")
        .join(summarize(bars, "bar", "low", "high"), ["cid", "day"], "full")
        .fillna(0, metric_columns)
        .select("cid", "day", *metric_columns, status.alias("status"))
    )


def _summarize_daily_volume_changes(quotes: DataFrame) -> DataFrame:
    """Summarize volume changes between consecutive timestamps, per symbol, feed and day."""
    volume = col("volume")
    keys = ["symbol", "feed", "day"]

    def with_previous_volume(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("before", lag(volume).over(window))

    valid_quotes = quotes.filter(col("symbol").isNotNull() & (volume >= 0)).withColumn(
        "day", day_of("ts")
    )
    deduplicated = valid_quotes.groupBy(*keys, "ts").agg(
        max_by(volume, "seq").alias("volume")
    )
    return (
        apply_series_window(
            deduplicated,
            keys,
            ["ts"],
            with_previous_volume,
            lookback=1,
            sized_by=valid_quotes,
        )
        .groupBy("symbol", "feed", "day")
        .agg(
            count("before").alias("n_steps"),
            count_if(volume < col("before")).alias("n_falls"),
            F.sum(volume).alias("summed_volume"),
            max_by(volume, "ts").alias("closing_volume"),
        )
    )
