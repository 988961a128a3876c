"""Split landed quotes into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tapeloom.functions.times import day_of
from tapeloom.loading.landing import read_landed_as_raw_quotes
from tapeloom.operators.facts import PRICE_COLUMNS, daily_bars
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.indicators import with_daily_bands
from tapeloom.operators.quality import (
    VERDICT_KEPT,
    apply_row_checks,
    build_quality_scorecard,
    with_verdict,
)
from tapeloom.operators.rolling import BAND_COLUMNS
from tapeloom.runtime import run_concurrently
from tapeloom.storage.scratch import scratch_scope
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when the clean and quarantined row counts don't add up to the input row count."""


def clean(
    quotes: DataFrame, store: TableStore, checked_quotes: DataFrame | None = None
) -> DataFrame:
    """Write the ``clean_quotes`` and ``quarantined_quotes`` tables and return their union.

    Clean quotes have a parsed ``price`` and their symbol's latest name in uppercase, which is returned
    as ``clean_name``. Quarantined quotes keep their original columns, plus ``price`` and ``verdict``.
    To reuse an existing ``apply_row_checks`` result, pass it as ``checked_quotes``.
    """
    with scratch_scope(store.spark):
        classified = with_verdict(quotes, checked=checked_quotes)
        is_valid = col("verdict") == VERDICT_KEPT
        valid = classified.filter(is_valid).withColumn("name", col("clean_name"))
        valid, quarantined = store.save_all(
            clean_quotes=valid.drop(
                "index_symbol", "last_raw", "verdict", "clean_name"
            ),
            quarantined_quotes=classified.filter(~is_valid).drop("clean_name"),
        )
    n_valid, n_quarantined, n_quotes = run_concurrently(
        store.spark, valid.count, quarantined.count, quotes.count
    )
    if n_valid + n_quarantined != n_quotes:
        raise RowCountMismatchError(
            f"{n_valid} kept and {n_quarantined} quarantined of {n_quotes} quotes"
        )
    return union_by_name(
        valid.withColumns({"verdict": lit(VERDICT_KEPT), "clean_name": col("name")}),
        quarantined,
    )


def clean_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Audit and ``clean`` a warehouse's landed quotes without modifying its loaded tables.

    Also writes ``quality_scorecard``, and ``clean_bars`` built from the valid quotes. Returns the total, kept
    and duplicate quote counts per symbol and date, with the clean bar and its Bollinger bands where available.
    """
    warehouse = Warehouse.existing(spark, location)
    with scratch_scope(spark):
        quotes = read_landed_as_raw_quotes(warehouse)
        # Each scan of the quotes reruns the join that assigns sequence numbers, so the scorecard reuses the materialized copy.
        checked_quotes = apply_row_checks(quotes)
        classified = clean(quotes, warehouse, checked_quotes)
        valid = warehouse.read("clean_quotes").withColumn(
            "last_raw", col("price").cast("string")
        )
        _, bars = warehouse.save_all(
            quality_scorecard=build_quality_scorecard(checked_quotes),
            clean_bars=daily_bars(valid),
        )

    def count_verdict(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("count")).otherwise(0)).alias(
            f"n_{verdict}"
        )

    verdict_counts = classified.groupBy(
        "symbol", day_of("ts").alias("date"), "verdict", "clean_name"
    ).count()
    daily_counts = verdict_counts.groupBy("symbol", "date").agg(
        F.sum("count").alias("n_quotes"),
        count_verdict(VERDICT_KEPT),
        count_verdict("duplicate"),
        F.max("clean_name").alias("clean_name"),
    )
    bars_with_bands = with_daily_bands(bars, "symbol").select(
        "symbol", "date", *PRICE_COLUMNS, "volume", *BAND_COLUMNS
    )
    return daily_counts.join(bars_with_bands, ["symbol", "date"], "left")
