"""Load companies, ticks and daily bars from quotes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, try_sum, when, zeroifnull

from tapeloom.functions.times import day_of, is_in_dates
from tapeloom.operators.companies import merge_listings
from tapeloom.operators.facts import (
    MAX_VOLUME,
    finalize_bars,
    to_bar_table_rows,
    partial_bars,
    ticks,
)
from tapeloom.operators.frames import days_in, union_by_name
from tapeloom.partitioning import ensure_parallelism
from tapeloom.runtime import run_concurrently, create_local_df
from tapeloom.storage.scratch import materialize, scratch_scope
from tapeloom.storage.tables import DatePartitionedTable, TableStore, Table
from tapeloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_FINISHED_DAYS_SCHEMA = "delivery string, day date"
_REJECTED_BARS_SCHEMA = "symbol string, date date, volume decimal(38,0), reason string"

# Spark can't push TIMESTAMP_NTZ filters down to Parquet, so every step would scan all quotes.
# A load with more steps than this first materializes the quotes, partitioned by day.
_RESCAN_STEP_THRESHOLD = 2


def upsert_listings(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert listings into the companies table in a single write and return the updated table."""
    warehouse.companies.replace(
        merge_listings(warehouse.companies.read(), materialize(listings))
    )
    return warehouse.companies.read()


def rejected_bars_table(store: TableStore) -> DatePartitionedTable:
    """Return the table of bars rejected during loading, with their total volume and rejection reason."""
    return DatePartitionedTable(
        store, "rejected_bars", _REJECTED_BARS_SCHEMA, "date", ["symbol"]
    )


def record_oversized_bars(
    store: TableStore, partials: DataFrame, days: Sequence[date]
) -> None:
    """Record the bars for the given days whose volume would overflow the bar table's volume column."""
    oversized = partials.filter(col("volume") > MAX_VOLUME).withColumn(
        "reason", lit("volume_overflow")
    )
    if store.has_table("rejected_bars") or not oversized.isEmpty():
        rejected_bars_table(store).replace_days(
            oversized.select("symbol", "date", "volume", "reason"), days
        )


def store_bars(
    warehouse: Warehouse,
    partials: DataFrame,
    companies: DataFrame,
    days: Sequence[date],
) -> None:
    """Finalize the daily partial bars and overwrite the given days. ``partials`` is read twice."""
    bars = to_bar_table_rows(finalize_bars(partials, "date"), companies)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.daystocks.replace_days, bars, days),
        partial(record_oversized_bars, warehouse, partials, days),
    )


def replace_bars(
    warehouse: Warehouse, quotes: DataFrame, companies: DataFrame, days: Sequence[date]
) -> None:
    """Aggregate quotes into daily bars and overwrite the given days."""
    with scratch_scope(warehouse.spark):
        bar_inputs = ensure_parallelism(
            quotes.select("seq", "ts", "symbol", "last_raw", "volume"), "seq"
        )
        store_bars(
            warehouse,
            materialize(partial_bars(bar_inputs, "date", day_of("ts"))),
            companies,
            days,
        )


def replace_days(
    warehouse: Warehouse, quotes: DataFrame, companies: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the given days with the ticks and bars derived from the quotes.

    No other day is read or written, so an interrupted call can simply be retried.
    """
    run_concurrently(
        warehouse.spark,
        partial(warehouse.stocks.replace_days, ticks(quotes, companies), days),
        partial(replace_bars, warehouse, quotes, companies, days),
    )


class LoadStoppedError(Exception):
    """Raised when a load stops on request between two writes."""


class PartialLoadError(RuntimeError):
    """Raised when some days fail to load. ``errors`` maps each to its exception; all other days are loaded."""

    def __init__(self, errors: dict[date, Exception]):
        super().__init__(f"could not load {', '.join(map(str, errors))}")
        self.errors = errors


class DailyLoad:
    """A resumable load of ticks and bars that checkpoints its progress.

    Checkpoints are keyed by ``delivery``, so a different delivery name reloads the same days.
    ``should_stop`` is called after each write with the table name and the days just written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        quotes: DataFrame,
        companies: DataFrame,
        delivery: str,
        should_stop: Callable[[str, Sequence[date]], bool] = lambda table, days: False,
    ):
        self._warehouse = warehouse
        self._quotes = quotes
        self._companies = companies
        self._delivery = delivery
        self._should_stop = should_stop
        self._finished = Table(warehouse, "finished_days", _FINISHED_DAYS_SCHEMA)

    def finished_days(self) -> list[date]:
        """Return the days checkpointed as written to both fact tables."""
        return days_in(
            self._finished.read().filter(col("delivery") == self._delivery), "day"
        )

    def run(self, days_per_step: int = 64) -> list[date]:
        """Load all pending days, including partially written ones, and return them."""
        pending = sorted(set(days_in(self._quotes)) - set(self.finished_days()))
        steps = list(batched(pending, days_per_step))
        errors = {}
        quotes = self._quotes.select(
            "seq", "ts", "symbol", "last_raw", "volume", day_of("ts").alias("day")
        )
        with scratch_scope(quotes.sparkSession):
            if len(steps) > _RESCAN_STEP_THRESHOLD:
                quotes = materialize(
                    quotes.filter(is_in_dates("day", pending)), split_by="day"
                )
            for days in steps:
                errors |= self._attempt(quotes, days)
        if errors:
            raise PartialLoadError(errors) from next(iter(errors.values()))
        return pending

    def _attempt(
        self, quotes: DataFrame, days: Sequence[date]
    ) -> dict[date, Exception]:
        """Load the given days, bisecting on failure to isolate the failing ones. Return the errors by day."""
        try:
            self._load(quotes.filter(is_in_dates("day", days)), days)
        except (PySparkException, Py4JJavaError) as error:
            log.warning("loading %s to %s failed", days[0], days[-1])
            if len(days) == 1:
                return {days[0]: error}
            midpoint = len(days) // 2
            return self._attempt(quotes, days[:midpoint]) | self._attempt(
                quotes, days[midpoint:]
            )
        return {}

    def _load(self, quotes: DataFrame, days: Sequence[date]) -> None:
        self._warehouse.stocks.replace_days(ticks(quotes, self._companies), days)
        self._stop_if_asked("stocks", days)
        replace_bars(self._warehouse, quotes, self._companies, days)
        self._stop_if_asked("daystocks", days)
        checkpoints = create_local_df(
            quotes.sparkSession,
            [(self._delivery, day) for day in days],
            _FINISHED_DAYS_SCHEMA,
        )
        self._finished.append(checkpoints.coalesce(1))
        log.info("loaded %d days from %s to %s", len(days), days[0], days[-1])

    def _stop_if_asked(self, table: str, days: Sequence[date]) -> None:
        if self._should_stop(table, days):
            raise LoadStoppedError(
                f"stopped after writing {table} for {days[0]} to {days[-1]}"
            )


def summarize_stored_days(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Return daily row counts and volumes for both fact tables: 0 for empty days, null on 64-bit overflow."""
    facts = union_by_name(
        create_local_df(warehouse.spark, [[day] for day in days], "day date"),
        *(
            table.read_days(days).select(
                day_of("date").alias("day"),
                "cid",
                "volume",
                lit(is_tick).alias("is_tick"),
            )
            for table, is_tick in (
                (warehouse.stocks, True),
                (warehouse.daystocks, False),
            )
        ),
    )
    is_tick = col("is_tick")

    def sum_volume_if(condition: Column) -> Column:
        return try_sum(zeroifnull(when(condition, col("volume"))))

    return facts.groupBy("day").agg(
        count_if(is_tick).alias("n_ticks"),
        count_if(is_tick & col("cid").isNull()).alias("n_unknown"),
        sum_volume_if(is_tick).alias("tick_volume"),
        count_if(~is_tick).alias("n_bars"),
        sum_volume_if(~is_tick).alias("bar_volume"),
    )
