"""Streaming jobs that build the tick and daily bar tables from quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapeloom.loading.bar_book import IncrementalBarTable
from tapeloom.operators.frames import days_in
from tapeloom.operators.quotes import filter_priced_quotes
from tapeloom.operators.skew import skew_aware_join
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable, TableStore
from tapeloom.streaming.job import StreamJob

_TICKS_SCHEMA = "symbol string, ts timestamp_ntz, price float, volume bigint"


class LiveBars(StreamJob):
    """Incrementally updates daily bars, including the current trading day and late-arriving quotes."""

    name = "daily_bars"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.book = IncrementalBarTable(store)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("symbol", "ts", "seq", "last_raw", "volume")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.book.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.book.bars.read()


class TickDeduplicator(StreamJob):
    """Deduplicates ticks across micro-batches, no matter how late the duplicates arrive."""

    name = "unique_ticks"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.ticks = DatePartitionedTable(
            store, self.name, _TICKS_SCHEMA, "ts", ["symbol", "ts"], batched=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        trades = stream.filter(col("symbol").isNotNull() & (col("volume") > 0))
        return trades.select("symbol", "ts", "last_raw", "volume")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks = (
            filter_priced_quotes(batch_df)
            .select("symbol", "ts", "price", "volume")
            .distinct()
        )
        if batch_id > 0:
            ticks = materialize(ticks)
            existing_ticks = self.ticks.read_days(days_in(ticks)).filter(
                col("batch") < batch_id
            )
            # A micro-batch is usually far smaller than the stored partitions, so semi-join first to avoid shuffling them.
            ticks = ticks.join(
                skew_aware_join(existing_ticks, ticks, ticks.columns, "left_semi"),
                ticks.columns,
                "left_anti",
            )
        self.ticks.replace_batch(ticks, batch_id)

    def result(self) -> DataFrame:
        return self.ticks.read().drop("batch")
