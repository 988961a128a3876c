"""Incrementally maintained daily bars that handle arbitrarily late-arriving quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeloom.functions.times import day_of
from tapeloom.loading.facts import record_oversized_bars
from tapeloom.operators.facts import finalize_bars, merge_partial_bars, partial_bars
from tapeloom.operators.frames import days_in
from tapeloom.storage.tables import DatePartitionedTable, TableStore

_TIMESTAMPED_PRICE_TYPE = "struct<ts: timestamp_ntz, seq: bigint, price: float>"
_PARTIAL_BARS_SCHEMA = (
    f"symbol string, date date, first {_TIMESTAMPED_PRICE_TYPE}, last {_TIMESTAMPED_PRICE_TYPE}, "
    "high float, low float, volume decimal(38,0), n_quotes bigint"
)
_BARS_SCHEMA = (
    "symbol string, date date, open float, high float, low float, close float, "
    "volume bigint, n_quotes bigint"
)


class IncrementalBarTable:
    """A table of daily ``bars`` per symbol, updated incrementally with each batch of quotes.

    Each batch is aggregated into partial bars and stored under its batch id. The affected days are
    then recomputed from all their partial bars, which covers inserts, updates and deletes.
    Earlier quotes are never reread, and other days are never rewritten.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self.partials = DatePartitionedTable(
            store,
            "partial_bars",
            _PARTIAL_BARS_SCHEMA,
            "date",
            ["symbol"],
            batched=True,
        )
        self.bars = DatePartitionedTable(
            store, "daily_bars", _BARS_SCHEMA, "date", ["symbol"]
        )

    def apply(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge a batch of quotes into the daily bars. Reapplying the same batch is idempotent."""
        self.partials.replace_batch(
            partial_bars(quotes, "date", day_of("ts")), batch_id
        )
        days = days_in(self.partials.read_batch(batch_id), "date")
        merged = merge_partial_bars(self.partials.read_days(days), "date")
        self.bars.replace_days(finalize_bars(merged, "date"), days)
        record_oversized_bars(self._store, merged, days)
