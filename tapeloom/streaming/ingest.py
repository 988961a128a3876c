"""Streaming ingestion of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    octet_length,
    struct,
    when,
)

from tapeloom import schemas
from tapeloom.functions.times import day_of
from tapeloom.loading.landing import land_batch
from tapeloom.operators.quotes import with_price
from tapeloom.operators.skew import skew_aware_join
from tapeloom.sources.archive import SnapshotArchive, Decoder
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.sources.manifest import DEFAULT_SELECTION, FileSelection
from tapeloom.storage.compaction import CompactedTable
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable, TableStore
from tapeloom.streaming.job import StreamJob

_FILE_LOG_SCHEMA = "path string, feed string, ts timestamp_ntz, reason string, n_bytes bigint, error string, n_rows bigint"


class SnapshotIngest(StreamJob):
    """Ingests quotes from a stream of files (``path`` and ``content``), loading each file exactly once.

    ``file_log`` records every file, either as ingested with its ``n_rows`` or as skipped with a ``reason``. A
    redelivered path is ignored if it was already ingested. ``quotes.compact`` compacts the files of closed days.
    """

    name = "snapshot_ingest"

    def __init__(
        self,
        store: TableStore,
        decoder: Decoder = decode_json,
        selection: FileSelection = DEFAULT_SELECTION,
    ):
        super().__init__(store)
        self._decoder = decoder
        self._selection = selection
        self.quotes = CompactedTable(
            store, "streamed_quotes", schemas.LANDED_QUOTES, "ts"
        )
        self.file_log = DatePartitionedTable(
            store, "file_log", _FILE_LOG_SCHEMA, "ts", ["path"], "year", batched=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate by path within the batch, keeping the largest copy as it is the least likely to be truncated.
        file_struct = struct(
            octet_length("content").alias("n_bytes"), *batch_df.drop("path").columns
        )
        files = (
            batch_df.groupBy("path")
            .agg(F.max(file_struct).alias("copy"))
            .select("path", "copy.*")
            .drop("n_bytes")
        )
        if batch_id > 0:
            ingested_paths = (
                self.file_log.read()
                .filter((col("batch") < batch_id) & col("reason").isNull())
                .select("path")
            )
            files = files.join(
                skew_aware_join(
                    ingested_paths, batch_df.select("path"), "path", "left_semi"
                ),
                "path",
                "left_anti",
            )
        archive = SnapshotArchive(materialize(files), self._decoder, self._selection)
        self.file_log.replace_batch(
            land_batch(archive, self.quotes.deliveries, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        """Return file and quote statistics per feed and day. The total volume is null if it overflows a bigint."""
        day = day_of("ts").alias("day")
        is_trade = col("volume") > 0
        file_stats = (
            self.file_log.read()
            .filter(col("ts").isNotNull())
            .groupBy("path", "feed", "ts")
            .agg(bool_and(col("reason").isNotNull()).alias("is_skipped"))
            .groupBy("feed", day)
            .agg(
                count("*").alias("n_files"),
                count_if("is_skipped").alias("n_unreadable"),
            )
        )
        quote_stats = (
            with_price(self.quotes.read())
            .groupBy("feed", day)
            .agg(
                count("*").alias("n_quotes"),
                count("price").alias("n_priced"),
                count_if(is_trade).alias("n_ticks"),
                F.sum(when(is_trade, col("volume").cast("decimal(28,0)"))).alias(
                    "volume"
                ),
            )
        )
        totals = file_stats.join(quote_stats, ["feed", "day"], "left").fillna(0)
        return totals.withColumn("volume", col("volume").try_cast("bigint"))
