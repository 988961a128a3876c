"""Structured Streaming jobs that process all available quotes and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeloom.sources.dataset import read_tables, stream_table
from tapeloom.storage.tables import TableStore
from tapeloom.streaming.alerts import BandAlerts
from tapeloom.streaming.board import QuoteBoard
from tapeloom.streaming.facts import LiveBars, TickDeduplicator
from tapeloom.streaming.ingest import SnapshotIngest
from tapeloom.streaming.sessions import FeedSessions


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new snapshot file exactly once, and count files and quotes per feed and day."""
    files = stream_table(spark, data_dir, "snapshot_files")
    return SnapshotIngest(TableStore(spark, output_dir)).catch_up(files)


def stream_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily bars, including late-arriving quotes."""
    return LiveBars(TableStore(spark, output_dir)).catch_up(_quotes(spark, data_dir))


def stream_unique_ticks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ticks, dropping duplicates caused by resent snapshots and overlapping feeds."""
    return TickDeduplicator(TableStore(spark, output_dir)).catch_up(
        _quotes(spark, data_dir)
    )


def stream_quote_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each symbol's latest price and its change since the previous close."""
    return QuoteBoard(TableStore(spark, output_dir)).catch_up(_quotes(spark, data_dir))


def stream_band_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for trades outside the Bollinger bands computed from the stored daily history."""
    job = BandAlerts(
        TableStore(spark, output_dir),
        *read_tables(spark, data_dir, "companies", "daystocks"),
    )
    return job.catch_up(_quotes(spark, data_dir))


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each feed's snapshots, so that outages appear as gaps between sessions."""
    return FeedSessions(TableStore(spark, output_dir)).catch_up(
        _quotes(spark, data_dir)
    )


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_quotes")
