"""Sessionization of each feed's snapshots. Gaps between sessions are outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, when

from tapeloom.functions.times import day_of, tumbling_window
from tapeloom.operators.frames import days_in
from tapeloom.storage.tables import DatePartitionedTable, TableStore
from tapeloom.streaming.job import StreamJob

_PARTIAL_SESSIONS_SCHEMA = (
    "feed string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_quotes bigint"
)


class FeedSessions(StreamJob):
    """Maintains each feed's sessions. An inactivity gap longer than ``max_gap`` starts a new session.

    A session window would shuffle all of a feed's quotes to one task. Instead, each micro-batch is pre-aggregated
    into tumbling windows of length ``max_gap``, which cannot span two sessions. The windows of each affected
    day are then merged into that day's sessions, and sessions that cross midnight are merged on read.
    """

    name = "feed_sessions"

    def __init__(self, store: TableStore, max_gap: timedelta = timedelta(minutes=15)):
        super().__init__(store)
        self._max_gap = max_gap
        self.slots = DatePartitionedTable(
            store,
            "feed_slots",
            _PARTIAL_SESSIONS_SCHEMA,
            "first_ts",
            ["feed", "first_ts"],
            batched=True,
        )
        self.sessions = DatePartitionedTable(
            store, self.name, _PARTIAL_SESSIONS_SCHEMA, "first_ts", ["feed", "first_ts"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("feed", "ts")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        window_stats = batch_df.groupBy(
            "feed", day_of("ts"), tumbling_window("ts", self._max_gap)
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_quotes"),
        )
        self.slots.replace_batch(
            window_stats.select("feed", "first_ts", "last_ts", "n_quotes"), batch_id
        )
        days = days_in(self.slots.read_batch(batch_id), "first_ts")
        daily_sessions = self._stitch(self.slots.read_days(days), day_of("first_ts"))
        self.sessions.replace_days(daily_sessions.drop("gap_seconds"), days)

    def result(self) -> DataFrame:
        return self._stitch(self.sessions.read())

    def _stitch(self, intervals: DataFrame, *partition_cols: Column) -> DataFrame:
        feed_window = Window.partitionBy("feed", *partition_cols).orderBy("first_ts")
        gap = col("silence")
        session_start = when(gap.isNull() | (gap > self._max_gap), col("first_ts"))
        return (
            intervals.withColumn(
                "silence", col("first_ts") - lag("last_ts").over(feed_window)
            )
            .withColumn("session", F.max(session_start).over(feed_window))
            .groupBy("feed", col("session").alias("first_ts"))
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.sum("n_quotes").alias("n_quotes"),
                min_by(gap, "last_ts").cast("bigint").alias("gap_seconds"),
            )
        )
