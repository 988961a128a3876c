"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeloom.storage.scratch import scratch_scope
from tapeloom.storage.tables import TableStore


class StreamJob(ABC):
    """Writes a stream to tables in a store, keeping the checkpoint under the same location."""

    name: str

    def __init__(self, store: TableStore):
        self.store = store

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option(
                "checkpointLocation", f"{self.store.location}/checkpoints/{self.name}"
            )
            .foreachBatch(self._absorb_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _absorb_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.absorb(batch_df, batch_id)
