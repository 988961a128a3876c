"""Compact the small files in daily partitions without blocking concurrent reads or incoming batches."""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tapeloom.functions.times import day_of
from tapeloom.runtime import create_local_df
from tapeloom.storage import paths
from tapeloom.storage.tables import DatePartitionedTable, TableStore, Table
from tapeloom.storage.versions import get_retention_period

# One row per compaction of a day. Folder paths are relative to the store location.
_COMPACTION_LOG_SCHEMA = (
    "day date, folder string, n_files bigint, replaced array<string>, merged_at double"
)


class CompactionValidationError(RuntimeError):
    """Raised when the compacted files don't contain the same rows as their source files."""


@dataclass
class _DayPartition:
    """The active folders of a daily partition and the number of data files they contain."""

    folders: list[str] = field(default_factory=list)
    n_files: int = 0


class CompactedTable:
    """A table partitioned by day and batch, whose active files are resolved through a compaction log.

    Compaction never modifies the table's own files. It writes new files next to the table, then atomically
    logs which folders they replace. As a result, in-flight readers still find their files, a batch that lands
    during compaction is not in the log and is read as usual, and a replayed batch goes to a folder that
    readers now skip. An interrupted compaction has no effect. Run only one compaction at a time.
    """

    def __init__(self, store: TableStore, name: str, schema: str, time_column: str):
        self.deliveries = DatePartitionedTable(
            store, name, schema, time_column, order=[], batched=True
        )
        self._store = store
        self._name = name.lower()
        self._schema = schema
        self._time = time_column
        self._ledger = Table(store, f"{name}_merges", _COMPACTION_LOG_SCHEMA)

    def read(self) -> DataFrame:
        """Read each row exactly once from the active files."""
        return self._read(
            folder
            for partition in self._days().values()
            for folder in partition.folders
        )

    def files_per_day(self) -> dict[date, int]:
        """Return the number of active data files for each day."""
        return {day: partition.n_files for day, partition in self._days().items()}

    def compact(
        self, first_open_day: date, rows_per_file: int = 1_000_000
    ) -> list[date]:
        """Compact the days before ``first_open_day`` and return those that were rewritten.

        Each day ends up with at most ``ceil(n_rows / rows_per_file)`` files.
        """
        candidates = {
            day: partition
            for day, partition in self._days().items()
            if day < first_open_day and partition.n_files > 1
        }
        digests = self._digests(
            folder for partition in candidates.values() for folder in partition.folders
        )
        target_file_counts = {
            day: math.ceil(n_rows / rows_per_file)
            for day, (n_rows, _) in digests.items()
        }
        target_file_counts = {
            day: n_files
            for day, n_files in target_file_counts.items()
            if n_files < candidates[day].n_files
        }
        if not target_file_counts:
            return []

        output_folder = f"{self._name}_merged/{uuid.uuid4().hex}"
        self._write(
            self._read(
                folder
                for day in target_file_counts
                for folder in candidates[day].folders
            ),
            target_file_counts,
            output_folder,
        )
        compacted_folders = {
            day: f"{output_folder}/day={day}" for day in target_file_counts
        }
        if self._digests(compacted_folders.values()) != {
            day: digests[day] for day in target_file_counts
        }:
            raise CompactionValidationError(
                f"the files in {output_folder} differ from those that they merge"
            )

        now = time.time()
        log_entries = [
            (day, folder, self._count_files(folder), candidates[day].folders, now)
            for day, folder in compacted_folders.items()
        ]
        self._ledger.replace(
            self._ledger.read()
            .union(
                create_local_df(self._store.spark, log_entries, _COMPACTION_LOG_SCHEMA)
            )
            .coalesce(1)
        )
        return sorted(target_file_counts)

    def expired_folders(self, keep_for: timedelta | None = None) -> list[str]:
        """Return the folders replaced by compaction over ``keep_for`` ago, which their owner can safely delete."""
        retention = (
            get_retention_period(self._store.spark) if keep_for is None else keep_for
        )
        expired_df = self._ledger.read().filter(
            col("merged_at") <= time.time() - retention.total_seconds()
        )
        folders = (
            f"{self._store.location}/{folder}"
            for entry in expired_df.collect()
            for folder in entry.replaced
        )
        return sorted(
            folder for folder in folders if paths.exists(self._store.spark, folder)
        )

    def _days(self) -> dict[date, _DayPartition]:
        """Resolve each day's active folders. Like Spark's own file listing, this holds one entry per file in memory."""
        batch_file_counts = Counter(
            tuple(file.split("/")[-3:-1])
            for file in self.deliveries.read().inputFiles()
        )
        log_entries = self._ledger.read().collect()
        replaced_folders = {
            folder for entry in log_entries for folder in entry.replaced
        }
        candidate_folders = [
            (entry.day, entry.folder, entry.n_files) for entry in log_entries
        ]
        for (day, batch), n_files in batch_file_counts.items():
            candidate_folders.append(
                (
                    date.fromisoformat(day.removeprefix("day=")),
                    f"{self._name}/{day}/{batch}",
                    n_files,
                )
            )

        partitions = defaultdict(_DayPartition)
        for day, folder, n_files in candidate_folders:
            if folder not in replaced_folders:
                partitions[day].folders.append(folder)
                partitions[day].n_files += n_files
        return partitions

    def _read(self, folders: Iterable[str]) -> DataFrame:
        reader = self._store.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(f"{self._store.location}/{folder}" for folder in folders)
        )

    def _write(
        self, df: DataFrame, files_per_day: dict[date, int], output_folder: str
    ) -> None:
        # Small enough to broadcast: one row per calendar day.
        file_counts_df = broadcast(
            create_local_df(
                df.sparkSession, list(files_per_day.items()), "day date, n_files int"
            )
        )
        salt = pmod(F.hash(spark_partition_id(), *df.columns), col("n_files"))
        salted_df = (
            df.withColumn("day", day_of(self._time))
            .join(file_counts_df, "day")
            .withColumn("part", salt)
            .drop("n_files")
        )
        output_df = salted_df.repartition(sum(files_per_day.values()), "day", "part")
        output_df = output_df.sortWithinPartitions("day", "part", self._time)
        output_df.write.parquet(
            f"{self._store.location}/{output_folder}", partitionBy=["day", "part"]
        )

    def _count_files(self, day_folder: str) -> int:
        return len(
            paths.glob_files(
                self._store.spark, f"{self._store.location}/{day_folder}/*/*.parquet"
            )
        )

    def _digests(self, folders: Iterable[str]) -> dict[date, tuple]:
        """Return the row count and checksum (sum of row hashes) for each day in the folders."""
        df = self._read(folders)
        checksum = F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
        digests_df = df.groupBy(day_of(self._time)).agg(count("*"), checksum)
        return {day: tuple(digest) for day, *digest in digests_df.collect()}
