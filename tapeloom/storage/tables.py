"""External Parquet tables in the Spark catalog, written so that an interrupted job can be rerun.

Each table supports one writer at a time. A table can be registered again from its files alone, so
a session without a persistent metastore can read tables written by an earlier session.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from tapeloom.functions.times import PERIODS, day_of, is_in_dates, period_start
from tapeloom.partitioning import rebalance_for_write
from tapeloom.runtime import run_concurrently
from tapeloom.storage import paths
from tapeloom.storage.scratch import new_scratch_path
from tapeloom.storage.versions import VersionState, publish_version, read_version_states

WRITE_MODES = ("append", "replace", "fail")


class WriteRejectedError(ValueError):
    """Raised when a write is rejected before any data is modified."""


class TableStore:
    """A catalog database whose tables are stored under one directory, by default a new scratch directory.

    The database name is derived from a hash of the location, so stores at different locations do not collide.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = paths.qualify_path(
            spark, location or new_scratch_path(spark, "store")
        )
        self.name = (
            f"tapeloom_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION ?", [self.location]
        )

    def folder_of(self, name: str) -> str:
        """Return the directory of the named table, whether or not it exists."""
        return f"{self.location}/{_normalize_identifier(name)}"

    def has_table(self, name: str) -> bool:
        """Return whether any session has created the named table in this store."""
        return paths.exists(self.spark, self.folder_of(name))

    def read(self, name: str) -> DataFrame:
        """Read a table created by ``write`` in this session or an earlier one."""
        if not self.has_table(name):
            raise FileNotFoundError(f"there is no table {name} in {self.location}")
        return self._open(name).read()

    def write(
        self, name: str, df: DataFrame, mode: str = "append"
    ) -> Table | DatePartitionedTable:
        """Write a DataFrame to the named table, matching columns by name.

        A missing table is created with the DataFrame's schema. If the table exists, ``mode``
        determines whether to append to it, overwrite it, or raise an error.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        exists = self.has_table(name)
        if exists and mode == "fail":
            raise WriteRejectedError(f"table {name} exists already")
        table = self._open(name, df.schema.toNullable().toDDL())
        if exists and mode == "append":
            table.append(df)
        else:
            table.replace(df)
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        return self.write(name, df, "replace").read()

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Run ``save`` for several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )

    def _open(
        self, name: str, schema: str | None = None
    ) -> Table | DatePartitionedTable:
        if paths.glob_files(
            self.spark, f"{self.folder_of(name)}/{{{','.join(PERIODS)}}}=*"
        ):
            raise ValueError(
                f"{name} is split by time, so it has to be opened as a DatedTable"
            )
        return Table(self, name, schema)


class Table:
    """An unpartitioned table that supports atomic overwrites and is created if missing.

    Each version is fully written to its own directory before it is published; see ``versions``. A failure
    therefore leaves either the old or the new version, and the new version may be derived from the old one.
    """

    def __init__(self, store: TableStore, name: str, schema: str | None = None):
        self.spark = store.spark
        self.name = f"{store.name}.{_normalize_identifier(name)}"
        self._location = store.folder_of(name)
        if not self.spark.catalog.tableExists(self.name):
            self._attach(schema)
        self.schema = self.spark.table(self.name).schema

    def read(self) -> DataFrame:
        """Read the current version. Once superseded, it stays readable for ``spark.tapeloom.table.keepMinutes``."""
        df = self.spark.read.schema(self.schema).parquet(
            f"{self._location}/{self._slots().live}"
        )
        # limit(0) tells the optimizer that a new table is empty, so it can eliminate joins against it.
        return df if df.inputFiles() else df.limit(0)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(
            f"{self._location}/{self._slots().live}"
        )
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. Columns are matched as in ``append``."""
        df = conform_to_schema(df, self.schema)
        state = self._slots()
        if state.version:
            # If a previous run failed just before its final catalog update, the catalog still points to an old slot.
            self._point_to(state.live)
        df.write.mode("overwrite").parquet(f"{self._location}/{state.free}")
        publish_version(self.spark, self._location, state)
        self._point_to(state.free)

    def _slots(self) -> VersionState:
        return next(
            iter(read_version_states(self.spark, self._location).values()),
            VersionState(),
        )

    def _point_to(self, slot: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION ?", [f"{self._location}/{slot}"]
        )

    def _attach(self, schema: str | None) -> None:
        version, live_slot, _ = self._slots()
        live_dir = f"{self._location}/{live_slot}"
        paths.create_folder(self.spark, live_dir)
        # If the table already has a published version, infer the schema from its files.
        columns_ddl = "" if version or schema is None else f"({schema})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {columns_ddl} USING parquet LOCATION ?",
            [live_dir],
        )


class DatePartitionedTable:
    """A table that is partitioned by the day or month of ``time_col`` and is created if missing.

    Each file is sorted by ``order``, so Parquet statistics enable data skipping. With
    ``batched``, each period is subpartitioned by a ``batch`` ID, so a retried batch
    overwrites its previous attempt.

    Writes shuffle rows by period unless ``grouped`` indicates that they are already partitioned that way.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        time_col: str,
        order: Sequence[str | Column],
        grain: str = "day",
        batched: bool = False,
    ):
        self.spark = store.spark
        self.name = f"{store.name}.{_normalize_identifier(name)}"
        self.location = store.folder_of(name)
        self._schema = StructType.fromDDL(
            f"{schema}, batch bigint" if batched else schema
        )
        self._time = time_col
        self._order = order
        self._grain = grain
        self._period = period_start(time_col, grain)
        self._layout = (
            {grain: "date", "batch": "bigint"} if batched else {grain: "date"}
        )
        # Without a shared metastore, partitions written by other sessions must be discovered from the file system.
        has_shared_metastore = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "hive"
        )
        if not (has_shared_metastore and self.spark.catalog.tableExists(self.name)):
            self._attach(schema)

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the rows dated ``start`` through ``end``, inclusive, using partition pruning."""
        period = col(self._grain)
        day = day_of(self._time)
        predicate = lit(True)
        if start:
            predicate &= (period >= self._period_of(start)) & (day >= start)
        if end:
            predicate &= (period <= end) & (day <= end)
        return self._scan(predicate)

    def read_with_period(self) -> DataFrame:
        """Read all rows, including the date partition column, for callers that apply their own filters."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, scanning only their partitions."""
        return self._scan(self._on_days(days))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch, scanning only its partitions."""
        return self._scan(col("batch") == batch_id)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        self._laid_out(df).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table partition by partition, so not atomically."""
        self._replace_where(df, lit(True), grouped=False)

    def replace_periods(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged."""
        self._laid_out(df, grouped).write.insertInto(self.name, overwrite=True)

    def replace_days(
        self, df: DataFrame, days: Collection[date], grouped: bool = False
    ) -> None:
        """Overwrite the given days with ``df``, truncating any of them for which it has no rows."""
        self._replace_where(df, self._on_days(days), grouped)

    def replace_batch(
        self, df: DataFrame, batch_id: int, grouped: bool = False
    ) -> None:
        """Overwrite one batch with ``df``."""
        self._replace_where(
            df.withColumn("batch", lit(batch_id)), col("batch") == batch_id, grouped
        )

    def _replace_where(
        self, df: DataFrame, partition_filter: Column, grouped: bool
    ) -> None:
        old_files = set(self._scan(partition_filter).inputFiles())
        self.replace_periods(df, grouped)
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        stale_files = old_files and old_files.intersection(
            self._scan(partition_filter).inputFiles()
        )
        for segments in {
            tuple(file.split("/")[-1 - len(self._layout) : -1]) for file in stale_files
        }:
            partition_spec = ", ".join(
                "{} = '{}'".format(*segment.split("=")) for segment in segments
            )
            nulls = ", ".join(
                "NULL" for name in self._schema.names if name not in self._layout
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )

    def _laid_out(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        data_cols = [name for name in self._schema.names if name not in self._layout]
        with_period_df = conform_to_schema(df, self._schema).withColumn(
            self._grain, self._period
        )
        partitioned_df = (
            with_period_df
            if grouped
            else rebalance_for_write(with_period_df, self._grain)
        )
        return partitioned_df.select(*data_cols, *self._layout).sortWithinPartitions(
            *self._layout, *self._order
        )

    def _scan(self, condition: Column) -> DataFrame:
        return self.read_with_period().filter(condition).select(*self._schema.names)

    def _on_days(self, days: Collection[date]) -> Column:
        if self._grain != "day":
            raise ValueError(f"{self.name} is laid out by {self._grain}, not by day")
        return is_in_dates("day", days)

    def _period_of(self, day: date) -> Column:
        return lit(day) if self._grain == "day" else trunc(lit(day), self._grain)

    def _attach(self, schema: str) -> None:
        is_new = paths.create_folder(self.spark, self.location)
        partition_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._layout.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_ddl}) LOCATION ?",
            [self.location],
        )
        if not is_new:
            self.spark.catalog.recoverPartitions(self.name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a schema by name, filling missing columns with null and rejecting unknown ones."""
    unknown_cols = [name for name in df.columns if name not in schema.names]
    if unknown_cols:
        raise WriteRejectedError(f"the table has no column {', '.join(unknown_cols)}")
    missing_cols = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing_cols).to(schema)


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table or database name")
    return name.lower()
