"""Read an archive of snapshot files, independent of file format and storage location."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode_outer,
    when,
    zeroifnull,
)

from tapeloom.functions.times import day_of
from tapeloom.operators.skew import skew_aware_join
from tapeloom.partitioning import rebalance_for_write, ensure_parallelism
from tapeloom.sources.manifest import DEFAULT_SELECTION, FileSelection

REASON_EMPTY = "empty"
REASON_UNREADABLE = "unreadable"
MISSING_MODULE = "missing_module"

_FILE_METADATA_COLUMNS = ("path", "feed", "ts", "reason", "n_bytes", "error", "n_rows")

# Maps files with parsed path metadata and ``content`` to the output schema of ``explode_quotes``.
Decoder = Callable[[DataFrame], DataFrame]


def prepare_for_decoding(files: DataFrame) -> DataFrame:
    """Record file sizes and null out the content of files rejected by name. Decoders call this first."""
    arrived_at = col("arrived_at") if "arrived_at" in files.columns else lit(None)
    return files.select(
        *("path", "feed", "ts", "reason"),
        arrived_at.cast("timestamp_ntz").alias("arrived_at"),
        lit(None).cast("string").alias("error"),
        zeroifnull(octet_length("content")).cast("bigint").alias("n_bytes"),
        when(col("reason").isNull(), col("content")).alias("content"),
    )


def explode_quotes(files: DataFrame) -> DataFrame:
    """Explode each file's ``quotes`` array into one row per quote. Decoders call this last.

    A null array marks an unreadable file. A file without quotes yields one row with a null ``row_no``.
    """
    skip_reason = when(col("n_bytes") == 0, REASON_EMPTY).when(
        col("quotes").isNull(), REASON_UNREADABLE
    )
    return (
        files.withColumn("reason", coalesce("reason", skip_reason))
        .withColumn("n_rows", array_size("quotes").cast("bigint"))
        .select(
            *_FILE_METADATA_COLUMNS,
            "arrived_at",
            posexplode_outer("quotes").alias("offset", "quote"),
        )
        .select(
            *_FILE_METADATA_COLUMNS,
            "arrived_at",
            (col("offset") + 1).alias("row_no"),
            "quote.*",
        )
    )


@dataclass(frozen=True)
class SnapshotArchive:
    """A DataFrame with one ``path`` per file, a decoder for their format, and a file selection filter.

    The ``arrived_at`` column is optional. Files are decoded lazily, each time a result is evaluated.
    A corrupt file does not affect other files.
    """

    files: DataFrame
    decoder: Decoder
    selection: FileSelection = DEFAULT_SELECTION

    def only(self, paths: DataFrame) -> SnapshotArchive:
        """Return the archive filtered to the files whose ``path`` appears in ``paths``."""
        return replace(
            self, files=skew_aware_join(self.files, paths, "path", "left_semi")
        )

    def quotes(self) -> DataFrame:
        """Return one row per quote, with the feed and timestamp of its source file."""
        return _select_quotes(self._decoded())

    def quotes_by_day(self) -> DataFrame:
        """Return ``quotes`` with each day in few partitions, by shuffling the files before decoding."""
        valid_files = self.selection.describe(self.files).filter(col("reason").isNull())
        return _select_quotes(
            self.decoder(
                rebalance_for_write(valid_files.withColumn("day", day_of("ts")), "day")
            )
        )

    def report(self) -> DataFrame:
        """Return one row per file, with either its ``n_rows`` or the ``reason`` it was skipped."""
        first_rows = self._decoded().filter(
            col("row_no").isNull() | (col("row_no") == 1)
        )
        return first_rows.select(*_FILE_METADATA_COLUMNS)

    def _decoded(self) -> DataFrame:
        return self.decoder(
            self.selection.describe(ensure_parallelism(self.files, "path"))
        )


def get_skipped_files(report: DataFrame) -> DataFrame:
    """Return the ``path``, ``reason``, ``n_bytes`` and ``error`` type (if any) of each skipped file."""
    return report.filter(col("reason").isNotNull()).select(
        "path", "reason", "n_bytes", "error"
    )


def _select_quotes(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("row_no").isNotNull()).select(
        "path",
        "row_no",
        "feed",
        "ts",
        "arrived_at",
        "index_symbol",
        "symbol",
        "name",
        "last_raw",
        "volume",
    )
