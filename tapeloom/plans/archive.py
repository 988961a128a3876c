"""Jobs that list, validate and decode the archive of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeloom.loading.landing import land_archive
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.quotes import with_price
from tapeloom.partitioning import ensure_parallelism
from tapeloom.sources import manifest
from tapeloom.sources.archive import SnapshotArchive, get_skipped_files
from tapeloom.sources.dataset import read_table, read_tables
from tapeloom.sources.frame_snapshots import make_frame_decoder
from tapeloom.sources.json_snapshots import decode_json, summarize_field_usage
from tapeloom.sources.manifest import DEFAULT_SELECTION, FileSelection
from tapeloom.storage.tables import TableStore

_QUOTE_COLUMNS = (
    "path",
    "row_no",
    "feed",
    "ts",
    "index_symbol",
    "symbol",
    "name",
    "price",
    "volume",
)


def snapshot_manifest(
    spark: SparkSession, data_dir: str, selection: FileSelection = DEFAULT_SELECTION
) -> DataFrame:
    """List the files for the selected years and feeds, with the timestamp parsed from each file name."""
    return selection.listed(read_table(spark, data_dir, "snapshot_files"))


def lenient_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listed file's timestamp in any common format; ``recovered`` flags those strict parsing missed."""
    strict_df = snapshot_manifest(spark, data_dir).select(
        "path", col("ts").alias("strict_ts")
    )
    is_recovered = col("ts").isNotNull() & col("strict_ts").isNull()
    lenient_df = FileSelection(lenient_times=True).describe(strict_df)
    return lenient_df.select("path", "feed", "ts", is_recovered.alias("recovered"))


def files_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file and feed coverage per day."""
    return manifest.summarize_daily_coverage(_read_timestamped_files(spark, data_dir))


def day_edge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first and last file per feed and day, which together cover nearly all of the feed's symbols."""
    return manifest.get_first_and_last_files(_read_timestamped_files(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files not yet loaded, flagging late arrivals for days that were already loaded."""
    return manifest.get_pending_files(
        _read_timestamped_files(spark, data_dir),
        read_table(spark, data_dir, "file_done"),
    )


def snapshot_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the files that a load skips, with the reason for each."""
    archive = SnapshotArchive(
        read_table(spark, data_dir, "snapshot_files"), decode_json
    )
    return (
        TableStore(spark, output_dir)
        .save("skipped_files", get_skipped_files(archive.report()))
        .drop("error")
    )


def snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the quotes from all JSON snapshots into one table, and return them with parsed prices."""
    archive = SnapshotArchive(
        read_table(spark, data_dir, "snapshot_files"), decode_json
    )
    return _ingest_snapshots(archive, TableStore(spark, output_dir))


def frame_archive_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Ingest the quotes from all bzip2-compressed pickles into one table. The source must be ``trusted``."""
    archive = SnapshotArchive(
        read_table(spark, data_dir, "frame_files"),
        make_frame_decoder(trusted=trusted, ending=".bz2"),
    )
    return _ingest_snapshots(archive, TableStore(spark, output_dir))


def mixed_archive_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Ingest quotes from pickles with mixed compression and timestamp formats. The source must be ``trusted``."""
    files = read_table(spark, data_dir, "mixed_files")
    decoder = make_frame_decoder(trusted=trusted)
    return _ingest_snapshots(
        SnapshotArchive(files, decoder, FileSelection(lenient_times=True)),
        TableStore(spark, output_dir),
    )


def union_snapshots(
    spark: SparkSession, data_dir: str, trusted: bool = False
) -> DataFrame:
    """Union the JSON and pickle archives into one quote table, tagging each row with its format."""
    json_files, frame_files = read_tables(
        spark, data_dir, "snapshot_files", "frame_files"
    )
    archives = {
        "json": SnapshotArchive(json_files, decode_json),
        "frame": SnapshotArchive(
            frame_files, make_frame_decoder(trusted=trusted, ending=".bz2")
        ),
    }
    quotes = union_by_name(
        *(
            archive.quotes().withColumn("format", lit(fmt))
            for fmt, archive in archives.items()
        )
    )
    return with_price(quotes).select("format", *_QUOTE_COLUMNS)


def snapshot_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the columns present in each feed's snapshots, by year."""
    files = ensure_parallelism(read_table(spark, data_dir, "snapshot_files"), "path")
    return summarize_field_usage(DEFAULT_SELECTION.describe(files))


def _read_timestamped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEFAULT_SELECTION.timed(read_table(spark, data_dir, "snapshot_files"))


def _ingest_snapshots(archive: SnapshotArchive, store: TableStore) -> DataFrame:
    quotes, _ = land_archive(archive, store)
    return with_price(quotes).select(*_QUOTE_COLUMNS)
