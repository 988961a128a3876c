"""Write decoded quotes, with their raw price strings, to a date-partitioned landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    shiftleft,
    zeroifnull,
)

from tapeloom import schemas
from tapeloom.functions.feeds import FEEDS, feed_rank
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.series import with_global_row_number
from tapeloom.operators.skew import skew_aware_join
from tapeloom.sources.archive import SnapshotArchive, get_skipped_files
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable, TableStore, Table

FILE_COLUMNS = ("path", "feed", "ts")

# The low bits of a landed quote's ``seq`` hold its row number; the high bits hold its file's position.
_ROW_BITS = 31


def landed_quotes_table(
    store: TableStore, name: str = "landed_quotes"
) -> DatePartitionedTable:
    """Return the landing table. Each delivery is stored as a separate batch within its date partitions."""
    return DatePartitionedTable(
        store, name, schemas.LANDED_QUOTES, "ts", order=[], batched=True
    )


def skipped_files_table(store: TableStore) -> Table:
    """Return the table of skipped files and their skip reasons."""
    return Table(store, "skipped_files", schemas.SKIPPED_FILES)


def land_batch(
    archive: SnapshotArchive, table: DatePartitionedTable, batch: int
) -> DataFrame:
    """Write the archive's quotes as one batch and return its ``report``, with sizes for skipped files.

    Decoded quotes are written directly to the table. Only files that produced no rows are decoded again,
    to get the skip reason. A file that changed between the two reads is omitted so that it stays pending.
    """
    table.replace_batch(archive.quotes_by_day(), batch, grouped=True)
    grouped_by_file = table.read_batch(batch).groupBy(*FILE_COLUMNS)
    landed_files = materialize(grouped_by_file.agg(count("*").alias("n_rows")))
    missing_files_report = archive.only(
        archive.files.select("path").join(landed_files, "path", "left_anti")
    ).report()
    return union_by_name(
        landed_files,
        materialize(missing_files_report.filter(zeroifnull("n_rows") == 0)),
    )


def land_archive(
    archive: SnapshotArchive, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Land a full archive and record its skipped files. Return the landed quotes and the report."""
    landing_table = landed_quotes_table(store)
    report = land_batch(archive, landing_table, 0)
    skipped_files_table(store).replace(get_skipped_files(report))
    return landing_table.read_batch(0).drop("batch"), report


def with_tiebreak_seq(
    quotes: DataFrame, files: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """Add a ``seq`` column that orders landed quotes with the same timestamp by feed, path and row.

    ``seq`` combines the feed rank and the row number. The join only matters in the rare case where a feed
    has several ``files`` for one timestamp, and adds an offset to the later files. A late-arriving file
    can therefore increase a quote's ``seq``, but never decrease it.
    """
    rank = feed_rank(col("feed"), feeds)
    ts_window = Window.partitionBy("ts")
    offset = dense_rank().over(ts_window.orderBy(rank, "path")) - dense_rank().over(
        ts_window.orderBy(rank)
    )
    file_offsets = files.select("path", offset.alias("place")).filter(col("place") > 0)
    file_order = rank + zeroifnull("place")
    sequenced = skew_aware_join(quotes, file_offsets, "path").withColumn(
        "seq", shiftleft(file_order, _ROW_BITS) + col("row_no")
    )
    return sequenced.drop("place")


def read_landed_as_raw_quotes(
    store: TableStore, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Read all landed quotes as raw quotes, keeping ``path`` and ``row_no``.

    ``seq`` is unique and increases with timestamp, feed, path and row. A null ``arrived_at`` defaults
    to ``ts``, so the file is treated as on time.
    """
    quotes = landed_quotes_table(store).read().drop("batch")
    files = (
        quotes.select(*FILE_COLUMNS)
        .distinct()
        .withColumn("rank", feed_rank(col("feed"), feeds))
    )
    file_positions = with_global_row_number(
        materialize(files), ["ts", "rank", "path"]
    ).select("path", "position")
    seq = shiftleft("position", _ROW_BITS) + col("row_no")
    sequenced = skew_aware_join(quotes, file_positions, "path").select(
        seq.alias("seq"), *quotes.columns
    )
    return sequenced.withColumn("arrived_at", coalesce("arrived_at", "ts"))
