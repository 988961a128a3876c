"""Parse file metadata from archive paths of the form ``<year>/<feed> YYYY-MM-DD HH:MM:SS.<rest>``.

The file name is the only source of a snapshot's feed and timestamp. This module never reads file content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from tapeloom.functions.columns import evaluate_once
from tapeloom.functions.feeds import FEEDS, YEARS
from tapeloom.functions.file_names import has_standard_format, lenient_time, strict_time
from tapeloom.functions.times import day_of

NOT_LISTED = "not_listed"
BAD_TIME = "bad_time"


@dataclass(frozen=True)
class FileSelection:
    """Selects files that are directly under one of the ``years`` folders and whose name starts with a feed.

    ``feeds`` are ordered from lowest to highest precedence. With ``lenient_times``, file names may
    use any common timestamp format.
    """

    years: Sequence[int] = YEARS
    feeds: Sequence[str] = FEEDS
    lenient_times: bool = False

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Add ``feed``, ``ts`` and ``reason``, which is set when a file is rejected based on its path."""
        parts = split("path", "/")
        in_year_folder = (size(parts) == 2) & parts[0].isin(
            [str(year) for year in self.years]
        )
        feeds_longest_first = sorted(self.feeds, key=len, reverse=True)
        feed = coalesce(
            *(when(_base_name().startswith(feed), feed) for feed in feeds_longest_first)
        )
        parse_timestamp = lenient_time if self.lenient_times else strict_time
        reason = when(col("feed").isNull(), NOT_LISTED).when(
            col("ts").isNull(), BAD_TIME
        )
        return (
            files_df.withColumn("feed", evaluate_once(when(in_year_folder, feed)))
            .withColumn("ts", trim(substring_index(_name_after_feed(), ".", 1)))
            .withColumn("ts", evaluate_once(parse_timestamp(col("ts"))))
            .withColumn("reason", reason)
        )

    def listed(self, files_df: DataFrame) -> DataFrame:
        """Return the selected files with ``folder_year``, ``feed``, ``ts`` and ``day``, even if ``ts`` is invalid."""
        folder_year = substring_index("path", "/", 1).try_cast("int")
        return (
            self.describe(files_df)
            .filter(col("feed").isNotNull())
            .select(
                "path",
                folder_year.alias("folder_year"),
                "feed",
                "ts",
                day_of("ts").alias("day"),
            )
        )

    def timed(self, files_df: DataFrame) -> DataFrame:
        """Return the ``listed`` files that have a valid timestamp. These are the files a load reads."""
        return self.listed(files_df).filter(col("ts").isNotNull())


DEFAULT_SELECTION = FileSelection()


def summarize_daily_coverage(files_df: DataFrame) -> DataFrame:
    """Return the file and feed counts, first and last timestamps, and file paths for each day."""
    return files_df.groupBy("day").agg(
        count("*").alias("n_files"),
        size(collect_set("feed")).cast("bigint").alias("n_feeds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        sort_array(collect_list("path")).alias("paths"),
    )


def get_first_and_last_files(files_df: DataFrame) -> DataFrame:
    """Return the first and last file per feed and day, ordered by path. A single file counts as both."""
    return (
        files_df.groupBy("feed", "day")
        .agg(F.min("path").alias("first"), F.max("path").alias("last"))
        .withColumn("path", explode(array_distinct(array("first", "last"))))
        .withColumns(
            {
                f"is_{position}": col("path") == col(position)
                for position in ("first", "last")
            }
        )
        .select("path", "feed", "day", "is_first", "is_last")
    )


def get_pending_files(files_df: DataFrame, file_done_df: DataFrame) -> DataFrame:
    """Return the unprocessed files, with ``reopens_day`` set if their day already has a processed file."""
    processed_df = file_done_df.select(col("name").alias("path"))
    loaded_days_df = (
        files_df.join(processed_df, "path", "left_semi").select("day").distinct()
    )
    # Small enough to broadcast: at most one row per calendar day.
    reopened_days_df = broadcast(loaded_days_df.withColumn("reopens_day", lit(True)))
    return (
        files_df.join(processed_df, "path", "left_anti")
        .join(reopened_days_df, "day", "left")
        .fillna({"reopens_day": False})
        .select("path", "feed", "ts", "reopens_day")
    )


def find_invalid_file_names(files_df: DataFrame) -> DataFrame:
    """Return files whose name has a non-standard format, an invalid timestamp, or a different year than its folder."""
    violations = {
        "bad_shape": ~has_standard_format(_name_after_feed()),
        "bad_time": col("ts").isNull(),
        "wrong_year": coalesce(F.year("day") != col("folder_year"), lit(False)),
    }
    return (
        files_df.withColumns(violations)
        .filter(greatest(*violations))
        .select("path", *violations)
    )


def _base_name() -> Column:
    return substring_index("path", "/", -1)


def _name_after_feed() -> Column:
    return substr(_base_name(), length("feed") + 1)
