"""Tests for parsing and validating archive file paths."""

from datetime import datetime

from dateutil.parser import ParserError, parse

from tapeloom.plans.archive import lenient_file_times
from tapeloom.sources.dataset import read_table
from tapeloom.sources.manifest import (
    DEFAULT_SELECTION,
    FileSelection,
    get_first_and_last_files,
    find_invalid_file_names,
)
from tests.support import append_input_file, rows, table

AFTERNOON = datetime(2020, 3, 4, 15, 2, 7)

TIMESTAMP_FORMATS = (
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%M:%S+01:00",
    "%Y-%m-%d_%H-%M-%S",
    "%Y-%m-%d %Hh%Mm%Ss",
    "%Y%m%d %H%M%S",
    "%Y%m%dT%H%M%SZ",
    "%Y%m%d%H%M%S",
    "%Y-%b-%d %H:%M:%S",
    "%m-%d-%Y %H:%M:%S",
    "%d %B %Y %H:%M:%S",
    "%a, %d %b %Y %H:%M:%S GMT",
    "%B %d, %Y at %I:%M:%S %p",
    "%a %b %d %H:%M:%S %Y",
)


def files(spark, *paths):
    return table(spark, "snapshot_files", ({"path": path} for path in paths))


def test_describe_returns_feed_and_timestamp_or_skip_reason(spark):
    expected = {
        "2020/compA 2020-03-04 15:02:07.999999.json": ("compA", AFTERNOON, None),
        "2021/peapme  2020-03-04 15:02:07": ("peapme", AFTERNOON, None),
        "2020/compB 2020-02-30 15:02:07.json": ("compB", None, "bad_time"),
        "2020/compB 2020-03-04 24:00:00.json": ("compB", None, "bad_time"),
        "2020/compB 2020-03-04 23:59:60.json": ("compB", None, "bad_time"),
        "2020/compB 2020-03-04 15:02:07\n": ("compB", None, "bad_time"),
        "2018/compA 2020-03-04 15:02:07.json": (None, None, "not_listed"),
        "2020/COMPA 2020-03-04 15:02:07.json": (None, None, "not_listed"),
        "2020/old/compA 2020-03-04 15:02:07.json": (None, None, "not_listed"),
        "": (None, None, "not_listed"),
    }
    manifest_df = DEFAULT_SELECTION.describe(files(spark, *expected))
    assert {
        row[0]: row[1:] for row in rows(manifest_df, "path", "feed", "ts", "reason")
    } == expected


def test_selection_filters_by_year_and_matches_longest_feed_name(spark):
    paths = (
        f"{prefix} 2030-01-01 09:00:00"
        for prefix in ("2030/oslo", "2030/oslo2", "2020/oslo")
    )
    selected_df = FileSelection(years=[2030], feeds=["oslo", "oslo2"]).timed(
        files(spark, *paths)
    )
    assert rows(selected_df, "folder_year", "feed") == [(2030, "oslo"), (2030, "oslo2")]


def test_first_and_last_files_use_path_order_and_single_file_is_both(spark):
    morning_path = "2020/compA 2020-03-04 09:00:00"
    noon_path = "2020/compA 2020-03-04 12:00:00"
    wrong_year_path = "2019/compA 2020-03-04 17:00:00"
    single_path = "2020/compB 2020-03-04 12:00:00"
    boundary_df = get_first_and_last_files(
        DEFAULT_SELECTION.timed(
            files(spark, morning_path, noon_path, wrong_year_path, single_path)
        )
    )
    assert rows(boundary_df, "path", "is_first", "is_last") == [
        (wrong_year_path, True, False),
        (noon_path, False, True),
        (single_path, True, True),
    ]


def test_file_name_violations_are_flagged_independently(spark):
    expected_flags = {
        "2020/compA 2020-03-04 09:00:00.json": (True, False, False),
        "2020/compA 2020-02-31 09:00:00.000000": (False, True, False),
        "2021/compA 2020-03-04 09:00:00.000000.json": (False, False, True),
    }
    selected_df = DEFAULT_SELECTION.listed(
        files(spark, "2020/compA 2020-03-04 09:00:00.000000.json", *expected_flags)
    )
    assert {
        row[0]: row[1:] for row in rows(find_invalid_file_names(selected_df))
    } == expected_flags


def test_lenient_parsing_handles_common_timestamp_formats(spark, tmp_path):
    timestamps = (
        AFTERNOON,
        datetime(2020, 12, 31, 0, 0, 59),
        datetime(2020, 9, 13, 12, 30),
    )
    expected = {
        ts.strftime(fmt): (ts, True) for ts in timestamps for fmt in TIMESTAMP_FORMATS
    }
    expected |= {
        "2020-03-04 15:02:07": (AFTERNOON, False),
        "2020-3-4 9:05": (datetime(2020, 3, 4, 9, 5), True),
        "25-03-2020": (datetime(2020, 3, 25), True),
        "2020-02-30 09:00": (None, False),
        "2020-03-04 27:49:42": (None, False),
        "2020-03-04 15:02 pm": (None, False),
        "unfinished": (None, False),
        "": (None, False),
    }
    append_input_file(
        tmp_path,
        "snapshot_files",
        ({"path": f"2020/compA {text}.json"} for text in expected),
    )

    actual = rows(lenient_file_times(spark, str(tmp_path)), "path", "ts", "recovered")

    assert {
        row[0].removeprefix("2020/compA ").removesuffix(".json"): row[1:]
        for row in actual
    } == expected


def test_lenient_parsing_matches_dateutil_for_complete_dates(spark, large_sample_dir):
    def parse_with_dateutil(path, feed):
        text = path.partition(feed)[2].partition(".")[0]
        try:
            first_ts, second_ts = (
                parse(text, default=datetime(n, n, n), ignoretz=True) for n in (1, 2)
            )
        except ParserError:
            return None
        return first_ts if first_ts == second_ts else None

    selected_df = FileSelection(lenient_times=True).listed(
        read_table(spark, large_sample_dir, "mixed_files")
    )
    assert [
        row
        for row in rows(selected_df, "path", "feed", "ts")
        if row[2] != parse_with_dateutil(*row[:2])
    ] == []
