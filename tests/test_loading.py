"""Tests that incremental, repeated and interrupted loads all produce the same warehouse state."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error, when

from tapeloom.loading.archive import load_archive, read_loaded_bars
from tapeloom.loading.bar_book import IncrementalBarTable
from tapeloom.loading.facts import (
    DailyLoad,
    PartialLoadError,
    LoadStoppedError,
    rejected_bars_table,
    replace_days,
    summarize_stored_days,
)
from tapeloom.loading.landing import landed_quotes_table
from tapeloom.loading.repair import repair_duplicate_companies
from tapeloom.plans.loads import frame_archive_load, load_daily_bars, load_ticks
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.folders import load_folder_archive
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable, Table
from tapeloom.storage.warehouse import Warehouse
from tests.support import (
    NAN,
    at,
    make_bars,
    make_companies,
    day,
    append_input_file,
    serialize_snapshot,
    plans_run_by,
    quote,
    make_quotes,
    rows,
    make_snapshot,
    table,
    write_files,
)

FIRST_LOAD_FILES = [
    make_snapshot("1 09:00", ("B", "OLD", 1, 1), ("A", None, 7, 1)),
    make_snapshot("2 10:00", ("B", "NEW", 3, 1)),
    make_snapshot("3 10:00", ("B", "NEW", 4, 1)),
    make_snapshot("3 11:00") | {"content": "[{"},
]
# A late-arriving file for an already loaded day has a stale company name, and symbol A gets its first non-null name.
SECOND_LOAD_FILES = [
    make_snapshot("2 09:00", ("B", "OLD", 2, 1)),
    make_snapshot("4 09:00", ("A", "AT LAST", 8, 1)),
]
EXPECTED_BARS = [
    (day(1), "A", "AT LAST", 7, 7, 1),
    (day(1), "B", "NEW", 1, 1, 1),
    (day(2), "B", "NEW", 2, 3, 2),
    (day(3), "B", "NEW", 4, 4, 1),
    (day(4), "A", "AT LAST", 8, 8, 1),
]


class SimulatedCrash(Exception):
    pass


def make_json_archive(spark, files):
    return SnapshotArchive(table(spark, "snapshot_files", files), decode_json)


def collect_bars(warehouse):
    return rows(
        read_loaded_bars(warehouse),
        "date",
        "symbol",
        "name",
        "open",
        "close",
        "n_ticks",
    )


def list_data_files(warehouse):
    return {
        file
        for stored_table in warehouse.tables().values()
        for file in stored_table.read().inputFiles()
    }


def inject_crash_after_write(monkeypatch, table_name):
    for table_cls, method_name in (
        (Table, "replace"),
        (DatePartitionedTable, "replace_periods"),
    ):

        def write_then_crash(
            self, *args, original_write=getattr(table_cls, method_name)
        ):
            original_write(self, *args)
            if self.name.endswith(f".{table_name}"):
                raise SimulatedCrash

        monkeypatch.setattr(table_cls, method_name, write_then_crash)


def test_incremental_load_rewrites_only_affected_partitions(spark, warehouse):
    load_archive(make_json_archive(spark, FIRST_LOAD_FILES), warehouse)
    unaffected_files = warehouse.stocks.read(day(3), day(3)).inputFiles()
    # Change the contents of the first load's files so that decoding them again would give different quotes.
    second_archive = make_json_archive(
        spark,
        [file | {"content": "[]"} for file in FIRST_LOAD_FILES] + SECOND_LOAD_FILES,
    )

    assert load_archive(second_archive, warehouse) == [day(2), day(4)]

    assert collect_bars(warehouse) == EXPECTED_BARS
    assert rows(warehouse.companies.read(), "id", "symbol") == [(1, "B"), (2, "A")]
    assert rows(warehouse.read("skipped_files"), "path", "reason") == [
        (FIRST_LOAD_FILES[3]["path"], "unreadable")
    ]
    assert warehouse.file_done.read().count() == 5
    assert warehouse.stocks.read(day(3), day(3)).inputFiles() == unaffected_files

    files_before = list_data_files(warehouse)
    assert load_archive(second_archive, warehouse) == []
    assert list_data_files(warehouse) == files_before

    assert load_archive(second_archive, warehouse, retry_skipped=True) == []
    assert (
        warehouse.file_done.read().count(),
        warehouse.read("skipped_files").count(),
    ) == (6, 0)


def test_load_aggregates_bars_and_names_once_despite_duplicates_and_nulls(
    spark, warehouse
):
    # Synthetic bad data: a duplicate quote, and quotes with a null symbol, name, price or volume.
    files = [
        make_snapshot(
            "09:00",
            ("A", "OLD", 1, 1),
            ("A", "OLD", 1, 1),
            (None, "NOBODY", 9, 1),
            ("B", None, 5, None),
        ),
        make_snapshot("10:00", ("A", "NEW", 3, 1)),
        make_snapshot("11:00", ("A", None, None, 1)),
    ]

    with plans_run_by(spark) as plans:
        load_archive(make_json_archive(spark, files), warehouse)

    assert collect_bars(warehouse) == [(day(1), "A", "NEW", 1, 3, 4)]
    assert rows(warehouse.read("unmatched_symbols")) == [("B", day(1))]
    plan_fragments = ("sum(volume#", "max(naming#", "edge#")
    assert [
        sum(fragment in " ".join(plan) for plan in plans) for fragment in plan_fragments
    ] == [1, 1, 0]


def test_load_recovers_from_repeated_crashes_without_data_loss_or_duplicates(
    spark, warehouse
):
    load_archive(make_json_archive(spark, FIRST_LOAD_FILES), warehouse)
    second_archive = make_json_archive(spark, FIRST_LOAD_FILES + SECOND_LOAD_FILES)
    for table_name in ("landed_quotes", "companies", "stocks", "unmatched_symbols"):
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
            inject_crash_after_write(monkeypatch, table_name)
            load_archive(second_archive, warehouse)
        assert warehouse.file_done.read().count() == 3

    load_archive(second_archive, warehouse)

    assert collect_bars(warehouse) == EXPECTED_BARS


def test_partial_file_completed_during_load_stays_pending(spark, warehouse, tmp_path):
    file = make_snapshot("09:00", ("A", "ACME", 1, 1))
    write_files(tmp_path, [file | {"content": file["content"][:9]}])
    archive = load_folder_archive(spark, str(tmp_path))
    original_write = DatePartitionedTable.replace_batch

    def write_then_complete_file(*args, **kwargs):
        original_write(*args, **kwargs)
        write_files(tmp_path, [file])

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            DatePartitionedTable, "replace_batch", write_then_complete_file
        )
        assert load_archive(archive, warehouse) == []

    assert (
        warehouse.file_done.read().count(),
        warehouse.read("skipped_files").count(),
    ) == (0, 0)


def test_pickle_archive_load_matches_json_load(spark, tmp_path):
    pickle_files = [
        file
        | {
            "content": serialize_snapshot(
                pd.DataFrame(json.loads(file["content"])).set_index("index")
            )
        }
        for file in FIRST_LOAD_FILES[:3] + SECOND_LOAD_FILES
    ]
    append_input_file(
        tmp_path,
        "frame_files",
        [*pickle_files, FIRST_LOAD_FILES[3] | {"content": None}],
    )
    append_input_file(
        tmp_path, "markets", [{"id": 11, "name": "Paris", "alias": "paris"}]
    )

    bars = frame_archive_load(spark, str(tmp_path), trusted=True)

    assert (
        rows(bars, "date", "symbol", "name", "open", "close", "n_ticks")
        == EXPECTED_BARS
    )


def test_replace_days_overwrites_only_target_partitions_for_all_companies(
    spark, warehouse
):
    warehouse.daystocks.append(make_bars(spark, {9: [NAN, 5, 5]}))
    warehouse.stocks.append(
        table(
            spark, "stocks", ({"date": at(f"{n} 09:00"), "cid": 9} for n in (1, 2, 3))
        )
    )
    unaffected_files = warehouse.daystocks.read(end=day(1)).inputFiles()
    quotes = make_quotes(spark, quote("2 09:00", "A"), quote("3 09:00", "A", volume=0))

    for _ in range(2):
        replace_days(warehouse, quotes, make_companies(spark, "A"), [day(2), day(3)])

    assert rows(warehouse.daystocks.read(), "date", "cid") == [(day(1), 9), (day(2), 1)]
    assert rows(warehouse.stocks.read(), "date", "cid") == [
        (at("1 09:00"), 9),
        (at("2 09:00"), 1),
    ]
    assert warehouse.daystocks.read(end=day(1)).inputFiles() == unaffected_files


def test_daily_load_resumes_from_partially_written_day(spark, warehouse):
    days = [day(1), day(2), day(3)]
    quotes = make_quotes(spark, quote("1 09:00"), quote("2 09:00"), quote("3 09:00"))
    load_args = (warehouse, quotes, make_companies(spark), "q1")
    interrupted_load = DailyLoad(
        *load_args, should_stop=lambda table, written_days: day(2) in written_days
    )

    with pytest.raises(LoadStoppedError):
        interrupted_load.run(days_per_step=1)

    assert interrupted_load.finished_days() == days[:1]
    assert rows(summarize_stored_days(warehouse, days[1:2]), "n_ticks", "n_bars") == [
        (1, 0)
    ]
    assert DailyLoad(*load_args).run() == days[1:]
    assert (
        rows(summarize_stored_days(warehouse, days), "n_ticks", "n_bars")
        == [(1, 1)] * 3
    )


def test_failed_day_is_reported_without_blocking_other_days(spark, warehouse):
    quotes = materialize(make_quotes(spark, quote("2 09:00"), quote("3 09:00")))
    failing_col = when(col("seq") == 1, raise_error("bad block")).otherwise(
        col("last_raw")
    )
    load = DailyLoad(
        warehouse,
        quotes.withColumn("last_raw", failing_col),
        make_companies(spark),
        "q1",
    )

    with pytest.raises(PartialLoadError) as exc_info:
        load.run()

    assert list(exc_info.value.errors) == [day(2)]
    assert load.finished_days() == [day(3)]


def test_late_quotes_upsert_and_delete_bars_idempotently(spark, store):
    bar_table = IncrementalBarTable(store)
    bar_table.apply(
        make_quotes(
            spark,
            quote("1 10:00", last="5"),
            quote("2 10:00"),
            quote("3 10:00", volume=-1),
        ),
        0,
    )
    late_quotes = [
        quote("1 09:00", last="4"),
        quote("2 09:00", volume=-1),
        quote("3 09:00", volume=4),
    ]

    for _ in range(2):
        bar_table.apply(make_quotes(spark, *late_quotes), 1)

    assert rows(bar_table.bars.read(), "date", "open", "close", "volume") == [
        (day(1), 4, 5, 2),
        (day(3), 1, 1, 3),
    ]


def test_repair_merges_duplicate_companies_and_is_idempotent(spark):
    companies = make_companies(spark, "A", "A", None, None)
    tick = {"date": at("09:00"), "value": NAN}
    ticks = table(spark, "stocks", (tick | {"cid": cid} for cid in (1, 2, 4, 9, 9)))
    bars = ticks.select(col("date").cast("date"), "cid")
    repaired_once = Warehouse(spark)
    repaired_twice = Warehouse(spark)

    repair_duplicate_companies(companies, ticks, bars, repaired_once)
    repair_duplicate_companies(
        repaired_once.companies.read(),
        repaired_once.stocks.read(),
        repaired_once.daystocks.read(),
        repaired_twice,
    )

    assert rows(
        repaired_once.read("merged_companies"), "removed_id", "surviving_id"
    ) == [(2, 1)]
    for repaired in (repaired_once, repaired_twice):
        assert rows(repaired.companies.read(), "id") == [(1,), (3,), (4,)]
        assert rows(repaired.stocks.read(), "cid") == [(1,), (4,), (9,), (9,)]
        assert rows(repaired.daystocks.read(), "cid") == [(1,), (4,), (9,), (9,)]


def test_volume_overflow_rejects_only_affected_bar_until_corrected(spark, warehouse):
    files = [
        make_snapshot(f"1 {hour}:00", ("A", "ACME", 1, 2**63 - 1), ("B", "BETA", 2, 1))
        for hour in (10, 11)
    ]

    load_archive(make_json_archive(spark, files), warehouse, company_rule="by_feed")

    assert rows(read_loaded_bars(warehouse), "symbol", "volume") == [("B", 2)]
    assert rows(rejected_bars_table(warehouse).read()) == [
        ("A", day(1), 2**64 - 2, "volume_overflow")
    ]
    assert rows(
        summarize_stored_days(warehouse, [day(1)]), "n_ticks", "tick_volume"
    ) == [(4, None)]

    load_archive(
        make_json_archive(
            spark, [*files, make_snapshot("1 12:00", ("A", "ACME", 1, 1 - 2**63))]
        ),
        warehouse,
    )

    assert rows(read_loaded_bars(warehouse), "symbol", "volume") == [
        ("A", 2**63 - 1),
        ("B", 2),
    ]
    assert rejected_bars_table(warehouse).read().isEmpty()


def test_incremental_bars_handle_volume_overflow(spark, store):
    bar_table = IncrementalBarTable(store)
    for batch_id in range(2):
        bar_table.apply(
            make_quotes(spark, quote("09:00", "A", volume=2**62), quote("09:00", "B")),
            batch_id,
        )

    assert rows(bar_table.bars.read(), "symbol", "volume") == [("B", 2)]
    assert rows(rejected_bars_table(store).read(), "symbol", "volume") == [("A", 2**63)]


def test_timestamp_ties_are_broken_by_path_regardless_of_load_order(spark, warehouse):
    first_file, last_file = (
        make_snapshot("2 09:00", ("A", f"NAME {n}", n, 1), ending=f"{n}.json")
        for n in (1, 2)
    )
    older_file = make_snapshot("1 09:00", ("B", "BETA", 5, 1), feed="peapme")
    lower_priority_file = make_snapshot(
        "2 09:00", ("B", "OUTRANKED", 6, 1), feed="compB"
    )

    for files in (
        [older_file, last_file],
        [older_file, last_file, first_file, lower_priority_file],
    ):
        load_archive(make_json_archive(spark, files), warehouse, company_rule="by_feed")

    assert collect_bars(warehouse) == [
        (day(1), "B", "BETA", 5, 5, 1),
        (day(2), "A", "NAME 2", 1, 2, 2),
        (day(2), "B", "BETA", 6, 6, 1),
    ]


def test_incremental_load_by_feed_rescans_history_only_when_saved_state_is_insufficient(
    spark, warehouse
):
    def load_and_get_names(*files, rule="by_feed"):
        load_archive(make_json_archive(spark, files), warehouse, company_rule=rule)
        return dict(rows(warehouse.companies.read(), "symbol", "name"))

    def make_file(time, symbol, name):
        return make_snapshot(time, (symbol, name, 1, 1))

    initial_files = (
        make_file("1 09:00", "A", "FIRST"),
        make_file("2 09:00", "B", "BETA"),
        make_file("2 12:00", "A", "NOON"),
    )
    assert load_and_get_names(*initial_files)["A"] == "NOON"
    # Once this late file arrives, the noon file is neither the first nor the last of its day.
    assert load_and_get_names(make_file("2 17:00", "B", "BETA"))["A"] == "FIRST"
    assert (
        load_and_get_names(make_file("3 09:00", "A", "THIRD"), rule="latest")["A"]
        == "THIRD"
    )
    assert load_and_get_names(make_file("4 09:00", "B", "BETA"))["A"] == "THIRD"

    # Deliberately corrupt the earlier partitions so that reading them would fail.
    for file in landed_quotes_table(warehouse).read(end=day(3)).inputFiles():
        Path(urlparse(file).path).write_bytes(b"ruined")
    assert load_and_get_names(
        make_file("4 17:00", "B", "LATE"), make_file("5 09:00", "C", "NEW")
    ) == {
        "A": "THIRD",
        "B": "LATE",
        "C": "NEW",
    }


@pytest.mark.parametrize("job", [load_ticks, load_daily_bars])
def test_reloading_day_without_trades_clears_partition(spark, tmp_path, job):
    for batch_id, quotes in enumerate(
        [[quote("1 09:00"), quote("2 09:00")], [quote("2 09:00", volume=0)]]
    ):
        append_input_file(tmp_path / str(batch_id), "raw_quotes", quotes)
        append_input_file(tmp_path / str(batch_id), "companies", [])
        stored_df = job(
            spark, str(tmp_path / str(batch_id)), str(tmp_path / "warehouse")
        )

    assert rows(stored_df.select(col("date").cast("date"))) == [(day(1),)]
