"""Tests that streaming results match batch results despite out-of-order data, restarts and micro-batch replays."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapeloom.plans import streams
from tapeloom.plans.catalog import get_reference_sql
from tapeloom.sources.dataset import stream_table
from tapeloom.streaming.alerts import BandAlerts
from tapeloom.streaming.board import QuoteBoard
from tapeloom.streaming.facts import LiveBars, TickDeduplicator
from tapeloom.streaming.ingest import SnapshotIngest
from tapeloom.streaming.sessions import FeedSessions
from tests.support import (
    assert_matches_sql,
    at,
    day,
    append_input_file,
    quote,
    make_quotes,
    rows,
    make_snapshot,
    table,
)

JOBS = [
    (streams.stream_snapshot_ingest, SnapshotIngest, "snapshot_files"),
    (streams.stream_daily_bars, LiveBars, "raw_quotes"),
    (streams.stream_unique_ticks, TickDeduplicator, "raw_quotes"),
    (streams.stream_quote_board, QuoteBoard, "raw_quotes"),
    (streams.stream_band_alerts, BandAlerts, "raw_quotes"),
    (streams.stream_feed_sessions, FeedSessions, "raw_quotes"),
]


@pytest.mark.parametrize(
    ("job", "kind", "source"), JOBS, ids=[job_cls.name for _, job_cls, _ in JOBS]
)
def test_replaying_uncommitted_micro_batch_is_idempotent(
    spark, odd_dir, tmp_path, job, kind, source
):
    def read_records(table_name):
        return pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist()

    def write_batch_then_fail(self, batch_df, batch_id, original_absorb=kind.absorb):
        original_absorb(self, batch_df, batch_id)
        raise OSError("power cut")

    for table_name in ("companies", "daystocks"):
        append_input_file(tmp_path, table_name, read_records(table_name))
    records = sorted(read_records(source), key=str)
    Random(0).shuffle(records)
    run_job = partial(job, spark, str(tmp_path), str(tmp_path / "out"))

    append_input_file(tmp_path, source, records[0::3])
    run_job()
    append_input_file(tmp_path, source, records[1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(kind, "absorb", write_batch_then_fail)
        run_job()
    append_input_file(tmp_path, source, records[2::3])
    result = run_job()

    assert not result.isEmpty()
    assert_matches_sql(result, get_reference_sql(job), tmp_path)


def test_late_quote_merges_adjacent_sessions_in_running_stream(spark, store, tmp_path):
    job = FeedSessions(store)
    append_input_file(tmp_path, "raw_quotes", [quote("09:00"), quote("09:30")])
    query = job.start(
        stream_table(spark, str(tmp_path), "raw_quotes"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(job.result(), "first_ts", "gap_seconds") == [
            (at("09:00"), None),
            (at("09:30"), 1800),
        ]

        append_input_file(tmp_path, "raw_quotes", [quote("09:15")])
        query.processAllAvailable()
        assert rows(job.result()) == [("compA", at("09:00"), at("09:30"), 3, None)]
    finally:
        query.stop()


def test_quote_board_upsert_rewrites_one_bucket_and_preserves_reader_snapshot(
    spark, store
):
    job = QuoteBoard(store, n_buckets=8)
    job.absorb(
        job.prepare(make_quotes(spark, *(quote("09:00", f"S{n}") for n in range(100)))),
        0,
    )
    snapshot_df = job.result()

    for batch_id in range(1, 4):
        job.absorb(
            job.prepare(
                make_quotes(spark, quote(f"09:0{batch_id}", "S7", f"1{batch_id}"))
            ),
            batch_id,
        )

    assert len(set(job.result().inputFiles()) & set(snapshot_df.inputFiles())) == 7
    assert rows(snapshot_df, "price") == [(1,)] * 100
    assert rows(job.result(), "price") == [(1,)] * 99 + [(13,)]


def test_session_spans_midnight_without_rewriting_previous_day_partition(spark, store):
    job = FeedSessions(store)
    job.absorb(make_quotes(spark, quote("1 23:55")), 0)
    first_day_files = job.sessions.read().inputFiles()

    job.absorb(make_quotes(spark, quote("2 00:10")), 1)

    assert job.sessions.read(end=day(1)).inputFiles() == first_day_files
    assert rows(job.result()) == [("compA", at("1 23:55"), at("2 00:10"), 2, None)]


def test_redelivered_file_is_ingested_once_even_if_first_copy_was_truncated(
    spark, store
):
    valid_file, repaired_file = (
        make_snapshot(time, ("A", "ACME", 1, 1)) for time in ("09:00", "10:00")
    )
    job = SnapshotIngest(store)

    for batch_id, files in enumerate(
        [
            [valid_file, valid_file, repaired_file | {"content": "[{"}],
            [valid_file, repaired_file],
        ]
    ):
        job.absorb(table(spark, "snapshot_files", files), batch_id)

    assert rows(job.result(), "n_files", "n_unreadable", "n_quotes") == [(2, 0, 2)]
