"""Tests for small-file compaction of closed daily partitions."""

from datetime import timedelta

import pytest

from tapeloom.schemas import RAW_QUOTES
from tapeloom.storage.compaction import CompactedTable, CompactionValidationError
from tests.support import day, quote, make_quotes, rows


def write_quote_batch(table, spark, batch_id):
    """Write a batch containing one quote for each of the first two test days."""
    quotes = (quote(f"{n} 09:00", seq=10 * batch_id + n) for n in (1, 2))
    table.deliveries.replace_batch(make_quotes(spark, *quotes), batch_id)


def collect_seqs(df):
    return [seq for (seq,) in rows(df, "seq")]


@pytest.fixture
def table(spark, store):
    quotes_table = CompactedTable(store, "quotes", RAW_QUOTES, "ts")
    for batch_id in range(3):
        write_quote_batch(quotes_table, spark, batch_id)
    return quotes_table


def test_readers_see_each_row_once_despite_concurrent_writes_and_replays(
    spark, table, monkeypatch
):
    pre_compaction_df = table.read()
    original_write = table._write
    open_day_files = table.deliveries.read(day(2)).inputFiles()
    monkeypatch.setattr(
        table,
        "_write",
        lambda *args: (original_write(*args), write_quote_batch(table, spark, 3)),
    )

    assert table.compact(day(2)) == [day(1)]

    monkeypatch.undo()
    assert collect_seqs(pre_compaction_df) == [1, 2, 11, 12, 21, 22]
    assert table.files_per_day() == {day(1): 2, day(2): 4}
    assert set(open_day_files) <= set(table.read().inputFiles())
    write_quote_batch(table, spark, 1)
    assert (table.compact(day(2)), table.compact(day(2))) == ([day(1)], [])
    assert table.files_per_day() == {day(1): 1, day(2): 4}
    assert collect_seqs(table.read()) == [1, 2, 11, 12, 21, 22, 31, 32]
    assert (len(table.expired_folders()), len(table.expired_folders(timedelta(0)))) == (
        0,
        5,
    )


def test_compaction_that_drops_a_row_is_not_committed_and_can_be_retried(
    table, monkeypatch
):
    original_write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, *args: original_write(df.filter("seq <> 11"), *args)
    )
    with pytest.raises(CompactionValidationError):
        table.compact(day(3))
    assert table.files_per_day() == {day(1): 3, day(2): 3}

    monkeypatch.undo()
    assert table.compact(day(3), rows_per_file=2) == [day(1), day(2)]
    assert max(table.files_per_day().values()) <= 2
    assert collect_seqs(table.read()) == [1, 2, 11, 12, 21, 22]
