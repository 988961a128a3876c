"""Tests for the output tables of the data quality jobs. The invalid quotes are synthetic."""

import pytest

from tapeloom.loading.cleaning import clean, clean_warehouse
from tapeloom.loading.landing import land_archive
from tapeloom.plans import quality
from tapeloom.session import changed_settings
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.json_snapshots import decode_json
from tests.support import (
    LARGE_SCALE_CONF,
    append_input_file,
    largest_shuffle_reads,
    plans_run_by,
    quote,
    make_quotes,
    rows,
    scanned_rows,
    make_snapshot,
    table,
    values,
)

QUOTES = (
    quote("09:00", name="Old", last="1(c)"),
    quote("09:10", last="2"),
    quote("09:10", last="3", name="New", volume=0),
    quote("09:10", last="-4", name="Latest"),
    quote("09:20", last="NaN", name=None),
    quote("09:30", "B", volume=-1),
    quote("09:40", "B", index_symbol="b"),
    quote("09:50", "B\n"),
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("quality")
    append_input_file(
        input_dir,
        "raw_quotes",
        ({"seq": seq, **fields} for seq, fields in enumerate(QUOTES, 1)),
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def mostly_sound_dir(spark, tmp_path_factory):
    """Write 2,000 quotes with unique (symbol, ts) keys; the first 20 use an old name and the last 30 are duplicated."""
    input_dir = tmp_path_factory.mktemp("mostly_sound")
    times = [f"{hour}:{minute}" for hour in range(10, 14) for minute in range(10, 60)]
    quotes = [
        quote(time, f"S{n}", name="Old" if time in times[:2] else "New")
        for time in times
        for n in range(10)
    ]
    append_input_file(
        input_dir,
        "raw_quotes",
        ({"seq": seq, **fields} for seq, fields in enumerate(quotes + quotes[-30:])),
    )
    return str(input_dir)


def run_without_broadcasts(job, spark, data_dir, store, *columns):
    """Run the job with auto-broadcast disabled and return its output rows and total shuffled row count."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "1",
    }
    with changed_settings(spark, conf), largest_shuffle_reads(spark) as shuffle_reads:
        output_rows = rows(job(spark, data_dir, store.location), *columns)
    return output_rows, sum(shuffle_reads)


def collect_stored_seqs(store, table_name):
    return [seq for (seq,) in rows(store.read(table_name), "seq")]


def test_cleaning_quarantines_rejected_quotes_unmodified(spark, data_dir, store):
    quality.clean_quotes(spark, data_dir, store.location)

    assert rows(store.read("clean_quotes"), "seq", "name", "price") == [
        (1, "NEW", 1),
        (3, "NEW", 3),
    ]
    assert rows(
        store.read("quarantined_quotes"), "seq", "name", "last_raw", "verdict"
    ) == [
        (2, "ACME", "2", "duplicate"),
        (4, "Latest", "-4", "price"),
        (5, None, "NaN", "missing"),
        (6, "ACME", "1", "volume"),
        (7, "ACME", "1", "header"),
        (8, "ACME", "1", "symbol"),
    ]


def test_cleaning_joins_only_duplicate_and_renamed_quotes(
    spark, mostly_sound_dir, store
):
    actual, n_shuffled = run_without_broadcasts(
        quality.clean_quotes,
        spark,
        mostly_sound_dir,
        store,
        "seq",
        "verdict",
        "clean_name",
    )

    assert actual == [
        (n, "duplicate", None) if 1970 <= n < 2000 else (n, "kept", "NEW")
        for n in range(2030)
    ]
    # One shuffle to repartition the small input, and one to count rows per deduplication key.
    assert 2000 <= n_shuffled < 2.5 * 2000


def test_cleaning_applies_bloom_filters_once(spark, mostly_sound_dir, store):
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), scanned_rows(spark) as scan_counts:
        quality.clean_quotes(spark, mostly_sound_dir, store.location)

    # One scan each for validation, deduplication keys, names, Bloom filters and the clean table, plus two for counts.
    assert 1 <= sum(scan_counts) // 2030 <= 7


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_cleaning_handles_nulls_and_exact_duplicates(spark, store, settings):
    repeated = [
        quote("09:00", name="Old", seq=1),
        quote("09:00", name="Old", seq=2),
        quote("09:00", volume=-1, seq=3),
    ]
    nulls = [
        quote("09:10", None, seq=4),
        quote("09:10", last=None, seq=5),
        quote("09:10", index_symbol=None, seq=6),
    ]
    null_ts = quote("09:20", name="Old", ts=None, seq=7)
    latest = quote("09:30", name="New", seq=8)

    with changed_settings(spark, settings):
        validated_df = clean(
            make_quotes(spark, *repeated, *repeated, *nulls, null_ts, latest), store
        )

    assert rows(validated_df, "seq", "verdict", "clean_name") == [
        *[(1, "duplicate", None)] * 2,
        *[(2, "kept", "NEW")] * 2,
        *[(3, "volume", None)] * 2,
        (4, "missing", None),
        (5, "missing", None),
        (6, "header", None),
        (7, "kept", "NEW"),
        (8, "kept", "NEW"),
    ]


def test_warehouse_scorecard_does_not_rescan_landed_quotes(spark, warehouse):
    files = [
        make_snapshot(
            "09:00", ("A", "Acme", 1, 1), ("A", "Acme", 1, 1), (None, None, None, None)
        ),
        make_snapshot("09:00", ("A", "ACME", 2, 1), feed="peapme"),
    ]
    land_archive(
        SnapshotArchive(table(spark, "snapshot_files", files), decode_json),
        warehouse.set_up(),
    )

    with plans_run_by(spark) as plans:
        daily_summary_df = clean_warehouse(spark, warehouse.location)

    assert rows(daily_summary_df, "symbol", "n_quotes", "n_kept", "close") == [
        (None, 1, 0, None),
        ("A", 3, 1, 2),
    ]
    scores = rows(
        warehouse.read("quality_scorecard"),
        "feed",
        "n_quotes",
        "n_missing",
        "n_name",
        "n_duplicate",
    )
    assert scores == [("compA", 3, 1, 2, 2), ("peapme", 1, 0, 0, 0)]
    # One scan each to list the files, apply the validation rules and count the rows.
    assert (
        0
        < sum(
            "Scan" in line and "/landed_quotes" in line
            for plan in plans
            for line in plan
        )
        <= 3
    )


def test_counts_and_drops_missing_values(spark, data_dir, store):
    assert rows(quality.dq_missing(spark, data_dir, store.location)) == [
        (5, "compA", ["name", "last_raw"])
    ]
    assert rows(
        store.read("missing_counts"), "symbol", "name", "last_raw", "volume"
    ) == [(0, 1, 1, 0)]
    assert collect_stored_seqs(store, "complete_quotes") == [1, 2, 3, 4, 6, 7, 8]


def test_applies_latest_name_to_all_quotes_of_renamed_symbol(spark, data_dir, store):
    quality.dq_renames(spark, data_dir, store.location)
    assert (
        values(store.read("renamed_quotes"), "name", "seq")
        == ["Latest"] * 5 + ["ACME"] * 3
    )


def test_parses_prices_and_counts_price_issues(spark, data_dir, store):
    quality.dq_prices(spark, data_dir, store.location)
    assert values(store.read("priced_quotes"), "price", "seq") == [
        1,
        2,
        3,
        -4,
        None,
        1,
        1,
        1,
    ]
    assert rows(store.read("price_problem_counts")) == [
        ("marked", "c", 1),
        ("not_positive", None, 1),
        ("unreadable", None, 1),
    ]


def test_reports_zero_volumes_but_drops_only_negative_volumes(spark, data_dir, store):
    quality.dq_volumes(spark, data_dir, store.location)
    assert rows(store.read("volume_problem_counts")) == [("negative", 1), ("zero", 1)]
    assert collect_stored_seqs(store, "counted_quotes") == [1, 2, 3, 4, 5, 7, 8]


def test_converts_names_to_uppercase(spark, data_dir, store):
    quality.dq_names(spark, data_dir, store.location)
    names = values(store.read("capitalized_quotes"), "name", "seq")
    assert names[:5] == ["OLD", "ACME", "NEW", "LATEST", None]


def test_deduplication_keeps_last_quote_per_symbol_and_timestamp(
    spark, data_dir, store
):
    quality.dq_duplicates(spark, data_dir, store.location)
    assert collect_stored_seqs(store, "unique_quotes") == [1, 4, 5, 6, 7, 8]


def test_deduplication_joins_only_duplicate_quotes(spark, mostly_sound_dir, store):
    actual, n_shuffled = run_without_broadcasts(
        quality.dq_duplicates, spark, mostly_sound_dir, store, "kept_seq"
    )

    assert actual == [(n,) for n in range(2000, 2030)]
    assert collect_stored_seqs(store, "unique_quotes") == [
        *range(1970),
        *range(2000, 2030),
    ]
    # One shuffle to count rows per deduplication key.
    assert 2000 <= n_shuffled < 1.5 * 2000


def test_symbol_pattern_is_configurable(spark, data_dir):
    assert rows(quality.dq_symbols(spark, data_dir), "symbol") == [("B\n",)]
    assert rows(quality.dq_symbols(spark, data_dir, "B|C"), "symbol") == [
        ("1rPA",),
        ("B\n",),
    ]
