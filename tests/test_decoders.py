"""Tests for decoding JSON and pickled snapshots from tables and folders. The corrupt files are synthetic."""

import bz2
import pickle
import sys
import zipfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tapeloom.loading.archive import load_archive
from tapeloom.plans.archive import (
    frame_archive_scan,
    mixed_archive_scan,
    snapshot_scan,
    union_snapshots,
)
from tapeloom.plans.loads import frame_archive_load
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.folders import load_folder_archive
from tapeloom.sources.frame_snapshots import make_frame_decoder, extract_quotes
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.storage.tables import TableStore
from tests.support import (
    NAN,
    at,
    day,
    append_input_file,
    serialize_snapshot,
    rows,
    make_snapshot,
    table,
    values,
    write_files,
)

QUOTE_COLUMNS = ("row_no", "index_symbol", "symbol", "name", "last_raw", "volume")


def make_snapshot_path(index):
    return f"2020/compA 2020-01-01 09:00:00.{index:06}"


def make_archive(spark, *contents, name="snapshot_files", decoder=decode_json):
    files = (
        {"path": make_snapshot_path(index), "content": content}
        for index, content in enumerate(contents)
    )
    return SnapshotArchive(table(spark, name, files), decoder)


def make_pickle_archive(spark, *contents):
    return make_archive(
        spark,
        *contents,
        name="frame_files",
        decoder=make_frame_decoder(trusted=True, ending=".bz2"),
    )


def test_malformed_json_rejects_entire_file(spark):
    malformed = (
        *(
            '[{"symbol": "A"}, {"sym',
            '[{"symbol": "A"}',
            '{"symbol": "A"}',
            "[{}] trailing",
            "[{}] [{}]",
        ),
        *(
            "[{}], [{}]",
            "[{}]]",
            "[{},]",
            "[{}, 1]",
            "[{}, null]",
            "[[{}]]",
            '[""]',
            '""',
            "null",
            "7",
            " ",
        ),
        *("[{'symbol': 'A'}]", '[{"last": NaN}]', "<html></html>"),
    )
    archive = make_archive(spark, " [ {} ]\n", "[]", None, "", *malformed)

    assert (
        values(archive.report(), "reason", "path")
        == [None, None, "empty", "empty"] + ["unreadable"] * 19
    )
    assert rows(archive.quotes(), "path") == [(make_snapshot_path(0),)]


def test_invalid_json_value_nulls_only_its_field(spark):
    content = """[
        {"volume": 5, "last": 1.5, "name": "É", "symbol": "A", "index": "a", "other": {"symbol": "no"}},
        {"Symbol": "no", "last": "2 (c)", "volume": "12"},
        {"volume": 2.0}, {"volume": 1e3}, {"volume": 9223372036854775808}, {"volume": [1]},
        {"volume": -9223372036854775808}
    ]"""
    assert rows(make_archive(spark, content).quotes(), *QUOTE_COLUMNS) == [
        (1, "a", "A", "É", "1.5", 5),
        (2, None, None, None, "2 (c)", None),
        *((row_no, None, None, None, None, None) for row_no in range(3, 7)),
        (7, None, None, None, None, -(2**63)),
    ]


def test_unpickling_requires_trusted_source(spark, sample_dir):
    with pytest.raises(PermissionError):
        make_frame_decoder()
    for job in (
        frame_archive_scan,
        mixed_archive_scan,
        union_snapshots,
        frame_archive_load,
    ):
        with pytest.raises(PermissionError):
            job(spark, sample_dir)


def test_frame_columns_match_by_name_and_missing_values_become_null(spark):
    columns = {
        "volume": [3.0, NAN, 1.5, 1e30],
        "other": 1,
        "last": [1.5, "2 (c)", NAN, np.float32(0.5)],
        "symbol": ["A", None, pd.NA, "nan"],
    }
    content = serialize_snapshot(
        pd.DataFrame(columns, index=["a", "a", None, "\ud800"])
    )

    assert rows(make_pickle_archive(spark, content).quotes(), *QUOTE_COLUMNS) == [
        (1, "a", "A", None, "1.5", 3),
        (2, "a", None, None, "2 (c)", None),
        (3, None, None, None, None, None),
        (4, "?", "nan", None, "0.5", None),
    ]


def test_corrupt_pickle_is_skipped_with_reason(spark):
    valid_pickle = serialize_snapshot(pd.DataFrame({"symbol": ["A"]}))
    archive = make_pickle_archive(
        spark,
        valid_pickle,
        serialize_snapshot(pd.DataFrame()),
        None,
        b"",
        valid_pickle[:-9],
        b"junk",
        serialize_snapshot([1]),
    )
    assert [row[1:] for row in rows(archive.report(), "path", "n_rows", "reason")] == [
        (1, None),
        (0, None),
        *[(None, "empty")] * 2,
        *[(None, "unreadable")] * 3,
    ]


def test_frame_archive_scan_matches_pandas(spark, sample_dir, tmp_path):
    landed_df = frame_archive_scan(spark, sample_dir, str(tmp_path), trusted=True)
    skip_reasons = dict(
        rows(TableStore(spark, str(tmp_path)).read("skipped_files"), "path", "reason")
    )

    expected = []
    for file in pq.read_table(f"{sample_dir}/frame_files.parquet").to_pylist():
        if skip_reasons.get(file["path"]) in ("not_listed", "bad_time"):
            continue
        try:
            pdf = pickle.loads(bz2.decompress(file["content"]))
            pdf = pdf.reindex(columns=["symbol", "name", "volume"])
        except (AttributeError, EOFError, TypeError, ValueError):
            assert file["path"] in skip_reasons
            continue
        for row_no, row in enumerate(pdf.itertuples(), 1):
            expected.append(
                (
                    file["path"],
                    row_no,
                    *(None if pd.isna(value) else value for value in row),
                )
            )

    assert len(expected) > 100
    assert rows(
        landed_df, "path", "row_no", "index_symbol", "symbol", "name", "volume"
    ) == sorted(expected)


def test_snapshot_scan_partitions_by_day_and_is_idempotent(spark, tmp_path):
    files = [
        make_snapshot("1 09:00", ("A", "ACME", "2(c)", 1)),
        make_snapshot("2 09:00", ("A", "ACME", 3, 1)),
    ]
    append_input_file(tmp_path, "snapshot_files", files)

    for _ in range(2):
        landed_df = snapshot_scan(spark, str(tmp_path), str(tmp_path / "out"))

    assert rows(landed_df, "price") == [(2,), (3,)]
    first_day_df = spark.read.parquet(
        str(tmp_path / "out/landed_quotes/day=2020-01-01")
    )
    assert rows(first_day_df, "last_raw") == [("2(c)",)]


def test_union_snapshots_combines_json_and_pickle_formats(spark, tmp_path):
    pdf = pd.DataFrame({"symbol": ["B"], "last": [3.0]}, index=["B"])
    append_input_file(
        tmp_path, "snapshot_files", [make_snapshot("09:00", ("A", "ACME", 2, 1))]
    )
    append_input_file(
        tmp_path,
        "frame_files",
        [{"path": make_snapshot_path(0), "content": serialize_snapshot(pdf)}],
    )

    assert rows(
        union_snapshots(spark, str(tmp_path), trusted=True),
        "format",
        "ts",
        "symbol",
        "name",
        "price",
    ) == [
        ("frame", at("09:00"), "B", None, 3),
        ("json", at("09:00"), "A", "ACME", 2),
    ]


def test_folder_archive_preserves_file_names(spark, tmp_path):
    root = tmp_path / "an archive é"
    valid_file = make_snapshot("09:00", ("A", "É", 2, 1), ending="%20#?[é]*.json")
    empty_file = make_snapshot("09:10") | {"content": b""}
    invalid_utf8_file = make_snapshot("09:20") | {"content": b'[{"name": "\xe9"}]'}
    excluded_files = [
        valid_file | {"path": f"{folder}/compA {at('09:00')}"}
        for folder in ("2018", "2020/spare")
    ]
    write_files(root, [valid_file, empty_file, invalid_utf8_file, *excluded_files])

    assert rows(
        load_folder_archive(spark, str(root)).report(), "path", "n_rows", "reason"
    ) == [
        (valid_file["path"], 1, None),
        (empty_file["path"], None, "empty"),
        (invalid_utf8_file["path"], None, "unreadable"),
    ]


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder_archive(spark, str(tmp_path / "mistyped"))


def test_json_decoder_preserves_raw_prices_and_accepts_long_numbers(spark):
    prices = ["41.20", "2e2", "1e400", "-0", "9" * 1200]
    json_objects = [f'{{"last" : {price}}}' for price in prices]
    json_objects.append(f'{{"volume": {"9" * 1200}, "name": ",\\"last\\":1.0}}"}}')

    quotes = make_archive(
        spark, f"[{', '.join(json_objects)}]", '[{"last": 01}]'
    ).quotes()

    assert values(quotes, "last_raw", "row_no") == [*prices, None]
    assert rows(quotes.where("row_no = 6"), "name", "volume") == [
        (',"last":1.0}', None)
    ]


def test_extract_quotes_is_vectorized_for_homogeneous_columns():
    def count_calls(n_rows):
        pdf = pd.DataFrame(
            {"symbol": "A", "name": "É", "last": 1.5, "volume": 2.0}, ["A"] * n_rows
        )
        calls = []
        sys.setprofile(lambda *event: calls.append(event))
        extract_quotes(pdf)
        sys.setprofile(None)
        return len(calls)

    assert count_calls(10) >= count_calls(10_000)


def test_pickle_compression_is_inferred_from_extension(spark, tmp_path):
    extensions = (
        ".bz2",
        ".gz",
        ".xz",
        ".pkl.gz",
        ".zip",
        ".tar",
        ".tar.gz",
        ".tar.bz2",
        ".tar.xz",
        ".pkl",
        "",
    )
    payloads = {}
    for extension in extensions:
        pd.DataFrame({"symbol": ["A"]}).to_pickle(tmp_path / f"frame{extension}")
        payloads[extension] = (tmp_path / f"frame{extension}").read_bytes()
    with zipfile.ZipFile(tmp_path / "frame.zip", "a") as zip_file:
        zip_file.writestr("second", payloads[""])
    valid_cases = [*payloads.items(), (".TAR.GZ", payloads[".tar.gz"])]
    invalid_cases = [
        (".gz", payloads[".bz2"]),
        (".tar", payloads[".tar.gz"]),
        ("", payloads[".xz"]),
        (".gz", payloads[".gz"][:-4]),
    ]
    invalid_cases.append((".zip", (tmp_path / "frame.zip").read_bytes()))
    files = (
        {"path": make_snapshot_path(n) + extension, "content": content}
        for n, (extension, content) in enumerate(valid_cases + invalid_cases)
    )

    report = SnapshotArchive(
        table(spark, "mixed_files", files), make_frame_decoder(trusted=True)
    ).report()

    assert values(report, "n_rows", "path") == [1] * len(valid_cases) + [None] * len(
        invalid_cases
    )


def test_mixed_archive_scan_matches_pandas_read_pickle(
    spark, sample_dir, store, tmp_path
):
    landed_df = mixed_archive_scan(spark, sample_dir, store.location, trusted=True)
    skip_reasons = dict(rows(store.read("skipped_files"), "path", "reason"))
    files = pq.read_table(f"{sample_dir}/mixed_files.parquet").to_pylist()

    expected = []
    for file in (file for file in files if file["path"] not in skip_reasons):
        write_files(tmp_path, [file])
        symbols = pd.read_pickle(tmp_path / file["path"]).reindex(columns=["symbol"])[
            "symbol"
        ]
        expected += [
            (file["path"], n, None if pd.isna(symbol) else symbol)
            for n, symbol in enumerate(symbols, 1)
        ]

    assert len(skip_reasons) < 0.2 * len(files)
    assert rows(landed_df, "path", "row_no", "symbol") == sorted(expected)


def test_file_skipped_for_missing_module_is_retried_on_next_load(spark, warehouse):
    valid_pickle = serialize_snapshot(pd.DataFrame({"symbol": ["A"]}))
    # A synthetic pickle that references a class from a module that isn't installed.
    load_archive(
        make_pickle_archive(
            spark, bz2.compress(b"cno_such_module\nFrame\n."), b"junk", valid_pickle
        ),
        warehouse,
    )
    skipped = rows(warehouse.read("skipped_files"), "reason", "error")
    assert skipped == [
        ("missing_module", "ModuleNotFoundError"),
        ("unreadable", "OSError"),
    ]

    assert load_archive(
        make_pickle_archive(spark, valid_pickle, valid_pickle, valid_pickle), warehouse
    ) == [day(1)]
    assert rows(warehouse.file_done.read()) == [
        (make_snapshot_path(0),),
        (make_snapshot_path(2),),
    ]
