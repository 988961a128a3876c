"""Tests for CSV and JDBC reads and writes. The database is embedded in the test's Spark process."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from tapeloom.runtime import create_local_df
from tapeloom.sources.csv_files import read_csv, write_csv
from tapeloom.sources.database import JdbcDatabase
from tests.support import INF, NAN, assert_same_rows, at, day, rows

# Synthetic strings that CSV writers and readers tend to alter.
EDGE_CASE_STRINGS = (
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'end\\"',
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "\n",
        " ",
        " padded ",
    ),
    *("\t", "#comment", "null", "\\N", "é😀", "﻿marked", "x" * 5000),
)


@pytest.fixture
def database(spark):
    with JdbcDatabase.embedded(spark) as embedded_db:
        yield embedded_db


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    records = [(text, text) for text in (*EDGE_CASE_STRINGS, None, "")]
    source_df = create_local_df(spark, records, "one string, other string")
    write_csv(source_df, str(tmp_path / "csv"))

    actual = rows(read_csv(spark, str(tmp_path / "csv"), source_df.schema))

    assert_same_rows(
        actual, [(text, text) for text in (*EDGE_CASE_STRINGS, None, None)]
    )


def test_csv_round_trip_preserves_numbers_dates_and_timestamps(spark, tmp_path):
    edge_values = (-(2**63), date(1, 1, 1), datetime(2020, 3, 29, 2, 30, 0, 1))
    records = [
        (number, *edge_values) for number in (NAN, INF, -INF, 1e-45, 3.4e38, 0.1, None)
    ]
    source_df = create_local_df(
        spark, records, "number float, whole bigint, day date, time timestamp_ntz"
    )
    write_csv(source_df, str(tmp_path / "csv"))

    assert repr(rows(read_csv(spark, str(tmp_path / "csv"), source_df.schema))) == repr(
        rows(source_df)
    )


def test_csv_omits_header_and_writes_null_as_empty_field(spark, tmp_path):
    write_csv(
        create_local_df(spark, [(1, None, "x")], "a int, b string, c string"),
        str(tmp_path / "csv"),
    )
    assert (
        "".join(file.read_text() for file in (tmp_path / "csv").glob("*.csv"))
        == "1,,x\n"
    )


@pytest.mark.parametrize("record", ["one,2", "1", "1,2,3"])
def test_csv_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f"1,2\n{record}\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED|FAILED_READ_FILE"
    ):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_jdbc_append_preserves_existing_rows(spark, database):
    assert database.append(spark.range(3), "numbers") == 3
    assert database.append(spark.range(2), "numbers") == 2
    assert rows(database.query("SELECT * FROM numbers")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("n_stored", [0, 3])
def test_failed_jdbc_append_leaves_no_partial_rows(spark, database, n_stored):
    database.append(spark.range(n_stored), "numbers")
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))

    with pytest.raises(PySparkException, match="stopped"):
        database.append(
            spark.range(100, numPartitions=2).withColumn("id", failing_col), "numbers"
        )

    assert database.count("numbers") == n_stored


def test_partitioned_jdbc_read_returns_each_row_exactly_once(spark, database):
    records = [(n**3, day(n + 5), at(f"{n + 5} 09:00")) for n in range(-4, 9)] + [
        (None, None, None)
    ]
    source_df = create_local_df(
        spark, records, "number bigint, date date, time timestamp_ntz"
    )
    database.append(source_df, "points")

    for column in source_df.columns:
        partitioned_df = database.query(
            "SELECT * FROM points", split_on=column, fetch_size=2
        )
        assert partitioned_df.rdd.getNumPartitions() == database.connections
        assert rows(partitioned_df) == rows(source_df)


def test_execute_binds_parameters_as_values(database):
    database.execute("CREATE TABLE notes (id INT, note VARCHAR(99))")
    assert (
        database.execute("INSERT INTO notes VALUES (?, ?)", 1, "L'; DROP TABLE notes")
        == 1
    )
    assert rows(database.query("SELECT * FROM notes")) == [(1, "L'; DROP TABLE notes")]


def test_query_binds_parameters_as_values_and_leaves_no_temp_table(spark, database):
    # Synthetic SQL injection attempts.
    notes = ["' OR '' = '", "%", "L'; DROP TABLE notes --", "?"]
    records = [
        (note, day(n), at(f"{n} 09:00"), n % 2 == 0) for n, note in enumerate(notes, 1)
    ]
    database.append(
        create_local_df(
            spark, records, "NOTE string, D date, T timestamp_ntz, EVEN boolean"
        ),
        "notes",
    )
    query = "SELECT * FROM notes WHERE LOCATE(?, note) > 0 AND d <= ? AND t >= ? AND even = ? AND '?' <> ''"

    for record in records:
        assert rows(database.query(query, record, split_on="D", fetch_size=1)) == [
            record
        ]
    assert database.count("sys.systables WHERE tabletype = 'T'") == 1


def test_embedded_database_is_dropped_on_context_exit(spark):
    with JdbcDatabase.embedded(spark) as database:
        database.execute("CREATE TABLE notes (id INT)")
    with pytest.raises(Py4JJavaError, match="not found"):
        database.execute("DROP TABLE notes")
