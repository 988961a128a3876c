"""Tests for running user-supplied SQL through the console."""

import duckdb
import pytest

from tapeloom.console import SqlConsole, InvalidQueryError, read_result
from tapeloom.operators.rolling import BandConfig
from tapeloom.plans.console import adhoc_sql
from tapeloom.session import changed_settings
from tapeloom.storage.tables import TableStore
from tests.support import (
    LARGE_SCALE_CONF,
    make_bars,
    make_companies,
    day,
    duckdb_over,
    rows,
    table,
)


@pytest.fixture
def console(spark):
    tables = {
        "companies": make_companies(spark, "A", "L'B"),
        "daystocks": make_bars(spark, {1: [1, 3]}),
    }
    return SqlConsole(spark, tables)


@pytest.fixture(scope="module")
def guarded(spark):
    return TableStore(spark).write("guarded", spark.range(1)).name


def test_each_statement_returns_full_result_or_error(spark, console, store):
    statements = {
        1: "-- a comment\nSELECT id, symbol, id, NULL AS nothing FROM companies;",
        2: "SELECT id FROM companies WHERE symbol = 'DROP; UPDATE'",
        3: "SELECT 1 / (id - 2) FROM companies",
        4: "SELECT missing FROM companies",
        5: None,
    }
    queries_df = table(
        spark,
        "console_queries",
        ({"query_id": i, "sql_text": s} for i, s in statements.items()),
    )

    results = rows(console.answer_all(queries_df, store))

    assert results[:2] == [
        (1, True, ["id", "symbol", "id", "nothing"], 2, None),
        (2, True, ["id"], 0, None),
    ]
    assert [(*result[:4], bool(result[4])) for result in results[2:]] == [
        (query_id, False, None, None, True) for query_id in (3, 4, 5)
    ]
    assert sorted(read_result(store, 1).collect()) == [
        (1, "A", 1, None),
        (2, "L'B", 2, None),
    ]


# Synthetic attempts to modify tables or session state through the console.
@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE {table}",
        "TRUNCATE TABLE {table}",
        "INSERT INTO {table} VALUES (2)",
        "WITH two AS (SELECT 2) INSERT INTO {table} SELECT * FROM two",
        "FROM companies INSERT INTO {table} SELECT id",
        "SELECT 1; DROP TABLE {table}",
        "BEGIN DROP TABLE {table}; END",
        "EXECUTE IMMEDIATE 'DROP TABLE {table}'",
        "SET spark.sql.shuffle.partitions = 1",
        "RESET",
        "/* nothing */",
    ],
)
def test_rejects_anything_but_a_single_read_only_query_before_execution(
    spark, console, guarded, statement
):
    with pytest.raises(InvalidQueryError):
        console.query(statement.format(table=guarded))
    assert rows(spark.table(guarded)) == [(0,)]


def test_query_parameters_are_bound_as_literals(console):
    named_params_sql = (
        "SELECT id, :since AS since FROM companies WHERE symbol = :symbol"
    )
    assert rows(
        console.query(named_params_sql, {"symbol": "L'B", "since": day(1)})
    ) == [(2, day(1))]
    # Synthetic SQL injection attempts.
    assert (
        rows(
            console.query("SELECT id FROM companies WHERE symbol = ?", ["' OR '' = '"])
        )
        == []
    )
    assert (
        rows(
            console.query(
                "SELECT id FROM companies WHERE symbol = ?", ["\\' OR true --"]
            )
        )
        == []
    )


def test_bands_apply_to_any_result_with_required_columns(console):
    bands_df = console.bands_over(
        "SELECT cid, date, close * ? AS close FROM daystocks", [2], BandConfig(2, 0)
    )
    assert rows(bands_df, "close", "middle_band") == [(2, None), (6, 4)]

    with pytest.raises(ValueError, match="date, close"):
        console.bands_over("SELECT cid FROM daystocks")


def test_console_matches_duckdb_on_sample_statements(spark, sample_dir):
    expected = []
    with duckdb_over(sample_dir) as connection:
        for query_id, sql_text in connection.sql(
            "FROM console_queries ORDER BY query_id"
        ).fetchall():
            try:
                result = connection.sql(f"FROM ({(sql_text or '').rstrip(';')})")
                expected.append(
                    (query_id, True, list(result.columns), len(result.fetchall()))
                )
            except duckdb.Error:
                expected.append((query_id, False, None, None))

    assert rows(adhoc_sql(spark, sample_dir).drop("error")) == expected


def test_stored_results_preserve_column_names_types_and_row_order(
    spark, console, store
):
    statements = [
        "SELECT struct(a.symbol, b.symbol) AS s, 1 AS `a.b c` FROM companies a, companies b ORDER BY 1 DESC",
        "SELECT named_struct('interval_days', id) AS s, INTERVAL '1 2' DAY TO HOUR FROM companies ORDER BY id",
        "SELECT array(NULL), struct(), map('k', struct(NULL AS x, 2 AS X)), CAST(NULL AS struct<a: int>)",
        "SELECT id FROM range(0, 5000, 1, 7) ORDER BY hash(id)",
        "SELECT make_interval(1, 2, 3) AS span",
    ]
    queries_df = table(
        spark,
        "console_queries",
        ({"query_id": i, "sql_text": s} for i, s in enumerate(statements)),
    )

    with changed_settings(spark, LARGE_SCALE_CONF):
        assert rows(console.answer_all(queries_df, store), "error") == [(None,)] * 5

    for query_id, statement in enumerate(statements):
        stored_df = read_result(store, query_id)
        expected_df = spark.sql(statement)
        assert stored_df.dtypes == expected_df.dtypes
        assert (
            stored_df.selectExpr("string(struct(*))").collect()
            == expected_df.selectExpr("string(struct(*))").collect()
        )
