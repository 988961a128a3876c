"""Tests that sketch-based estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import col, lit, when

from tapeloom.operators.sketches import estimate_active_symbols, find_frequent_symbols
from tests.support import at, rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_bulk_quotes(spark, symbol_col):
    ts = lit(str(at("09:00"))).cast("timestamp_ntz")
    columns = {
        "feed": lit("compA"),
        "ts": ts,
        "symbol": symbol_col.cast("string"),
        "volume": lit(1),
    }
    return spark.range(200_000, numPartitions=8).withColumns(columns)


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    quotes = make_bulk_quotes(spark, col("id"))
    [(estimate,)] = rows(
        estimate_active_symbols(quotes.coalesce(1), ["day"]), "n_symbols"
    )

    assert estimate == pytest.approx(200_000, rel=0.05)
    assert rows(
        estimate_active_symbols(quotes.union(quotes), ["day"]), "n_symbols"
    ) == [(estimate,)]


def test_finds_frequent_symbol_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    symbol_col = (
        when(id_col % 500 == 0, -1).when(id_col % 1001 == 1, -2).otherwise(id_col)
    )
    assert rows(
        find_frequent_symbols(make_bulk_quotes(spark, symbol_col)), "symbol", "n_quotes"
    ) == [("-1", pytest.approx(400, abs=200))]
