"""Tests for parsing raw price strings."""

import numpy as np
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tapeloom.operators.facts import downcast_types
from tapeloom.operators.quotes import filter_priced_quotes, with_price
from tests.support import get_physical_plan, quote, make_quotes, rows, table, values

# Synthetic price strings, most of them deliberately malformed.
PARSEABLE_PRICES = {
    "41.25": 41.25,
    "2 318.5 (s)": 2318.5,
    "7.5(c)": 7.5,
    "7.": 7,
    ".5": 0.5,
    "2e2": 200,
    "+1E-50": 0,
    "- 6.5": -6.5,
    "3(4)(5": 3,
}
UNPARSEABLE_PRICES = (
    *(
        None,
        "",
        " ",
        ".",
        "(c)",
        "n/a",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "47,25",
        "64d",
        "64f",
        "3_1",
    ),
    *("1e60", "1e", "0x1p3", "7\n", "\t7", "7\xa0000", "٧", "1.2.3", "--1"),
)


def collect_parsed_prices(spark, raw_prices):
    quotes = make_quotes(
        spark, *(quote("09:00", last=raw_price) for raw_price in raw_prices)
    )
    return values(with_price(quotes), "price", "seq")


def reference_parse_price(raw_price):
    cleaned = raw_price.partition("(")[0].replace(" ", "")
    if not set(cleaned) <= set("0123456789+-.eE"):
        return None
    try:
        price = float(cleaned)
    except ValueError:
        return None
    return (
        float(np.float32(price))
        if abs(price) <= float(np.finfo(np.float32).max)
        else None
    )


def test_strips_markers_and_spaces(spark):
    assert collect_parsed_prices(spark, PARSEABLE_PRICES) == list(
        PARSEABLE_PRICES.values()
    )


def test_unparseable_prices_become_null(spark):
    assert collect_parsed_prices(spark, UNPARSEABLE_PRICES) == [None] * len(
        UNPARSEABLE_PRICES
    )


@examples(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789" * 3 + "..+-eE (,d\n", max_size=7),
        min_size=100,
        max_size=100,
    )
)
def test_parsed_prices_match_python_reference(spark, raw_prices):
    assert collect_parsed_prices(spark, raw_prices) == [
        reference_parse_price(raw_price) for raw_price in raw_prices
    ]


def test_price_filters_do_not_repeat_parsing(spark, sample_dir):
    quotes = spark.read.parquet(f"{sample_dir}/raw_quotes.parquet")
    assert (
        get_physical_plan(
            filter_priced_quotes(quotes).filter("price > 1 AND price < 9")
        ).count("RLIKE")
        == 1
    )


def test_downcast_reports_overflow_instead_of_wrapping(spark):
    companies = [
        {"id": 32767, "symbol": "FITS", "mid": -128},
        {"id": 32768, "symbol": "WIDE", "mid": 128},
    ]
    prices = {"FITS": "1", "WIDE": "1e60", "UNKNOWN": "n/a"}
    quotes = make_quotes(
        spark, *(quote("09:00", symbol, last) for symbol, last in prices.items())
    )

    downcast_df = downcast_types(quotes, table(spark, "companies", companies))

    assert rows(downcast_df, "seq", "cid", "mid", "price", "overflowed") == [
        (1, 32767, -128, 1.0, []),
        (2, None, None, None, ["cid", "mid", "price"]),
        (3, None, None, None, []),
    ]
