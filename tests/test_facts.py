"""Tests for building ticks and OHLCV bars."""

from datetime import date, timedelta

import pytest

from tapeloom.operators.facts import (
    build_company_bars,
    daily_bars,
    build_intraday_bars,
    roll_up_bars,
    ticks,
)
from tests.support import (
    NAN,
    at,
    make_companies,
    day,
    get_physical_plan,
    quote,
    make_quotes,
    rows,
    table,
)

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def test_ticks_require_positive_volume_and_keep_duplicates_and_nulls(spark):
    untraded = [quote("09:00", volume=volume) for volume in (0, -1, None)]
    quotes = make_quotes(
        spark,
        *untraded,
        *[quote("09:10", "A", "2(c)", 5)] * 2,
        quote("09:20", "?", "n/a")
    )
    assert rows(ticks(quotes, make_companies(spark, "A"))) == [
        (at("09:10"), 1, 2, 5),
        (at("09:10"), 1, 2, 5),
        (at("09:20"), None, None, 1),
    ]


def test_daily_bars_aggregate_all_quotes_and_filter_on_total_volume(spark):
    quotes = make_quotes(
        spark,
        quote("1 17:00", last="n/a", volume=10),
        quote("1 12:00", last="9", volume=0),
        quote("1 16:00", last="2", volume=None),
        quote("1 10:00", last="4", volume=-3),
        quote("1 09:00", last=None, volume=0),
        quote("2 09:00", volume=3),
        quote("2 10:00", volume=-3),
        quote("3 09:00", last="nan"),
    )
    assert rows(daily_bars(quotes), "date", *OHLCV_COLUMNS) == [
        (day(1), 4, 9, 2, 2, 7),
        (day(3), None, None, None, None, 1),
    ]


@pytest.mark.parametrize(
    ("earlier", "later"),
    [
        (("09:00", 1), ("09:00", 2)),
        (("00:00", 2**46 - 1), ("00:00:01", 0)),
        (("23:59:59", 2**46 - 2), ("23:59:59", 2**46 - 1)),
        (("09:00", 2**47), ("09:00:01", 0)),
        (("09:00", 5), ("09:00:01", -(2**62))),
        (("09:00", 2**63 - 1), ("09:00:00.000001", -(2**63))),
        (("09:00:00.25", 2), ("09:00:00.5", 1)),
    ],
)
def test_open_and_close_are_ordered_by_timestamp_then_seq(spark, earlier, later):
    closing_quote = quote(later[0], last="3", seq=later[1])
    opening_quote = quote(earlier[0], last="4", seq=earlier[1])
    bars = daily_bars(make_quotes(spark, closing_quote, opening_quote))

    assert "SortAggregate" not in get_physical_plan(bars)
    assert rows(bars, "open", "close") == [(4, 3)]


def test_unmatched_symbols_keep_separate_bars(spark):
    quotes = make_quotes(
        spark, quote("09:00", "X", "1"), quote("09:00", "Y", "2"), quote("09:00", None)
    )
    assert rows(
        build_company_bars(quotes, make_companies(spark, "A")), "cid", "close"
    ) == [(None, 1), (None, 2)]


def test_intraday_bars_use_given_interval(spark):
    quotes = make_quotes(
        spark,
        quote("09:00", last="1"),
        quote("09:14:59", last="2"),
        quote("09:15", last="3"),
    )
    bars = build_intraday_bars(quotes, timedelta(minutes=15))
    assert rows(bars, "start", "open", "close", "n_quotes") == [
        (at("09:00"), 1, 2, 2),
        (at("09:15"), 3, 3, 1),
    ]
    with pytest.raises(ValueError, match="positive length"):
        build_intraday_bars(quotes, timedelta(0))


def test_weekly_rollup_spans_year_boundary_and_deduplicates_days(spark):
    records = [
        (date(2019, 12, 30), NAN, 5, 4, 4, 10),
        (date(2019, 12, 31), 3, 6, 2, 5, 20),
        (date(2019, 12, 31), 9, 9, 1, 9, 19),
        (date(2020, 1, 2), 4, 4, 3, None, None),
    ]
    bars = table(
        spark,
        "daystocks",
        ({"cid": 1, **dict(zip(("date", *OHLCV_COLUMNS), bar))} for bar in records),
    )
    weekly_bars = roll_up_bars(bars, ["week"])
    assert rows(weekly_bars, "period_start", *OHLCV_COLUMNS, "n_days") == [
        (date(2019, 12, 30), 3, 6, 2, 5, 30, 3)
    ]
