"""Tests for cross-row data quality audits, using hand-computed expected results."""

from tapeloom.operators.audits import (
    count_orphan_facts,
    count_price_conflicts,
    reconcile_ticks_with_bars,
    traded_volumes,
    volume_accumulation,
)
from tests.support import INF, at, day, quote, make_quotes, rows, table


def test_price_conflicts_use_latest_other_feed_price_within_ten_minute_lookback(spark):
    reference = [
        quote("09:50", last="1"),
        quote("09:55", last="2"),
        quote("09:55", last="3", feed="compB"),
    ]
    times = ("09:49:59", "09:55", "10:05", "10:05", "10:05:01")
    audited = [
        quote(time, last="3.5" if time == "10:05" else "3", feed="peapme")
        for time in times
    ]

    assert rows(count_price_conflicts(make_quotes(spark, *audited, *reference))) == [
        ("1rPA", day(1), 3, 2, 0.5)
    ]


def test_cumulative_volumes_resent_quotes_and_overlapping_feeds_are_not_double_counted(
    spark,
):
    cumulative = [
        quote(f"{n} {hour}:00", "TOTAL", volume=hour)
        for n in (1, 2)
        for hour in (10, 11, 12)
    ]
    incremental = [
        quote("10:00", "PLAIN", volume=99),
        quote("10:00", "PLAIN", volume=5),
        quote("11:00", "PLAIN"),
    ]
    quotes_df = make_quotes(
        spark,
        *cumulative,
        *incremental,
        quote("10:00", "PLAIN", volume=5, feed="peapme"),
    )

    assert rows(volume_accumulation(quotes_df)) == [
        ("PLAIN", "compA", 1, 1, 6, 1, False),
        ("PLAIN", "peapme", 0, 0, 5, 5, False),
        ("TOTAL", "compA", 4, 0, 66, 24, True),
    ]
    assert rows(traded_volumes(quotes_df, min_steps=4)) == [
        ("PLAIN", day(1), 6, "compA", False),
        ("TOTAL", day(1), 12, "compA", True),
        ("TOTAL", day(2), 12, "compA", True),
    ]
    assert rows(traded_volumes(quotes_df, min_steps=5), "volume") == [
        (6,),
        (33,),
        (33,),
    ]


def test_orphan_facts_are_counted_by_reason(spark):
    bars_df = table(
        spark,
        "daystocks",
        ({"date": day(1), "cid": cid} for cid in (1, 2, 3, 4, 0, None)),
    )
    companies_df = table(
        spark, "companies", [{"id": 1, "mid": 11}, {"id": 2, "mid": 99}, {"id": 3}]
    )

    result_df = count_orphan_facts(
        {"bars": bars_df}, companies_df, table(spark, "markets", [{"id": 11}])
    )

    expected_counts = {"ambiguous": 1, "no_company": 1, "no_market": 2, "null_cid": 1}
    assert dict(rows(result_df, "reason", "n_rows")) == expected_counts


def test_reconciliation_reports_first_failing_check(spark):
    tick = {"date": at("09:00"), "value": 5, "volume": 1}
    bar = {"date": day(1), "low": 4, "high": 6, "volume": 1}
    cases = {
        "no_bar": ([tick], []),
        "no_ticks": ([], [bar, bar]),
        "several_bars": ([tick], [bar, bar]),
        "volume_differs": ([tick, tick | {"value": 9}], [bar]),
        "price_outside": ([tick | {"value": 3}], [bar]),
        "ok": ([tick, tick | {"value": INF, "volume": None}], [bar]),
    }
    ticks = [
        row | {"cid": cid}
        for cid, (case_ticks, _) in enumerate(cases.values(), 1)
        for row in case_ticks
    ]
    bars = [
        row | {"cid": cid}
        for cid, (_, case_bars) in enumerate(cases.values(), 1)
        for row in case_bars
    ]

    result_df = reconcile_ticks_with_bars(
        table(spark, "stocks", ticks), table(spark, "daystocks", bars)
    )

    assert rows(result_df, "cid", "status") == list(enumerate(cases, 1))
