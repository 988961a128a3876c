"""Tests for technical indicators, validated against pandas and hand-computed results."""

from random import Random

import pandas as pd
import pytest

from tapeloom.operators.closes import (
    get_daily_closes,
    compute_max_drawdowns,
    forward_fill_closes,
    find_trading_gaps,
    build_trading_calendar,
)
from tapeloom.operators.indicators import find_breakouts, find_crossovers, with_bands
from tapeloom.operators.rolling import BandConfig
from tapeloom.operators.smoothing import compute_macd
from tapeloom.session import changed_settings
from tests.support import INF, NAN, assert_same_rows, make_bars, day, rows


def random_closes(seed, count):
    rng = Random(seed)
    return [rng.randrange(400, 800) / 8 for _ in range(count)]


def to_rows_with_nulls(*columns):
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in zip(*columns, strict=True)
    ]


@pytest.mark.parametrize(
    "bands", [BandConfig(), BandConfig(2, 0.5), BandConfig(32, 1), BandConfig(33, 3)]
)
def test_bollinger_bands_match_pandas(spark, bands):
    closes = random_closes(0, 90)
    closes[40] = None
    window = pd.Series(closes).rolling(bands.length)
    middle = window.mean()
    half_width = bands.width * window.std()

    bands_df = with_bands(
        make_bars(spark, {1: closes}), ["cid"], ["date"], "close", bands
    )

    assert_same_rows(
        rows(bands_df, "position", "middle_band", "upper_band", "lower_band"),
        to_rows_with_nulls(
            range(1, 91), middle, middle + half_width, middle - half_width
        ),
    )


def test_constant_closes_have_zero_stddev_after_outlier(spark):
    bands_df = with_bands(
        make_bars(spark, {1: [3e38] + [0.1] * 10}), ["cid"], ["date"], "close"
    )
    [(close, stddev, upper)] = rows(
        bands_df.where("position = 11"), "close", "deviation", "upper_band"
    )
    assert (stddev, upper) == (0, close)


@pytest.mark.parametrize("arguments", [(1, 2), (10, -1)])
def test_band_config_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError, match="bands need"):
        BandConfig(*arguments)


def test_daily_closes_require_finite_positive_price_and_valid_cid(spark):
    bars = make_bars(spark, {1: [2, None, NAN, INF, 0, -1], 0: [1], None: [1]}).union(
        make_bars(spark, {1: [3]})
    )
    assert rows(get_daily_closes(bars)) == [(1, day(1), 3)]


def test_consecutive_closes_outside_bands_form_one_breakout(spark):
    closes = get_daily_closes(
        make_bars(spark, {1: [10] * 10 + [20, 40, 10], 2: [10] * 9 + [5], 3: [7] * 12})
    )
    assert rows(find_breakouts(closes)) == [
        (1, day(11), day(12), "above", 2, 40),
        (2, day(10), day(10), "below", 1, 5),
    ]


def test_crossover_is_detected_across_days_with_equal_moving_averages(spark):
    closes = get_daily_closes(make_bars(spark, {1: [1, 2, 2, 2, 3, 3, 1, 1, 5]}))
    assert rows(find_crossovers(closes, 1, 2), "date", "side") == [
        (day(7), "down"),
        (day(9), "up"),
    ]


def test_ema_state_carries_across_arrow_batches(spark):
    closes_by_cid = {
        cid: random_closes(cid, count) for cid, count in enumerate((1, 7, 30, 2, 64), 1)
    }
    expected = []
    for cid, closes in closes_by_cid.items():
        fast = slow = closes[0]
        signal = 0.0
        for day_number, close in enumerate(closes, 1):
            fast = fast + 2 / 13 * (close - fast)
            slow = slow + 2 / 27 * (close - slow)
            signal += 2 / 10 * (fast - slow - signal)
            expected.append((cid, day(day_number), fast, slow, fast - slow, signal))

    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            rows(compute_macd(get_daily_closes(make_bars(spark, closes_by_cid)))),
            expected,
        )


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    closes = get_daily_closes(
        make_bars(spark, {1: [4, 8, 8, 2, 2, 7, 8], 2: [4, 1, 3], 3: [1, 1, 2]})
    )
    assert rows(compute_max_drawdowns(closes)) == [
        (1, 0.75, day(2), day(4), day(7)),
        (2, 0.75, day(1), day(2), None),
        (3, 0, None, None, None),
    ]


def test_gaps_and_forward_fill_use_trading_days_only(spark):
    all_bars = make_bars(spark, {1: [5, 0, 0, 0, 6], None: [1] * 6})
    bars = all_bars.where((all_bars.close > 0) & (all_bars.date != day(3)))
    calendar = build_trading_calendar(bars)

    assert rows(find_trading_gaps(bars, calendar)) == [(1, day(1), day(5), 2)]
    assert rows(
        forward_fill_closes(get_daily_closes(bars), calendar), "date", "close", "filled"
    ) == [
        (day(1), 5, False),
        (day(2), 5, True),
        (day(4), 5, True),
        (day(5), 6, False),
    ]
