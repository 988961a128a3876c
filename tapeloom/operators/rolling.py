"""Moving averages, standard deviations and Bollinger bands. Window lengths are in rows, not days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, expr, lag, stddev_samp, when

BAND_COLUMNS = ("middle_band", "upper_band", "lower_band")

_MAX_LAG_WINDOW_LENGTH = 32


def with_moving_statistics(
    rows: DataFrame,
    series: WindowSpec,
    value: str,
    length: int,
    mean: str = "mean",
    deviation: str = "deviation",
) -> DataFrame:
    """Add the mean and sample standard deviation of the last ``length`` rows.

    Both are null unless the window holds ``length`` non-null values.

    Spark recomputes a sliding frame's aggregate for every row. For short windows it is twice as fast
    to fetch the previous values with ``lag`` and sum them in generated code.
    """
    if length < 1:
        raise ValueError(f"a window needs a length of 1 or more, not {length}")
    if length > _MAX_LAG_WINDOW_LENGTH:
        frame = series.rowsBetween(1 - length, 0)
        is_full = count(value).over(frame) == length
        statistics = {mean: avg(value), deviation: stddev_samp(value)}
        return rows.withColumns(
            {name: when(is_full, agg.over(frame)) for name, agg in statistics.items()}
        )

    lag_columns = {
        f"_lag_{n}": lag(value, n).over(series).cast("double") for n in range(length)
    }
    # Center on the current value to avoid catastrophic cancellation; equal values then give exactly 0.
    deltas = [f"({name} - _lag_0)" for name in lag_columns]
    delta_sum = " + ".join(deltas)
    sum_of_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
    statistics = {
        mean: expr(f"({' + '.join(lag_columns)}) / {length}"),
        deviation: expr(
            f"sqrt(try_divide({sum_of_squares} - ({delta_sum}) * ({delta_sum}) / {length}, {length - 1}))"
        ),
    }
    return rows.withColumns(lag_columns).withColumns(statistics).drop(*lag_columns)


@dataclass(frozen=True)
class BandConfig:
    """Bollinger band settings: the mean of ``length`` rows, plus and minus ``width`` sample standard deviations."""

    length: int = 10
    width: float = 2.0

    def __post_init__(self) -> None:
        if self.length < 2 or self.width < 0:
            raise ValueError(
                "bands need a length of 2 or more and a width of 0 or more"
            )

    def add_to(self, rows: DataFrame, series: WindowSpec, value: str) -> DataFrame:
        """Add ``deviation`` and the middle, upper and lower bands for the ``value`` column."""
        middle_band = col("middle_band")
        band_offset = self.width * col("deviation")
        stats_df = with_moving_statistics(
            rows, series, value, self.length, mean="middle_band"
        )
        return stats_df.withColumns(
            {
                "upper_band": middle_band + band_offset,
                "lower_band": middle_band - band_offset,
            }
        )


DEFAULT_BAND_CONFIG = BandConfig()
