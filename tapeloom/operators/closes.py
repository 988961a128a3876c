"""Daily closes and derived metrics: returns, drawdowns and trading calendar alignment.

``get_daily_closes`` returns one row per company and date. Each company's row count is then bounded by
the calendar, so a plain window partitioned by company is safe regardless of skew in the stored bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lag,
    lead,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tapeloom.functions.prices import is_finite
from tapeloom.functions.symbols import is_known_company
from tapeloom.operators.rolling import with_moving_statistics


def company_history_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by date. Requires one row per company and date."""
    return Window.partitionBy("cid").orderBy("date")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return ``(cid, date, close)`` with the highest finite, positive close per company and date."""
    close = col("close")
    return (
        bars.filter(is_known_company(col("cid")) & is_finite(close) & (close > 0))
        .groupBy("cid", "date")
        .agg(F.max(close).cast("double").alias("close"))
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous close, regardless of gaps; null for the first close."""
    previous_close = lag("close").over(company_history_window())
    return closes.withColumn("daily_return", col("close") / previous_close - 1)


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``(cid, date, daily_return)`` for every close except each company's first."""
    returns = with_daily_return(get_daily_closes(bars)).select(
        "cid", "date", "daily_return"
    )
    return returns.filter(col("daily_return").isNotNull())


def compute_return_metrics(closes: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute the daily return, rolling volatility and cumulative growth for each close."""
    window = company_history_window()
    return (
        with_daily_return(closes)
        .withColumn("growth", col("close") / first("close").over(window))
        .transform(
            with_moving_statistics,
            window,
            "daily_return",
            window_size,
            deviation="volatility",
        )
        .select("cid", "date", "daily_return", "volatility", "growth")
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each company's maximum drawdown, with its peak, trough and recovery dates."""
    window = company_history_window()
    close = col("close")
    date = col("date")
    drawdown = struct((close / col("peak") - 1).alias("change"), "date", "peak")
    has_drawdown = col("worst.change") < 0
    at_or_above_peak = has_drawdown & (close >= col("worst.peak"))
    return (
        closes.withColumn("peak", F.max(close).over(window))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("cid")))
        .groupBy("cid")
        .agg(
            F.abs(F.min("worst.change")).alias("drawdown"),
            F.min(when(at_or_above_peak, date)).alias("peak_date"),
            F.min(when(has_drawdown, col("worst.date"))).alias("trough_date"),
            F.min(when(at_or_above_peak & (date > col("worst.date")), date)).alias(
                "recovery_date"
            ),
        )
    )


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return ``(day_no, date)`` for every date that has at least one bar.

    The result has at most one row per calendar day regardless of input size, so it is broadcast.
    """
    dates = (
        bars.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    return broadcast(dates.select(posexplode("dates").alias("day_no", "date")))


def forward_fill_closes(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each close across trading days until the company's next close."""
    last_fill_day = coalesce(
        lead("day_no").over(company_history_window()) - 1, "day_no"
    )
    return (
        closes.join(calendar, "date")
        .select(
            "cid",
            "close",
            col("date").alias("source_date"),
            "day_no",
            last_fill_day.alias("last"),
        )
        .withColumn("day_no", explode(sequence("day_no", "last")))
        .join(calendar, "day_no")
        .withColumn("filled", col("source_date") < col("date"))
        .select("cid", "date", "close", "source_date", "filled")
    )


def find_trading_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each company's consecutive bars."""
    window = company_history_window()
    return (
        bars.filter(is_known_company(col("cid")))
        .select("cid", "date")
        .distinct()
        .join(calendar, "date")
        .select(
            "cid",
            col("date").alias("last_seen"),
            lead("date").over(window).alias("next_seen"),
            (lead("day_no").over(window) - col("day_no") - 1)
            .cast("bigint")
            .alias("n_missed"),
        )
        .filter(col("n_missed") > 0)
    )
