"""Exponential moving averages (EMAs).

Each value depends on the previous result, which window functions can't express. Spark partitions
and sorts the closing prices; pandas computes the recurrence over batches of complete company histories.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tapeloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_macd(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, their difference ``macd``, and its EMA ``signal`` for each close."""
    if not 1 <= fast_span < slow_span or signal_span < 1:
        raise ValueError(
            "spans must be positive, and the fast one shorter than the slow one"
        )
    fast_col = f"ema_{fast_span}"
    slow_col = f"ema_{slow_span}"

    def add_macd_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _rebatch_by_company(batches):
            pdf[fast_col] = _compute_ema(pdf, "close", fast_span)
            pdf[slow_col] = _compute_ema(pdf, "close", slow_span)
            pdf["macd"] = pdf[fast_col] - pdf[slow_col]
            pdf["signal"] = _compute_ema(pdf, "macd", signal_span)
            yield pdf.drop(columns="close")

    schema = f"cid bigint, date date, {fast_col} double, {slow_col} double, macd double, signal double"
    partitioned_df = closes.select("cid", "date", "close").repartition("cid")
    return partitioned_df.sortWithinPartitions("cid", "date").mapInPandas(
        add_macd_columns, schema
    )


def _compute_ema(pdf: pd.DataFrame, column: str, span: int) -> pd.Series:
    return pdf.groupby("cid")[column].ewm(span=span, adjust=False).mean().droplevel(0)


def _rebatch_by_company(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align sorted batches to company boundaries by carrying each batch's last company over to the next."""
    carryover = None
    for batch in filter(len, batches):
        pdf = pd.concat([carryover, batch], ignore_index=True)
        is_last_company = pdf["cid"] == pdf["cid"].iloc[-1]
        carryover = pdf[is_last_company]
        if not is_last_company.all():
            yield pdf[~is_last_company].copy()
    if carryover is not None:
        yield carryover.copy()
