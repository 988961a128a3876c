"""Alerts for quotes outside the Bollinger bands computed from the stored daily history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, date_add, explode, lead, lit

from tapeloom.functions.times import date_literal, day_of
from tapeloom.operators.closes import company_history_window, get_daily_closes
from tapeloom.operators.companies import company_ids
from tapeloom.operators.frames import days_in
from tapeloom.operators.indicators import with_daily_bands
from tapeloom.operators.quotes import filter_priced_quotes
from tapeloom.operators.rolling import DEFAULT_BAND_CONFIG, BandConfig
from tapeloom.operators.skew import skew_aware_join
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable, TableStore
from tapeloom.streaming.job import StreamJob

_ALERTS_SCHEMA = (
    "cid bigint, day date, n_above bigint, n_below bigint, first_ts timestamp_ntz"
)


class BandAlerts(StreamJob):
    """Counts, per company and day, the trades outside the bands computed from earlier days' closes.

    The history is read once, at construction. Create a new job on the same store to pick up newer bars.
    """

    name = "band_alerts"

    def __init__(
        self,
        store: TableStore,
        companies: DataFrame,
        bars: DataFrame,
        bands: BandConfig = DEFAULT_BAND_CONFIG,
    ):
        super().__init__(store)
        self.alerts = DatePartitionedTable(
            store,
            self.name,
            _ALERTS_SCHEMA,
            "day",
            ["day", "cid"],
            "month",
            batched=True,
        )
        # Bands are effective from the day after their close through the date of the next close.
        next_close_date = coalesce(
            lead("date").over(company_history_window()), lit(date.max)
        )
        self._limits = materialize(
            with_daily_bands(get_daily_closes(bars), bands=bands)
            .withColumns({"since": date_add("date", 1), "through": next_close_date})
            .filter(col("middle_band").isNotNull())
            .join(company_ids(companies), "cid")
            .select("symbol", "cid", "since", "through", "lower_band", "upper_band")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        trades = stream.filter(col("symbol").isNotNull() & (col("volume") > 0))
        return trades.select("symbol", day_of("ts").alias("day"), "ts", "last_raw")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        days, price = days_in(batch_df), col("price")
        if not days:
            return
        is_above = price > col("upper_band")
        is_below = price < col("lower_band")
        alerts = (
            filter_priced_quotes(
                skew_aware_join(
                    batch_df, self._limits_on(days), ["symbol", "day"], "inner"
                )
            )
            .filter((price > 0) & (is_above | is_below))
            .withColumns(
                {"n_above": is_above.cast("int"), "n_below": is_below.cast("int")}
            )
            .withColumnRenamed("ts", "first_ts")
        )
        self.alerts.replace_batch(_aggregate_alerts(alerts), batch_id)

    def result(self) -> DataFrame:
        return _aggregate_alerts(self.alerts.read())

    def _limits_on(self, days: Sequence[date]) -> DataFrame:
        """Return the effective bands for each symbol on each of the given days."""
        valid_from = col("since")
        valid_to = col("through")
        day_literals = [date_literal(day) for day in sorted(days)]
        overlaps_range = (valid_from <= day_literals[-1]) & (
            valid_to >= day_literals[0]
        )
        effective_days = F.filter(
            array(*day_literals), lambda day: day.between(valid_from, valid_to)
        )
        daily_bands = self._limits.filter(overlaps_range).withColumn(
            "day", explode(effective_days)
        )
        return materialize(daily_bands.drop("since", "through"))


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("cid", "day").agg(
        F.sum("n_above").alias("n_above"),
        F.sum("n_below").alias("n_below"),
        F.min("first_ts").alias("first_ts"),
    )
