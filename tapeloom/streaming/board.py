"""A live quote board with the latest price for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lead,
    row_number,
)

from tapeloom.functions.times import day_of
from tapeloom.operators.quotes import (
    aggregate_last_quotes,
    last_timestamped_value,
    filter_priced_quotes,
)
from tapeloom.storage.buckets import BucketedTable
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import TableStore
from tapeloom.streaming.job import StreamJob

_QUOTE_SCHEMA = "struct<ts: timestamp_ntz, seq: bigint, price: float>"


class QuoteBoard(StreamJob):
    """Maintains each symbol's latest price and its change since the previous close.

    The table stores two quotes per symbol: the latest quote and the previous close. New data
    can only supersede these, so no other history is needed. The table is bucketed by symbol into
    ``n_buckets`` buckets, and a micro-batch reads and writes only those containing its symbols.
    """

    name = "quote_board"

    def __init__(self, store: TableStore, n_buckets: int = 32):
        super().__init__(store)
        schema = f"symbol string, latest {_QUOTE_SCHEMA}, previous {_QUOTE_SCHEMA}"
        self.board = BucketedTable(store, self.name, schema, "symbol", n_buckets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        priced_quotes = filter_priced_quotes(
            stream.filter(col("symbol").isNotNull())
        ).filter(col("price") > 0)
        return priced_quotes.select(
            "symbol", day_of("ts").alias("day"), "ts", "seq", "price"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        closes = aggregate_last_quotes(
            batch_df,
            ["symbol"],
            "day",
            last_timestamped_value("price", "day").alias("quote"),
        )
        closes = materialize(closes.select("symbol", "quote"))
        buckets = self.board.buckets_of(closes)
        if not buckets:
            return
        stored_quote = explode(array_compact(array("latest", "previous"))).alias(
            "quote"
        )
        latest_first_window = Window.partitionBy("symbol").orderBy(desc("day"))
        merged_df = (
            closes.unionByName(self.board.read(buckets).select("symbol", stored_quote))
            .groupBy("symbol", day_of("quote.ts").alias("day"))
            .agg(F.max("quote").alias("latest"))
            .withColumn("previous", lead("latest").over(latest_first_window))
            .withColumn("age", row_number().over(latest_first_window))
            .filter(col("age") == 1)
            .select("symbol", "latest", "previous")
        )
        self.board.replace(merged_df, buckets)

    def result(self) -> DataFrame:
        price = col("latest.price")
        previous_close = col("previous.price")
        change = price.cast("double") / previous_close.cast("double") - 1
        return self.board.read().select(
            "symbol",
            "latest.ts",
            price,
            previous_close.alias("previous_close"),
            change.alias("change"),
        )
