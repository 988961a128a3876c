"""The six warehouse tables, populated by load jobs and queried by charts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tapeloom import schemas
from tapeloom.runtime import create_local_df
from tapeloom.storage import paths
from tapeloom.storage.tables import DatePartitionedTable, TableStore, Table

TABLE_NAMES = ("markets", "companies", "stocks", "daystocks", "file_done", "tags")

# Seed rows (id, name, alias) for a new warehouse, used unless the caller supplies its own markets.
DEFAULT_MARKETS = (
    (1, "NYSE Euronext", "euronx"),
    (2, "London Stock Exchange", "lse"),
    (3, "Bourse Italienne", "milano"),
    (4, "Bourse Allemande", "dbx"),
    (5, "Bourse Espagnole", "mercados"),
    (6, "Amsterdam", "amsterdam"),
    (7, "Paris compartiment A", "compA"),
    (8, "Paris compartiment B", "compB"),
    (9, "Bourse Allemande", "xetra"),
    (10, "Bruxelle", "bruxelle"),
    (11, "Paris", "paris"),
)


def create_fact_table(
    store: TableStore, name: str, schema: str, grain: str = "day"
) -> DatePartitionedTable:
    """Create or open a date-partitioned tick or bar table, with files sorted by company, then date descending."""
    return DatePartitionedTable(
        store, name, schema, "date", ["cid", desc("date")], grain
    )


class Warehouse(TableStore):
    """Dimension, fact and metadata tables, each created or registered on first use.

    Ticks and bars are both partitioned by day. Loads overwrite whole days, so they never have to read
    and rewrite other days' rows. Reopen the warehouse to see partitions added by another session.
    """

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        """Return whether a warehouse has been initialized at ``location``."""
        return paths.exists(spark, f"{location}/markets")

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse. Raise if there is none, so a mistyped path does not create one."""
        if not cls.is_at(spark, location):
            raise FileNotFoundError(f"there is no warehouse at {location}")
        return cls(spark, location)

    @cached_property
    def markets(self) -> Table:
        return Table(self, "markets", schemas.MARKETS)

    @cached_property
    def companies(self) -> Table:
        return Table(self, "companies", schemas.COMPANIES)

    @cached_property
    def stocks(self) -> DatePartitionedTable:
        return create_fact_table(self, "stocks", schemas.STOCKS)

    @cached_property
    def daystocks(self) -> DatePartitionedTable:
        return create_fact_table(self, "daystocks", schemas.DAYSTOCKS)

    @cached_property
    def file_done(self) -> Table:
        return Table(self, "file_done", schemas.FILE_DONE)

    @cached_property
    def tags(self) -> Table:
        return Table(self, "tags", schemas.TAGS)

    def tables(self) -> dict[str, Table | DatePartitionedTable]:
        """Return all six tables, keyed by name."""
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def set_up(self, markets: DataFrame | None = None) -> Warehouse:
        """Create any missing tables and seed ``markets`` if it is empty."""
        if self.tables()["markets"].read().isEmpty():
            if markets is None:
                markets = create_local_df(
                    self.spark, DEFAULT_MARKETS, schemas.MARKETS
                ).coalesce(1)
            self.markets.replace(markets)
        return self

    def _open(
        self, name: str, schema: str | None = None
    ) -> Table | DatePartitionedTable:
        return (
            getattr(self, name.lower())
            if name.lower() in TABLE_NAMES
            else super()._open(name, schema)
        )
