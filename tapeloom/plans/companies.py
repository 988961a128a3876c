"""Jobs that build the company dimension and track name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tapeloom.loading.facts import upsert_listings
from tapeloom.operators import companies as dimension
from tapeloom.operators.names import group_linked_symbols, name_periods
from tapeloom.sources.dataset import read_table, read_tables
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse

_LISTED_COLUMNS = ("symbol", "id", "name", "mid", "pea")


def build_companies_by_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert companies from each day's first and last snapshots, resolving conflicts by feed priority."""
    listings = dimension.get_listings_by_feed_priority(
        read_table(spark, data_dir, "raw_quotes")
    )
    return upsert_listings(Warehouse(spark, output_dir), listings).select(
        *_LISTED_COLUMNS
    )


def build_companies_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert companies from all quotes, using the latest name for each symbol."""
    listings = dimension.get_latest_listings(read_table(spark, data_dir, "raw_quotes"))
    return upsert_listings(Warehouse(spark, output_dir), listings).select(
        *_LISTED_COLUMNS
    )


def upsert_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quoted symbols into a copy of ``companies`` and label each row inserted, updated or unchanged."""
    quotes, existing_companies = read_tables(spark, data_dir, "raw_quotes", "companies")
    warehouse = Warehouse(spark, output_dir)
    warehouse.companies.replace(existing_companies)
    merged_companies = upsert_listings(warehouse, dimension.get_latest_listings(quotes))

    mutable_fields = struct("name", "pea")
    action = (
        when(col("old_id").isNull(), "inserted")
        .when(col("old_values") == mutable_fields, "unchanged")
        .otherwise("updated")
    )
    old_values = existing_companies.select(
        "id", col("id").alias("old_id"), mutable_fields.alias("old_values")
    )
    return merged_companies.join(old_values, "id", "left").select(
        "old_id", *_LISTED_COLUMNS, "isin", action.alias("action")
    )


def last_listing_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last listing for each symbol and feed, before feeds are merged."""
    return dimension.get_last_listing_per_feed(
        read_table(spark, data_dir, "raw_quotes")
    )


def compare_company_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that the feed-priority rule drops or assigns the wrong name or PEA eligibility."""
    return dimension.compare_listing_rules(read_table(spark, data_dir, "raw_quotes"))


def name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each symbol's name history as validity periods (SCD Type 2) for point-in-time name lookups."""
    periods = name_periods(read_table(spark, data_dir, "raw_quotes"))
    return TableStore(spark, output_dir).save("name_history", periods)


def listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by a shared current or former name, to track an issuer across symbols."""
    return group_linked_symbols(
        *read_tables(spark, data_dir, "raw_quotes", "companies")
    )
