"""The company dimension: extracting listings from quotes, upserting them, and looking up companies.

A listing is a row of ``symbol``, ``name``, ``mid`` and ``pea``: a company not yet assigned an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from tapeloom.functions.feeds import FEEDS, feed_rank, is_savings_plan
from tapeloom.functions.symbols import market_id_for_symbol
from tapeloom.functions.times import day_of
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.quotes import get_daily_symbol_names, timestamped_value
from tapeloom.operators.series import with_global_row_number
from tapeloom.operators.skew import skew_aware_join


def listing_agg_exprs() -> list[Column]:
    """Return aggregates for a symbol's latest timestamped name (``naming``) and eligibility (``pea``)."""
    return [
        F.max(timestamped_value("name")).alias("naming"),
        bool_or(is_savings_plan(col("feed"))).alias("pea"),
    ]


def aggregate_symbol_observations(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one observation per symbol."""
    return (
        quotes.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(*listing_agg_exprs())
    )


def merge_symbol_observations(observations: DataFrame) -> DataFrame:
    """Merge observations into one per symbol. Order-independent and idempotent, so results can be re-merged."""
    return observations.groupBy("symbol").agg(
        F.max("naming").alias("naming"), bool_or("pea").alias("pea")
    )


def observations_to_listings(observations: DataFrame) -> DataFrame:
    """Convert merged observations to listings, dropping those without a name."""
    return observations.filter(col("naming").isNotNull()).select(
        "symbol", "naming.name", market_id_for_symbol(col("symbol")).alias("mid"), "pea"
    )


def get_latest_listings(quotes: DataFrame) -> DataFrame:
    """Return each symbol with its latest name, marked eligible if it ever appeared in the savings-plan feed."""
    return observations_to_listings(
        aggregate_symbol_observations(get_daily_symbol_names(quotes))
    )


def get_day_boundary_times(
    snapshots: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the first and last ``ts`` per ``feed`` and day. The result is bounded by the calendar, so it is broadcast."""
    return broadcast(
        snapshots.filter(col("feed").isin(list(feeds)))
        .groupBy("feed", day_of("ts"))
        .agg(array_distinct(array(F.min("ts"), F.max("ts"))).alias("edges"))
        .select("feed", explode("edges").alias("ts"))
    )


def filter_day_boundary_quotes(
    quotes: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Keep only the quotes from each feed's first and last snapshot of each day."""
    return quotes.join(
        get_day_boundary_times(quotes, feeds), ["feed", "ts"], "left_semi"
    )


def get_last_quote_per_feed(quotes: DataFrame) -> DataFrame:
    """Return the ``ts``, ``seq`` and ``name`` of the last quote per feed and symbol."""
    return (
        quotes.filter(col("symbol").isNotNull())
        .groupBy("feed", "symbol")
        .agg(F.max(struct("ts", "seq", "name")).alias("quote"))
        .select("feed", "symbol", "quote.*")
    )


def get_last_listing_per_feed(quotes: DataFrame) -> DataFrame:
    """Return the listing from the last quote per feed and symbol, omitting it if that quote has no name."""
    return (
        get_last_quote_per_feed(quotes)
        .drop("ts", "seq")
        .dropna(subset="name")
        .withColumns(
            {
                "mid": market_id_for_symbol(col("symbol")),
                "pea": is_savings_plan(col("feed")),
            }
        )
    )


def merge_listings_by_priority(
    feed_listings: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Keep each symbol's listing from the highest-priority feed. Later entries in ``feeds`` take priority."""
    preferred_listing = max_by(
        struct("name", "mid", "pea"), feed_rank(col("feed"), feeds)
    )
    return (
        feed_listings.groupBy("symbol")
        .agg(preferred_listing.alias("winner"))
        .select("symbol", "winner.*")
    )


def get_listings_by_feed_priority(
    quotes: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Build listings from day-boundary snapshots only, taking all fields from the highest-priority feed.

    This misses symbols quoted only mid-session, and a stale name can override a newer one.
    """
    return merge_listings_by_priority(
        get_last_listing_per_feed(filter_day_boundary_quotes(quotes, feeds)), feeds
    )


def compare_listing_rules(quotes: DataFrame) -> DataFrame:
    """Return the symbols that ``get_listings_by_feed_priority`` omits or reports differently from ``get_latest_listings``."""
    latest_listings = (
        get_daily_symbol_names(quotes, count_if(col("volume") > 0).alias("n_ticks"))
        .filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(*listing_agg_exprs(), F.sum("n_ticks").alias("n_ticks"))
        .dropna(subset="naming")
        .withColumns({"latest_name": col("naming.name"), "latest_pea": col("pea")})
    )
    feed_listings = get_listings_by_feed_priority(quotes).withColumnsRenamed(
        {"name": "feed_name", "pea": "feed_pea"}
    )
    is_missing = col("feed_name").isNull()
    is_mismatch = (col("feed_name") != col("latest_name")) | (
        col("feed_pea") != col("latest_pea")
    )
    return (
        latest_listings.join(feed_listings, "symbol", "left")
        .filter(is_missing | is_mismatch)
        .withColumn("lost_ticks", when(is_missing, col("n_ticks")).otherwise(0))
        .select(
            "symbol", "feed_name", "latest_name", "feed_pea", "latest_pea", "lost_ticks"
        )
    )


def merge_listings(companies: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert listings, one per symbol, into the company dimension and return the result.

    Existing rows keep their id and market and take the listing's name. Eligibility is never revoked.
    New symbols get sequential ids in symbol order, starting after the highest existing id.
    """
    updates = listings.select(
        "symbol", col("name").alias("_name"), col("pea").alias("_pea")
    )
    updated = (
        skew_aware_join(companies, updates, "symbol")
        .withColumn("name", coalesce("_name", "name"))
        .withColumn("pea", when(col("_pea"), True).otherwise(col("pea")))
        .select(*companies.columns)
    )
    new_listings = listings.join(
        companies.select("symbol").distinct(), "symbol", "left_anti"
    )
    max_id = companies.agg(greatest(F.max("id"), lit(0))).scalar()
    inserted = with_global_row_number(new_listings, ["symbol"], "id").withColumn(
        "id", col("id") + max_id
    )
    return union_by_name(updated, inserted)


def company_ids(companies: DataFrame) -> DataFrame:
    """Return a ``(symbol, cid)`` lookup, using the lowest id for duplicate symbols."""
    return (
        companies.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(F.min("id").alias("cid"))
    )


def with_company_id(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``cid`` by exact symbol match, null if unmatched. No rows are dropped or duplicated."""
    return skew_aware_join(df, company_ids(companies), "symbol")


def get_listed_companies(companies: DataFrame, markets: DataFrame) -> DataFrame:
    """Return ``cid``, ``symbol``, ``name``, ``pea``, ``mid`` and ``alias`` for companies in known markets."""
    market_aliases = markets.select(col("id").alias("mid"), "alias")
    return skew_aware_join(companies, market_aliases, "mid", "inner").select(
        col("id").alias("cid"), "symbol", "name", "pea", "mid", "alias"
    )


def enrich_with_company(
    facts: DataFrame, listed_companies: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join facts to listed companies, adding the given company columns."""
    return skew_aware_join(
        facts, listed_companies.select("cid", *columns), "cid", "inner"
    )
