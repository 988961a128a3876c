"""Jobs that look up symbols in the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeloom.operators.search import (
    search_by_substring,
    resolve_exactly,
    resolve_loosely,
)
from tapeloom.sources.dataset import read_tables
from tapeloom.storage.scratch import materialize


def resolve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search term to a single company by exact symbol match."""
    resolved = resolve_exactly(
        *read_tables(spark, data_dir, "search_terms", "companies")
    )
    return resolved.select("search_id", "n_matches", "company_id")


def resolve_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve search terms by tiered matching, falling back to case-insensitive and partial matches."""
    resolved = resolve_loosely(
        *read_tables(spark, data_dir, "search_terms", "companies")
    )
    return resolved.select("search_id", "tier", "n_matches", "company_id")


def search_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search that allows multiple results, find the companies whose symbol contains the term."""
    searches, companies = read_tables(spark, data_dir, "search_terms", "companies")
    matches = search_by_substring(searches.filter(col("getmax") > 1), companies)
    return matches.select("search_id", "n_matches", "company_ids")


def known_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which quoted symbols resolve to exactly one existing company before a load."""
    quotes, companies = read_tables(spark, data_dir, "raw_quotes", "companies")
    symbol_counts = materialize(
        quotes.groupBy(col("symbol").alias("term")).count().dropna()
    )
    return resolve_loosely(symbol_counts, companies).select(
        col("term").alias("symbol"),
        (col("n_matches") == 1).alias("known"),
        "company_id",
        col("count").alias("n_quotes"),
    )
