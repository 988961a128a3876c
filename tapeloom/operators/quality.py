"""Data quality checks and cleaning steps for ingested quotes.

Loads don't apply these automatically. Large price moves are normal, so there is no outlier check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    lower,
    max_by,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from tapeloom.functions.prices import extract_price_marker
from tapeloom.functions.symbols import SYMBOL_PATTERN, is_valid_symbol
from tapeloom.functions.times import day_of
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.quotes import get_daily_symbol_names, with_price
from tapeloom.operators.sieve import BloomFilter, split_by_bloom_filters
from tapeloom.operators.skew import skew_aware_join
from tapeloom.partitioning import ensure_parallelism
from tapeloom.runtime import run_concurrently
from tapeloom.storage.scratch import materialize

REQUIRED_COLUMNS = ("symbol", "name", "last_raw", "volume")
DEDUP_KEYS = ("symbol", "ts")
SYMBOL_NAME_KEYS = ("symbol", "name")
VERDICT_KEPT = "kept"


def missing_value_checks(
    columns: Sequence[str] = REQUIRED_COLUMNS,
) -> dict[str, Column]:
    """Return a missing-value predicate per column: true for null, or for the string "NaN" in the raw price."""
    checks = {name: col(name).isNull() for name in columns}
    if "last_raw" in checks:
        checks["last_raw"] |= lower("last_raw") == "nan"
    return checks


def has_symbol_mismatch() -> Column:
    """Check whether ``symbol`` differs from the row's snapshot index label, using null-safe equality."""
    return ~col("symbol").eqNullSafe(col("index_symbol"))


def with_price_problem(quotes: DataFrame) -> DataFrame:
    """Add ``price``, ``marker`` and ``problem``, which is null for a plain positive number."""
    raw_price = col("last_raw")
    price = col("price")
    problem = (
        when(raw_price.isNull(), "missing")
        .when(price.isNull(), "unreadable")
        .when(price <= 0, "not_positive")
        .when(raw_price.contains("("), "marked")
    )
    return with_price(quotes).withColumns(
        {"marker": extract_price_marker(raw_price), "problem": problem}
    )


def with_volume_problem(quotes: DataFrame) -> DataFrame:
    """Add ``problem``, which is null for a positive volume."""
    volume = col("volume")
    problem = (
        when(volume.isNull(), "missing")
        .when(volume == 0, "zero")
        .when(volume < 0, "negative")
    )
    return quotes.withColumn("problem", problem)


def find_malformed_symbols(
    quotes: DataFrame, pattern: str = SYMBOL_PATTERN
) -> DataFrame:
    """Find symbols that don't fully match the pattern, with their quote count and first and last timestamps."""
    return (
        quotes.groupBy("symbol")
        .agg(*_usage_agg_exprs())
        .filter(~is_valid_symbol(col("symbol"), pattern))
    )


def summarize_name_usage(quotes: DataFrame) -> DataFrame:
    """Return the quote count and first and last timestamps per symbol and name."""
    agg_funcs = {"n_quotes": F.sum, "first_ts": F.min, "last_ts": F.max}
    grouped = get_daily_symbol_names(
        _filter_named_quotes(quotes), *_usage_agg_exprs()
    ).groupBy("symbol", "name")
    return grouped.agg(
        *(func(name).alias(name) for name, func in agg_funcs.items()),
        F.max(struct("ts", "seq")).alias("last_use"),
    )


def find_renamed_symbols(name_usage: DataFrame) -> DataFrame:
    """Filter ``summarize_name_usage`` output to symbols with multiple names, flagging the latest name."""
    renamed_symbols = (
        name_usage.groupBy("symbol")
        .agg(F.max("last_use").alias("latest_use"), count("*").alias("n_names"))
        .filter(col("n_names") > 1)
    )
    return (
        skew_aware_join(name_usage, renamed_symbols, "symbol", "inner")
        .withColumn("is_latest", col("last_use") == col("latest_use"))
        .select("symbol", "name", "first_ts", "last_ts", "n_quotes", "is_latest")
    )


def with_latest_names(quotes: DataFrame, name_usage: DataFrame) -> DataFrame:
    """Replace each quote's name, even if null, with its symbol's latest name from ``summarize_name_usage``."""
    joined = skew_aware_join(quotes, _get_latest_names(name_usage), "symbol")
    return joined.withColumn("name", coalesce("latest_name", "name")).select(
        *quotes.columns
    )


def find_non_uppercase_names(quotes: DataFrame) -> DataFrame:
    """Find names that aren't uppercase, flagging whether the symbol also has the uppercase variant."""
    is_uppercase = col("name") == col("upper_name")
    return (
        _filter_named_quotes(quotes)
        .groupBy("symbol", "name")
        .agg(upper("name").alias("upper_name"), count("*").alias("n_quotes"))
        .withColumn(
            "has_twin",
            bool_or(is_uppercase).over(Window.partitionBy("symbol", "upper_name")),
        )
        .filter(~is_uppercase)
    )


def find_duplicate_keys(
    quotes: DataFrame, keys: Sequence[str] = DEDUP_KEYS
) -> DataFrame:
    """Find keys shared by multiple quotes, with ``n_rows`` and the ``kept_seq`` of the last ingested quote."""
    return (
        quotes.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"), F.max("seq").alias("kept_seq"))
        .filter(col("n_rows") > 1)
    )


def summarize_duplicates(
    quotes: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str] = DEDUP_KEYS
) -> DataFrame:
    """For each key from ``find_duplicate_keys``, report how many feeds sent it and whether the values conflict."""
    payload = struct("last_raw", "volume")
    candidates, _ = split_by_bloom_filters(
        quotes.select(*keys, "feed", "last_raw", "volume"),
        BloomFilter(duplicate_keys, keys),
    )
    return (
        skew_aware_join(candidates, duplicate_keys, keys, "inner")
        .groupBy(*keys, "n_rows", "kept_seq")
        .agg(
            size(collect_set("feed")).cast("bigint").alias("n_feeds"),
            (F.min(payload) < F.max(payload)).alias("conflicting"),
        )
        .select(*keys, "n_rows", "n_feeds", "kept_seq", "conflicting")
    )


def deduplicate_quotes(
    quotes: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str] = DEDUP_KEYS
) -> DataFrame:
    """Keep only the last ingested quote for each key from ``find_duplicate_keys``. Most other quotes skip the shuffle."""
    candidates, unique_quotes = split_by_bloom_filters(
        quotes, BloomFilter(duplicate_keys, keys)
    )
    return union_by_name(
        skew_aware_join(candidates, duplicate_keys, keys)
        .filter(~_is_superseded())
        .select(*quotes.columns),
        unique_quotes,
    )


def apply_row_checks(quotes: DataFrame, pattern: str = SYMBOL_PATTERN) -> DataFrame:
    """Materialize the quotes with ``price`` and ``verdict``: the first failed row-level check, or null."""
    failure_reason = (
        when(_is_incomplete(), "missing")
        .when(has_symbol_mismatch(), "header")
        .when(~is_valid_symbol(col("symbol"), pattern), "symbol")
        .when(_is_null_or_non_positive("price"), "price")
        .when(col("volume") < 0, "volume")
    )
    return materialize(
        with_price(ensure_parallelism(quotes, "seq")).withColumn(
            "verdict", failure_reason
        )
    )


def with_verdict(
    quotes: DataFrame, pattern: str = SYMBOL_PATTERN, checked: DataFrame | None = None
) -> DataFrame:
    """Add ``price``, ``clean_name`` and ``verdict``: the first cleaning rule a quote fails, or ``kept``.

    Otherwise valid quotes are deduplicated by symbol and timestamp, keeping the last ingested. Kept quotes
    get their symbol's latest name in uppercase. Each rule is evaluated once and materialized, so the
    result is cheap to reuse. Only quotes that may be duplicates or have an outdated name are shuffled as
    full rows. They are split off in a single pass along with the invalid quotes, so filtering for rejected
    quotes scans only that subset. Pass the output of ``apply_row_checks`` as ``checked`` if already computed.
    """
    if checked is None:
        checked = apply_row_checks(quotes, pattern)
    is_valid = col("verdict").isNull()
    valid_quotes = checked.filter(is_valid)
    duplicate_keys = find_duplicate_keys(valid_quotes).drop("n_rows")
    name_usage = summarize_name_usage(valid_quotes).select(
        *SYMBOL_NAME_KEYS, "last_use"
    )
    duplicate_keys, name_usage = run_concurrently(
        quotes.sparkSession,
        partial(materialize, duplicate_keys),
        partial(materialize, name_usage),
    )
    outdated_names = materialize(_find_outdated_names(name_usage))
    candidates, clean_quotes = split_by_bloom_filters(
        checked,
        BloomFilter(duplicate_keys, DEDUP_KEYS),
        BloomFilter(outdated_names, SYMBOL_NAME_KEYS),
        also=~is_valid,
    )
    # Materialize to avoid re-running the Bloom filter split each time a join scans these rows for hot keys.
    candidates = materialize(candidates)
    joined_candidates = materialize(
        skew_aware_join(
            skew_aware_join(
                candidates.filter(is_valid), outdated_names, SYMBOL_NAME_KEYS
            ),
            duplicate_keys,
            DEDUP_KEYS,
        )
    )
    return (
        union_by_name(
            joined_candidates,
            candidates.filter(~is_valid),
            clean_quotes.withColumn("verdict", lit(VERDICT_KEPT)),
        )
        .withColumn(
            "verdict",
            coalesce(
                "verdict", when(_is_superseded(), "duplicate").otherwise(VERDICT_KEPT)
            ),
        )
        .withColumn(
            "clean_name",
            when(
                col("verdict") == VERDICT_KEPT, coalesce("latest_name", upper("name"))
            ),
        )
        .select(*checked.columns, "clean_name")
    )


def build_quality_scorecard(quotes: DataFrame) -> DataFrame:
    """Count the quotes that fail each check, per feed and day. A quote can fail multiple checks."""
    day = day_of("ts").alias("day")
    checks = {
        "n_missing": _is_incomplete(),
        "n_header": has_symbol_mismatch(),
        "n_price": _is_null_or_non_positive("price"),
        "n_volume": _is_null_or_non_positive("volume"),
        "n_name": col("name") != upper("name"),
        "n_symbol": ~is_valid_symbol(col("symbol")),
        "n_duplicate": col("symbol").isNotNull(),
        "n_late": day_of("arrived_at") > day_of("ts"),
    }
    failure_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    # Deduplication keeps one quote per key, so duplicates = quotes with a symbol - deduplicated quotes.
    deduplicated_counts = (
        quotes.filter(col("symbol").isNotNull())
        .groupBy(*DEDUP_KEYS)
        .agg(max_by("feed", "seq").alias("feed"))
        .groupBy("feed", day)
        .agg(count("*").alias("n_survivors"))
    )
    return (
        with_price(quotes)
        .groupBy("feed", day)
        .agg(count("*").alias("n_quotes"), *failure_counts)
        .join(deduplicated_counts, ["feed", "day"], "left")
        .withColumn("n_duplicate", col("n_duplicate") - zeroifnull("n_survivors"))
        .drop("n_survivors")
    )


def _filter_named_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(col("symbol").isNotNull() & col("name").isNotNull())


def _get_latest_names(name_usage: DataFrame) -> DataFrame:
    return name_usage.groupBy("symbol").agg(
        max_by("name", "last_use").alias("latest_name")
    )


def _find_outdated_names(name_usage: DataFrame) -> DataFrame:
    """Find names that differ from their symbol's latest name, ignoring case, and add the uppercase ``latest_name``."""
    joined = name_usage.join(_get_latest_names(name_usage), "symbol").select(
        *SYMBOL_NAME_KEYS, upper("latest_name").alias("latest_name")
    )
    return joined.filter(upper("name") != col("latest_name"))


def _usage_agg_exprs() -> list[Column]:
    return [
        count("*").alias("n_quotes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def _is_incomplete() -> Column:
    return greatest(*(col(name).isNull() for name in REQUIRED_COLUMNS))


def _is_null_or_non_positive(col_name: str) -> Column:
    return coalesce(col(col_name) <= 0, lit(True))


def _is_superseded() -> Column:
    return coalesce(col("seq") != col("kept_seq"), lit(False))
