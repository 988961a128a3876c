"""Data quality jobs. Each returns its results and, where useful, saves counts and a cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count_if, greatest, upper

from tapeloom.functions.columns import true_condition_names
from tapeloom.functions.symbols import SYMBOL_PATTERN
from tapeloom.loading.archive import load_archive
from tapeloom.loading.cleaning import clean, clean_warehouse
from tapeloom.operators import quality
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.dataset import read_table, read_tables
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.sources.manifest import DEFAULT_SELECTION, find_invalid_file_names
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse


def clean_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all cleaning rules, save the clean and quarantined quotes, and return each quote's verdict."""
    validated = clean(_quotes(spark, data_dir), TableStore(spark, output_dir))
    return validated.select(
        "seq", "symbol", "ts", "price", "volume", "verdict", "clean_name"
    )


def clean_loaded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive, clean the ingested quotes, and build bars and Bollinger bands from the result."""
    files, markets = read_tables(spark, data_dir, "snapshot_files", "markets")
    warehouse = Warehouse(spark, output_dir)
    load_archive(
        SnapshotArchive(files, decode_json), warehouse, markets, company_rule="by_feed"
    )
    return clean_warehouse(spark, warehouse.location)


def dq_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find quotes with missing values, and save a cleaned table without them."""
    quotes = _quotes(spark, data_dir)
    checks = quality.missing_value_checks()
    is_incomplete = greatest(*checks.values())
    missing_columns = true_condition_names(checks).alias("missing_columns")
    violations = quotes.filter(is_incomplete).select("seq", "feed", missing_columns)
    store = TableStore(spark, output_dir)
    violations, _ = store.save_all(
        missing_values=violations, complete_quotes=quotes.filter(~is_incomplete)
    )
    counts = [
        count_if(array_contains("missing_columns", name)).alias(name) for name in checks
    ]
    store.save("missing_counts", violations.agg(*counts))
    return violations


def dq_renames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find symbols with multiple names, and save the quotes with each symbol's latest name."""
    quotes = _quotes(spark, data_dir)
    name_usage = materialize(quality.summarize_name_usage(quotes))
    TableStore(spark, output_dir).save(
        "renamed_quotes", quality.with_latest_names(quotes, name_usage)
    )
    return quality.find_renamed_symbols(name_usage)


def dq_symbol_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose symbol does not match their row's index label in the snapshot."""
    mismatched = _quotes(spark, data_dir).filter(quality.has_symbol_mismatch())
    return mismatched.select("seq", "feed", "ts", "symbol", "index_symbol")


def dq_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find prices that are not plain positive numbers, and save the quotes with parsed prices."""
    checked = quality.with_price_problem(_quotes(spark, data_dir))
    violations = checked.dropna(subset="problem").select(
        "seq", "last_raw", "price", "marker", "problem"
    )
    store = TableStore(spark, output_dir)
    violations, _ = store.save_all(
        price_problems=violations, priced_quotes=checked.drop("last_raw", "problem")
    )
    store.save("price_problem_counts", violations.groupBy("problem", "marker").count())
    return violations


def dq_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find null, zero or negative volumes, and save the quotes with a non-negative volume."""
    quotes = _quotes(spark, data_dir)
    violations = quality.with_volume_problem(quotes).dropna(subset="problem")
    TableStore(spark, output_dir).save_all(
        volume_problem_counts=violations.groupBy("problem").count(),
        counted_quotes=quotes.filter(col("volume") >= 0),
    )
    return violations.select("seq", "symbol", "ts", "volume", "problem")


def dq_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find non-uppercase names, and save the quotes with uppercased names to merge case variants."""
    quotes = _quotes(spark, data_dir)
    TableStore(spark, output_dir).save(
        "capitalized_quotes", quotes.withColumn("name", upper("name"))
    )
    return quality.find_non_uppercase_names(quotes)


def dq_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose name has a malformed timestamp or a year that does not match their directory."""
    return find_invalid_file_names(
        DEFAULT_SELECTION.listed(read_table(spark, data_dir, "snapshot_files"))
    )


def dq_symbols(
    spark: SparkSession, data_dir: str, pattern: str = SYMBOL_PATTERN
) -> DataFrame:
    """Find symbols that do not match ``pattern``."""
    return quality.find_malformed_symbols(_quotes(spark, data_dir), pattern)


def dq_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate (symbol, timestamp) keys, and save a deduplicated table with the last quote per key."""
    quotes = _quotes(spark, data_dir)
    duplicate_keys = materialize(quality.find_duplicate_keys(quotes))
    TableStore(spark, output_dir).save(
        "unique_quotes", quality.deduplicate_quotes(quotes, duplicate_keys)
    )
    return quality.summarize_duplicates(quotes, duplicate_keys)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all row-level checks per feed and day, to show when a source's quality degraded."""
    return quality.build_quality_scorecard(_quotes(spark, data_dir))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_quotes")
