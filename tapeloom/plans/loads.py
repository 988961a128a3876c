"""Jobs that create, load and repair a warehouse, and report its resulting contents."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tapeloom.functions.times import day_of, is_in_dates
from tapeloom.loading.archive import load_archive, read_loaded_bars
from tapeloom.loading.bar_book import IncrementalBarTable
from tapeloom.loading.facts import (
    DailyLoad,
    replace_bars,
    replace_days,
    summarize_stored_days,
)
from tapeloom.loading.repair import repair_duplicate_companies
from tapeloom.operators.facts import PRICE_COLUMNS, ticks
from tapeloom.operators.frames import days_in, union_by_name
from tapeloom.runtime import run_concurrently
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.dataset import read_table, read_tables
from tapeloom.sources.frame_snapshots import make_frame_decoder
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.sources.manifest import DEFAULT_SELECTION, FileSelection
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse


def warehouse_init(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create any missing warehouse tables and list the columns of every table."""
    markets = read_table(spark, data_dir, "markets")
    warehouse = Warehouse(spark, output_dir).set_up(markets)

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        columns = posexplode(lit(df.columns)).alias("offset", "column_name")
        return (
            df.agg(count("*").alias("n_rows"))
            .select(lit(name).alias("table_name"), columns, "n_rows")
            .select(
                "table_name",
                "column_name",
                (col("offset") + 1).alias("position"),
                "n_rows",
            )
        )

    return union_by_name(
        *(
            describe_table(name, table.read())
            for name, table in warehouse.tables().items()
        )
    )


def archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: FileSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Load the full archive into a warehouse, deriving companies from each day's first and last snapshots."""
    files, markets = read_tables(spark, data_dir, "snapshot_files", "markets")
    warehouse = Warehouse(spark, output_dir)
    load_archive(
        SnapshotArchive(files, decode_json, selection),
        warehouse,
        markets,
        company_rule="by_feed",
    )
    return read_loaded_bars(warehouse)


def frame_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Load the archive of bzip2-compressed pickles into a warehouse. The source must be ``trusted``."""
    files, markets = read_tables(spark, data_dir, "frame_files", "markets")
    archive = SnapshotArchive(files, make_frame_decoder(trusted=trusted, ending=".bz2"))
    warehouse = Warehouse(spark, output_dir)
    load_archive(archive, warehouse, markets, company_rule="by_feed")
    return read_loaded_bars(warehouse)


def incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new archive files into a warehouse and flag the bars on the affected days."""
    warehouse = Warehouse(spark, output_dir)
    affected_days = load_archive(
        SnapshotArchive(read_table(spark, data_dir, "snapshot_files"), decode_json),
        warehouse,
    )
    return read_loaded_bars(warehouse).withColumn(
        "touched", is_in_dates("date", affected_days)
    )


def load_ticks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quotes with positive volume as ticks, overwriting the days present in the input."""
    quotes, companies = read_tables(spark, data_dir, "raw_quotes", "companies")
    warehouse = Warehouse(spark, output_dir)
    days = _get_days_to_overwrite(warehouse, "stocks", quotes)
    warehouse.stocks.replace_days(ticks(quotes, companies), days)
    return warehouse.stocks.read()


def load_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate quotes into daily bars and write them, overwriting the days present in the input."""
    quotes, companies = read_tables(spark, data_dir, "raw_quotes", "companies")
    warehouse = Warehouse(spark, output_dir)
    replace_bars(
        warehouse,
        quotes,
        companies,
        _get_days_to_overwrite(warehouse, "daystocks", quotes),
    )
    return warehouse.daystocks.read()


def resume_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ticks and bars for the days not completed by a previous run, and return per-day totals."""
    quotes, companies = read_tables(spark, data_dir, "raw_quotes", "companies")
    warehouse = Warehouse(spark, output_dir)
    daily_load = DailyLoad(warehouse, quotes, companies, delivery=data_dir)
    daily_load.run()
    return summarize_stored_days(warehouse, daily_load.finished_days())


def reload_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the fact tables, reload the days covered by the new quotes in the copy, and return its bars."""
    quotes, companies, stocks, daystocks = read_tables(
        spark, data_dir, "raw_quotes", "companies", "stocks", "daystocks"
    )
    warehouse = Warehouse(spark, output_dir)
    days, *_ = run_concurrently(
        spark,
        partial(days_in, quotes),
        partial(warehouse.stocks.replace_periods, stocks),
        partial(warehouse.daystocks.replace_periods, daystocks),
    )
    replace_days(warehouse, quotes, companies, days)
    return warehouse.daystocks.read().withColumn("reloaded", is_in_dates("date", days))


def merge_late_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build bars from same-day quotes, merge in late-arriving quotes, and report their impact on each bar."""
    quotes = read_table(spark, data_dir, "raw_quotes")
    is_late = day_of("arrived_at") > day_of("ts")
    on_time_batch_id = 0
    late_batch_id = 1
    bar_table = IncrementalBarTable(TableStore(spark, output_dir))
    bar_table.apply(quotes.filter(~is_late), on_time_batch_id)
    bar_table.apply(quotes.filter(is_late), late_batch_id)

    batch, volume = col("batch"), col("volume")
    late_stats = (
        bar_table.partials.read()
        .groupBy("symbol", "date")
        .agg(
            F.sum(when(batch == late_batch_id, col("n_quotes")).otherwise(0)).alias(
                "n_late"
            ),
            F.sum(when((batch == on_time_batch_id) & (volume > 0), volume))
            .try_cast("bigint")
            .alias("old_volume"),
        )
    )
    merged = bar_table.bars.read().join(late_stats, ["symbol", "date"])
    return merged.select(
        "symbol", "date", *PRICE_COLUMNS, "volume", "n_late", "old_volume"
    )


def repair_double_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of a double-loaded warehouse and return before/after row counts per company."""
    companies, stocks, daystocks = read_tables(
        spark, data_dir, "companies", "stocks", "daystocks"
    )
    repaired = Warehouse(spark, output_dir)
    id_mapping = repair_duplicate_companies(companies, stocks, daystocks, repaired)

    tables = {
        "ticks_before": stocks,
        "ticks_after": repaired.stocks.read(),
        "bars_before": daystocks,
        "bars_after": repaired.daystocks.read(),
    }
    counts = (
        union_by_name(
            *(
                df.select("cid", lit(name).alias("source"))
                for name, df in tables.items()
            )
        )
        .groupBy("cid")
        .agg(*(count_if(col("source") == name).alias(name) for name in tables))
    )
    return (
        id_mapping.join(counts, "cid", "left")
        .groupBy(col("surviving_id").alias("id"), "symbol")
        .agg(
            count("*").alias("n_merged"),
            *(zeroifnull(F.sum(name)).alias(name) for name in tables),
        )
    )


def _get_days_to_overwrite(
    warehouse: Warehouse, table_name: str, quotes: DataFrame
) -> list[date]:
    """Return the days present in ``quotes``, or an empty list if the table is new, which avoids a scan."""
    return days_in(quotes) if warehouse.has_table(table_name) else []
