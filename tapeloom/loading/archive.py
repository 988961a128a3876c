"""Load an archive of snapshot files into the company, tick and daily bar tables.

The first run is a bulk load and later runs are incremental nightly loads. Every step is idempotent,
and files are marked as done atomically at the very end, so an interrupted run can simply be restarted.
To limit the work lost on failure, load a large archive one year at a time.

Files are partitioned by day before they are decoded. As long as the companies can be broadcast,
quotes are written to the warehouse without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from tapeloom.functions.times import day_of, is_in_dates
from tapeloom.loading.facts import replace_days, store_bars, upsert_listings
from tapeloom.loading.landing import (
    FILE_COLUMNS,
    land_batch,
    landed_quotes_table,
    with_tiebreak_seq,
    skipped_files_table,
)
from tapeloom.operators.companies import (
    merge_symbol_observations,
    company_ids,
    filter_day_boundary_quotes,
    get_day_boundary_times,
    get_last_listing_per_feed,
    get_last_quote_per_feed,
    observations_to_listings,
    merge_listings_by_priority,
    aggregate_symbol_observations,
)
from tapeloom.operators.facts import (
    PRICE_COLUMNS,
    merge_partial_bars,
    build_partial_daily_bars,
    ticks,
)
from tapeloom.operators.frames import days_in, union_by_name
from tapeloom.operators.skew import skew_aware_join
from tapeloom.runtime import run_concurrently
from tapeloom.sizing import can_broadcast
from tapeloom.sources.archive import MISSING_MODULE, SnapshotArchive, get_skipped_files
from tapeloom.sources.manifest import BAD_TIME, NOT_LISTED
from tapeloom.storage.scratch import materialize, scratch_scope
from tapeloom.storage.tables import Table
from tapeloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPANY_RULES = ("latest", "by_feed")

_MAX_NAMES_PER_FILE = 1_000_000
_SYMBOL_OBSERVATIONS_SCHEMA = "symbol string, pea boolean, naming struct<ts: timestamp_ntz, seq: bigint, name: string>"
_LAST_EDGE_QUOTES_SCHEMA = (
    "feed string, symbol string, ts timestamp_ntz, seq bigint, name string"
)


def load_archive(
    archive: SnapshotArchive,
    warehouse: Warehouse,
    markets: DataFrame | None = None,
    company_rule: str = "latest",
    retry_skipped: bool = False,
) -> list[date]:
    """Ingest the archive's unprocessed files and return the days for which they contained quotes.

    The archive's selection determines the years and feeds. Empty and unreadable files are not retried
    unless ``retry_skipped`` is set; files skipped because of a missing Python module are retried on every
    run. Bars whose volume overflows 64 bits are written to ``rejected_bars``.

    With the ``latest`` rule, companies match ``get_latest_listings``, and the warehouse is the same
    however the files are split across runs, apart from id assignment. With ``by_feed``, they match
    ``get_listings_by_feed_priority``, and a later run never removes a company or revokes an eligibility
    stored by an earlier run.
    """
    if company_rule not in COMPANY_RULES:
        raise ValueError(
            f"company_rule must be one of {COMPANY_RULES}, not {company_rule!r}"
        )
    with scratch_scope(warehouse.spark):
        return _ArchiveLoadRun(
            archive, warehouse.set_up(markets), company_rule, retry_skipped
        ).load()


def read_loaded_bars(warehouse: Warehouse) -> DataFrame:
    """Return every stored bar with its company, if any, and that company's tick count for the day."""
    companies = warehouse.companies.read().select(
        col("id").alias("cid"), "symbol", "name", "mid", "pea"
    )
    tick_counts = (
        warehouse.stocks.read().groupBy("cid", day_of("date").alias("date")).count()
    )
    bars = skew_aware_join(
        skew_aware_join(warehouse.daystocks.read(), companies, "cid"),
        tick_counts,
        ["cid", "date"],
    )
    n_ticks = when(col("cid").isNotNull(), zeroifnull("count"))
    return bars.select(
        "date",
        "symbol",
        "name",
        "mid",
        "pea",
        *PRICE_COLUMNS,
        "volume",
        n_ticks.alias("n_ticks"),
    )


class _ArchiveLoadRun:
    def __init__(
        self,
        archive: SnapshotArchive,
        warehouse: Warehouse,
        company_rule: str,
        retry_skipped: bool,
    ):
        self.spark = warehouse.spark
        self.archive = archive
        self.warehouse = warehouse
        self.company_rule = company_rule
        self.retry_skipped = retry_skipped
        self.feeds = archive.selection.feeds
        self.landed = landed_quotes_table(warehouse)
        self.skipped = skipped_files_table(warehouse)
        # Per-symbol state accumulated from all quotes so far, so a late-arriving file can't revert a rename.
        self.sightings = Table(
            warehouse, "symbol_sightings", _SYMBOL_OBSERVATIONS_SCHEMA
        )
        # Symbols and dates of facts stored without a company id, to backfill once the symbol has a company.
        self.unmatched = Table(
            warehouse, "unmatched_symbols", "symbol string, date date"
        )

    def load(self) -> list[date]:
        done_files = self.warehouse.file_done.read()
        # The count changes only when a run completes, so a retry reuses the batch id and overwrites the failed attempt.
        batch_id = done_files.count()
        new_files = self._new_files(done_files) if batch_id else self.archive
        if new_files is None:
            log.info("no new files")
            return []

        report = land_batch(new_files, self.landed, batch_id)
        files_with_quotes = report.filter(col("n_rows") > 0).select(*FILE_COLUMNS)
        days = days_in(files_with_quotes)
        log.info("landed quotes of %d days", len(days))
        rebuild = partial(self._rebuild, days, files_with_quotes, batch_id)
        run_concurrently(self.spark, rebuild, partial(self._record_skipped, report))

        loaded_files = report.filter(col("reason").isNull()).select(
            col("path").alias("name")
        )
        if batch_id and loaded_files.count() <= _MAX_NAMES_PER_FILE:
            # Appending a single file is also atomic, and avoids rewriting the file names from all previous runs.
            self.warehouse.file_done.append(loaded_files.coalesce(1))
        else:
            self.warehouse.file_done.replace(done_files.unionByName(loaded_files))
        return days

    def _new_files(self, done_files: DataFrame) -> SnapshotArchive | None:
        previously_skipped = self.skipped.read().select(
            "path", col("reason").alias("earlier")
        )
        is_retryable = col("earlier").isin(NOT_LISTED, BAD_TIME, MISSING_MODULE) | lit(
            self.retry_skipped
        )
        pending = materialize(
            self.archive.selection.describe(self.archive.files.select("path"))
            .join(done_files.withColumnRenamed("name", "path"), "path", "left_anti")
            .join(previously_skipped, "path", "left")
            .filter(col("earlier").isNull() | (col("reason").isNull() & is_retryable))
            .select("path")
        )
        return None if pending.isEmpty() else self.archive.only(pending)

    def _record_skipped(self, report: DataFrame) -> None:
        still_skipped = self.skipped.read().join(report, "path", "left_anti")
        self.skipped.replace(still_skipped.unionByName(get_skipped_files(report)))

    def _rebuild(
        self, days: Sequence[date], new_files: DataFrame, batch_id: int
    ) -> None:
        """Update the companies and then the fact tables from all landed quotes for ``days``."""
        quotes = self.landed.read_days(days)
        files = union_by_name(
            new_files,
            quotes.filter(col("batch") != batch_id).select(*FILE_COLUMNS).distinct(),
        )
        summary = materialize(self._summarize(quotes, files))
        observations = merge_symbol_observations(
            union_by_name(self.sightings.read(), aggregate_symbol_observations(summary))
        )
        # Materialize the observations and merged bars first because several steps reuse them.
        _, partial_bars = run_concurrently(
            self.spark,
            partial(self.sightings.replace, observations),
            partial(materialize, merge_partial_bars(summary, "date")),
        )
        listings = (
            self._latest()
            if self.company_rule == "latest"
            else self._by_feed(summary, days)
        )
        companies = upsert_listings(self.warehouse, listings)

        is_partitioned_by_day = can_broadcast(company_ids(companies))
        run_concurrently(
            self.spark,
            partial(
                self.warehouse.stocks.replace_days,
                ticks(quotes, companies),
                days,
                is_partitioned_by_day,
            ),
            partial(store_bars, self.warehouse, partial_bars, companies, days),
        )
        self._settle_unmatched(partial_bars, companies, days)

    def _summarize(self, quotes: DataFrame, files: DataFrame) -> DataFrame:
        """Pre-aggregate quotes for bars and companies. With ``by_feed``, day-boundary snapshots are grouped separately."""
        sequenced_quotes = with_tiebreak_seq(quotes, files, self.feeds)
        if self.company_rule == "latest":
            return build_partial_daily_bars(sequenced_quotes, "feed")
        boundary_times = get_day_boundary_times(files, self.feeds).withColumn(
            "edge", col("ts")
        )
        return build_partial_daily_bars(
            sequenced_quotes.join(boundary_times, ["feed", "ts"], "left"),
            "feed",
            "edge",
        )

    def _settle_unmatched(
        self,
        partial_bars: DataFrame,
        companies: DataFrame,
        rebuilt_days: Sequence[date],
    ) -> None:
        """Backfill earlier days for symbols that now have a company, and record those that are still unmatched."""
        previously_unmatched = self.unmatched.read()
        days = sorted(
            set(
                days_in(
                    previously_unmatched.join(companies, "symbol", "left_semi"), "date"
                )
            )
            - set(rebuilt_days)
        )
        if days:
            log.info("rebuilding %d earlier days for newly named symbols", len(days))
            replace_days(
                self.warehouse,
                self._in_order(self.landed.read_days(days)),
                companies,
                days,
            )
        symbol_dates = previously_unmatched.unionByName(
            partial_bars.select("symbol", "date").dropna()
        )
        self.unmatched.replace(
            symbol_dates.join(companies, "symbol", "left_anti").distinct()
        )

    def _in_order(self, quotes: DataFrame) -> DataFrame:
        return with_tiebreak_seq(
            quotes, quotes.select(*FILE_COLUMNS).distinct(), self.feeds
        )

    def _latest(self) -> DataFrame:
        """Return listings for the ``latest`` rule, clearing any ``by_feed`` state because this run makes it stale."""
        if self.warehouse.has_table("last_edge_quotes"):
            self.warehouse.save(
                "last_edge_quotes", self.warehouse.read("last_edge_quotes").limit(0)
            )
        return observations_to_listings(self.sightings.read())

    def _by_feed(self, summary: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return listings for the ``by_feed`` rule, from the last day-boundary quote per feed and symbol.

        These quotes are persisted between runs. Other days are rescanned only if there is no saved state, or
        if a late-arriving file has moved a day's boundary to a snapshot that lacks a saved symbol.
        """
        state_table = Table(
            self.warehouse, "last_edge_quotes", _LAST_EDGE_QUOTES_SCHEMA
        )
        boundary_quotes = summary.filter(col("edge").isNotNull())
        other_days = self.landed.read_with_period().filter(~is_in_dates("day", days))
        if other_days.inputFiles():
            saved_quotes = state_table.read().withColumn("date", day_of("ts"))
            is_rebuilt = is_in_dates("date", days)
            stale_quotes = saved_quotes.filter(is_rebuilt).join(
                boundary_quotes, ["feed", "symbol", "date"], "left_anti"
            )
            if saved_quotes.isEmpty() or not stale_quotes.isEmpty():
                boundary_quotes = union_by_name(
                    boundary_quotes,
                    filter_day_boundary_quotes(self._in_order(other_days), self.feeds),
                )
            else:
                boundary_quotes = union_by_name(
                    boundary_quotes, saved_quotes.filter(~is_rebuilt)
                )
        state_table.replace(get_last_quote_per_feed(boundary_quotes))
        return merge_listings_by_priority(
            get_last_listing_per_feed(state_table.read()), self.feeds
        )
