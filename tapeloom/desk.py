"""Interactive queries against a loaded warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapeloom.console import QueryParameters, SqlConsole, MissingColumnError
from tapeloom.operators import charts, search
from tapeloom.operators.companies import get_listed_companies
from tapeloom.operators.rolling import DEFAULT_BAND_CONFIG, BandConfig
from tapeloom.runtime import create_local_df
from tapeloom.schemas import INPUT_TABLES
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import DatePartitionedTable
from tapeloom.storage.warehouse import Warehouse

_MAX_IN_FILTER_IDS = 1000


@dataclass(frozen=True)
class ChartRequest:
    """The companies to chart, matched by exact name, with optional market and date filters.

    Empty ``markets`` selects all markets. The date range applies only if both dates are set, and is
    ignored for line charts.
    """

    companies: Sequence[str]
    markets: Sequence[str] = ()
    start: date | None = None
    end: date | None = None


class QueryService:
    """Provides chart data, symbol search and SQL queries over a warehouse.

    Chart queries prune files by date and push the company filter down to the scan.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def company_names(self) -> DataFrame:
        """Return the company names available for charting, ordered by id."""
        return charts.list_company_name_options(
            self._warehouse.companies.read()
        ).orderBy("position")

    def candles(
        self, request: ChartRequest, band_config: BandConfig = DEFAULT_BAND_CONFIG
    ) -> DataFrame:
        """Return daily candles with Bollinger bands."""
        companies_df = self._choose(request)
        return _sort_for_plotting(
            charts.candles(companies_df, self._bars(request, companies_df), band_config)
        )

    def volumes(self, request: ChartRequest) -> DataFrame:
        """Return daily volumes."""
        companies_df = self._choose(request)
        return _sort_for_plotting(
            charts.volumes(companies_df, self._bars(request, companies_df))
        )

    def lines(self, request: ChartRequest) -> DataFrame:
        """Return tick-level prices."""
        companies_df = self._choose(request)
        return _sort_for_plotting(
            charts.build_price_lines(
                companies_df,
                _prefilter_by_company(self._warehouse.stocks.read(), companies_df),
            )
        )

    def resolve(self, terms: Sequence[str], strict: bool = False) -> DataFrame:
        """Resolve each symbol (or substring, unless ``strict``) to a ``company_id``; 0 if there is no unique match."""
        resolver = search.resolve_exactly if strict else search.resolve_loosely
        return resolver(self._terms(terms), self._warehouse.companies.read())

    def search(self, terms: Sequence[str], getmax: int) -> DataFrame:
        """Return the ``company_ids`` whose symbol contains each term, if there are fewer than ``getmax`` matches."""
        searches_df = self._terms(terms).withColumn("getmax", lit(getmax))
        return search.search_by_substring(
            searches_df, self._warehouse.companies.read()
        ).drop("getmax")

    def sql(self, sql_text: str, params: QueryParameters | None = None) -> DataFrame:
        """Run a read-only query against the six warehouse tables.

        The tick and bar tables expose an extra ``day`` column; filtering on it enables partition pruning.
        """
        return self._console().query(sql_text, params)

    def chart_over(
        self, style: str, sql_text: str, params: QueryParameters | None = None
    ) -> DataFrame:
        """Build chart data from a custom query: ``candles`` with bands and volume, or ``lines`` by name.

        Candles require the columns date, open, high, low, close and volume; lines require date, value and name.
        """
        chart_builders = {
            "candles": SqlConsole.candles_over,
            "lines": SqlConsole.line_over,
        }
        if style not in chart_builders:
            raise MissingColumnError(
                f"a query can be charted as {' or '.join(chart_builders)}, not as {style}"
            )
        return chart_builders[style](self._console(), sql_text, params)

    def _console(self) -> SqlConsole:
        tables = {
            name: (
                table.read_with_period()
                if isinstance(table, DatePartitionedTable)
                else table.read()
            )
            for name, table in self._warehouse.tables().items()
        }
        return SqlConsole(self._spark, tables)

    def _choose(self, request: ChartRequest) -> DataFrame:
        request_row = (
            0,
            None,
            list(request.companies),
            list(request.markets),
            request.start,
            request.end,
        )
        requests_df = create_local_df(
            self._spark, [request_row], INPUT_TABLES["chart_requests"]
        )
        listed_df = get_listed_companies(
            self._warehouse.companies.read(), self._warehouse.markets.read()
        )
        return charts.resolve_requested_companies(requests_df, listed_df)

    def _bars(self, request: ChartRequest, companies_df: DataFrame) -> DataFrame:
        date_range = (
            (request.start, request.end) if request.start and request.end else ()
        )
        return _prefilter_by_company(
            self._warehouse.daystocks.read(*date_range), companies_df
        )

    def _terms(self, terms: Sequence[str]) -> DataFrame:
        return create_local_df(self._spark, [[term] for term in terms], "term string")


def _prefilter_by_company(facts_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Filter and materialize the facts if few companies are selected. The downstream join result is unchanged."""
    company_ids = [
        row.cid for row in companies_df.select("cid").take(_MAX_IN_FILTER_IDS + 1)
    ]
    return (
        materialize(facts_df.filter(col("cid").isin(company_ids)))
        if len(company_ids) <= _MAX_IN_FILTER_IDS
        else facts_df
    )


def _sort_for_plotting(series_df: DataFrame) -> DataFrame:
    return series_df.drop("request_id").orderBy("cid", "position")
