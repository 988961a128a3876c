"""Run user-supplied Spark SQL against the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct

from tapeloom.functions.prices import finite_or_null
from tapeloom.operators.facts import PRICE_COLUMNS
from tapeloom.operators.indicators import with_bands
from tapeloom.operators.rolling import BAND_COLUMNS, DEFAULT_BAND_CONFIG, BandConfig
from tapeloom.operators.series import apply_series_window
from tapeloom.runtime import run_concurrently, create_local_df
from tapeloom.storage import results
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import TableStore, Table

QueryParameters = Mapping[str, Any] | Sequence[Any]

OUTCOME_SCHEMA = "query_id bigint, ok boolean, column_names array<string>, n_rows bigint, error string"

_STATEMENTS_PER_WRITE = 1000


class InvalidQueryError(ValueError):
    """Raised when the SQL is empty, malformed, contains multiple statements, or is not read-only."""


class MissingColumnError(ValueError):
    """Raised when a query result is missing a column required by the chart."""


class SqlConsole:
    """Registers tables as temporary views and runs read-only SQL against them.

    This prevents accidental writes but is not a security boundary: a query can still read anything
    the session has access to.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def query(
        self, sql_text: str | None, params: QueryParameters | None = None
    ) -> DataFrame:
        """Run a single query, binding ``params`` as values to its ``:name`` or ``?`` parameter markers."""
        if not sql_text or sql_text.isspace():
            raise InvalidQueryError("the statement is empty")
        if params is not None:
            params = dict(params) if isinstance(params, Mapping) else list(params)
        try:
            # Spark executes commands eagerly, so validate first: EXPLAIN runs nothing, and CTAS only accepts a query.
            self.spark.sql(f"EXPLAIN CREATE TABLE answer AS {sql_text}", params)
        except ParseException as error:
            message = str(error).partition("SQLSTATE")[0].strip()
            raise InvalidQueryError(f"expected a single query: {message}") from error
        return self.spark.sql(sql_text, params)

    def bands_over(
        self,
        sql_text: str,
        params: QueryParameters | None = None,
        band_config: BandConfig = DEFAULT_BAND_CONFIG,
    ) -> DataFrame:
        """Add Bollinger bands to the result of a query that returns ``cid``, ``date`` and ``close``."""
        df = self._query_with(["cid", "date", "close"], sql_text, params)
        prepared_df = df.withColumn("_close", finite_or_null(col("close")))
        bands_df = with_bands(
            prepared_df, ["cid"], ["date", "_close"], "_close", band_config
        )
        return bands_df.select(*df.columns, *BAND_COLUMNS)

    def candles_over(
        self,
        sql_text: str,
        params: QueryParameters | None = None,
        band_config: BandConfig = DEFAULT_BAND_CONFIG,
    ) -> DataFrame:
        """Add row positions and Bollinger bands to a query that returns ``date``, OHLC prices and ``volume``.

        Rows are partitioned into series by ``cid`` and ``name`` where present; otherwise they form a single series.
        """
        df = self._query_with(["date", *PRICE_COLUMNS, "volume"], sql_text, params)
        series_key = struct(
            lit(0), *(name for name in df.columns if name.lower() in ("cid", "name"))
        )
        prepared_df = df.withColumns(
            {"_series": series_key, "_close": finite_or_null(col("close"))}
        )
        bands_df = with_bands(
            prepared_df,
            ["_series"],
            ["date", "_close", *PRICE_COLUMNS, "volume"],
            "_close",
            band_config,
        )
        return bands_df.select(
            "position", *df.drop("position", *BAND_COLUMNS).columns, *BAND_COLUMNS
        )

    def line_over(
        self, sql_text: str, params: QueryParameters | None = None
    ) -> DataFrame:
        """Add row positions, partitioned by name, to a query that returns ``name``, ``date`` and ``value``."""
        df = self._query_with(["name", "date", "value"], sql_text, params)
        return apply_series_window(df, ["name"], ["date", "value"])

    def answer_all(self, statements: DataFrame, store: TableStore) -> DataFrame:
        """Execute each statement in a DataFrame of ``query_id`` and ``sql_text`` and return its outcome.

        Each full result is written to ``results/<query_id>`` in the store; see ``read_result``.
        Statements run concurrently, and a failure in one doesn't affect the others.
        """
        outcomes_table = Table(store, "console_outcomes", OUTCOME_SCHEMA)
        batches = batched(
            statements.select("query_id", "sql_text").toLocalIterator(),
            _STATEMENTS_PER_WRITE,
        )
        outcomes_table.replace(self._answer_some(store, next(batches, ())))
        for batch in batches:
            outcomes_table.append(self._answer_some(store, batch))
        return outcomes_table.read()

    def _answer_some(self, store: TableStore, statements: Sequence[Row]) -> DataFrame:
        outcomes = run_concurrently(
            self.spark, *(partial(self._answer, store, *row) for row in statements)
        )
        return create_local_df(self.spark, outcomes, OUTCOME_SCHEMA).coalesce(1)

    def _answer(self, store: TableStore, query_id: int, sql_text: str | None) -> tuple:
        try:
            result_df = self.query(sql_text)
            # Writing evaluates every column, which surfaces errors that count() would miss.
            n_rows = results.write_result(result_df, _result_path(store, query_id))
            return query_id, True, result_df.columns, n_rows, None
        except (InvalidQueryError, PySparkException, Py4JJavaError) as error:
            return (
                query_id,
                False,
                None,
                None,
                str(error).strip() or type(error).__name__,
            )

    def _query_with(
        self, required_columns: list[str], sql_text: str, params: QueryParameters | None
    ) -> DataFrame:
        df = self.query(sql_text, params)
        actual_columns = [name.lower() for name in df.columns]
        missing_or_ambiguous = [
            name for name in required_columns if actual_columns.count(name) != 1
        ]
        if missing_or_ambiguous:
            raise MissingColumnError(
                f"the query must give exactly one column each of {', '.join(missing_or_ambiguous)}"
            )
        # Materialize because the query may be expensive or non-deterministic.
        return materialize(df)


def read_result(store: TableStore, query_id: int) -> DataFrame:
    """Read a result stored by ``SqlConsole.answer_all``, preserving column names, types and order."""
    return results.read_result(store.spark, _result_path(store, query_id))


def _result_path(store: TableStore, query_id: int) -> str:
    return f"{store.location}/results/{int(query_id)}"
