"""Jobs that run SQL statements against the four warehouse tables."""

from __future__ import annotations

from datetime import date
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeloom.console import QueryParameters, SqlConsole
from tapeloom.desk import QueryService
from tapeloom.operators.facts import PRICE_COLUMNS
from tapeloom.operators.frames import union_by_name
from tapeloom.operators.rolling import BAND_COLUMNS
from tapeloom.runtime import run_concurrently
from tapeloom.sources.dataset import read_table
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse

_TABLES = ("markets", "companies", "stocks", "daystocks")

# The default statements aggregate before joining to avoid data skew from heavily traded companies.
MARKET_ACTIVITY = """
SELECT c.id AS cid, c.name, coalesce(contains(c.name, :text), false) AS has_text,
       b.n_bars, b.first_date, b.last_date, b.volume
FROM (
    SELECT cid, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
           sum(volume) AS volume
    FROM daystocks
    WHERE date BETWEEN :since AND :through
    GROUP BY cid
) b
JOIN companies c ON c.id = b.cid
JOIN markets m ON m.id = c.mid
WHERE m.alias = :market
"""
MARKET_ACTIVITY_ARGUMENTS = MappingProxyType(
    {
        "market": "paris",
        "since": date(2020, 1, 1),
        "through": date(2023, 12, 31),
        "text": "L'",
    }
)

SAVINGS_PLAN_HIGHS = """
SELECT s.cid, s.date, s.close
FROM (
    SELECT cid, CAST(date AS DATE) AS date, max(value) AS close
    FROM stocks
    WHERE abs(value) < float('inf')
    GROUP BY 1, 2
) s
JOIN companies c ON c.id = s.cid
WHERE c.pea
"""

MARKET_TURNOVER = """
WITH per_company AS (
    SELECT cid, CAST(date AS DATE) AS date, sum(CAST(value AS DOUBLE) * volume) AS value
    FROM stocks
    WHERE value > 0 AND value < float('inf') AND volume > 0
    GROUP BY 1, 2
),
per_market AS (
    SELECT mid, date, sum(value) AS value FROM per_company JOIN companies ON id = cid GROUP BY mid, date
)
SELECT alias AS name, date, value FROM per_market JOIN markets ON id = mid
"""

PARIS_CANDLES = """
SELECT CAST(date AS TIMESTAMP_NTZ) AS date, avg(open) AS open, avg(high) AS high, avg(low) AS low,
       avg(close) AS close, sum(volume) AS volume
FROM daystocks
WHERE greatest(abs(open), abs(high), abs(low), abs(close)) < float('inf') AND open + high + low + close IS NOT NULL
  AND cid IN (SELECT c.id FROM companies c JOIN markets m ON m.id = c.mid WHERE m.alias = 'paris')
GROUP BY daystocks.date
"""

HOURLY_MARKET_PRICES = """
WITH per_company AS (
    SELECT cid, day, hour(date) AS hour, sum(value) AS total, count(*) AS n_ticks
    FROM stocks
    WHERE abs(value) < float('inf')
    GROUP BY ALL
)
SELECT m.alias AS name, CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS date,
       sum(total) / sum(n_ticks) AS value
FROM per_company JOIN companies c ON c.id = cid JOIN markets m ON m.id = c.mid
GROUP BY m.alias, day, hour
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each console statement and write its full result or report its error."""
    statements = read_table(spark, data_dir, "console_queries")
    return _console(spark, data_dir).answer_all(
        statements, TableStore(spark, output_dir)
    )


def parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = MARKET_ACTIVITY,
    arguments: QueryParameters = MARKET_ACTIVITY_ARGUMENTS,
) -> DataFrame:
    """Run a parameterized query (default: trading activity per company in one market)."""
    return _console(spark, data_dir).query(statement, arguments)


def indicators_over_sql(
    spark: SparkSession, data_dir: str, statement: str = SAVINGS_PLAN_HIGHS
) -> DataFrame:
    """Add Bollinger bands to a query result (default: daily highs of PEA-eligible companies)."""
    return _console(spark, data_dir).bands_over(statement)


def line_over_sql(
    spark: SparkSession, data_dir: str, statement: str = MARKET_TURNOVER
) -> DataFrame:
    """Convert a query result to line chart series (default: daily turnover per market)."""
    return _console(spark, data_dir).line_over(statement)


def warehouse_sql_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables to a warehouse, then chart average Paris candles and hourly market prices with SQL."""
    warehouse = Warehouse(spark, output_dir)
    write_tasks = (
        partial(warehouse.write, name, read_table(spark, data_dir, name), "replace")
        for name in _TABLES
    )
    run_concurrently(spark, *write_tasks)

    query_service = QueryService(Warehouse.existing(spark, warehouse.location))
    charts = union_by_name(
        query_service.chart_over("candles", PARIS_CANDLES).withColumn(
            "chart_style", lit("Chandelier")
        ),
        query_service.chart_over("lines", HOURLY_MARKET_PRICES).withColumn(
            "chart_style", lit("Ligne")
        ),
    )
    return charts.select(
        "chart_style",
        "name",
        "position",
        "date",
        *PRICE_COLUMNS,
        "volume",
        *BAND_COLUMNS,
        "value",
    )


def _console(spark: SparkSession, data_dir: str) -> SqlConsole:
    return SqlConsole(
        spark, {name: read_table(spark, data_dir, name) for name in _TABLES}
    )
