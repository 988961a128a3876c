"""DuckDB reference queries for the jobs in ``transfers``."""

from tapeloom.plans.shared_sql import FINITE_BARS, finite_or_null_sql

PARTITIONED_WRITE = """
SELECT table_name, period, count(*) AS n_rows, count(DISTINCT cid) AS n_companies,
       sum(volume)::BIGINT AS volume
FROM (
    SELECT 'stocks' AS table_name, date::DATE AS period, cid, volume FROM stocks
    UNION ALL SELECT 'daystocks', date_trunc('month', date)::DATE, cid, volume FROM daystocks
)
GROUP BY table_name, period
"""

CSV_TRANSFER = """
SELECT b.*, nullif(name, '') AS name, nullif(symbol, '') AS symbol
FROM daystocks b LEFT JOIN companies ON id = cid
"""

DATABASE_BULK_LOAD = f"""
SELECT date::DATE AS day, count(*) AS n_rows, count(DISTINCT cid) AS n_companies,
       count(value) AS n_values, min(value) AS low, max(value) AS high, sum(volume)::BIGINT AS volume,
       min(date) AS first_ts, max(date) AS last_ts
FROM (SELECT date, cid, {finite_or_null_sql("value")} AS value, volume FROM stocks) GROUP BY 1
"""

DATABASE_QUERY_SCAN = f"""
SELECT date, cid, mid, pea, close, volume FROM {FINITE_BARS} JOIN companies ON id = cid
"""

DATABASE_BOUND_QUERY = f"""
SELECT date, cid, name, pea, close, volume FROM {FINITE_BARS} JOIN companies ON id = cid
WHERE date BETWEEN '2020-01-01' AND '2023-12-31' AND (pea OR contains(name, 'L'''))
"""
