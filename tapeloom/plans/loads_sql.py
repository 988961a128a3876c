"""DuckDB reference queries for the jobs in ``loads``."""

from tapeloom.plans.shared_sql import (
    ARCHIVE_QUOTES,
    COMPANY_IDS,
    PRICED_QUOTES,
    bars_sql,
    latest_listings_sql,
    listings_by_feed_priority_sql,
)

WAREHOUSE_INIT = """
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       CASE table_name WHEN 'markets' THEN (SELECT count(*) FROM markets) ELSE 0 END AS n_rows
FROM information_schema.columns
WHERE table_name IN ('markets', 'companies', 'stocks', 'daystocks', 'file_done')
UNION ALL VALUES ('tags', 'name', 1, 0), ('tags', 'value', 2, 0)
"""


def _loaded_bars_sql(listings_sql: str, extra_columns: str = "") -> str:
    return f"""
    WITH quotes AS MATERIALIZED {ARCHIVE_QUOTES},
    ticks AS (
        SELECT symbol, ts::DATE AS date, count(*) FILTER (volume > 0) AS n_ticks
        FROM quotes GROUP BY ALL
    )
    SELECT b.date, c.symbol, c.name, c.mid, c.pea, open, high, low, close, volume, n_ticks
           {extra_columns}
    FROM {bars_sql("quotes")} b
    LEFT JOIN {listings_sql} c ON c.symbol = b.symbol
    LEFT JOIN ticks t ON t.symbol = c.symbol AND t.date = b.date
    """


def incremental_load_sql(new_file_predicate: str) -> str:
    """Build the query for the bars after an incremental load, given a predicate matching the new files."""
    touched_column = f", b.date IN (SELECT ts::DATE FROM quotes WHERE {new_file_predicate}) AS touched"
    return _loaded_bars_sql(latest_listings_sql("quotes"), touched_column)


ARCHIVE_LOAD = _loaded_bars_sql(listings_by_feed_priority_sql("quotes"))

INCREMENTAL_LOAD = incremental_load_sql("true")

LOAD_TICKS = f"""
SELECT ts AS date, cid, price AS value, volume
FROM {PRICED_QUOTES} LEFT JOIN {COMPANY_IDS} USING (symbol) WHERE volume > 0
"""

LOAD_DAILY_BARS = f"""
SELECT date, cid, open, close, high, low, volume
FROM {bars_sql(PRICED_QUOTES)} LEFT JOIN {COMPANY_IDS} USING (symbol)
"""

RESUME_FACT_LOAD = f"""
WITH ticks AS (
    SELECT date::DATE AS day, count(*) AS n, count(*) - count(cid) AS unknown, sum(volume) AS volume
    FROM ({LOAD_TICKS}) GROUP BY 1
),
bars AS (SELECT date AS day, count(*) AS n, sum(volume) AS volume FROM ({LOAD_DAILY_BARS}) GROUP BY 1)
SELECT day, coalesce(t.n, 0) AS n_ticks, coalesce(t.unknown, 0) AS n_unknown,
       coalesce(t.volume, 0)::BIGINT AS tick_volume, coalesce(b.n, 0) AS n_bars,
       coalesce(b.volume, 0)::BIGINT AS bar_volume
FROM (SELECT DISTINCT ts::DATE AS day FROM raw_quotes)
LEFT JOIN ticks t USING (day) LEFT JOIN bars b USING (day)
"""

RELOAD_DAYS = f"""
SELECT *, false AS reloaded FROM daystocks WHERE date NOT IN (SELECT ts::DATE FROM raw_quotes)
UNION ALL
SELECT *, true FROM ({LOAD_DAILY_BARS})
"""

MERGE_LATE_QUOTES = f"""
WITH quotes AS (SELECT *, arrived_at::DATE > ts::DATE AS late FROM {PRICED_QUOTES}),
lateness AS (SELECT symbol, ts::DATE AS date, count(*) FILTER (late) AS n_late FROM quotes GROUP BY ALL)
SELECT symbol, date, b.open, b.high, b.low, b.close, b.volume, n_late, punctual.volume AS old_volume
FROM {bars_sql("quotes")} b
JOIN lateness USING (symbol, date)
LEFT JOIN {bars_sql("(SELECT * FROM quotes WHERE NOT late)")} punctual USING (symbol, date)
"""

REPAIR_DOUBLE_LOAD = """
WITH ids AS (
    SELECT id AS cid, symbol,
           CASE WHEN symbol IS NULL THEN id ELSE min(id) OVER (PARTITION BY symbol) END AS survivor
    FROM companies
),
ticks AS (
    SELECT survivor, count(*) AS n, count(DISTINCT (date, value, volume)) AS n_distinct
    FROM stocks JOIN ids USING (cid) GROUP BY 1
),
bars AS (
    SELECT survivor, count(*) AS n,
           count(DISTINCT (date, open, close, high, low, volume)) AS n_distinct
    FROM daystocks JOIN ids USING (cid) GROUP BY 1
)
SELECT survivor AS id, symbol, n_merged,
       coalesce(t.n, 0) AS ticks_before, coalesce(t.n_distinct, 0) AS ticks_after,
       coalesce(b.n, 0) AS bars_before, coalesce(b.n_distinct, 0) AS bars_after
FROM (SELECT survivor, symbol, count(*) AS n_merged FROM ids GROUP BY ALL)
LEFT JOIN ticks t USING (survivor) LEFT JOIN bars b USING (survivor)
"""
