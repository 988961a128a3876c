"""DuckDB reference queries for the jobs in ``quotes``."""

from tapeloom.plans.shared_sql import (
    COMPANY_IDS,
    PRICED_QUOTES,
    bands,
    bars_sql,
    latest_listings_sql,
)

NORMALIZE_PRICES = f"SELECT seq, price FROM {PRICED_QUOTES}"

ATTACH_COMPANY_ID = (
    f"SELECT seq, symbol, cid FROM raw_quotes LEFT JOIN {COMPANY_IDS} USING (symbol)"
)

COMPACT_TYPES = f"""
SELECT seq, try_cast(c.id AS SMALLINT) AS cid, try_cast(c.mid AS TINYINT) AS mid, price,
       list_filter([
           CASE WHEN c.id NOT BETWEEN -32768 AND 32767 THEN 'cid' END,
           CASE WHEN c.mid NOT BETWEEN -128 AND 127 THEN 'mid' END,
           CASE WHEN well_formed AND price IS NULL THEN 'price' END
       ], lambda entry: entry IS NOT NULL) AS overflowed
FROM {PRICED_QUOTES} LEFT JOIN {COMPANY_IDS} i USING (symbol) LEFT JOIN companies c ON c.id = i.cid
"""

HOURLY_BARS = f"""
SELECT * RENAME (date AS hour_start) FROM {bars_sql(PRICED_QUOTES, "date_trunc('hour', ts)")}
"""

QUOTES_TO_CANDLES = f"""
SELECT symbol, date, c.name, m.alias, open, high, low, close, volume, {bands("close")}
FROM {bars_sql(PRICED_QUOTES)}
JOIN {latest_listings_sql("raw_quotes")} c USING (symbol)
JOIN markets m ON m.id = c.mid
WHERE date BETWEEN '2020-01-01' AND '2023-12-31' AND m.alias IN ('amsterdam', 'bruxelle', 'paris')
WINDOW ten AS (PARTITION BY symbol ORDER BY date ROWS 9 PRECEDING)
"""
