"""DuckDB reference queries for the output of the jobs in ``streams`` after all input is processed."""

from tapeloom.plans.shared_sql import (
    ARCHIVE_QUOTES,
    BANDED_CLOSES,
    COMPANY_IDS,
    PRICED_QUOTES,
    FILES_WITH_PARSED_CONTENT,
    bars_sql,
)

STREAM_SNAPSHOT_INGEST = f"""
SELECT f.feed, f.ts::DATE AS day, count(DISTINCT f.path) AS n_files,
       count(*) FILTER (NOT readable) AS n_unreadable, count(row_no) AS n_quotes,
       count(price) AS n_priced, count(*) FILTER (q.volume > 0) AS n_ticks,
       coalesce(sum(q.volume) FILTER (q.volume > 0), 0)::BIGINT AS volume
FROM {FILES_WITH_PARSED_CONTENT} f LEFT JOIN {ARCHIVE_QUOTES} q ON q.path = f.path
WHERE f.ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_BARS = f"SELECT * FROM {bars_sql(PRICED_QUOTES)}"

STREAM_UNIQUE_TICKS = f"""
SELECT DISTINCT symbol, ts, price, volume
FROM {PRICED_QUOTES} WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume > 0
"""

STREAM_QUOTE_BOARD = f"""
SELECT symbol, max(q.ts) AS ts, last(q.price ORDER BY q.ts, seq) AS price,
       last(q.price ORDER BY q.ts, seq) FILTER (q.ts::DATE < last_day) AS previous_close,
       last(q.price ORDER BY q.ts, seq)::DOUBLE / previous_close::DOUBLE - 1 AS change
FROM (
    SELECT *, max(ts::DATE) OVER (PARTITION BY symbol) AS last_day
    FROM {PRICED_QUOTES} WHERE symbol IS NOT NULL AND price > 0
) q
GROUP BY symbol
"""

STREAM_BAND_ALERTS = f"""
WITH trades AS (
    SELECT cid, ts::DATE AS day, ts, price
    FROM {PRICED_QUOTES} JOIN {COMPANY_IDS} USING (symbol) WHERE price > 0 AND volume > 0
)
SELECT t.cid, day, count(*) FILTER (price > upper_band) AS n_above,
       count(*) FILTER (price < lower_band) AS n_below, min(ts) AS first_ts
FROM trades t ASOF JOIN {BANDED_CLOSES} b ON b.cid = t.cid AND b.date < t.day
WHERE price > upper_band OR price < lower_band
GROUP BY 1, 2
"""

STREAM_FEED_SESSIONS = """
WITH instants AS (
    SELECT feed, ts, count(*) AS n,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY feed ORDER BY ts)) AS silence
    FROM raw_quotes GROUP BY feed, ts
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 900000000) OVER (PARTITION BY feed ORDER BY ts) AS session
    FROM instants
)
SELECT feed, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n_quotes,
       first(silence ORDER BY ts) // 1000000 AS gap_seconds
FROM numbered GROUP BY feed, session
"""
