"""DuckDB reference queries for the jobs in ``audits``."""

from tapeloom.plans.shared_sql import FINITE_BARS, PRICED_QUOTES, finite_or_null_sql

FEED_PRICE_CONFLICTS = f"""
WITH quotes AS (SELECT * FROM {PRICED_QUOTES} WHERE symbol IS NOT NULL AND price IS NOT NULL),
others AS (
    SELECT symbol, ts, arg_max(price, seq) AS price FROM quotes WHERE feed <> 'peapme' GROUP BY ALL
)
SELECT q.symbol, q.ts::DATE AS day, count(*) AS n_pairs,
       count(*) FILTER (q.price <> o.price) AS n_different,
       max(abs(q.price::DOUBLE - o.price::DOUBLE)) AS max_gap
FROM quotes q ASOF JOIN others o ON o.symbol = q.symbol AND o.ts <= q.ts
WHERE q.feed = 'peapme' AND o.ts >= q.ts - INTERVAL 600 SECOND
GROUP BY 1, 2
"""

CUMULATIVE_VOLUME_CHECK = """
WITH instants AS (
    SELECT symbol, feed, ts, arg_max(volume, seq) AS volume
    FROM raw_quotes WHERE symbol IS NOT NULL AND volume >= 0 GROUP BY ALL
),
steps AS (
    SELECT *, lag(volume) OVER one_day AS earlier, lead(ts) OVER one_day IS NULL AS closes_day
    FROM instants WINDOW one_day AS (PARTITION BY symbol, feed, ts::DATE ORDER BY ts)
)
SELECT symbol, feed, count(earlier) AS n_steps, count(*) FILTER (volume < earlier) AS n_falls,
       sum(volume)::BIGINT AS summed_volume,
       (sum(volume) FILTER (closes_day))::BIGINT AS closing_volume,
       n_steps > 0 AND n_falls = 0 AS looks_cumulative
FROM steps GROUP BY symbol, feed
"""

CORRECTED_DAILY_VOLUMES = f"""
WITH days AS (
    SELECT symbol, feed, ts::DATE AS day, sum(volume)::BIGINT AS summed, arg_max(volume, ts) AS closing
    FROM (
        SELECT * FROM raw_quotes WHERE volume >= 0
        QUALIFY seq = max(seq) OVER (PARTITION BY symbol, feed, ts)
    )
    GROUP BY ALL
),
series AS (SELECT *, n_steps >= 10 AND n_falls = 0 AS is_cumulative FROM ({CUMULATIVE_VOLUME_CHECK}))
SELECT symbol, day, if(is_cumulative, closing, summed) AS volume, feed, is_cumulative
FROM days JOIN series USING (symbol, feed)
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY volume DESC, feed DESC) = 1
"""

ORPHAN_FACTS = """
SELECT table_name, day,
       CASE WHEN c.id IS NOT NULL THEN 'no_market' WHEN cid IS NULL THEN 'null_cid'
            WHEN cid = 0 THEN 'ambiguous' ELSE 'no_company' END AS reason,
       count(*) AS n_rows, coalesce(sum(volume), 0)::BIGINT AS volume
FROM (
    SELECT 'stocks' AS table_name, date::DATE AS day, cid, volume FROM stocks
    UNION ALL SELECT 'daystocks', date, cid, volume FROM daystocks
)
LEFT JOIN companies c ON c.id = cid LEFT JOIN markets m ON m.id = c.mid
WHERE m.id IS NULL GROUP BY 1, 2, 3
"""

RECONCILE_TICKS_BARS = f"""
WITH ticks AS (
    SELECT cid, date::DATE AS day, count(*) AS n, sum(volume) AS volume,
           min({finite_or_null_sql("value")}) AS low, max({finite_or_null_sql("value")}) AS high
    FROM stocks WHERE cid <> 0 GROUP BY 1, 2
),
bars AS (
    SELECT cid, date AS day, count(*) AS n, sum(volume) AS volume, min(low) AS low, max(high) AS high
    FROM {FINITE_BARS} WHERE cid <> 0 GROUP BY 1, 2
)
SELECT cid, day, coalesce(t.n, 0) AS n_ticks, coalesce(b.n, 0) AS n_bars,
       coalesce(t.volume, 0)::BIGINT AS tick_volume, coalesce(b.volume, 0)::BIGINT AS bar_volume,
       CASE WHEN n_bars = 0 THEN 'no_bar' WHEN n_ticks = 0 THEN 'no_ticks'
            WHEN n_bars > 1 THEN 'several_bars' WHEN tick_volume <> bar_volume THEN 'volume_differs'
            WHEN t.low < b.low OR t.high > b.high THEN 'price_outside' ELSE 'ok' END AS status
FROM ticks t FULL JOIN bars b USING (cid, day)
"""

TRADING_GAPS = """
WITH presence AS (SELECT DISTINCT cid, date, dense_rank() OVER (ORDER BY date) AS day_no FROM daystocks)
SELECT cid, date AS last_seen, lead(date) OVER history AS next_seen,
       lead(day_no) OVER history - day_no - 1 AS n_missed
FROM presence WHERE cid <> 0
WINDOW history AS (PARTITION BY cid ORDER BY date)
QUALIFY n_missed > 0
"""
