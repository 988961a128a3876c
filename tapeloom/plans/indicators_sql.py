"""DuckDB reference queries for the jobs in ``indicators``."""

from tapeloom.plans.shared_sql import (
    BANDED_CLOSES,
    CLOSES,
    CLOSES_WITH_RETURN,
    bands,
    finite_or_null_sql,
    rolling_stat_sql,
)


def _band_series_sql(source_sql: str, value: str) -> str:
    return f"""
    SELECT cid, position, date, {value}, {rolling_stat_sql("stddev_samp", value)} AS deviation, {bands(value)}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date, {value} NULLS FIRST) AS position
        FROM ({source_sql}) WHERE cid <> 0
    )
    WINDOW ten AS (PARTITION BY cid ORDER BY position ROWS 9 PRECEDING)
    """


BOLLINGER_BANDS = _band_series_sql(
    f"SELECT cid, date, {finite_or_null_sql('close')} AS close FROM daystocks", "close"
)

TICK_BANDS = _band_series_sql("SELECT * FROM stocks WHERE isfinite(value)", "value")

BAND_BREAKOUTS = f"""
WITH sides AS (
    SELECT *, CASE WHEN close > upper_band THEN 'above' WHEN close < lower_band THEN 'below' END AS side
    FROM {BANDED_CLOSES}
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date)
              - row_number() OVER (PARTITION BY cid, side ORDER BY date) AS run
    FROM sides
)
SELECT cid, min(date) AS start_date, max(date) AS end_date, side, count(*) AS n_days,
       CASE side WHEN 'above' THEN max(close) ELSE min(close) END AS extreme_close
FROM runs WHERE side IS NOT NULL GROUP BY cid, side, run
"""

BAND_BACKTEST = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date) AS n FROM {BANDED_CLOSES}
),
steps(cid, n, held, changed) AS (
    SELECT cid, n, false, false FROM closes WHERE n = 1
    UNION ALL
    SELECT cid, n + 1, held <> signal, signal
    FROM (
        SELECT *, coalesce(if(held, close > upper_band, close < lower_band), false) AS signal
        FROM steps JOIN closes USING (cid, n)
    )
),
days AS (SELECT * FROM steps JOIN closes USING (cid, n)),
trades AS (
    SELECT b.cid, b.date AS entry_date, b.close AS entry_price, bool_or(NOT later.held) AS sold,
           coalesce(min(later.n) FILTER (NOT later.held), max(later.n)) AS n
    FROM days b JOIN days later ON later.cid = b.cid AND later.n >= b.n
    WHERE b.held AND b.changed GROUP BY ALL
)
SELECT cid, entry_date, entry_price, date AS exit_date, close AS exit_price, sold,
       close / entry_price - 1 AS trade_return,
       product(close / entry_price) OVER (PARTITION BY cid ORDER BY entry_date) AS growth
FROM trades JOIN closes USING (cid, n)
"""

AVERAGE_CROSSOVERS = f"""
WITH averages AS (
    SELECT cid, date, avg(close) OVER (history ROWS 9 PRECEDING) AS fast,
           avg(close) OVER (history ROWS 19 PRECEDING) AS slow
    FROM {CLOSES} WINDOW history AS (PARTITION BY cid ORDER BY date)
    QUALIFY row_number() OVER history >= 20
)
SELECT cid, date, CASE WHEN fast > slow THEN 'up' ELSE 'down' END AS side, fast, slow
FROM averages WHERE abs(fast - slow) > 1e-6 * slow
QUALIFY side <> lag(side) OVER (PARTITION BY cid ORDER BY date)
"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date) AS n FROM {CLOSES}
),
smooth AS (
    SELECT cid, date, n, close AS fast, close AS slow, 0::DOUBLE AS signal FROM closes WHERE n = 1
    UNION ALL
    SELECT c.cid, c.date, c.n,
           s.fast + 2 / 13 * (c.close - s.fast) AS next_fast,
           s.slow + 2 / 27 * (c.close - s.slow) AS next_slow,
           s.signal + 2 / 10 * (next_fast - next_slow - s.signal)
    FROM smooth s JOIN closes c ON c.cid = s.cid AND c.n = s.n + 1
)
SELECT cid, date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal FROM smooth
"""

RETURNS_AND_VOLATILITY = f"""
SELECT cid, date, daily_return, {rolling_stat_sql("stddev_samp", "daily_return")} AS volatility,
       close / first(close) OVER (PARTITION BY cid ORDER BY date) AS growth
FROM {CLOSES_WITH_RETURN}
WINDOW ten AS (PARTITION BY cid ORDER BY date ROWS 9 PRECEDING)
"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY cid ORDER BY date) AS peak, 1 - close / peak AS drawdown
    FROM {CLOSES}
),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY cid ORDER BY drawdown DESC, date) = 1
)
SELECT w.cid, w.drawdown,
       min(f.date) FILTER (w.drawdown > 0 AND f.close = w.peak) AS peak_date,
       CASE WHEN w.drawdown > 0 THEN w.date END AS trough_date,
       min(f.date) FILTER (w.drawdown > 0 AND f.date > w.date AND f.close >= w.peak) AS recovery_date
FROM worst w JOIN falls f USING (cid) GROUP BY w.cid, w.drawdown, w.date
"""

FILLED_DAILY_CLOSES = f"""
SELECT cid, t.date, close, c.date AS source_date, c.date < t.date AS filled
FROM (
    SELECT *, coalesce(lead(date) OVER (PARTITION BY cid ORDER BY date), date + 1) AS next_date
    FROM {CLOSES}
) c
JOIN (SELECT DISTINCT date FROM daystocks) t ON t.date >= c.date AND t.date < c.next_date
"""
