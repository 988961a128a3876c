"""DuckDB reference queries for the exact (non-approximate) jobs in ``markets``."""

from tapeloom.plans.shared_sql import CLOSES_WITH_RETURN, LISTED_COMPANIES

_RETURNS = f"""(
SELECT * FROM {CLOSES_WITH_RETURN} JOIN {LISTED_COMPANIES} USING (cid) WHERE daily_return IS NOT NULL
)"""

_TRADES = "(SELECT * FROM stocks WHERE isfinite(value) AND value > 0 AND volume > 0)"

TOP_MOVERS = f"""
SELECT mid, date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       row_number() OVER (PARTITION BY mid, date, side ORDER BY abs(daily_return) DESC, cid)::INTEGER
           AS rank,
       alias, cid, name, daily_return
FROM {_RETURNS} WHERE daily_return <> 0 QUALIFY rank <= 10
"""

MARKET_DAILY_SUMMARY = f"""
SELECT mid, date, alias, count(*) AS n_companies, count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, avg(daily_return) AS mean_return,
       median(daily_return) AS median_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY mid ORDER BY date) AS index_level
FROM {_RETURNS} GROUP BY mid, date, alias
"""

MARKET_BETA = f"""
SELECT cid, mid, count(*) AS n_days,
       CASE WHEN count(DISTINCT market) = 1 THEN NULL WHEN count(DISTINCT own) = 1 THEN 0
            ELSE regr_slope(own, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT own) > 1
            THEN corr(own, market) END AS correlation
FROM (
    SELECT cid, mid, daily_return AS own, avg(daily_return) OVER (PARTITION BY mid, date) AS market
    FROM {_RETURNS}
)
GROUP BY cid, mid HAVING count(*) >= 20
"""

DAILY_VWAP = f"""
SELECT cid, date::DATE AS day, count(*) AS n_ticks, sum(t.volume)::BIGINT AS volume,
       sum(value::DOUBLE * t.volume) AS turnover, turnover / sum(t.volume) AS vwap,
       min(value) FILTER (past_half) AS median_price
FROM (
    SELECT *, 2 * sum(volume) OVER (one_day ORDER BY value) >= sum(volume) OVER one_day AS past_half
    FROM {_TRADES} WHERE cid <> 0 WINDOW one_day AS (PARTITION BY cid, date::DATE)
) t
GROUP BY 1, 2
"""

TURNOVER_TOTALS = f"""
SELECT coalesce(t.alias, '*') AS alias, coalesce(t.eligible, '*') AS eligible,
       coalesce(t.month, '*') AS month, count(*) AS n_ticks, count(DISTINCT cid) AS n_companies,
       sum(t.volume)::BIGINT AS volume, sum(value::DOUBLE * t.volume) AS turnover
FROM (
    SELECT *, CASE WHEN pea THEN 'yes' WHEN NOT pea THEN 'no' ELSE 'unknown' END AS eligible,
           strftime(date, '%Y-%m') AS month
    FROM {_TRADES} JOIN {LISTED_COMPANIES} USING (cid)
) t
GROUP BY CUBE (t.alias, t.eligible, t.month) HAVING count(*) > 0
"""
