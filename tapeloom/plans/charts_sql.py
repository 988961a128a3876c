"""DuckDB reference queries for the jobs in ``charts``."""

from tapeloom.plans.shared_sql import (
    FINITE_BARS,
    LISTED_COMPANIES,
    bands,
    finite_or_null_sql,
)

_REQUESTED_COMPANIES = f"""(
SELECT r.*, c.cid, c.name
FROM chart_requests r JOIN {LISTED_COMPANIES} c ON list_contains(r.company_names, c.name)
WHERE coalesce(len(r.market_aliases), 0) = 0 OR list_contains(r.market_aliases, c.alias)
)"""

_REQUESTED_BARS = f"""(
SELECT * FROM {_REQUESTED_COMPANIES} JOIN {FINITE_BARS} USING (cid)
WHERE chart_style = 'Chandelier'
  AND (start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date)
)"""

CANDLESTICK_SERIES = f"""
SELECT request_id, cid, position, name, date, open, high, low, close, {bands("close")}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, cid
        ORDER BY date, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST
    ) AS position
    FROM {_REQUESTED_BARS}
)
WINDOW ten AS (PARTITION BY request_id, cid ORDER BY position ROWS 9 PRECEDING)
"""

VOLUME_SERIES = f"""
SELECT request_id, cid,
       row_number() OVER (PARTITION BY request_id, cid ORDER BY date, volume NULLS FIRST) AS position,
       name, date, volume
FROM {_REQUESTED_BARS}
"""

PRICE_SERIES = f"""
SELECT request_id, cid,
       row_number() OVER (PARTITION BY request_id, cid ORDER BY date, value NULLS FIRST) AS position,
       name, date, value
FROM {_REQUESTED_COMPANIES} JOIN (SELECT cid, date, {finite_or_null_sql("value")} AS value FROM stocks) USING (cid)
WHERE chart_style IS DISTINCT FROM 'Chandelier'
"""

COMPANY_NAMES = """
SELECT id, name, row_number() OVER (ORDER BY id) AS position, id = min(id) OVER () AS is_default
FROM companies
"""

PERIOD_BARS = f"""
WITH days AS (
    SELECT * FROM {FINITE_BARS} WHERE cid <> 0
    QUALIFY row_number() OVER (
        PARTITION BY cid, date ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
    ) = 1
)
SELECT cid, period, date_trunc(period, date)::DATE AS period_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS n_days
FROM days, (VALUES ('week'), ('month')) periods (period) GROUP BY 1, 2, 3
"""

THINNED_PRICE_LINE = """
SELECT cid, date, value
FROM (SELECT DISTINCT cid, date, value FROM stocks WHERE cid <> 0 AND isfinite(value))
WINDOW one_week AS (PARTITION BY cid, date_trunc('week', date))
QUALIFY 1 IN (
    row_number() OVER (one_week ORDER BY date, value),
    row_number() OVER (one_week ORDER BY date DESC, value DESC),
    row_number() OVER (one_week ORDER BY value, date),
    row_number() OVER (one_week ORDER BY value DESC, date)
)
"""

ENRICHED_TICKS = f"""
SELECT cid, date, value, volume, symbol, name, alias FROM stocks JOIN {LISTED_COMPANIES} USING (cid)
"""

ENRICHED_BARS = f"""
SELECT cid, date, open, close, high, low, volume, symbol, name, alias
FROM daystocks JOIN {LISTED_COMPANIES} USING (cid)
"""
