"""DuckDB reference queries for the jobs in ``console``, run with their default statements."""

from tapeloom.plans.shared_sql import LISTED_COMPANIES, bands

PARAMETERIZED_SQL = f"""
SELECT cid, name, coalesce(contains(name, 'L'''), false) AS has_text, count(*) AS n_bars,
       min(date) AS first_date, max(date) AS last_date, sum(volume)::BIGINT AS volume
FROM daystocks JOIN {LISTED_COMPANIES} USING (cid)
WHERE alias = 'paris' AND date BETWEEN '2020-01-01' AND '2023-12-31'
GROUP BY cid, name
"""

INDICATORS_OVER_SQL = f"""
SELECT *, {bands("close")}
FROM (
    SELECT cid, date::DATE AS date, max(value) AS close
    FROM stocks JOIN companies ON id = cid WHERE pea AND isfinite(value) GROUP BY 1, 2
)
WINDOW ten AS (PARTITION BY cid ORDER BY date ROWS 9 PRECEDING)
"""

LINE_OVER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY name ORDER BY date, value) AS position
FROM (
    SELECT alias AS name, date::DATE AS date, sum(s.value::DOUBLE * volume) AS value
    FROM stocks s JOIN {LISTED_COMPANIES} USING (cid)
    WHERE isfinite(s.value) AND s.value > 0 AND volume > 0 GROUP BY 1, 2, mid
)
"""

WAREHOUSE_SQL_CHARTS = f"""
WITH candles AS (
    SELECT date::TIMESTAMP AS date, avg(open::DOUBLE) AS open, avg(high::DOUBLE) AS high,
           avg(low::DOUBLE) AS low, avg(close::DOUBLE) AS close, sum(volume)::BIGINT AS volume
    FROM daystocks b JOIN {LISTED_COMPANIES} USING (cid)
    WHERE alias = 'paris' AND isfinite(b.open) AND isfinite(b.high) AND isfinite(b.low) AND isfinite(b.close)
    GROUP BY 1
),
lines AS (
    SELECT alias AS name, date_trunc('hour', date) AS date, avg(value::DOUBLE) AS value
    FROM stocks s JOIN {LISTED_COMPANIES} USING (cid) WHERE isfinite(s.value) GROUP BY 1, 2
)
SELECT 'Chandelier' AS chart_style, NULL::VARCHAR AS name, row_number() OVER (ORDER BY date) AS position, *,
       {bands("close")}
FROM candles WINDOW ten AS (ORDER BY date ROWS 9 PRECEDING)
UNION ALL BY NAME
SELECT 'Ligne' AS chart_style, row_number() OVER (PARTITION BY name ORDER BY date) AS position, * FROM lines
"""
