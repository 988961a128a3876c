"""DuckDB reference queries for the jobs in ``companies``."""

from tapeloom.plans.shared_sql import (
    last_listing_per_feed_sql,
    latest_listings_sql,
    listings_by_feed_priority_sql,
)

_LATEST_LISTINGS = latest_listings_sql("raw_quotes")
_FEED_PRIORITY_LISTINGS = listings_by_feed_priority_sql("raw_quotes")

BUILD_COMPANIES_BY_FEED = f"""
SELECT symbol, row_number() OVER (ORDER BY symbol) AS id, name, mid, pea FROM {_FEED_PRIORITY_LISTINGS}
"""

BUILD_COMPANIES_LATEST = f"""
SELECT symbol, row_number() OVER (ORDER BY symbol) AS id, name, mid, pea FROM {_LATEST_LISTINGS}
"""

UPSERT_COMPANIES = f"""
SELECT c.id AS old_id, c.symbol, c.id, coalesce(l.name, c.name) AS name, c.mid,
       CASE WHEN l.pea THEN true ELSE c.pea END AS pea, c.isin,
       CASE WHEN coalesce(l.name, c.name) IS DISTINCT FROM c.name OR (l.pea AND c.pea IS NOT TRUE)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM companies c LEFT JOIN {_LATEST_LISTINGS} l ON l.symbol = c.symbol
UNION ALL
SELECT NULL, symbol,
       (SELECT greatest(max(id), 0) FROM companies) + row_number() OVER (ORDER BY symbol),
       name, mid, pea, NULL, 'inserted'
FROM {_LATEST_LISTINGS} ANTI JOIN companies USING (symbol)
"""

LAST_LISTING_PER_FEED = f"SELECT * FROM {last_listing_per_feed_sql('raw_quotes')}"

COMPARE_COMPANY_RULES = f"""
SELECT symbol, f.name AS feed_name, l.name AS latest_name, f.pea AS feed_pea, l.pea AS latest_pea,
       CASE WHEN f.name IS NULL THEN n_ticks ELSE 0 END AS lost_ticks
FROM {_LATEST_LISTINGS} l
LEFT JOIN {_FEED_PRIORITY_LISTINGS} f USING (symbol)
JOIN (SELECT symbol, count(*) FILTER (volume > 0) AS n_ticks FROM raw_quotes GROUP BY 1) USING (symbol)
WHERE f.name IS DISTINCT FROM l.name OR f.pea <> l.pea
"""

NAME_HISTORY = """
WITH instants AS (
    SELECT symbol, ts, upper(trim(arg_max(name, seq), ' ')) AS name
    FROM raw_quotes WHERE symbol IS NOT NULL AND name IS NOT NULL GROUP BY symbol, ts
),
changes AS (
    SELECT * FROM instants QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, row_number() OVER history AS version, name, ts AS valid_from,
       lead(ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY symbol ORDER BY ts)
"""

LISTING_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT symbol, nullif(upper(trim(name, ' ')), '') AS name
    FROM (SELECT symbol, name FROM raw_quotes UNION SELECT symbol, name FROM companies)
    WHERE symbol IS NOT NULL
),
spokes AS (SELECT symbol, min(symbol) OVER (PARTITION BY name) AS hub FROM pairs WHERE name IS NOT NULL),
links AS (SELECT symbol AS here, hub AS there FROM spokes UNION SELECT hub, symbol FROM spokes),
reach AS (
    SELECT symbol, symbol AS origin FROM pairs
    UNION
    SELECT there, origin FROM reach JOIN links ON here = symbol WHERE origin < there
)
SELECT symbol, min(origin) AS group_symbol, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY symbol
"""
