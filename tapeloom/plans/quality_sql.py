"""DuckDB reference queries for the jobs in ``quality``."""

from tapeloom.plans.shared_sql import (
    ARCHIVE_QUOTES,
    FILES_WITH_PARSED_PATHS,
    PRICED_QUOTES,
    bands,
    bars_sql,
)

_IS_MALFORMED_SYMBOL = "NOT regexp_full_match(symbol, '[A-Za-z0-9_.-]+')"
_IS_INCOMPLETE = "symbol IS NULL OR name IS NULL OR last_raw IS NULL OR volume IS NULL"


def _quote_verdicts_sql(priced_quotes: str) -> str:
    return f"""
    WITH checked AS (
        SELECT *, CASE WHEN {_IS_INCOMPLETE} THEN 'missing'
                       WHEN index_symbol IS DISTINCT FROM symbol THEN 'header'
                       WHEN {_IS_MALFORMED_SYMBOL} THEN 'symbol'
                       WHEN price IS NULL OR price <= 0 THEN 'price'
                       WHEN volume < 0 THEN 'volume' END AS fault
        FROM {priced_quotes}
    ),
    judged AS (
        SELECT *, coalesce(fault, CASE WHEN seq < max(seq) OVER (PARTITION BY symbol, ts, fault)
                                       THEN 'duplicate' ELSE 'kept' END) AS verdict
        FROM checked
    )
    SELECT seq, symbol, ts, price, volume, verdict,
           CASE WHEN verdict = 'kept'
                THEN upper(first(name) OVER (PARTITION BY symbol, verdict ORDER BY ts DESC))
           END AS clean_name
    FROM judged
    """


CLEAN_QUOTES = _quote_verdicts_sql(PRICED_QUOTES)

CLEAN_LOADED_WAREHOUSE = f"""
WITH verdicts AS MATERIALIZED ({_quote_verdicts_sql(ARCHIVE_QUOTES)}),
days AS (
    SELECT symbol, ts::DATE AS date, count(*) AS n_quotes, count(*) FILTER (verdict = 'kept') AS n_kept,
           count(*) FILTER (verdict = 'duplicate') AS n_duplicate, max(clean_name) AS clean_name
    FROM verdicts GROUP BY ALL
),
banded AS (
    SELECT * EXCLUDE (n_quotes), {bands("close")} FROM {bars_sql("(FROM verdicts WHERE verdict = 'kept')")}
    WINDOW ten AS (PARTITION BY symbol ORDER BY date ROWS 9 PRECEDING)
)
SELECT * FROM days LEFT JOIN banded USING (symbol, date)
"""

DQ_MISSING = """
SELECT seq, feed, list_filter([
           CASE WHEN symbol IS NULL THEN 'symbol' END,
           CASE WHEN name IS NULL THEN 'name' END,
           CASE WHEN last_raw IS NULL OR lower(last_raw) = 'nan' THEN 'last_raw' END,
           CASE WHEN volume IS NULL THEN 'volume' END
       ], lambda entry: entry IS NOT NULL) AS missing_columns
FROM raw_quotes WHERE len(missing_columns) > 0
"""

DQ_RENAMES = """
WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1 AS is_last
    FROM raw_quotes WHERE symbol IS NOT NULL AND name IS NOT NULL
)
SELECT symbol, name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_quotes,
       bool_or(is_last) AS is_latest
FROM named GROUP BY symbol, name QUALIFY count(*) OVER (PARTITION BY symbol) > 1
"""

DQ_SYMBOL_HEADER = """
SELECT seq, feed, ts, symbol, index_symbol FROM raw_quotes WHERE symbol IS DISTINCT FROM index_symbol
"""

DQ_PRICES = f"""
SELECT seq, last_raw, price,
       CASE right(last_raw, 3) WHEN '(c)' THEN 'c' WHEN '(s)' THEN 's' END AS marker,
       CASE WHEN last_raw IS NULL THEN 'missing' WHEN price IS NULL THEN 'unreadable'
            WHEN price <= 0 THEN 'not_positive' WHEN contains(last_raw, '(') THEN 'marked'
       END AS problem
FROM {PRICED_QUOTES} WHERE problem IS NOT NULL
"""

DQ_VOLUMES = """
SELECT seq, symbol, ts, volume,
       CASE WHEN volume IS NULL THEN 'missing' WHEN volume = 0 THEN 'zero' ELSE 'negative' END AS problem
FROM raw_quotes WHERE volume IS NULL OR volume <= 0
"""

DQ_NAMES = """
SELECT symbol, name, upper(name) AS upper_name, count(*) AS n_quotes,
       EXISTS (FROM raw_quotes t WHERE t.symbol = q.symbol AND t.name = upper(q.name)) AS has_twin
FROM raw_quotes q WHERE symbol IS NOT NULL AND name <> upper(name) GROUP BY symbol, name
"""

_STANDARD_TIMESTAMP_REGEX = r"^ \d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}(\.|$)"

DQ_DATES = f"""
SELECT path, NOT regexp_matches(after_feed, '{_STANDARD_TIMESTAMP_REGEX}') AS bad_shape,
       ts IS NULL AS bad_time, coalesce(year(ts) <> folder_year, false) AS wrong_year
FROM {FILES_WITH_PARSED_PATHS} WHERE feed IS NOT NULL AND (bad_shape OR bad_time OR wrong_year)
"""

DQ_SYMBOLS = f"""
SELECT symbol, count(*) AS n_quotes, min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_quotes WHERE {_IS_MALFORMED_SYMBOL} GROUP BY symbol
"""

DQ_DUPLICATES = """
SELECT symbol, ts, count(*) AS n_rows, count(DISTINCT feed) AS n_feeds, max(seq) AS kept_seq,
       count(DISTINCT (last_raw, volume)) > 1 AS conflicting
FROM raw_quotes WHERE symbol IS NOT NULL GROUP BY symbol, ts HAVING count(*) > 1
"""

DQ_SCORECARD = f"""
SELECT feed, ts::DATE AS day, count(*) AS n_quotes,
       count(*) FILTER ({_IS_INCOMPLETE}) AS n_missing,
       count(*) FILTER (symbol IS DISTINCT FROM index_symbol) AS n_header,
       count(*) FILTER (price IS NULL OR price <= 0) AS n_price,
       count(*) FILTER (volume IS NULL OR volume <= 0) AS n_volume,
       count(*) FILTER (name <> upper(name)) AS n_name,
       count(*) FILTER ({_IS_MALFORMED_SYMBOL}) AS n_symbol,
       count(*) FILTER (symbol IS NOT NULL AND seq < last_seq) AS n_duplicate,
       count(*) FILTER (arrived_at::DATE > ts::DATE) AS n_late
FROM (SELECT *, max(seq) OVER (PARTITION BY symbol, ts) AS last_seq FROM {PRICED_QUOTES})
GROUP BY 1, 2
"""
