"""DuckDB subqueries shared by the ``*_sql`` modules."""

_DECIMAL_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def priced_quotes_sql(quotes: str) -> str:
    """Return a subquery that adds ``well_formed`` and the parsed ``price`` to the quotes."""
    return f"""(
    SELECT * EXCLUDE (bare),
           regexp_full_match(bare, '{_DECIMAL_REGEX}') AS well_formed,
           CASE WHEN well_formed AND isfinite(try_cast(bare AS FLOAT))
                THEN try_cast(bare AS FLOAT) END AS price
    FROM (SELECT *, replace(split_part(last_raw, '(', 1), ' ', '') AS bare FROM {quotes})
    )"""


def bars_sql(quotes: str, period: str = "ts::DATE") -> str:
    """Return a subquery for OHLCV bars with positive volume per symbol and ``date``, from priced quotes."""
    return f"""(
    SELECT symbol, {period} AS date,
           first(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS n_quotes
    FROM {quotes} q WHERE symbol IS NOT NULL GROUP BY 1, 2 HAVING sum(q.volume) > 0
    )"""


MARKET_ID_EXPR = """CASE WHEN starts_with(symbol, 'FF11_') THEN 10
    WHEN starts_with(symbol, '1rA') THEN 6 ELSE 11 END::BIGINT"""

FEED_PRIORITY_EXPR = "list_position(['compA', 'compB', 'peapme', 'amsterdam'], feed)"


def latest_listings_sql(quotes: str) -> str:
    """Return a subquery for each named symbol's latest name and its PEA eligibility across all feeds."""
    return f"""(
    SELECT symbol, last(q.name ORDER BY ts, seq) FILTER (q.name IS NOT NULL) AS name,
           {MARKET_ID_EXPR} AS mid, bool_or(feed = 'peapme') AS pea
    FROM {quotes} q WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(q.name) > 0
    )"""


def last_listing_per_feed_sql(quotes: str) -> str:
    """Return a subquery for the latest row per feed and symbol, dropping it if its name is null."""
    return f"""(
    SELECT feed, symbol, name, {MARKET_ID_EXPR} AS mid, feed = 'peapme' AS pea
    FROM {quotes} WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, symbol ORDER BY ts DESC, seq DESC) = 1
        AND name IS NOT NULL
    )"""


def listings_by_feed_priority_sql(quotes: str) -> str:
    """Return a subquery for each symbol's latest listing in its highest-priority feed.

    Only the first and last snapshots of each feed and day are considered.
    """
    day_boundary_quotes = f"""(
    SELECT * FROM {quotes} WHERE {FEED_PRIORITY_EXPR} > 0
    WINDOW one_day AS (PARTITION BY feed, ts::DATE)
    QUALIFY ts IN (min(ts) OVER one_day, max(ts) OVER one_day)
    )"""
    return f"""(
    SELECT symbol, name, mid, pea FROM {last_listing_per_feed_sql(day_boundary_quotes)}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {FEED_PRIORITY_EXPR} DESC) = 1
    )"""


def finite_or_null_sql(column: str) -> str:
    """Return an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def rolling_stat_sql(agg_func: str, value: str) -> str:
    """Return an aggregate over the named window ``ten``, null unless it has ten non-null values."""
    return f"CASE WHEN count({value}) OVER ten = 10 THEN {agg_func}({value}::DOUBLE) OVER ten END"


def bands(value: str) -> str:
    """Return expressions for the three Bollinger band columns over the named window ``ten``."""
    mean = rolling_stat_sql("avg", value)
    stddev = rolling_stat_sql("stddev_samp", value)
    return f"""{mean} AS middle_band, {mean} + 2 * {stddev} AS upper_band,
    {mean} - 2 * {stddev} AS lower_band"""


PRICED_QUOTES = priced_quotes_sql("raw_quotes")

COMPANY_IDS = "(SELECT symbol, min(id) AS cid FROM companies GROUP BY symbol)"

LISTED_COMPANIES = """(
SELECT c.id AS cid, c.symbol, c.name, c.pea, c.mid, m.alias
FROM companies c JOIN markets m ON m.id = c.mid
)"""

FINITE_BARS = f"""(
SELECT date, cid, {finite_or_null_sql("open")} AS open, {finite_or_null_sql("high")} AS high, {finite_or_null_sql("low")} AS low,
       {finite_or_null_sql("close")} AS close, volume
FROM daystocks
)"""

CLOSES = """(
SELECT cid, date, max(close)::DOUBLE AS close FROM daystocks
WHERE cid <> 0 AND isfinite(close) AND close > 0 GROUP BY cid, date
)"""

CLOSES_WITH_RETURN = f"""(
SELECT *, close / lag(close) OVER (PARTITION BY cid ORDER BY date) - 1 AS daily_return
FROM {CLOSES}
)"""

BANDED_CLOSES = f"""(
SELECT *, {bands("close")} FROM {CLOSES}
WINDOW ten AS (PARTITION BY cid ORDER BY date ROWS 9 PRECEDING)
)"""

FILES_WITH_PARSED_PATHS = r"""(
SELECT path, content, try_cast(parts.folder AS INTEGER) AS folder_year,
       nullif(parts.feed, '') AS feed, parts.rest AS after_feed,
       trim(split_part(parts.rest, '.', 1), ' ') AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS ts
FROM (
    SELECT *, regexp_extract(path, '^(2019|202[0-3])/(compA|compB|peapme|amsterdam)([^/]*)$',
                             ['folder', 'feed', 'rest']) AS parts
    FROM snapshot_files
)
)"""

FILES_WITH_PARSED_CONTENT = f"""(
SELECT *, coalesce(strlen(content), 0) AS n_bytes,
       CASE WHEN try(json_type(content)) = 'ARRAY' THEN try(json_extract(content, '$[*]')) END AS objects,
       coalesce(len(list_filter(objects, lambda o: json_type(o) IS DISTINCT FROM 'OBJECT')) = 0,
                false) AS readable
FROM {FILES_WITH_PARSED_PATHS}
)"""

FILE_OBJECTS = f"""(
SELECT path, feed, ts, generate_subscripts(objects, 1)::INTEGER AS row_no, unnest(objects) AS object
FROM {FILES_WITH_PARSED_CONTENT} WHERE ts IS NOT NULL AND readable
)"""

ARCHIVE_QUOTES = priced_quotes_sql(f"""(
SELECT path, row_no, feed, ts, object->>'index' AS index_symbol, object->>'symbol' AS symbol,
       object->>'name' AS name, object->>'last' AS last_raw,
       CASE WHEN json_type(object, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object->>'volume' AS BIGINT) END AS volume,
       row_number() OVER (ORDER BY {FEED_PRIORITY_EXPR}, path, row_no) AS seq
FROM {FILE_OBJECTS}
)""")
