"""Table schemas. Timestamps use ``timestamp_ntz``, so the session time zone does not affect them."""

MARKETS = "id bigint, name string, alias string"
COMPANIES = (
    "id bigint, name string, mid bigint, symbol string, symbol_nf string, isin string, "
    "wire_code string, portal_code string, pea boolean, sector int"
)
STOCKS = "date timestamp_ntz, cid bigint, value float, volume bigint"
DAYSTOCKS = "date date, cid bigint, open float, close float, high float, low float, volume bigint"
FILE_DONE = "name string"
TAGS = "name string, value string"

RAW_QUOTES = (
    "seq bigint, feed string, ts timestamp_ntz, arrived_at timestamp_ntz, index_symbol string, "
    "symbol string, name string, last_raw string, volume bigint"
)
LANDED_QUOTES = (
    "path string, row_no int, feed string, ts timestamp_ntz, arrived_at timestamp_ntz, index_symbol string, "
    "symbol string, name string, last_raw string, volume bigint"
)
SKIPPED_FILES = "path string, reason string, n_bytes bigint, error string"

INPUT_TABLES = {
    "markets": MARKETS,
    "companies": COMPANIES,
    "stocks": STOCKS,
    "daystocks": DAYSTOCKS,
    "file_done": FILE_DONE,
    "raw_quotes": RAW_QUOTES,
    "snapshot_files": "path string, arrived_at timestamp_ntz, content string",
    "frame_files": "path string, content binary",
    "mixed_files": "path string, content binary",
    "chart_requests": (
        "request_id bigint, chart_style string, company_names array<string>, "
        "market_aliases array<string>, start_date date, end_date date"
    ),
    "search_terms": "search_id bigint, term string, getmax int",
    "console_queries": "query_id bigint, sql_text string",
}
