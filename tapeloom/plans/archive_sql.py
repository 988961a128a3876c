"""DuckDB reference queries for the jobs in ``archive``."""

from tapeloom.plans.shared_sql import (
    ARCHIVE_QUOTES,
    FILE_OBJECTS,
    FILES_WITH_PARSED_PATHS,
    FILES_WITH_PARSED_CONTENT,
)

SNAPSHOT_MANIFEST = f"""
SELECT path, folder_year, feed, ts, ts::DATE AS day FROM {FILES_WITH_PARSED_PATHS} WHERE feed IS NOT NULL
"""

FILES_PER_DAY = f"""
SELECT ts::DATE AS day, count(*) AS n_files, count(DISTINCT feed) AS n_feeds,
       min(ts) AS first_ts, max(ts) AS last_ts, list(path ORDER BY path) AS paths
FROM {FILES_WITH_PARSED_PATHS} WHERE ts IS NOT NULL GROUP BY 1
"""

DAY_EDGE_SNAPSHOTS = f"""
SELECT path, feed, ts::DATE AS day,
       path = min(path) OVER one_day AS is_first, path = max(path) OVER one_day AS is_last
FROM {FILES_WITH_PARSED_PATHS} WHERE ts IS NOT NULL
WINDOW one_day AS (PARTITION BY feed, ts::DATE)
QUALIFY is_first OR is_last
"""

PENDING_FILES = f"""
SELECT path, feed, ts, bool_or(d.name IS NOT NULL) OVER (PARTITION BY ts::DATE) AS reopens_day
FROM {FILES_WITH_PARSED_PATHS} f LEFT JOIN file_done d ON d.name = f.path
WHERE ts IS NOT NULL
QUALIFY d.name IS NULL
"""

SNAPSHOT_REJECTS = f"""
SELECT path,
       CASE WHEN feed IS NULL THEN 'not_listed' WHEN ts IS NULL THEN 'bad_time'
            WHEN n_bytes = 0 THEN 'empty' ELSE 'unreadable' END AS reason,
       n_bytes
FROM {FILES_WITH_PARSED_CONTENT} WHERE ts IS NULL OR NOT readable
"""

SNAPSHOT_SCAN = f"""
SELECT path, row_no, feed, ts, index_symbol, symbol, name, price, volume FROM {ARCHIVE_QUOTES}
"""

SNAPSHOT_COLUMN_DRIFT = f"""
WITH objects AS (SELECT path, feed, year(ts)::INTEGER AS year, object FROM {FILE_OBJECTS}),
members AS (SELECT *, unnest(list_distinct(json_keys(object))) AS column_name FROM objects),
totals AS (SELECT feed, year, count(DISTINCT path) AS all_files FROM objects GROUP BY ALL)
SELECT feed, year, column_name, count(DISTINCT path) AS n_files,
       all_files - n_files AS n_files_without, count(*) AS n_rows,
       count(*) FILTER ((object->>column_name) IS NULL) AS n_null
FROM members JOIN totals USING (feed, year)
GROUP BY feed, year, column_name, all_files
"""
