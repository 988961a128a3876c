"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import bz2
import json
import math
import pickle
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom import schemas
from tapeloom.runtime import create_local_df
from tapeloom.session import changed_settings

NAN, INF = float("nan"), float("inf")

# Force even tiny tables through the code paths for skewed keys and dimensions too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tapeloom.skew.minHotRows": "7",
    "spark.tapeloom.skew.hotFactor": "0.05",
}


def at(text: str) -> datetime:
    """Parse a test timestamp: ``"09:30"`` is on the first test day, ``"3 09:30"`` on the third."""
    day_number, _, time_of_day = text.rpartition(" ")
    return datetime.fromisoformat(f"{day(int(day_number or 1))} {time_of_day}")


def day(day_number: int) -> date:
    """Return the date of a test day, where day 1 is Wednesday, 1 January 2020."""
    return date(2020, 1, 1) + timedelta(days=day_number - 1)


def quote(
    time: str,
    symbol: str | None = "1rPA",
    last: str | None = "1",
    volume: int | None = 1,
    **overrides,
) -> dict:
    """Build a raw quote record that is valid and arrives on time by default."""
    defaults = {
        "feed": "compA",
        "arrived_at": at(time),
        "index_symbol": symbol,
        "name": "ACME",
    }
    return (
        {"ts": at(time), "symbol": symbol, "last_raw": last, "volume": volume}
        | defaults
        | overrides
    )


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    schema = schemas.INPUT_TABLES[name]
    columns = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [[record.get(c) for c in columns] for record in records], schema
    )


def make_quotes(spark: SparkSession, *quotes: Mapping) -> DataFrame:
    """Create a raw quotes DataFrame, with ``seq`` defaulting to each quote's 1-based position."""
    return table(
        spark, "raw_quotes", ({"seq": seq, **q} for seq, q in enumerate(quotes, 1))
    )


def make_companies(
    spark: SparkSession, *symbols: str | None, **common_fields
) -> DataFrame:
    """Create a companies DataFrame from the given symbols, with IDs starting at 1."""
    return table(
        spark,
        "companies",
        ({"id": i, "symbol": s, **common_fields} for i, s in enumerate(symbols, 1)),
    )


def make_bars(
    spark: SparkSession, closes_by_cid: Mapping[int | None, Iterable[float | None]]
) -> DataFrame:
    """Create a daily bars DataFrame from each company's closing prices on consecutive days."""
    records = (
        {"cid": cid, "date": day(day_number), "close": close, "volume": 1}
        for cid, closes in closes_by_cid.items()
        for day_number, close in enumerate(closes, 1)
    )
    return table(spark, "daystocks", records)


def make_snapshot(
    time: str, *quotes: tuple, feed: str = "compA", ending: str = "000000.json"
) -> dict:
    """Build a JSON snapshot file record from ``(symbol, name, last, volume)`` tuples."""
    field_names = ("index", "symbol", "name", "last", "volume")
    content = json.dumps(
        [dict(zip(field_names, (fields[0], *fields), strict=True)) for fields in quotes]
    )
    return {
        "path": f"2020/{feed} {at(time)}.{ending}",
        "arrived_at": at(time),
        "content": content,
    }


def serialize_snapshot(value: object) -> bytes:
    """Serialize a value to the binary snapshot format (a bz2-compressed pickle)."""
    return bz2.compress(pickle.dumps(value))


def append_input_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> None:
    """Append records to one of the dataset's input tables as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.INPUT_TABLES[name]))
    # Spark ignores hidden files, so writing to one and renaming it keeps streams from reading a partial file.
    pq.write_table(pa.Table.from_pylist(list(records), schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_files(root: Path, files: Iterable[Mapping]) -> None:
    """Write each file's ``content`` (text or bytes) to its ``path`` relative to ``root``."""
    for file in files:
        target = root / file["path"]
        content = file["content"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _in_order(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [value for _, value in rows(df, order_by, column)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point error."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def duckdb_over(data_dir: str | Path) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        yield connection


def query_duckdb(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query against the dataset in DuckDB and return the sorted rows."""
    with duckdb_over(data_dir) as connection:
        return _in_order(connection.sql(sql).fetchall())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with duckdb_over(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run_by(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Yield a list that is populated on exit with the lines of each physical plan executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(0).count()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    for execution_id in range(start_id + 1, run_marker_query()):
        java_nodes = status_store.planGraph(execution_id).allNodes()
        nodes = (java_nodes.apply(i) for i in range(java_nodes.size()))
        plans.append(
            [line for _, line in sorted((node.id(), node.desc()) for node in nodes)]
        )


@contextmanager
def largest_shuffle_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's maximum shuffle records read by one task."""
    counts = []
    with _capture_task_metrics(spark) as stages:
        yield counts
    counts.extend(
        max((task.shuffleReadMetrics().recordsRead() for task in tasks), default=0)
        for tasks in stages
    )


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage read from files."""
    counts = []
    with _capture_task_metrics(spark) as stages:
        yield counts
    counts.extend(
        sum(task.inputMetrics().recordsRead() for task in tasks) for tasks in stages
    )


@contextmanager
def _capture_task_metrics(spark: SparkSession) -> Iterator[list[list]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = sc._jsc.sc().statusStore().taskList(stage, 0, 1000)
        stages.append([tasks.apply(i).taskMetrics().get() for i in range(tasks.size())])


_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "TINYINT": "tinyint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def _in_order(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
