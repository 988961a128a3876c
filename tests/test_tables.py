"""Tests for table storage, the warehouse and scratch space."""

import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tapeloom import schemas
from tapeloom.runtime import run_concurrently, create_local_df
from tapeloom.session import changed_settings
from tapeloom.storage import paths
from tapeloom.storage.scratch import materialize, scratch_scope
from tapeloom.storage.tables import TableStore, WriteRejectedError
from tapeloom.storage.versions import RETENTION_CONFIG_KEY
from tapeloom.storage.warehouse import DEFAULT_MARKETS, Warehouse, create_fact_table
from tests.support import at, make_bars, make_companies, day, rows, table


def people(spark, *records):
    return create_local_df(spark, records, "id int, name string")


def make_ticks(spark, *ticks):
    return table(
        spark, "stocks", ({"date": at(time), "cid": cid} for time, cid in ticks)
    )


def get_scanned_partitions(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_writes_resolve_columns_by_name(spark, store):
    store.write("people", people(spark, (1, "first")), "fail")
    store.write("people", people(spark, (2, "second")).select("name", "id"), "replace")
    people_table = store.write(
        "people", people(spark, (3, "third")).select("id"), "append"
    )

    assert (
        rows(people_table.read())
        == rows(spark.table(people_table.name))
        == [(2, "second"), (3, None)]
    )


def test_rejected_or_failed_write_leaves_table_unchanged(spark, store):
    store.write("people", people(spark, (1, "first")))
    new_df = people(spark, (2, "second"))
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("id"))

    with pytest.raises(WriteRejectedError, match="exists"):
        store.write("people", new_df, "fail")
    with pytest.raises(WriteRejectedError, match="no column age"):
        store.write("people", new_df.withColumn("age", lit(3)), "replace")
    with pytest.raises(PySparkException, match="stopped"):
        store.write("people", failing_df, "replace")

    assert rows(store.read("people")) == [(1, "first")]


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    people_table = store.write("people", people(spark, (1, "first")))
    for _ in range(3):
        people_table.replace(people_table.read().withColumn("id", col("id") * 2))
    assert rows(people_table.read()) == [(8, "first")]


def test_old_versions_stay_readable_until_retention_expires(spark, store):
    people_table = store.write("people", people(spark, (0, "first")))
    snapshot_df = people_table.read()
    version_dirs = set()
    for i in range(3):
        people_table.replace(people(spark, (i, "later")))
    assert rows(snapshot_df) == [(0, "first")]

    with changed_settings(spark, {RETENTION_CONFIG_KEY: "0"}):
        for i in range(4):
            people_table.replace(people(spark, (i, "last")))
            version_dirs |= get_scanned_partitions(people_table.read())
    assert (len(version_dirs), rows(people_table.read())) == (2, [(3, "last")])


# Synthetic unsafe names: path traversal, SQL injection and the empty string.
@pytest.mark.parametrize("name", ["../escape", "a; DROP TABLE b", ""])
def test_rejects_invalid_table_names(spark, store, name):
    with pytest.raises(ValueError, match="plain"):
        store.write(name, people(spark))


def test_warehouse_setup_is_idempotent_and_restores_from_files_alone(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the original")).set_up()
    for symbol in ("OLD", "NEW"):
        warehouse.companies.replace(make_companies(spark, symbol))
    warehouse.stocks.append(make_ticks(spark, ("09:00", 1)))

    shutil.copytree(
        tmp_path / "the original", tmp_path / "copy", copy_function=shutil.copyfile
    )
    restored = Warehouse.existing(spark, str(tmp_path / "copy")).set_up()

    assert rows(restored.markets.read()) == list(DEFAULT_MARKETS)
    assert rows(restored.companies.read(), "symbol") == [("NEW",)]
    assert rows(restored.stocks.read(), "date", "cid") == [(at("09:00"), 1)]


def test_warehouse_tables_keep_partitioning_when_written_by_name(spark, warehouse):
    warehouse.write("stocks", make_ticks(spark, ("1 09:00", 1)))
    warehouse.write("stocks", make_ticks(spark, ("2 09:00", 2)), "replace")
    warehouse.write("stocks", make_ticks(spark, ("3 09:00", 3)).select("cid", "date"))

    assert rows(warehouse.read("stocks"), "cid") == [(2,), (3,)]
    assert get_scanned_partitions(warehouse.stocks.read()) == {
        "day=2020-01-02",
        "day=2020-01-03",
    }
    with pytest.raises(ValueError, match="split by time"):
        TableStore(spark, warehouse.location).write(
            "stocks", make_ticks(spark), "replace"
        )


def test_reopened_warehouse_discovers_partitions_added_by_another_session(
    spark, tmp_path
):
    Warehouse(spark, str(tmp_path / "here")).stocks.append(
        make_ticks(spark, ("1 09:00", 1))
    )
    # The symlinked path gets its own catalog entries for the same directory, which simulates another session.
    (tmp_path / "there").symlink_to(tmp_path / "here")
    Warehouse(spark, str(tmp_path / "there")).stocks.append(
        make_ticks(spark, ("2 09:00", 2))
    )

    assert rows(Warehouse(spark, str(tmp_path / "here")).stocks.read(), "cid") == [
        (1,),
        (2,),
    ]


def test_replace_periods_overwrites_only_partitions_in_input(spark, warehouse):
    warehouse.stocks.replace_periods(
        make_ticks(spark, ("1 09:00", 1), ("2 09:00", 1), ("2 10:00", 2))
    )
    warehouse.stocks.replace_periods(
        make_ticks(spark, ("2 23:59:59", 3), ("3 00:00", 4))
    )
    assert rows(warehouse.stocks.read(), "cid") == [(1,), (3,), (4,)]


def test_replace_days_clears_listed_partitions_with_no_input_rows(spark, warehouse):
    warehouse.stocks.append(
        make_ticks(spark, ("1 09:00", 1), ("2 09:00", 2), ("3 09:00", 3))
    )
    warehouse.stocks.replace_days(make_ticks(spark, ("3 09:00", 4)), [day(2), day(3)])
    assert rows(warehouse.stocks.read(), "cid") == [(1,), (4,)]


def test_files_are_sorted_by_company_then_date_descending(spark, warehouse):
    ticks = [("10:00", 1), ("09:00", 1), ("11:00", 2), ("09:00", 2)]
    warehouse.stocks.append(make_ticks(spark, *sorted(ticks)))

    [file] = warehouse.stocks.read().inputFiles()
    stored_rows = pq.ParquetFile(urlparse(file).path).read().to_pylist()
    assert [(row["date"], row["cid"]) for row in stored_rows] == [
        (at(time), cid) for time, cid in ticks
    ]


def test_date_range_read_prunes_partitions(spark, store):
    bars = create_fact_table(store, "bars", schemas.DAYSTOCKS, "month")
    bars.append(make_bars(spark, {1: range(100)}))

    filtered_df = bars.read(day(59), day(61))

    assert get_scanned_partitions(filtered_df) == {
        "month=2020-02-01",
        "month=2020-03-01",
    }
    assert rows(filtered_df, "date") == [(day(59),), (day(60),), (day(61),)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    [outer_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        [[scoped_file]] = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()
        )
        assert paths.exists(spark, scoped_file)

    assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert (paths.exists(spark, outer_file), paths.exists(spark, scoped_file)) == (
        True,
        False,
    )
