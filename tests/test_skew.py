"""Tests that skew handling spreads hot keys across partitions without changing results."""

import statistics
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tapeloom.operators.audits import traded_volumes, volume_accumulation
from tapeloom.operators.median import exact_median
from tapeloom.operators.names import name_periods
from tapeloom.operators.series import with_global_row_number, apply_series_window
from tapeloom.operators.skew import (
    MIN_HOT_ROWS_CONF,
    find_hot_key_hashes,
    skew_aware_join,
)
from tapeloom.partitioning import ensure_parallelism
from tapeloom.runtime import create_local_df
from tapeloom.session import changed_settings
from tapeloom.sizing import get_total_cores
from tapeloom.storage.scratch import materialize
from tests.support import (
    LARGE_SCALE_CONF,
    largest_shuffle_reads,
    get_physical_plan,
    rows,
)

N_ROWS = 6000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def splitting_from_a_hundred_rows(spark):
    sql_conf = {
        key: value
        for key, value in LARGE_SCALE_CONF.items()
        if key.startswith("spark.sql")
    }
    with changed_settings(spark, sql_conf | {MIN_HOT_ROWS_CONF: "100"}):
        yield


def make_skewed_df(spark, hot_key=0):
    """Return a DataFrame of ``id`` and ``key`` in which a third of the rows share ``hot_key``."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 500 + 1)
    return spark.range(N_ROWS, numPartitions=8).withColumn("key", key)


def labels(spark):
    return spark.range(400).select(col("id").alias("key"), (-col("id")).alias("label"))


def largest_partition_share(frame):
    partition_sizes = [
        size for _, size in rows(frame.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def neighbours(frame, series):
    return frame.withColumns(
        {"back": lag("id", 9).over(series), "ahead": lead("id", 2).over(series)}
    )


def test_key_is_hot_only_when_far_above_average_partition_size(spark):
    assert len(find_hot_key_hashes(make_skewed_df(spark), ["key"])) == 1
    assert (
        find_hot_key_hashes(
            spark.range(N_ROWS).withColumn("key", col("id") % 8), ["key"]
        )
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = make_skewed_df(spark)
    dim_df = labels(spark).union(labels(spark).filter("key < 2"))
    assert rows(skew_aware_join(fact_df, dim_df, "key", how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_spreads_hot_key_across_partitions(spark, hot_key):
    assert (
        largest_partition_share(
            skew_aware_join(make_skewed_df(spark, hot_key), labels(spark), "key")
        )
        < 0.2
    )


def test_inner_join_handles_skew_on_dimension_side(spark):
    joined_df = skew_aware_join(labels(spark), make_skewed_df(spark), "key", "inner")
    assert largest_partition_share(joined_df) < 0.2
    assert rows(joined_df) == rows(labels(spark).join(make_skewed_df(spark), "key"))


def test_broadcasts_dimension_only_within_threshold(spark):
    fact_df = spark.range(10**6).withColumn("key", col("id") % 1000)
    large_dim_df = materialize(
        spark.range(50_000).select(
            col("id").alias("key"), xxhash64("id").alias("label")
        )
    )
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            skew_aware_join(fact_df, labels(spark), "key")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            skew_aware_join(fact_df, large_dim_df, "key")
        )


def test_small_aggregate_keeps_one_partition_per_core(spark):
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with changed_settings(
        spark,
        coalesce_conf | {"spark.sql.shuffle.partitions": str(get_total_cores(spark))},
    ):
        key_counts_df = ensure_parallelism(
            make_skewed_df(spark).groupBy("key").count(), "key"
        )
        materialized_df = materialize(
            key_counts_df.select(explode(array("key", "count")).alias("value"))
        )

    assert len(materialized_df.inputFiles()) == get_total_cores(spark)


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(make_skewed_df(spark), labels(spark), "key", "full")


@pytest.mark.parametrize("hot_key", [0, None])
def test_split_series_window_matches_single_window(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    window = Window.partitionBy("key").orderBy("id")
    split_df = apply_series_window(
        df, ["key"], ["id"], neighbours, lookback=9, lookahead=2
    )

    assert rows(split_df) == rows(
        neighbours(df.withColumn("position", row_number().over(window)), window)
    )
    assert largest_partition_share(split_df.filter("back IS DISTINCT FROM ahead")) < 0.2


def test_global_row_numbers_are_contiguous_despite_ties_and_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("the executor is lost")

    df = make_skewed_df(spark)
    numbered = rows(
        with_global_row_number(df.mapInArrow(fail_first_attempt, df.schema), ["key"]),
        "position",
        "key",
    )

    assert [position for position, _ in numbered] == list(range(1, N_ROWS + 1))
    assert [(key,) for _, key in numbered] == rows(df, "key")


def test_medians_are_exact(spark):
    rng = Random(0)
    groups = {
        "one": [3.0],
        "far apart": [-1e30, 1e-30],
        "mostly equal": [0.0] * 500 + [rng.gauss(0, 1) for _ in range(500)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(200)],
        "odd": [rng.gauss(0, 0.02) for _ in range(501)],
    }
    records = [
        (key, value) for key, group in groups.items() for value in (*group, None)
    ]

    medians = exact_median(
        create_local_df(spark, records, "key string, value double"),
        ["key"],
        "value",
        "median",
    )

    assert dict(rows(medians)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


@pytest.mark.parametrize("job", [volume_accumulation, traded_volumes, name_periods])
def test_splits_skewed_day_across_tasks_without_changing_result(spark, job):
    ts = expr("TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, 0, id / 1000)")
    skewed_day_df = make_skewed_df(spark, 999).select(
        *(ts.alias(name) for name in ("ts", "date")),
        col("key").alias("cid"),
        col("key").cast("string").alias("symbol"),
        col("id").alias("seq"),
        lit("compA").alias("feed"),
        when(col("id") == 300, "STRAY").otherwise("USUAL").alias("name"),
        (col("id") + 1).cast("float").alias("value"),
        (col("id") % 7 + 1).alias("volume"),
    )
    with changed_settings(spark, {MIN_HOT_ROWS_CONF: str(N_ROWS)}):
        unsplit_rows = rows(job(skewed_day_df))

    with largest_shuffle_reads(spark) as shuffle_reads:
        assert rows(job(skewed_day_df)) == unsplit_rows

    assert 0 < max(shuffle_reads) < N_ROWS / 3
