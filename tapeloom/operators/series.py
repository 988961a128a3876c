"""Skew-aware row numbering and window functions for series of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapeloom.operators.skew import find_hot_key_hashes, get_min_hot_rows
from tapeloom.storage.scratch import materialize

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in ascending order, without shuffling to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized before
    counting, so a task retry can't change the numbering. One count per partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.select(struct("*").alias("_row"), spark_partition_id().alias("_source"))
        .repartitionByRange(*(col("_row")[column] for column in order_by), "_source")
        .sortWithinPartitions(*(col("_row")[column] for column in order_by))
        .select(
            "_row",
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    next_row_number = 1
    for partition_id, first_serial, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_serial
        next_row_number += n_rows
    row_number = col("_serial") + lit(offsets)[col("_range")]
    return partitioned_df.select("_row.*", row_number.alias(output_col))


def apply_series_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: WindowTransform | None = None,
    lookback: int = 0,
    lookahead: int = 0,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its series and apply an optional window transform.

    ``transform`` adds columns over an ordered window, using at most ``lookback`` preceding and
    ``lookahead`` following rows. The result is equivalent to a window partitioned by ``keys``, but hot
    keys are numbered by range partitioning and processed in overlapping blocks. ``df`` is evaluated
    more than once, so it must be deterministic. If it is expensive to compute, hot keys can be
    detected in ``sized_by`` instead, which must have at least as many rows per key.
    """
    hot_hashes = find_hot_key_hashes(df if sized_by is None else sized_by, keys)
    if not hot_hashes:
        return _apply_single_window(df, keys, order_by, transform)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    regular_df = _apply_single_window(df.filter(~is_hot), keys, order_by, transform)
    hot_df = _with_hot_key_positions(df.filter(is_hot), keys, order_by)
    return regular_df.unionByName(
        _apply_window_in_blocks(hot_df, keys, transform, lookback, lookahead)
        if transform
        else hot_df
    )


def _apply_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: WindowTransform | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered_df = df.withColumn("position", F.row_number().over(window))
    transformed_df = transform(numbered_df, window) if transform else numbered_df
    return transformed_df.withColumn("position", col("position").cast("bigint"))


def _with_hot_key_positions(
    hot_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    numbered_df = with_global_row_number(
        hot_df, [*keys, *order_by], "_number"
    ).withColumn("_key", struct(*keys))
    # Safe to broadcast: one row per hot key, and there are fewer hot keys than shuffle partitions.
    key_starts = numbered_df.groupBy("_key").agg(F.min("_number").alias("_start"))
    position = col("_number") - col("_start") + 1
    return numbered_df.join(broadcast(key_starts), "_key").select(
        *hot_df.columns, position.alias("position")
    )


def _apply_window_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    transform: WindowTransform,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Apply ``transform`` per block, replicating boundary rows into the neighbouring blocks that need them."""
    block_size = get_min_hot_rows(df.sparkSession)

    def block_index(offset: int) -> Column:
        return expr(f"greatest(position + {offset}, 0) div {block_size}")

    return (
        df.withColumn(
            "_block", explode(sequence(block_index(-lookahead), block_index(lookback)))
        )
        .transform(transform, Window.partitionBy(*keys, "_block").orderBy("position"))
        .filter(col("_block") == block_index(0))
        .drop("_block")
    )
