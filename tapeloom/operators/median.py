"""Exact medians for groups too large to sort or fit in memory in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, signum

from tapeloom.operators.skew import skew_aware_join

# Bins have a relative width of about 0.4%, and a roughly constant width below the minimum magnitude.
_BINS_PER_LOG_UNIT = 256
_MIN_BIN_MAGNITUDE = 1e-9


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute the per-group median of a column of finite values, averaging the middle two for an even count."""
    return (
        find_median_values(df, keys, value, lit(1))
        .groupBy(*keys)
        .agg(avg(value).alias(output_col))
    )


def find_median_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column
) -> DataFrame:
    """Return each group's one or two weighted medians: values with at most half the total weight on either side.

    A histogram, partially aggregated before the shuffle, locates the median bins. Only the distinct
    values in those bins are then sorted. Weights must be positive and keys must not be null.
    """
    weighted = df.filter(col(value).isNotNull()).select(
        *keys, value, weight.alias("count")
    )
    binned = weighted.withColumn("_bin", _bin(value))
    weight_sum = F.sum("count").alias("count")
    group_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*keys, "_bin")
        .agg(weight_sum)
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn(
            "_before", F.sum("count").over(group_window.orderBy("_bin")) - col("count")
        )
    )
    median_bins = histogram.filter(_contains_median_rank()).drop("count")

    cumulative_bin_weight = F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value)
    )
    return (
        skew_aware_join(binned, median_bins, [*keys, "_bin"], "inner")
        .groupBy(*keys, "_bin", "_total", "_before", value)
        .agg(weight_sum)
        .withColumn("_before", col("_before") + cumulative_bin_weight - col("count"))
        .filter(_contains_median_rank())
        .select(*keys, value)
    )


def _bin(value: str) -> Column:
    """Return a bin index on a symmetric log scale, monotonically non-decreasing in the value."""
    log_magnitude = log1p(F.abs(value) / _MIN_BIN_MAGNITUDE)
    return floor(signum(value) * log_magnitude * _BINS_PER_LOG_UNIT)


def _contains_median_rank() -> Column:
    preceding_weight = col("_before")
    total_weight = col("_total")
    return (2 * preceding_weight <= total_weight) & (
        2 * (preceding_weight + col("count")) >= total_weight
    )
