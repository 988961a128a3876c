"""Repartitioning helpers for use before expensive transformations and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tapeloom.sizing import get_total_cores, estimate_input_bytes

_BYTES_PER_CORE = 4 * 2**20
_MIN_REBALANCE_BYTES = 8 * 2**20


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    The shuffle is skipped if the input is large enough for its scan to use all cores already.
    """
    n_tasks = get_total_cores(df.sparkSession)
    if estimate_input_bytes(df) > n_tasks * _BYTES_PER_CORE:
        return df
    # Without the hash, Spark would optimize this shuffle away after an aggregate on the same key.
    return df.repartition(n_tasks, xxhash64(key))


def rebalance_for_write(df: DataFrame, key: str) -> DataFrame:
    """Colocate rows by ``key`` so that a write partitioned by that key produces few files."""
    if estimate_input_bytes(df) <= _MIN_REBALANCE_BYTES:
        # File creation dominates small writes, so spread it across tasks.
        return df.repartition(get_total_cores(df.sparkSession), key)
    # Unlike repartitioning, rebalancing splits a skewed key across several tasks.
    return df.hint("rebalance", key)
