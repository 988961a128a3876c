"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from tapeloom.operators.frames import make_unique_column_name
from tapeloom.sizing import (
    get_broadcast_threshold,
    can_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)
from tapeloom.storage.scratch import materialize

MIN_HOT_ROWS_CONF = "spark.tapeloom.skew.minHotRows"
HOT_FACTOR_CONF = "spark.tapeloom.skew.hotFactor"

# Salts are hash-partitioned, so with only one per task some tasks would get several and others none.
_SALTS_PER_TASK = 4
_EXACT_TYPES = (IntegralType, DateType, TimestampNTZType)


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed before it can be treated as hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_CONF, "50000"))


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key.

    By default, a key is hot if its row count exceeds both twice the average shuffle partition size and
    ``get_min_hot_rows``. There are fewer such keys than shuffle partitions, which bounds the collected
    list. Only the key columns are read, and counts are partially aggregated before the shuffle.
    """
    spark = df.sparkSession
    hot_fraction = float(spark.conf.get(HOT_FACTOR_CONF, "2")) / get_shuffle_partitions(
        spark
    )
    key_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    threshold = key_counts.agg(
        greatest(F.sum("count") * hot_fraction, lit(get_min_hot_rows(spark)))
    ).scalar()
    return [
        row.key_hash for row in key_counts.filter(col("count") > threshold).collect()
    ]


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension of any size, without sending all of a hot key's rows to one task.

    The dimension is broadcast only if its size is within Spark's broadcast threshold. Otherwise
    both sides are shuffled: hot keys, including null, are salted across all tasks, and the matching
    rows on the other side are replicated per salt. The join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    threshold = get_broadcast_threshold(facts.sparkSession)
    if estimate_input_bytes(facts) <= threshold:
        # A fact table this small can't overload a task, however skewed it is.
        return facts.join(dimension, keys, how)
    if threshold > 0 and not can_broadcast(dimension):
        # Size estimates after an aggregate or join are far too high; materialize to get the actual size.
        dimension = materialize(dimension)
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    hot_fact_hashes = find_hot_key_hashes(facts, keys)
    # Replicating fact rows is only safe in an inner join, which drops the unmatched copies.
    hot_dimension_hashes = (
        find_hot_key_hashes(dimension, keys) if how == "inner" else []
    )
    salt_cols = []
    if hot_fact_hashes:
        salt_cols.append(make_unique_column_name(facts, "fact_salt"))
        facts, dimension = _salt_hot_keys(
            facts, dimension, keys, hot_fact_hashes, salt_cols[-1]
        )
    if hot_dimension_hashes:
        salt_cols.append(make_unique_column_name(facts, "dimension_salt"))
        dimension, facts = _salt_hot_keys(
            dimension, facts, keys, hot_dimension_hashes, salt_cols[-1]
        )
    return facts.join(dimension, [*keys, *salt_cols], how).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    is_hot = xxhash64(
        *(col(key).cast(skewed_df.schema[key].dataType) for key in keys)
    ).isin(hot_hashes)
    n_salts = when(
        is_hot, _SALTS_PER_TASK * get_shuffle_partitions(skewed_df.sparkSession)
    ).otherwise(1)
    # Unlike a random salt, this one is deterministic across task retries. The partition id spreads
    # duplicate rows from different partitions, and the exact-typed columns spread rows within a partition.
    exact_cols = [
        f"`{field.name}`"
        for field in skewed_df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return (
        skewed_df.withColumn(
            salt_col, pmod(F.hash(spark_partition_id(), *exact_cols), n_salts)
        ),
        other_df.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1))),
    )
