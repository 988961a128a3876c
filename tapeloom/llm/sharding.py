"""Partition ordered groups of rows into contiguous shards, minimizing the size of the largest shard.

The minimum capacity is found by binary search, testing each candidate by filling shards greedily. Individual
groups only matter near the shard boundaries, so the search runs on *key ranges* and solves a relaxed problem
in which a multi-group range can be split anywhere. This gives a lower bound on the capacity. Spark then
subdivides the ranges around the boundaries until the capacity is also feasible without the relaxation. Each
iteration collects a few thousand ranges per shard, regardless of the number of groups. Only built-in Spark
functions run on the executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from tapeloom.llm.frames import checkpoint_step
from tapeloom.operators.frames import make_unique_column_name
from tapeloom.operators.series import with_global_row_number
from tapeloom.storage.scratch import scratch_scope

_MAX_KEY = 2**63 - 1


class _KeyRange(NamedTuple):
    """An inclusive range of group keys, with totals for the groups in it."""

    first: int
    last: int
    size: int
    n_rows: int
    n_groups: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    order_by: Sequence[str] = ("doc_id",),
    split_bits: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's consecutive zero-based position within that shard.

    Rows with the same ``group_key`` (a bigint) go to the same shard, and shards hold groups in ascending order,
    nulls last. The assignment minimizes the largest per-shard sum of ``size`` under these constraints. Ties are
    broken by balancing the remaining shards, and shards are empty only if there are too few groups. Slots are
    ordered by group and then by ``order_by``; duplicate rows each get their own slot. A null or negative size
    counts as 0. All other columns pass through, and empty input produces empty output.

    Each refinement splits a key range into about ``2 ** split_bits`` subranges.
    """
    if n_shards < 1:
        raise ValueError("there must be a shard")
    key_col = make_unique_column_name(df, "group")
    row_number_col = make_unique_column_name(df, "number")
    keyed = df.withColumn(key_col, coalesce(group_key.cast("bigint"), lit(_MAX_KEY)))
    with scratch_scope(df.sparkSession):
        aggregations = F.sum(greatest(size, lit(0))).alias("size"), count("*").alias(
            "n_rows"
        )
        groups = checkpoint_step(
            keyed.groupBy(col(key_col).alias("key")).agg(*aggregations)
        )
        key_ranges, capacity = _find_min_capacity(groups, n_shards, split_bits)

    split_points = _balanced_split_points(
        _cumulative_sizes(key_ranges), n_shards, capacity
    )
    row_offsets = [0, *accumulate(key_range.n_rows for key_range in key_ranges)]
    shard = _bisect_right(
        col(key_col), [key_ranges[index].first for index in split_points]
    )
    slot = (
        col(row_number_col)
        - 1
        - _bigint_array_literal([row_offsets[index] for index in (0, *split_points)])[
            col("shard")
        ]
    )
    numbered = with_global_row_number(keyed, [key_col, *order_by], row_number_col)
    return (
        numbered.withColumn("shard", shard)
        .withColumn("slot", slot)
        .drop(key_col, row_number_col)
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Shard documents evenly by byte size, in deterministic pseudorandom order, keeping identical texts together."""
    return assign_shards(docs, n_shards, document_size(), xxhash64("text"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _find_min_capacity(
    groups: DataFrame, n_shards: int, split_bits: int
) -> tuple[list[_KeyRange], int]:
    """Return key ranges covering all groups and the minimum capacity, achievable by splitting between those ranges."""
    key_ranges = _split_key_ranges(
        groups, [_KeyRange(-_MAX_KEY - 1, _MAX_KEY, 0, 0, 0)], split_bits
    )
    while True:
        prefix_sums = _cumulative_sizes(key_ranges)
        splittable = [key_range.n_groups > 1 for key_range in key_ranges]
        capacity = bisect_left(
            range(prefix_sums[-1]),
            True,
            key=lambda candidate: _fill(prefix_sums, splittable, n_shards, candidate)[
                -1
            ]
            == prefix_sums[-1],
        )
        if (
            _fill(prefix_sums, [False] * len(key_ranges), n_shards, capacity)[-1]
            == prefix_sums[-1]
        ):
            return key_ranges, capacity
        boundary_indices = {
            bisect_right(prefix_sums, end) - 1
            for end in _fill(prefix_sums, splittable, n_shards, capacity)[:-1]
        }
        to_refine = {
            neighbor
            for index in boundary_indices
            for neighbor in _splittable_ranges_near(key_ranges, index, 2**split_bits)
        }
        key_ranges = sorted(
            [key_range for key_range in key_ranges if key_range not in to_refine]
            + _split_key_ranges(groups, sorted(to_refine), split_bits)
        )


def _cumulative_sizes(key_ranges: Sequence[_KeyRange]) -> list[int]:
    return [0, *accumulate(key_range.size for key_range in key_ranges)]


def _fill(
    prefix_sums: Sequence[int], splittable: Sequence[bool], n_shards: int, capacity: int
) -> list[int]:
    """Fill shards greedily up to ``capacity`` and return the cumulative size at the end of each."""
    shard_ends = [0]
    for _ in range(n_shards):
        limit = min(shard_ends[-1] + capacity, prefix_sums[-1])
        index = bisect_right(prefix_sums, limit) - 1
        shard_ends.append(
            limit
            if limit == prefix_sums[-1] or splittable[index]
            else prefix_sums[index]
        )
    return shard_ends[1:]


def _splittable_ranges_near(
    key_ranges: Sequence[_KeyRange], index: int, n_groups: int
) -> list[_KeyRange]:
    """Return the splittable ranges within ``n_groups`` groups of ``index``, since a boundary may shift when earlier ones do."""
    neighbors = []
    for scan_indices in (range(index, len(key_ranges)), range(index - 1, -1, -1)):
        n_scanned = 0
        for key_range in map(key_ranges.__getitem__, scan_indices):
            neighbors.append(key_range)
            n_scanned += key_range.n_groups
            if n_scanned >= n_groups:
                break
    return [key_range for key_range in neighbors if key_range.n_groups > 1]


def _split_key_ranges(
    groups: DataFrame, key_ranges: Sequence[_KeyRange], split_bits: int
) -> list[_KeyRange]:
    """Subdivide each of the sorted key ranges by the most significant bits in which its keys differ."""
    shifts = [
        max((key_range.last - key_range.first).bit_length() - split_bits, 0)
        for key_range in key_ranges
    ]
    parent = col("parent")
    subranges = (
        groups.withColumn(
            "parent",
            _bisect_right(col("key"), [key_range.first for key_range in key_ranges])
            - 1,
        )
        .filter(
            col("key")
            <= get(
                _bigint_array_literal([key_range.last for key_range in key_ranges]),
                parent,
            )
        )
        .groupBy(
            parent,
            call_function(
                "shiftright",
                col("key"),
                _bigint_array_literal(shifts)[parent].cast("int"),
            ),
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.sum("n_rows"), count("*"))
    )
    return sorted(_KeyRange(*row[2:]) for row in subranges.collect())


def _balanced_split_points(
    prefix_sums: Sequence[int], n_shards: int, capacity: int
) -> list[int]:
    """Return the starting range index of each shard after the first, splitting the remainder as evenly as capacity allows."""
    n_ranges = len(prefix_sums) - 1
    n_used_shards = min(n_shards, n_ranges)
    # earliest_starts[n] is the lowest index from which all remaining ranges fit in the last n shards.
    earliest_starts = [n_ranges]
    for _ in range(n_used_shards):
        earliest_starts.append(
            bisect_left(prefix_sums, prefix_sums[earliest_starts[-1]] - capacity)
        )
    split_points = [0]
    for n_remaining in range(n_used_shards - 1, 0, -1):
        start = prefix_sums[split_points[-1]]
        low = max(earliest_starts[n_remaining], split_points[-1] + 1)
        high = min(
            bisect_right(prefix_sums, start + capacity) - 1, n_ranges - n_remaining
        )
        target = start + (prefix_sums[-1] - start) // (n_remaining + 1)
        index = bisect_left(prefix_sums, target, low, high)
        split_points.append(
            index - 1
            if index > low
            and target - prefix_sums[index - 1] < prefix_sums[index] - target
            else index
        )
    return split_points[1:]


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) as array<bigint>)"
    )


def _bisect_right(key: Column, sorted_values: Sequence[int]) -> Column:
    """Count the values less than or equal to ``key``, using binary search."""
    values = _bigint_array_literal(sorted_values)
    steps = [2**n for n in range(len(sorted_values).bit_length(), -1, -1)]
    return aggregate(
        lit(steps),
        lit(0),
        lambda acc, step: when(
            get(values, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
