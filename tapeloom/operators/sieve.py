"""Bloom filters that identify, without a shuffle, rows that have no match in another table.

When few rows match, only the candidates need to be shuffled for the join. The filter is stored as
a table of 64-bit words. Its size is capped, so very large key sets only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tapeloom.operators.frames import make_unique_column_name
from tapeloom.storage.scratch import materialize

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
_MAX_WORDS = 2**20


class BloomFilter:
    """A Bloom filter over the ``keys`` of ``build_df``, which is read twice. Probe keys must have the same types."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str | Column]):
        n_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        key_hash = xxhash64(*keys)
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", one, position) for position in bit_positions
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._slot = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
        self._words = materialize(
            build_df.groupBy(self._slot.alias("slot")).agg(
                bit_or(self._bits).alias("word")
            )
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Set the existing boolean ``flag_col`` to true for every matching row. False positives are possible."""
        slot_col = make_unique_column_name(df, "slot")
        word_col = make_unique_column_name(df, "word")
        may_match = col(word_col).bitwiseAND(self._bits).eqNullSafe(self._bits)
        return (
            df.join(
                broadcast(self._words.toDF(slot_col, word_col)),
                self._slot == col(slot_col),
                "left",
            )
            .withColumn(flag_col, col(flag_col) | may_match)
            .drop(slot_col, word_col)
        )


def split_by_bloom_filters(
    df: DataFrame, *bloom_filters: BloomFilter, also: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match any of the Bloom filters and rows that definitely match none.

    Rows where ``also`` is true go in the first DataFrame regardless of their keys. ``also`` must never be null.
    """
    flag_col = make_unique_column_name(df, "may_match")
    flagged_df = df.withColumn(flag_col, lit(also))
    for bloom_filter in bloom_filters:
        flagged_df = bloom_filter.mark(flagged_df, flag_col)
    return flagged_df.filter(col(flag_col)).drop(flag_col), flagged_df.filter(
        ~col(flag_col)
    ).drop(flag_col)
