"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest

from tapeloom.operators.sieve import BloomFilter, split_by_bloom_filters
from tests.support import rows


@pytest.mark.parametrize(("max_words", "most_passing"), [(2**20, 300), (1, 2000)])
def test_split_assigns_each_row_once_without_false_negatives(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr("tapeloom.operators.sieve._MAX_WORDS", max_words)
    df = spark.range(2000).selectExpr("id", "nullif(string(id % 1000), '0') AS _word")

    split_dfs = split_by_bloom_filters(
        df, BloomFilter(df.filter("id < 100"), ["_word"])
    )

    candidate_ids, unmatched_ids = (
        [row_id for row_id, _ in rows(split_df)] for split_df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert {*range(100), *range(1000, 1100)} <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing
