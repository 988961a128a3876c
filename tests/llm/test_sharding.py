"""Tests for minimax sharding against a dynamic programming reference."""

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tapeloom.llm.jobs import document_shards
from tapeloom.llm.sharding import assign_shards, shard_documents, write_shards
from tapeloom.llm.tables import read_corpus
from tapeloom.runtime import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    assert_clashing_columns_preserved,
    make_docs,
)
from tests.support import rows


def min_largest_shard_size(sizes, n_shards):
    best = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(max(best[i], total - prefix_sums[i]) for i in range(j + 1))
            for j, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(assignments):
    row_counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in range(len(row_counts))
        for slot in range(row_counts[shard])
    ]


@pytest.mark.parametrize(
    ("n_shards", "hot_rows", "widest_key"), [(7, 0, 2**63), (5, 150, 400), (1, 0, 9)]
)
def test_assign_shards_minimizes_largest_shard_over_contiguous_splits(
    spark, n_shards, hot_rows, widest_key
):
    rng = Random(n_shards)
    keys = (
        [rng.randrange(-widest_key, widest_key) for _ in range(300)]
        + [0] * hot_rows
        + [None]
    )
    records = [
        (key, n, rng.choice((None, -1, 0, 1, 5, 9, 40, 200)))
        for n, key in enumerate(keys)
    ]
    df = create_local_df(spark, records, "key bigint, doc_id bigint, size bigint")

    actual = rows(assign_shards(df, n_shards, col("size"), col("key"), split_bits=3))

    actual.sort(key=lambda row: row[0] is None)
    key_sizes, shard_sizes = Counter(), Counter()
    for key, _, size, shard, _ in actual:
        key_sizes[key] += max(size or 0, 0)
        shard_sizes[shard] += max(size or 0, 0)
    assert_contiguous_slots([row[3:] for row in actual])
    assert len({(row[0], row[3]) for row in actual}) == len(key_sizes) and len(
        actual
    ) == len(records)
    assert (len(shard_sizes), max(shard_sizes.values())) == (
        n_shards,
        min_largest_shard_size(key_sizes.values(), n_shards),
    )


def test_handles_edge_case_documents_and_fewer_keys_than_shards(spark, tmp_path):
    records = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (2, None),
        (3, None),
        (4, ""),
        (5, "é" * 10**6),
    ]

    sharded_df = shard_documents(
        make_docs(spark, records).withColumn("shard", lit("old")), 16
    )

    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert sorted(Counter(rows(sharded_df, "text", "shard")).values()) == [1, 1, 2, 3]
    assert sharded_df.select("shard").distinct().count() == 4
    assert_clashing_columns_preserved(sharded_df)
    assert_no_python_udfs(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    last_shard_df = spark.read.parquet(str(tmp_path / "shards/shard=3"))
    assert rows(last_shard_df, "doc_id") == rows(
        sharded_df.filter("shard = 3"), "doc_id"
    )


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(make_docs(spark, []), 4).isEmpty()


def test_job_assigns_all_documents_to_size_balanced_shards(spark, sample_dir):
    texts = [
        text.encode()
        for _, text in rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    sharded_df = document_shards(spark, sample_dir)
    shard_sizes = [size for _, size in rows(sharded_df.groupBy("shard").sum("size"))]

    sizes_and_checksums = [
        row[1:] for row in rows(sharded_df, "doc_id", "size", "text_crc32")
    ]
    assert sizes_and_checksums == [(len(text) + 1, zlib.crc32(text)) for text in texts]
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.05 * sum(shard_sizes) / 16
