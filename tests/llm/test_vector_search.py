"""Tests for exact top-k vector search, compared against brute-force scoring."""

from random import Random

import numpy as np

from tapeloom.llm.jobs import nearest_vectors
from tapeloom.llm.jobs_sql import NEAREST_VECTORS_SQL
from tapeloom.llm.vector_search import (
    top_k_in_page,
    build_index,
    to_fixed_point,
    search_top_k,
)
from tapeloom.runtime import create_local_df
from tests.llm.support import assert_matches_corpus_sql, with_clashing_columns
from tests.support import INF, NAN, assert_same_rows, rows, values


def make_vectors(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, records, k):
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in records
            if i != query_id
        ]
        ranked = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), i) for product, i in dot_products
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def test_search_handles_ties_duplicates_and_edge_cases_across_pages_and_blocks(spark):
    rng = Random(0)
    vectors = [[rng.randint(-40, 40) for _ in range(6)] for _ in range(200)] + [
        [30, 30, 0, 0, -9, 1]
    ] * 100
    vectors += [
        [],
        [0] * 6,
        [5],
        [1] * 9,
        [2**40, 3],
        [-(2**62), 2**62, 1],
        [2**53 + 1, 0, 1],
    ]
    rng.shuffle(vectors)
    records = list(enumerate(vectors, -9))
    df = make_vectors(
        spark,
        records + records[:5] + [(None, [99] * 6), (900, None), (901, [99, None])],
    )

    result_df = search_top_k(
        build_index(df, bits=3, page_rows=16), df, k=4, block_queries=40
    )

    assert_same_rows(rows(result_df), brute_force_top_k(records, records, 4))


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = make_vectors(spark, [(1, []), (2, [])])
    empty_df = make_vectors(spark, [])
    index = build_index(pair_df)
    assert rows(search_top_k(index, pair_df)) == [(1, 1, 2, 0), (2, 1, 1, 0)]
    assert (
        rows(search_top_k(index, empty_df))
        == rows(search_top_k(build_index(empty_df), pair_df))
        == []
    )


def test_page_scan_stops_early_once_top_k_is_final():
    vectors = np.arange(1000)[:, None]
    ids = np.arange(1000)
    top_k, n_read = top_k_in_page(np.array([2]), 2.0 * ids + 7, -INF, vectors, ids, k=2)
    assert (top_k.tolist(), n_read) == ([[999, 1998], [998, 1996]], 6)


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.001], [1.0, NAN], [-INF], [None], None]
    df = create_local_df(
        spark, list(enumerate(embeddings)), "n int, embedding array<float>"
    )
    assert values(
        df.withColumn("vector", to_fixed_point("embedding")), "vector", "n"
    ) == [[128, -1], *[None] * 4]


def test_nearest_vectors_matches_reference_sql(spark, large_sample_dir):
    assert_matches_corpus_sql(
        nearest_vectors(spark, large_sample_dir), NEAREST_VECTORS_SQL, large_sample_dir
    )
