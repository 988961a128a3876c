"""Tests for the Jaccard similarity join against a brute-force pairwise comparison, using synthetic texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapeloom.llm import jaccard
from tapeloom.llm.incidence import (
    connected_components,
    summarize_adjacency,
    overlap_counts,
)
from tapeloom.llm.jaccard import JaccardConfig, drop_near_duplicates, cluster_documents
from tapeloom.llm.jobs import jaccard_components
from tapeloom.llm.jobs_sql import JACCARD_COMPONENTS_SQL
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_clashing_columns_preserved,
    make_docs,
    apply_random_edits,
    random_words,
    words_of,
)
from tests.support import assert_same_rows, rows


def find_reachable(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(neighbours[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def brute_force_clusters(records, config):
    width = config.shingle_words
    texts = [words_of(text) for _, text in records]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in texts
    ]

    def are_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and are_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(records):
        member_ids = {records[j][0] for j in find_reachable(i, neighbours)} - {None}
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbours[i]
        )


def test_sparse_and_dense_products_sum_to_exact_overlap_counts():
    rng = Random(0)
    sets = [
        {*rng.sample(range(5000), 2500), *rng.sample(range(5000, 7000), 40)}
        for _ in range(60)
    ] + [set()]
    left, right = (pa.array(list(map(list, side))) for side in (sets[:25], sets[25:]))
    assert overlap_counts(left, right).tolist() == [
        [len(a & b) for b in sets[25:]] for a in sets[:25]
    ]


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_connected_components_are_labelled_by_min_node_id(edges):
    neighbours = {
        node: [a + b - node for a, b in edges if node in (a, b)]
        for edge in edges
        for node in edge
    }
    actual = connected_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*actual)) == {
        node: min(find_reachable(node, neighbours)) for node in neighbours
    }


@given(st.sets(st.tuples(st.integers(0, 7), st.integers(8, 19))))
def test_summarize_adjacency_accounts_for_every_edge(edges):
    adjacency = np.array([[(a, b) in edges for b in range(8, 20)] for a in range(8)])
    neighbours = [
        [a + b - node for a, b in edges if node in (a, b)] for node in range(20)
    ]
    actual = summarize_adjacency(
        adjacency, np.arange(8), np.arange(8, 20), np.arange(20)
    )
    assert actual.T.tolist() == [
        [min(find_reachable(node, neighbours)), sum(neighbours[node])]
        for node in range(20)
    ]


@pytest.mark.parametrize("likeness", [JaccardConfig(3, 90), JaccardConfig(1, 50)])
def test_clustering_matches_brute_force_on_chains_dense_clusters_and_edge_cases(
    spark, likeness, monkeypatch
):
    monkeypatch.setattr("tapeloom.llm.jaccard._LINKS_PER_TASK", 300)
    rng = Random(0)
    base, boilerplate, long_text = (
        random_words(rng, count) for count in (90, 30, 30_000)
    )
    chain = [random_words(rng, 70)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [*chain, *[base] * 60, long_text, apply_random_edits(rng, long_text, 9)]
    texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(70)]
    texts += [boilerplate + random_words(rng, rng.randrange(40)) for _ in range(30)]
    texts += [rng.choices("abc", k=rng.randrange(9)) for _ in range(40)]
    texts = [*map(" ".join, texts), None, " \n", "A\tb", "a B", "É", "é"]
    rng.shuffle(texts)
    records = [
        *enumerate(texts, -5),
        (3, texts[8]),
        (3, "same id"),
        (None, "no id"),
        (None, " ".join(base)),
    ]

    with_counts_df = cluster_documents(
        make_docs(spark, records), likeness, block_rows=16
    )
    without_counts_df = cluster_documents(
        make_docs(spark, records), likeness, block_rows=8, count_links=False
    )

    expected = list(brute_force_clusters(records, likeness))
    assert_same_rows(
        rows(with_counts_df, "doc_id", "n_shingles", "component_id", "n_links"),
        expected,
    )
    assert_same_rows(
        rows(without_counts_df, "doc_id", "n_shingles", "component_id"),
        [row[:3] for row in expected],
    )


def test_clusters_many_near_duplicates_without_comparing_all_pairs(spark, monkeypatch):
    rng = Random(0)
    original_multiply = jaccard._multiply
    shuffled_row_counts = []
    base = random_words(rng, 100)
    near_duplicates = [base + random_words(rng, 2) for _ in range(2000)]
    # Each sliding window over these words matches only its neighbours; the first also matches the near-duplicates.
    chain_words = base + random_words(rng, 80)
    records = list(
        enumerate(
            map(
                " ".join,
                near_duplicates
                + [chain_words[start : start + 100] for start in range(8, 81, 8)],
            )
        )
    )

    def count_and_multiply(blocks, config):
        shuffled_row_counts.append(
            blocks.selectExpr("zeroifnull(sum(size(members) * n_partners))").first()[0]
        )
        return original_multiply(blocks, config)

    monkeypatch.setattr(jaccard, "_multiply", count_and_multiply)
    clusters_df = cluster_documents(
        make_docs(spark, records), block_rows=16, count_links=False
    )

    assert rows(clusters_df, "doc_id", "component_id") == [
        (doc_id, 0) for doc_id, _ in records
    ]
    # The full matrix product would replicate each row to 125 blocks.
    assert sum(shuffled_row_counts) < 10 * len(records)


def test_drop_near_duplicates_keeps_one_per_cluster_with_inclusive_threshold(spark):
    def make_text(count, start=0):
        return " ".join(f"w{n}" for n in range(start, start + count))

    near_duplicates = [
        (5, make_text(12)),
        (2, make_text(14)),
        (2, make_text(14)),
        (None, make_text(14)),
    ]
    singletons = [
        (6, make_text(15, 50)),
        (7, make_text(12, 50)),
        (8, None),
        (9, None),
        (10, ""),
        (None, "alone"),
        (5, "reused id"),
    ]
    docs = make_docs(spark, near_duplicates + singletons)

    deduplicated_df = drop_near_duplicates(docs)

    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"), [near_duplicates[1], *singletons]
    )
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_clusters(spark, count_links):
    assert cluster_documents(make_docs(spark, []), count_links=count_links).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jaccard_components(spark, sample_dir), JACCARD_COMPONENTS_SQL, sample_dir
    )
