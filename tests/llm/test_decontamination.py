"""Tests for benchmark decontamination and the Hamming index, using synthetic items and documents."""

from random import Random

import numpy as np
import pytest

from tapeloom.llm.decontamination import drop_contaminated, with_leaks
from tapeloom.llm.hamming import HammingIndex, compute_simhashes
from tapeloom.llm.jobs import benchmark_leaks
from tapeloom.llm.tables import SCHEMAS, read_corpus
from tapeloom.runtime import create_local_df
from tests.llm.support import assert_clashing_columns_preserved, make_docs, random_words
from tests.support import get_physical_plan, rows


def make_benchmark(spark, records):
    return create_local_df(spark, list(records), SCHEMAS["benchmark"])


def collect_leaks_by_id(leaks_df):
    return {row.doc_id: list(map(tuple, row.leaks)) for row in leaks_df.collect()}


@pytest.mark.parametrize("radius", [0, 4, 5, 13, 19])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] * 2
    queries = [
        p ^ sum(1 << bit for bit in rng.sample(range(64), radius + extra))
        for p in fingerprints
        for extra in (0, 1)
    ]
    hamming_index = HammingIndex(radius)
    indexed = np.array(fingerprints, np.uint64)

    actual = hamming_index.near(
        np.array(queries, np.uint64), indexed, hamming_index.index(indexed)
    )

    expected = [
        (i, j)
        for i, q in enumerate(queries)
        for j, p in enumerate(fingerprints)
        if (q ^ p).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected


def test_simhash_bits_match_weighted_majority_vote():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 30, np.uint64)
    weights = rng.integers(1, 12, 30).astype(np.int8)
    spans = [(0, 7), (1, 8), (1, 9), (20, 21), (25, 30)]

    def weighted_vote(bit, start, end):
        return sum(
            int(w) * (1 if int(h) >> bit & 1 else -1)
            for h, w in zip(hashes[start:end], weights[start:end])
        )

    expected = [
        sum(1 << bit for bit in range(64) if weighted_vote(bit, *span) > 0)
        for span in spans
    ]
    assert compute_simhashes(hashes, weights, *np.array(spans).T).tolist() == expected


@pytest.mark.parametrize("index_bytes", [10**6, 400], ids=["one_index", "several"])
def test_detects_leaks_at_any_offset_and_handles_edge_cases(spark, index_bytes):
    rng = Random(0)
    long_item = random_words(rng, 54)
    short_item = random_words(rng, 12)

    def make_text(*parts):
        return " ".join(
            word
            for part in parts
            for word in (random_words(rng, part) if part == 9 else part)
        )

    items = [
        (1, make_text(long_item)),
        (1, make_text(long_item)),
        (None, make_text(short_item)),
        (3, "yes no"),
        (4, None),
        (5, "?!"),
    ]
    docs = {
        1: make_text(9, long_item, 9),
        2: make_text(random_words(rng, 200_000), short_item),
        3: ", ".join(long_item).upper() + "\n" + make_text(short_item),
        4: make_text(9, long_item[:20], ["changed"], long_item[21:], 9),
        5: make_text(long_item[:49]),
        6: make_text(9, long_item[:27], 9, long_item[27:]),
        7: make_text(9, ["yes", "no"], 9),
        8: "Yes? No!",
        9: "",
        10: None,
        None: make_text(short_item),
    }

    leaks_df = with_leaks(
        make_docs(spark, docs.items()),
        make_benchmark(spark, items),
        index_bytes=index_bytes,
    )

    assert collect_leaks_by_id(leaks_df) == dict.fromkeys(docs, []) | {
        1: [(1, 9, 1.0)],
        2: [(None, 200_000, 1.0)],
        3: [(None, 54, 1.0), (1, 0, 1.0)],
        4: [(1, 9, 0.9)],
        5: [(1, 0, 0.9)],
        7: [(3, 9, 1.0)],
        8: [(3, 0, 1.0)],
        None: [(None, 0, 1.0)],
    }


def test_detects_items_shorter_than_a_shingle_in_longer_texts(spark):
    rng = Random(3)
    items = [random_words(rng, count) for count in range(1, 7)]
    contaminated = [
        random_words(rng, 7) + item + random_words(rng, 3) for item in items
    ]
    clean = [random_words(rng, 7) + item[:-1] + ["changed"] for item in items]
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))

    leaks_df = with_leaks(
        make_docs(spark, enumerate(map(" ".join, contaminated + clean))), benchmark
    )

    assert collect_leaks_by_id(leaks_df) == {
        n: [(n, 7, 1.0)] if n < 6 else [] for n in range(12)
    }


def test_recall_is_high_at_similarity_threshold(spark):
    rng = Random(1)
    items = [random_words(rng, 29) for _ in range(300)]
    docs = [
        random_words(rng, 5) + item[:14] + ["changed"] + item[15:] + ["end"]
        for item in items
    ]
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))

    leaks_df = with_leaks(make_docs(spark, enumerate(map(" ".join, docs))), benchmark)

    assert sum(
        leaks == [(doc_id, 5, 0.8)]
        for doc_id, leaks in collect_leaks_by_id(leaks_df).items()
    ) >= 0.95 * len(items)


def test_preamble_shared_by_all_items_is_not_flagged(spark):
    rng = Random(2)
    preamble = " ".join(random_words(rng, 60))
    items = [f"{preamble} {' '.join(random_words(rng, 10))}" for _ in range(64)]
    leaks_df = with_leaks(
        make_docs(spark, enumerate([preamble, items[7]])),
        make_benchmark(spark, enumerate(items)),
    )
    assert collect_leaks_by_id(leaks_df) == {0: [], 1: [(7, 0, 1.0)]}


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    item = "one two three four five six"
    docs = make_docs(
        spark, [(1, item), (1, "clean"), (2, "clean"), (2, "clean"), (None, None)]
    )
    benchmark = make_benchmark(spark, [(1, item)])

    clean_df = drop_contaminated(docs, benchmark)

    assert rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
    ]
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_clashing_columns_preserved(clean_df)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 5
    assert drop_contaminated(make_docs(spark, []), benchmark).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.lower()
        for (text,) in rows(read_corpus(spark, sample_dir, "benchmark"), "text")
    ]
    docs = rows(read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    expected_ids = {
        doc_id for doc_id, text in docs if any(item in text.lower() for item in items)
    }

    flagged_ids = {
        doc_id
        for doc_id, hit in rows(
            benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        if hit
    }

    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )
