"""Tests for word and shingle hashing, and for the shuffle that finds duplicate keys."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tapeloom.llm.arrays import (
    SortedKeyIndex,
    deserialize_record_lists,
    group_indices,
    mix64,
    serialize_record_lists,
)
from tapeloom.llm.exchange import pack_records, process_duplicate_keys, unpack_records
from tapeloom.llm.words import (
    chunk_slices,
    shingles,
    hash_normalized_words,
    split_words,
)
from tests.llm.support import make_docs, words_of
from tests.support import rows

TEXTS = st.lists(
    st.none() | st.text("abAÉé \t\n\x0b\x1f\x00\xa0😀", max_size=40), max_size=6
)


def assert_hashes_match_equality(hashes, expected):
    """Assert that two tokens have the same hash if and only if they are equal."""
    assert np.diff(hashes.bounds).tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, hashes.values)))
        == len(set(all_tokens))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 3))
def test_word_and_shingle_hashes_match_only_for_equal_tokens(texts, width):
    words = split_words(pa.array(["left out", *texts])[1:])
    expected = [words_of(text) for text in texts]
    ngrams = [
        [tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, bool(doc)))]
        for doc in expected
    ]
    assert_hashes_match_equality(words, expected)
    assert_hashes_match_equality(shingles(words, width), ngrams)


def test_normalized_word_hashes_ignore_case_and_punctuation():
    hashes, bounds = hash_normalized_words(
        pa.array(["L’ÉTÉ — «Ñu»!!\xa0no.2", "l'été, ñu no 2"])
    )
    assert bounds.tolist() == [0, 5, 10]
    assert hashes[:5].tolist() == hashes[5:].tolist()


def test_chunk_slices_cover_all_texts_without_splitting_any():
    slices = list(
        chunk_slices(pa.array(["abc", None, "x" * 50, "", "abcdefgh", "a"]), 10)
    )
    assert (slices[0].start, slices[-1].stop, len(slices)) == (0, 6, 3)
    assert all(left.stop == right.start for left, right in pairwise(slices))


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_key_index_finds_only_indexed_keys(keys, probe_keys):
    keys = sorted(keys)
    positions = SortedKeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(
    st.lists(
        st.sampled_from([0, 1, 2**62, 2**63, 2**63 + 1]) | st.integers(0, 2**64 - 1)
    )
)
def test_group_indices_is_stable_and_separates_distinct_keys(keys):
    order, bounds = group_indices(np.array(keys, np.uint64))
    groups = [order[start:end].tolist() for start, end in pairwise(bounds)]
    assert sorted(groups) == sorted(
        [i for i, other in enumerate(keys) if other == key] for key in set(keys)
    )


def test_deserializing_sliced_record_lists_returns_only_sliced_records():
    records = np.array([(n, -n) for n in range(9)], [("key", "<u4"), ("doc_id", "<i8")])
    values, bounds = deserialize_record_lists(
        serialize_record_lists(records, np.array([0, 2, 2, 7, 9]))[1:3], records.dtype
    )
    assert (values.tolist(), bounds.tolist()) == (records[2:7].tolist(), [0, 0, 5])


def test_pack_and_unpack_records_round_trip():
    records = np.array([(n, -n) for n in range(9)], [("key", "<u4"), ("doc_id", "<i8")])
    packed = pa.Table.from_batches([pack_records(records, np.arange(9) % 2 * 300)])
    assert packed["bucket"].to_pylist() == [0, 300]
    assert (
        unpack_records(packed, records.dtype).tolist()
        == records[::2].tolist() + records[1::2].tolist()
    )


def test_process_duplicate_keys_finds_all_duplicates_and_distributes_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("tapeloom.llm.exchange._TEXT_BYTES_PER_PIECE", 100)
    record_dtype = np.dtype([("key", "<u8"), ("doc_id", "<i8")])
    texts = ["hot"] * 600 + [f"only{n}" for n in range(50)] + ["pair", "hot"]
    texts += [f"lone{n}" for n in range(50)] + ["pair"]

    def extract_records(ids, batch):
        keys = mix64(split_words(batch).values)
        return keys, np.array(list(zip(keys, ids)), record_dtype)

    def report_load(records):
        return pa.record_batch(
            {
                "doc_id": records["doc_id"].copy(),
                "load": np.full(len(records), len(records)),
            }
        )

    docs_df = make_docs(spark, enumerate(texts))
    actual = rows(
        process_duplicate_keys(
            docs_df,
            extract_records,
            record_dtype,
            16,
            report_load,
            "doc_id long, load long",
        )
    )

    assert {doc_id for doc_id, _ in actual} == {
        n for n, text in enumerate(texts) if Counter(texts)[text] > 1
    }
    assert max(load for _, load in actual) < 200
