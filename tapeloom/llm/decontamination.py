"""Benchmark decontamination: detect benchmark items in documents to keep test data out of training.

A sliding window with the length of an item moves over each text. The window's SimHash is looked up
among the items of that length, and each candidate within a Hamming radius is then verified exactly.
Windows that share too few shingles with those items to pass verification are pruned before
fingerprinting. The index is shipped to the executors, so documents are read once and never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tapeloom.llm.arrays import (
    SortedKeyIndex,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from tapeloom.llm.frames import checkpoint_step
from tapeloom.llm.hamming import HammingIndex, compute_simhashes
from tapeloom.llm.words import HashLists, chunk_slices, shingles, hash_normalized_words
from tapeloom.operators.frames import make_unique_column_name

LEAKS_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"

_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)
_RARE_INVERSE_FREQUENCY = 1024
_SPANS_PER_BATCH = 512


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds that determine when a window counts as a leak of a benchmark item.

    Text is compared ignoring case and punctuation, using shingles of ``shingle_words`` words, or the
    item's length if it is shorter. Shingles are weighted by inverse item frequency. Similarity is the
    weight shared by the window and the item, divided by the larger of their total weights. A verbatim
    leak is always within the Hamming ``radius``; with the defaults, so are 97% of the windows that
    barely reach ``min_similarity``.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    output_col: str = "leaks",
    index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each row's text.

    Each entry holds the item ID and the zero-based word offset and similarity of the best-matching
    window. Ties go to the earliest window. Each row is evaluated independently on its full text; null
    or empty text has no leaks. An item without words matches nothing, and an item shorter than a
    shingle matches every text that contains it in full. Duplicate items count once. Either DataFrame
    may be empty; other columns pass through.

    Each index holds about ``index_bytes`` of items. A larger benchmark is split into shards and takes
    one pass over the documents per shard, with the same result.
    """
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    n_items, n_bytes = items.agg(count("*"), F.sum(octet_length("text") + 8)).first()
    weights = _ShingleWeights(
        n_items, _find_common_shingles(items, n_items, config.shingle_words)
    )
    n_shards = 1 + (n_bytes or 0) // index_bytes

    def find_shard_leaks(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        return _leaks(_build_item_indexes(shard_items.toArrow(), weights, config))

    temp_col = make_unique_column_name(docs, "leaks")
    docs = docs.withColumn(temp_col, find_shard_leaks(0))
    for shard in range(1, n_shards):
        docs = checkpoint_step(docs).withColumn(
            temp_col, concat(temp_col, find_shard_leaks(shard))
        )
    return docs.withColumn(output_col, sort_array(temp_col)).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = make_unique_column_name(docs, "found")
    return (
        with_leaks(docs, benchmark, config, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _find_common_shingles(items: DataFrame, n_items: int, width: int) -> pa.Table:
    """Collect the shingles that occur in more than 1 in 1,024 items, with their item counts.

    The result has at most 1,024 times as many shingles as an average item.
    """

    @arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(hash_normalized_words(texts), width)
        return to_list_array(hashes.view(np.int64), offsets)

    grouped = items.select(
        explode(array_distinct(extract_shingles("text"))).alias("shingle")
    ).groupBy("shingle")
    return (
        grouped.count()
        .filter(col("count") > max(1, n_items // _RARE_INVERSE_FREQUENCY))
        .toArrow()
    )


def _build_item_indexes(
    items: pa.Table, weights: _ShingleWeights, config: LeakDetectionConfig
) -> list[_ItemIndex]:
    """Build one index per shingle width: the configured width, plus the length of each shorter item."""
    n_words = np.diff(hash_normalized_words(items["text"].combine_chunks()).bounds)
    widths = np.minimum(n_words, config.shingle_words)
    return [
        _ItemIndex(
            items.filter(widths == width), weights, replace(config, shingle_words=width)
        )
        for width in {*widths.tolist(), config.shingle_words} - {0}
    ]


def _leaks(indexes: list[_ItemIndex]) -> Column:
    def search_indexes(texts: pa.Array) -> Iterator[list[tuple]]:
        words = hash_normalized_words(texts)
        return (
            sum(matches, [])
            for matches in zip(*(index.search(words) for index in indexes), strict=True)
        )

    @arrow_udf(LEAKS_SCHEMA)
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for chunk in chunk_slices(texts)
                for leaks in search_indexes(texts[chunk])
            ],
            _LEAKS_ARROW_TYPE,
        )

    return find_leaks("text")


class _ShingleWeights:
    """IDF weights over benchmark items, as small integers. Rare and unseen shingles get the maximum weight."""

    def __init__(self, n_items: int, common_shingles: pa.Table):
        hashes = common_shingles["shingle"].to_numpy().view(np.uint64)
        inverse_freq = n_items / np.append(
            common_shingles["count"].to_numpy()[np.argsort(hashes)], 1
        )
        self._common = SortedKeyIndex(np.sort(hashes))
        self._weights = 1 + np.log2(
            np.clip(inverse_freq, 1, _RARE_INVERSE_FREQUENCY)
        ).round().astype(np.int8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self._weights[self._common.find(hashes)]


class _ItemIndex:
    """Search index over benchmark items: their shingles, and their fingerprints grouped by item length."""

    def __init__(
        self, items: pa.Table, weights: _ShingleWeights, config: LeakDetectionConfig
    ):
        self._ids = items["item_id"].to_pylist()
        self._weights = weights
        self._rules = config
        self._hamming = HammingIndex(config.radius)
        self._items = hashes, offsets = shingles(
            hash_normalized_words(items["text"].combine_chunks()), config.shingle_words
        )
        item_weights = weights.of(hashes)
        lengths = np.diff(offsets)

        self._by_length = {}
        for length in set(lengths.tolist()) - {0}:
            item_indices = np.flatnonzero(lengths == length)
            spans = zip(
                _iter_span_batches(offsets[item_indices]),
                _iter_span_batches(offsets[item_indices + 1]),
                strict=True,
            )
            fingerprints = np.concatenate(
                [compute_simhashes(hashes, item_weights, *batch) for batch in spans]
            )
            self._by_length[length] = (
                item_indices,
                fingerprints,
                self._hamming.index(fingerprints),
            )

        # Inverted index from each distinct shingle to the lengths of the items that contain it.
        item_lengths = np.repeat(lengths, lengths)
        order = np.lexsort((item_lengths, hashes))
        order = order[run_start_mask(hashes[order], item_lengths[order])]
        self._uses = item_lengths[order]
        self._use_bounds = run_offsets(hashes[order])
        self._known = SortedKeyIndex(hashes[order][self._use_bounds[:-1]])

    def search(self, words: HashLists) -> list[list[tuple]]:
        """Return the leaks in each text as ``(item_id, first_word, similarity)`` tuples."""
        doc_shingles = shingles(words, self._rules.shingle_words)
        weights = self._weights.of(doc_shingles.values)
        best_matches: list[dict[int, tuple[float, int]]] = [
            {} for _ in words.bounds[1:]
        ]
        for row, start, end, item in self._candidates(doc_shingles, weights):
            current_best = best_matches[row].get(item, (0.0, 0))
            if current_best[0] < 1:
                similarity = self._similarity(doc_shingles.values[start:end], item)
                if similarity >= self._rules.min_similarity:
                    best_matches[row][item] = max(
                        current_best,
                        (similarity, int(doc_shingles.bounds[row] - start)),
                    )
        return [
            [
                (self._ids[item], -neg_offset, score)
                for item, (score, neg_offset) in row.items()
            ]
            for row in best_matches
        ]

    def _candidates(
        self, doc_shingles: HashLists, weights: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, start, end, item)`` for each window and item with fingerprints within the Hamming radius."""
        cum_weights = lengths_to_offsets(weights)
        for length, hits in self._hits_by_length(doc_shingles.values):
            item_indices, fingerprints, index = self._by_length[length]
            for batch in _iter_span_batches(
                self._windows(length, hits, doc_shingles.bounds, cum_weights)
            ):
                window, item = self._hamming.near(
                    compute_simhashes(doc_shingles.values, weights, *batch.T[1:]),
                    fingerprints,
                    index,
                )
                yield from np.column_stack((batch[window], item_indices[item])).tolist()

    def _hits_by_length(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item length with the positions of the shingles that occur in an item of that length."""
        key_indices = self._known.find(hashes)
        hits = np.flatnonzero(key_indices >= 0)
        posting_starts = self._use_bounds[key_indices[hits]]
        n_postings = self._use_bounds[key_indices[hits] + 1] - posting_starts
        lengths = self._uses[concat_ranges(posting_starts, n_postings)]
        hits = np.repeat(hits, n_postings)
        order = np.argsort(lengths, kind="stable")
        for start, end in pairwise(run_offsets(lengths[order])):
            yield int(lengths[order[start]]), hits[order[start:end]]

    def _windows(
        self,
        length: int,
        hits: np.ndarray,
        offsets: np.ndarray,
        cum_weights: np.ndarray,
    ) -> np.ndarray:
        """Return ``(row, start, end)`` for the windows with enough hit weight to reach ``min_similarity``.

        A text shorter than ``length`` is treated as a single window.
        """
        first_starts = np.maximum(hits - length + 1, np.append(0, hits[:-1] + 1))
        starts = concat_ranges(first_starts, hits - first_starts + 1)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(starts + length, offsets[rows + 1])
        cum_hit_weights = lengths_to_offsets(cum_weights[hits + 1] - cum_weights[hits])
        hit_weight = (
            cum_hit_weights[np.searchsorted(hits, ends)]
            - cum_hit_weights[np.searchsorted(hits, starts)]
        )
        is_window = (ends - starts == length) | (starts == offsets[rows])
        is_candidate = (
            hit_weight / (cum_weights[ends] - cum_weights[starts])
            >= self._rules.min_similarity
        )
        return np.column_stack((rows, starts, ends))[is_window & is_candidate]

    def _similarity(self, window: np.ndarray, item: int) -> float:
        item_shingles = self._items.values[
            self._items.bounds[item] : self._items.bounds[item + 1]
        ]
        shared = np.fromiter(
            (Counter(window.tolist()) & Counter(item_shingles.tolist())).elements(),
            np.uint64,
        )
        shared_weight, *totals = (
            int(self._weights.of(hashes).sum())
            for hashes in (shared, window, item_shingles)
        )
        return shared_weight / max(totals)


def _iter_span_batches(spans: np.ndarray) -> Iterator[np.ndarray]:
    return (
        spans[start : start + _SPANS_PER_BATCH]
        for start in range(0, len(spans), _SPANS_PER_BATCH)
    )
