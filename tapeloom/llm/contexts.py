"""Match seeds to the earlier documents that contain them, without generating all pairs.

A seed's first occurrence is a poor source candidate for a passage made of common phrases. Each seed is
therefore given a context: the more frequent seeds around it. Seeds that two texts share at one location all
lie in the context of the rarest one, and a frequent line has few distinct contexts because few seeds are
more frequent.

Identical contexts are deduplicated to their first occurrence, which is compared with the earlier contexts of
its seed. A candidate is pruned only if another shares all the same seeds and aligns at least as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct

from tapeloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    deserialize_record_lists,
    from_list_array,
    group_indices,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    serialize_record_lists,
    to_list_array,
    to_records,
)
from tapeloom.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    append_deferred_records,
    hash_to_bucket,
    route_deferred_records,
    pack_records,
    unpack_records,
)
from tapeloom.llm.frames import checkpoint_step
from tapeloom.llm.matches import MATCH_DTYPE, pack_matches
from tapeloom.operators.sieve import BloomFilter, split_by_bloom_filters
from tapeloom.sizing import get_shuffle_partitions

_POSITION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("open", "?")]
)
_COUNTED_SEED_DTYPE = np.dtype(
    _POSITION_DTYPE.descr
    + [(name, "<i8") for name in ("key", "count", "places", "next_places")]
)

MARKED_SEED_DTYPE = np.dtype(
    [("key", "<i8"), *_POSITION_DTYPE.descr, ("near_open", "?"), ("scattered", "?")]
)
SEED_COUNTS_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, key bigint, first_id bigint, last_id bigint, count bigint, places bigint, next_places bigint"

_ROWS_PER_BATCH = 8192
_SELECTIONS_PER_BATCH = 2**19
_MISSING_ID = np.iinfo(np.int64).min
_CONTEXT_SCHEMA = "key bigint, kind bigint, doc_id bigint, starts array<int>, open boolean, leads boolean, context binary"
# One entry of a serialized context. Contexts are only compared within a seed, so 32 bits of the key suffice.
_ENTRY_DTYPE = np.dtype(
    [("key", "<i4"), ("offset", "<i4"), ("length", "<i4"), ("open", "?")]
)
# A run of words shared by two contexts, with its offset in each.
_RUN_DTYPE = np.dtype([("offset", "<i4"), ("source_offset", "<i4"), ("length", "<i4")])


def tally(seeds: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Compute the frequency and a hash of all positions for each seed in a bucket that a later document looks up.

    Results are packed by document. Seeds ``scattered`` across buckets become deferred records with partial aggregates.
    """
    order, bounds = group_indices(seeds["key"])
    seeds = seeds.take(order)
    group_starts = bounds[:-1]
    group_ids = parent_indices(bounds)
    totals = {"count": np.diff(bounds)}
    for shift, name in enumerate(("places", "next_places")):
        hashes = _hash_positions(
            seeds["doc_id"], seeds["variant"], seeds["start"] + shift
        )
        totals[name] = np.bitwise_xor.reduceat(hashes, group_starts)
    first_ids = np.minimum.reduceat(seeds["doc_id"], group_starts)
    last_ids = np.maximum.reduceat(
        np.where(seeds["near_open"], seeds["doc_id"], _MISSING_ID), group_starts
    )
    is_scattered = np.logical_or.reduceat(seeds["scattered"], group_starts)

    complete = np.flatnonzero((~is_scattered & (first_ids < last_ids))[group_ids])
    counted = to_records(
        _COUNTED_SEED_DTYPE,
        seeds.take(complete),
        **{name: column[group_ids[complete]] for name, column in totals.items()},
    )
    serialized = serialize_record_lists(
        to_records(_POSITION_DTYPE, seeds.compress(is_scattered[group_ids])),
        lengths_to_offsets(totals["count"][is_scattered]),
    )
    partial_aggs = {
        "key": seeds["key"][group_starts],
        "first_id": first_ids,
        "last_id": last_ids,
        **totals,
    }
    deferred = {"records": serialized} | {
        name: column[is_scattered] for name, column in partial_aggs.items()
    }
    return append_deferred_records(_bucket_by_document(counted, n_buckets), deferred)


def find_context_matches(
    seeds: DataFrame,
    seed_words: int,
    radius: int,
    max_drift: int,
    min_span: int,
    n_buckets: int,
) -> DataFrame:
    """Find matches between documents and earlier ones, and return them as packed records.

    ``seeds`` is the output of ``tally``: each seed is a ``key`` at position ``start`` in the text identified by
    ``doc_id`` and ``variant``. Matches are searched for ``open`` seeds, using ``near_open`` seeds as context.
    A context extends ``radius`` words in each direction, and its seeds may be shifted by up to ``max_drift``
    words in the source. The seeds shared by two contexts must span at least ``min_span`` words.
    """
    contexts_df = checkpoint_step(
        _build_contexts(
            _finalize_seed_counts(seeds, n_buckets), seed_words, radius, min_span
        )
    )
    leaders_df, duplicates_df = (
        contexts_df.filter(col("leads") == is_leader).drop("leads")
        for is_leader in (True, False)
    )
    candidate_leaders_df, _ = split_by_bloom_filters(
        leaders_df, BloomFilter(duplicates_df, ["kind"])
    )
    position = struct(
        col("doc_id").alias("source_id"), col("starts")[0].alias("source_start")
    )
    first_seen_df = checkpoint_step(
        candidate_leaders_df.groupBy("kind")
        .agg(F.min(position).alias("first"))
        .select("kind", "first.*")
    )

    def match_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch["source_id"].to_numpy(), batch["source_start"].to_numpy()
            yield pack_matches(_identical_context_matches(batch, *sources), n_buckets)

    def match_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_matches(matches, n_buckets)
            for matches in _matches_by_seed(batches, max_drift, min_span)
        )

    leader_matches_df = (
        leaders_df.repartition(get_shuffle_partitions(seeds.sparkSession), "key")
        .sortWithinPartitions("key", "doc_id", "starts", "context")
        .mapInArrow(match_leaders, PACKED_RECORDS_SCHEMA)
    )
    return leader_matches_df.union(
        duplicates_df.join(first_seen_df, "kind").mapInArrow(
            match_duplicates, PACKED_RECORDS_SCHEMA
        )
    )


def _hash_positions(
    doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    local_positions = variants.astype(np.uint64) << 32 | starts.astype(np.uint64)
    return mix64(
        mix64(doc_ids.astype(np.uint64) + GOLDEN_GAMMA) + local_positions
    ).view(np.int64)


def _bucket_by_document(seeds: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    return pack_records(
        seeds, hash_to_bucket(mix64(seeds["doc_id"].astype(np.uint64)), n_buckets)
    )


def _finalize_seed_counts(seeds: DataFrame, n_buckets: int) -> DataFrame:
    """Merge the partial aggregates from ``tally`` for scattered seeds, and return all seeds as packed records."""
    deferred_df = seeds.filter(col("bucket").isNull())
    totals_df = deferred_df.groupBy("key").agg(
        (F.min("first_id") < F.max("last_id")).alias("wanted"),
        F.sum("count").alias("count"),
        *(bit_xor(name).alias(name) for name in ("places", "next_places")),
    )
    counted_df = deferred_df.select("key", "records").join(
        checkpoint_step(totals_df.filter("wanted")), "key"
    )
    packed_df = route_deferred_records(
        counted_df,
        _POSITION_DTYPE,
        _COUNTED_SEED_DTYPE,
        partial(_bucket_by_document, n_buckets=n_buckets),
    )
    return packed_df.union(
        seeds.filter(col("bucket").isNotNull()).select(*packed_df.columns)
    )


def _build_contexts(
    packed_df: DataFrame, seed_words: int, radius: int, min_span: int
) -> DataFrame:
    """Build each seed's context, including the seed itself. Seeds that always occur consecutively are merged.

    Each row lists the ascending ``starts`` at which a seed occurs in a text with the same context. ``kind`` is a
    hash of the context's seeds and their offsets, and ``open`` is true if any of those seeds is open. ``leads`` is
    true if no earlier document in the bucket has the same ``kind``. Only these leaders are compared, so heavily
    duplicated text doesn't skew a single task.
    """

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = unpack_records(pa.Table.from_batches(batches), _COUNTED_SEED_DTYPE)
        order = np.lexsort([seeds[name] for name in ("start", "variant", "doc_id")])
        (
            doc_ids,
            variants,
            starts,
            is_open,
            keys,
            counts,
            position_hashes,
            next_position_hashes,
        ) = (seeds[name][order] for name in _COUNTED_SEED_DTYPE.names)
        text_ids = np.cumsum(run_start_mask(doc_ids, variants))
        first_id_by_hash: dict[int, int] = {}
        heads = np.flatnonzero(
            run_start_mask(text_ids)
            | (position_hashes != np.roll(next_position_hashes, 1))
        )
        lengths = (np.diff(heads, append=len(text_ids)) + seed_words - 1).astype(
            np.int32
        )
        is_open = np.logical_or.reduceat(is_open, heads)
        text_ids = text_ids[heads]
        doc_ids = doc_ids[heads]
        keys = keys[heads]
        starts = starts[heads]
        counts = counts[heads]
        ranks = np.argsort(np.lexsort((keys, counts)))
        # Put the text ID in the upper 32 bits so that range searches never cross into another text.
        global_starts = text_ids << 32 | starts
        global_ends = global_starts + lengths
        all_entries = to_records(
            _ENTRY_DTYPE,
            {"key": keys >> 32, "offset": starts, "length": lengths, "open": is_open},
        )
        for batch_start in range(0, len(heads), _ROWS_PER_BATCH):
            anchors = np.arange(
                batch_start, min(batch_start + _ROWS_PER_BATCH, len(heads))
            )
            first_neighbors = np.searchsorted(
                global_ends, global_starts[anchors] - radius
            )
            n_neighbors = (
                np.searchsorted(global_starts, global_ends[anchors] + radius, "right")
                - first_neighbors
            )
            neighbors = concat_ranges(first_neighbors, n_neighbors)
            more_frequent = np.flatnonzero(
                ranks[neighbors] >= np.repeat(ranks[anchors], n_neighbors)
            )
            neighbors = neighbors[more_frequent]
            bounds = np.searchsorted(more_frequent, lengths_to_offsets(n_neighbors))
            offsets = starts[neighbors] - np.repeat(starts[anchors], np.diff(bounds))
            neighbor_open = is_open[neighbors]
            entry_hashes = mix64(
                keys[neighbors].view(np.uint64)
                + offsets.astype(np.uint64) * GOLDEN_GAMMA
            )
            context_hashes = np.add.reduceat(entry_hashes, bounds[:-1])
            # Repetitive text produces the same context many times; deduplicate to one row listing all its positions.
            dedup_keys = np.add.reduceat(
                mix64(entry_hashes + neighbor_open), bounds[:-1]
            )
            eligible = np.flatnonzero(
                global_ends[neighbors[bounds[1:] - 1]]
                - global_starts[neighbors[bounds[:-1]]]
                >= min_span
            )
            eligible = eligible[
                np.lexsort((dedup_keys[eligible], text_ids[anchors[eligible]]))
            ]
            group_bounds = run_offsets(
                text_ids[anchors[eligible]], dedup_keys[eligible]
            )
            distinct = eligible[group_bounds[:-1]]
            context_hashes = context_hashes[distinct].view(np.int64)
            context_doc_ids = doc_ids[anchors[distinct]]
            is_leader = context_doc_ids == np.fromiter(
                map(
                    first_id_by_hash.setdefault,
                    context_hashes.tolist(),
                    context_doc_ids.tolist(),
                ),
                np.int64,
            )
            any_open = np.logical_or.reduceat(neighbor_open, bounds[:-1])[distinct]
            sizes = np.diff(bounds)[distinct]
            entry_indices = concat_ranges(bounds[distinct], sizes)
            entries = all_entries.take(neighbors[entry_indices])
            entries["offset"] = offsets[entry_indices]
            yield pa.record_batch(
                {
                    "key": keys[anchors[distinct]],
                    "kind": context_hashes,
                    "doc_id": context_doc_ids,
                    "starts": to_list_array(starts[anchors[eligible]], group_bounds),
                    "open": any_open,
                    "leads": is_leader,
                    "context": serialize_record_lists(
                        entries, lengths_to_offsets(sizes)
                    ),
                }
            ).filter(is_leader | any_open)

    by_bucket = packed_df.repartition(
        get_shuffle_partitions(packed_df.sparkSession), "bucket"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(process_bucket, _CONTEXT_SCHEMA)


def _find_shared_runs(
    entries: np.ndarray, source_offsets: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs shared by context pairs and each run's pair ID, merging overlapping seeds on one diagonal."""
    offsets = entries["offset"]
    ends = entries["offset"] + entries["length"]
    heads = np.flatnonzero(
        run_start_mask(pair_ids, source_offsets - offsets)
        | (offsets > np.roll(ends, 1))
    )
    columns = {"offset": offsets[heads], "source_offset": source_offsets[heads]}
    return (
        to_records(
            _RUN_DTYPE, columns, length=ends[np.roll(heads, -1) - 1] - offsets[heads]
        ),
        pair_ids[heads],
    )


def _expand_runs_to_matches(
    contexts: pa.RecordBatch,
    rows: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
    runs: np.ndarray,
    pair_ids: np.ndarray,
) -> np.ndarray:
    """Expand each run to a match at each of its context's ``starts``. ``pair_ids`` maps runs to rows and sources."""
    starts, bounds = from_list_array(contexts["starts"])
    n_starts = np.diff(bounds)[rows[pair_ids]]
    starts = starts.to_numpy()[concat_ranges(bounds[rows[pair_ids]], n_starts)]
    runs = np.repeat(runs, n_starts)
    pair_ids = np.repeat(pair_ids, n_starts)
    ids = {
        "doc_id": contexts["doc_id"].to_numpy()[rows[pair_ids]],
        "source_id": source_ids[pair_ids],
    }
    positions = {
        "start": starts + runs["offset"],
        "source_start": source_starts[pair_ids] + runs["source_offset"],
    }
    return to_records(MATCH_DTYPE, runs, **ids, **positions)


def _first_positions(
    contexts: pa.RecordBatch, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``doc_id`` and the first element of ``starts`` for each of the given rows."""
    starts, bounds = from_list_array(contexts["starts"])
    return contexts["doc_id"].to_numpy()[rows], starts.to_numpy()[bounds[rows]]


def _identical_context_matches(
    contexts: pa.RecordBatch, source_ids: np.ndarray, source_starts: np.ndarray
) -> np.ndarray:
    """Return the matches between each context and an identical context at the given source position."""
    entries, bounds = deserialize_record_lists(contexts["context"], _ENTRY_DTYPE)
    runs, pair_ids = _find_shared_runs(
        entries, entries["offset"], parent_indices(bounds)
    )
    return _expand_runs_to_matches(
        contexts, np.arange(len(contexts)), source_ids, source_starts, runs, pair_ids
    )


def _matches_by_seed(
    batches: Iterator[pa.RecordBatch], max_drift: int, min_span: int
) -> Iterator[np.ndarray]:
    """Yield matches for contexts sorted by seed and ``doc_id``, deduplicating each ``kind`` to its first document."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        contexts = pa.concat_batches([*pending, batch])
        order, bounds = group_indices(contexts["kind"].to_numpy())
        doc_ids = contexts["doc_id"].to_numpy()
        first_rows = np.empty(len(contexts), np.int64)
        first_rows[order] = order[bounds[parent_indices(bounds)]]
        is_duplicate = doc_ids > doc_ids[first_rows]
        open_duplicates = np.flatnonzero(
            is_duplicate & contexts["open"].to_numpy(zero_copy_only=False)
        )
        yield _identical_context_matches(
            contexts.take(open_duplicates),
            *_first_positions(contexts, first_rows[open_duplicates]),
        )
        contexts = contexts.filter(~is_duplicate)
        last_seed_start = run_offsets(contexts["key"].to_numpy())[-2]
        pending = [contexts[last_seed_start:]]
        if last_seed_start:
            yield from _find_best_matches(
                contexts[:last_seed_start], max_drift, min_span
            )
    for contexts in pending:
        yield from _find_best_matches(contexts, max_drift, min_span)


def _find_best_matches(
    contexts: pa.RecordBatch, max_drift: int, min_span: int
) -> Iterator[np.ndarray]:
    """Yield the best matches among each seed's contexts, which must be sorted by ``doc_id``.

    A feature is a (seed, offset) pair. The contexts of a seed that contain a feature are stored as an integer bitset.
    """
    keys = contexts["key"].to_numpy()
    doc_ids = contexts["doc_id"].to_numpy()
    entries, bounds = deserialize_record_lists(contexts["context"], _ENTRY_DTYPE)
    rows = parent_indices(bounds)
    seed_heads, doc_heads = (
        group_bounds[parent_indices(group_bounds)]
        for group_bounds in (run_offsets(keys), run_offsets(keys, doc_ids))
    )
    entry_keys = seed_heads[rows] << 32 | entries["key"].view(np.uint32)
    order, feature_bounds = group_indices(
        mix64(mix64(entry_keys.view(np.uint64)) + entries["offset"].astype(np.uint64))
    )
    feature_ids = np.empty(len(entries), np.int64)
    first_entries = order[feature_bounds[:-1]]
    feature_ids[order] = parent_indices(feature_bounds)
    neighbors, neighbor_bounds = _find_nearby_features(
        entry_keys[first_entries], entries["offset"][first_entries], max_drift
    )

    # Keep entries that also occur in an earlier document, and contexts where those span min_span and one is open.
    earliest_rows = np.minimum.reduceat(
        rows[first_entries][neighbors], neighbor_bounds[:-1]
    )
    is_open = contexts["open"].to_numpy(zero_copy_only=False)
    seen = np.flatnonzero(earliest_rows[feature_ids] < (doc_heads * is_open)[rows])
    seen_bounds = run_offsets(rows[seen])
    is_eligible = np.logical_or.reduceat(entries["open"][seen], seen_bounds[:-1])
    is_eligible &= _spans(entries.take(seen), seen_bounds) >= min_span
    seen = seen[np.repeat(is_eligible, np.diff(seen_bounds))]
    seen_bounds = run_offsets(rows[seen])
    query_rows = rows[seen[seen_bounds[:-1]]]
    query_entries = entries.take(seen)

    query_features = np.flatnonzero(np.bincount(feature_ids[seen]))
    n_neighbors = np.diff(neighbor_bounds)[query_features]
    neighbors = neighbors[concat_ranges(neighbor_bounds[query_features], n_neighbors)]
    bitsets = _build_bitsets(
        (rows - seed_heads[rows])[order],
        feature_bounds,
        np.flatnonzero(np.bincount(neighbors)),
    )
    postings = [(bitsets[feature], feature) for feature in neighbors.tolist()]
    choices = np.empty(len(first_entries), object)
    union_bitsets = np.empty(len(first_entries), object)
    for feature, (start, end) in zip(
        query_features.tolist(), pairwise(lengths_to_offsets(n_neighbors).tolist())
    ):
        choices[feature] = feature_postings = postings[start:end]
        union_bitsets[feature] = reduce(or_, [bitset for bitset, _ in feature_postings])
    choices = choices[feature_ids[seen]].tolist()
    union_bitsets = union_bitsets[feature_ids[seen[query_entries["open"]]]].tolist()

    def build_matches(
        pairs: list[tuple[int, int]], selections: list[int]
    ) -> np.ndarray:
        (query_indices, candidate_indices), selected = np.array(pairs).T, np.array(
            selections
        )
        sizes = np.diff(seen_bounds)[query_indices]
        source_rows = seed_heads[query_rows[query_indices]] + candidate_indices
        hits = np.flatnonzero(selected >= 0)
        shared_entries = query_entries.take(
            concat_ranges(seen_bounds[query_indices], sizes)[hits]
        )
        runs, pair_ids = _find_shared_runs(
            shared_entries,
            entries["offset"][first_entries][selected[hits]],
            parent_indices(lengths_to_offsets(sizes))[hits],
        )
        meets_min_span = (_spans(runs, run_offsets(pair_ids)) >= min_span)[pair_ids]
        return _expand_runs_to_matches(
            contexts,
            query_rows[query_indices],
            *_first_positions(contexts, source_rows),
            runs.compress(meets_min_span),
            pair_ids[meets_min_span],
        )

    pairs, selections = [], []
    entry_bounds = seen_bounds.tolist()
    open_bounds = lengths_to_offsets(query_entries["open"])[seen_bounds].tolist()
    for i, n_earlier in enumerate((doc_heads - seed_heads)[query_rows].tolist()):
        candidates = reduce(or_, union_bitsets[open_bounds[i] : open_bounds[i + 1]]) & (
            (1 << n_earlier) - 1
        )
        for candidate, selected in _pareto_optimal_candidates(
            candidates, choices[entry_bounds[i] : entry_bounds[i + 1]]
        ):
            pairs.append((i, candidate))
            selections += selected
        if len(selections) >= _SELECTIONS_PER_BATCH or i == len(query_rows) - 1:
            yield build_matches(pairs, selections)
            pairs, selections = [], []


def _spans(entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the number of words from the start of each list's first entry to the end of its last."""
    first_entries = entries.take(bounds[:-1])
    last_entries = entries.take(bounds[1:] - 1)
    return last_entries["offset"] + last_entries["length"] - first_entries["offset"]


def _find_nearby_features(
    keys: np.ndarray, offsets: np.ndarray, max_drift: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each feature, list the features with the same key and an offset within ``max_drift``, nearest first."""
    positions = (np.unique(keys, return_inverse=True)[1] << 33) + offsets
    order = np.argsort(positions)
    first_neighbors = np.searchsorted(positions[order], positions - max_drift)
    sizes = (
        np.searchsorted(positions[order], positions + max_drift, "right")
        - first_neighbors
    )
    neighbors = order[concat_ranges(first_neighbors, sizes)]
    anchors = parent_indices(lengths_to_offsets(sizes))
    drifts = np.abs(positions[neighbors] - positions[anchors])
    return neighbors[
        np.argsort(anchors * (max_drift + 1) + drifts, kind="stable")
    ], lengths_to_offsets(sizes)


def _build_bitsets(
    members: np.ndarray, bounds: np.ndarray, list_indices: np.ndarray
) -> dict[int, int]:
    """Encode the lists at ``list_indices`` as integer bitsets. Each list's members must be ascending."""
    sizes = np.diff(bounds)[list_indices]
    byte_offsets = lengths_to_offsets(members[bounds[list_indices + 1] - 1] // 8 + 1)
    members = members[concat_ranges(bounds[list_indices], sizes)]
    data = np.zeros(byte_offsets[-1], np.uint8)
    np.add.at(
        data,
        np.repeat(byte_offsets[:-1], sizes) + (members >> 3),
        (1 << (members & 7)).astype(np.uint8),
    )
    view = memoryview(data)
    bitsets = (
        int.from_bytes(view[start:end], "little")
        for start, end in pairwise(byte_offsets.tolist())
    )
    return dict(zip(list_indices.tolist(), bitsets))


def _pareto_optimal_candidates(
    candidates: int, choices: list[list[tuple[int, int]]]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the candidates that no other matches as well on every entry and better on one. Ties go to the lowest index.

    ``choices`` lists each entry's ``(bitset, feature)`` options, best first. Each candidate is yielded with the
    feature it matched for each entry, or -1 if none.
    """
    while candidates:
        best, non_dominated, selected = candidates, 0, []
        for options in choices:
            for bitset, feature in options:
                if intersection := best & bitset:
                    best = intersection
                    selected.append(feature)
                    break
                non_dominated |= bitset
            else:
                selected.append(-1)
        yield (best & -best).bit_length() - 1, selected
        candidates &= non_dominated
