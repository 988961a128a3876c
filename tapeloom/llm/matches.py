"""Shuffle matches by document pair as packed records, and chain the matches of each pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    group_indices,
    mix64,
    parent_indices,
    run_offsets,
    to_list_array,
)
from tapeloom.llm.chaining import (
    MAX_ALIGNMENT_WORDS,
    Match,
    build_chains,
    drop_covered_matches,
)
from tapeloom.llm.exchange import hash_to_bucket, pack_records, unpack_records

MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        *((name, "<i4") for name in Match._fields),
    ]
)

_CHAIN_SCHEMA = "doc_id bigint, source_id bigint, chain array<struct<start: int, source_start: int, length: int>>"


def pack_matches(matches: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack the matches whose source is an earlier document, bucketed by document pair."""
    matches = matches.compress(matches["source_id"] < matches["doc_id"])
    return pack_records(matches, hash_to_bucket(_hash_pairs(matches), n_buckets))


def chain_matches(
    packed_matches: DataFrame, min_words: int, min_span: int
) -> DataFrame:
    """Return each document pair's chains spanning at least ``min_span`` words, for passages of at least ``min_words``."""

    def chain_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, MATCH_DTYPE)
        order, record_offsets = group_indices(_hash_pairs(records))
        pair_ids, merged = _merge_overlapping(
            parent_indices(record_offsets), records.take(order)
        )
        pair_offsets = run_offsets(pair_ids)
        has_single_match = np.diff(pair_offsets) == 1
        # A chain can only span min_span words if one match does, or if two are within MAX_ALIGNMENT_WORDS of each other.
        is_long = merged[:, 2] >= min_span
        start_keys = pair_ids << 32 | merged[:, 0]
        is_near_next = np.append(
            np.sort(start_keys)[1:] - np.sort(start_keys + merged[:, 2])[:-1]
            <= MAX_ALIGNMENT_WORDS,
            False,
        )
        multi_match_pairs = np.flatnonzero(
            np.logical_or.reduceat(is_long | is_near_next, pair_offsets[:-1])
            & ~has_single_match
        )
        single_indices = np.flatnonzero(is_long & has_single_match[pair_ids])
        chain_pair_ids = pair_ids[single_indices].tolist()
        chain_lengths = [1] * len(single_indices)
        chained_matches = merged[single_indices].tolist()
        for pair_id in multi_match_pairs.tolist():
            matches = list(
                map(
                    Match._make,
                    merged[pair_offsets[pair_id] : pair_offsets[pair_id + 1]].tolist(),
                )
            )
            for chain in build_chains(drop_covered_matches(matches, min_words)):
                if chain[-1].end - chain[0].start >= min_span:
                    chain_pair_ids.append(pair_id)
                    chain_lengths.append(len(chain))
                    chained_matches += chain
        pair_records = records.take(order[record_offsets[chain_pair_ids]])
        match_structs = pa.StructArray.from_arrays(
            list(np.array(chained_matches, np.int32).reshape(-1, 3).T.copy()),
            Match._fields,
        )
        columns = {name: pair_records[name].copy() for name in ("doc_id", "source_id")}
        return pa.table(
            columns
            | {"chain": to_list_array(match_structs, lengths_to_offsets(chain_lengths))}
        )

    return packed_matches.groupBy("bucket").applyInArrow(chain_bucket, _CHAIN_SCHEMA)


def _hash_pairs(matches: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(matches["doc_id"].astype(np.uint64) + GOLDEN_GAMMA)
        + matches["source_id"].astype(np.uint64)
    )


def _merge_overlapping(
    pair_ids: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping matches into maximal ones, returning their pair ids and one row of ``Match`` fields each."""
    starts, source_starts, lengths = (
        matches[name].astype(np.int64) for name in Match._fields
    )
    diagonals = source_starts - starts
    order = np.argsort(diagonals << 32 | starts)
    order = order[group_indices(pair_ids[order])[0]]
    pair_ids, diagonals, starts, ends = (
        pair_ids[order],
        diagonals[order],
        starts[order],
        (starts + lengths)[order],
    )
    # Pack the diagonal's index into the upper 32 bits so that a single running maximum resets at each diagonal.
    is_new_diagonal = run_start_mask(pair_ids, diagonals)
    max_ends = np.maximum.accumulate(np.cumsum(is_new_diagonal) << 32 | ends) % 2**32
    first_indices = np.flatnonzero(is_new_diagonal | (starts > np.roll(max_ends, 1)))
    diagonals = diagonals[first_indices]
    starts = starts[first_indices]
    return pair_ids[first_indices], np.column_stack(
        (starts, starts + diagonals, max_ends[np.roll(first_indices, -1) - 1] - starts)
    )
