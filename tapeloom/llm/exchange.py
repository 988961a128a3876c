"""Compact shuffle of one small record per word of a corpus, at a few bytes each.

One Spark row per record would cost several times the record's size, so records are packed into binary
blocks, one per input chunk and bucket. Most n-grams occur only once. ``process_duplicate_keys`` filters
those out, which leaves few enough for regular joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeloom.llm.arrays import (
    deserialize_record_lists,
    group_indices,
    mix64,
    concat_ranges,
    run_offsets,
    serialize_record_lists,
    to_records,
)
from tapeloom.llm.frames import total_text_bytes
from tapeloom.llm.words import rebatch_by_text_size, chunk_slices
from tapeloom.sizing import get_shuffle_partitions

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_TEXT_BYTES_PER_PIECE = 3 * 2**20
_RECORD_BYTES_PER_CHUNK = 3 * 2**20
_HOT_KEY_THRESHOLD = 2


def estimate_bucket_count(docs: DataFrame) -> int:
    """Return a bucket count that targets about a million words per bucket, with at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(docs.sparkSession),
        -(-total_text_bytes(docs) // _TEXT_BYTES_PER_BUCKET),
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign buckets by the upper 32 bits of each hash, leaving the lower 32 to distinguish keys within a bucket."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary block per bucket. Blocks are byte-transposed (all first bytes, then all
    second bytes, and so on) so that shuffle compression can exploit similarity between adjacent records.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order]
    offsets = run_offsets(sorted_buckets)
    data = records.view(np.uint8).reshape(-1, records.itemsize)
    size = records.itemsize
    byte_planes = np.empty(data.size, np.uint8)
    for start, end in pairwise(offsets.tolist()):
        byte_planes[start * size : end * size].reshape(size, -1)[:] = data.take(
            order[start:end], axis=0
        ).T
    return pa.record_batch(
        {
            "bucket": sorted_buckets[offsets[:-1]],
            "records": serialize_record_lists(byte_planes, offsets * size),
        }
    )


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack blocks produced by ``pack_records`` into a single record array."""
    byte_planes = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks["records"]
    ]
    records = np.empty(
        (sum(plane.shape[1] for plane in byte_planes), dtype.itemsize), np.uint8
    )
    return (
        np.concatenate([plane.T for plane in byte_planes], out=records)
        .view(dtype)
        .ravel()
    )


def process_duplicate_keys(
    docs: DataFrame,
    extract_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    n_buckets: int,
    reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``reduce_fn``, per bucket, to the records whose key occurs more than once.

    ``extract_fn`` takes non-null document IDs, texts and any ``extra_cols``, and returns 64-bit keys and
    their records. The ``key`` field must hold at least the key's lower 32 bits. No record with a duplicate
    key is missed, but a few are delivered twice, and truncated keys allow a few false positives.

    If the records have a boolean ``scattered`` field, it is populated here to flag salted keys. If none
    of a key's records in a bucket is flagged, that bucket holds all of the key's records. Records with
    this field are never delivered twice.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _TEXT_BYTES_PER_PIECE):
            # Sub-batches that fit in the CPU cache hash about twice as fast as the whole chunk.
            sub_batches = rebatch_by_text_size([chunk])
            keys, records = zip(
                *(
                    extract_fn(batch["doc_id"].to_numpy(), *batch.columns[1:])
                    for batch in sub_batches
                )
            )
            salt = mix64(chunk["doc_id"][:1].to_numpy().view(np.uint64))
            yield _bucket_with_salting(
                np.concatenate(keys), _concat_records(records), n_buckets, salt
            )

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        records = unpack_records(blocks, dtype)
        is_duplicate, _ = _find_frequent_keys(1, records["key"].copy())
        if "scattered" in dtype.names:
            is_duplicate |= records["scattered"]
        return pa.Table.from_batches([reduce_fn(records.compress(is_duplicate))])

    # Sort for determinism: a retried task produces the same chunks and routes each record to the same bucket.
    packed_df = (
        docs.select("doc_id", "text", *extra_cols)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(map_partition, PACKED_RECORDS_SCHEMA)
    )
    return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def append_deferred_records(
    blocks: pa.RecordBatch, deferred_columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Append rows with a null ``bucket`` to the packed blocks. Their ``records`` are routed after a later join."""
    deferred = pa.record_batch(
        {
            "bucket": pa.nulls(len(deferred_columns["records"]), pa.int64()),
            **deferred_columns,
        }
    )
    null_columns = {
        field.name: pa.nulls(len(blocks), field.type) for field in deferred.schema
    }
    return pa.concat_batches(
        [
            pa.record_batch(
                null_columns | dict(zip(blocks.column_names, blocks.columns))
            ),
            deferred,
        ]
    )


def route_deferred_records(
    deferred_df: DataFrame,
    partial_dtype: np.dtype,
    full_dtype: np.dtype,
    route_fn: Callable[[np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Fill in the missing fields of deferred ``records`` from their row's columns, then pack them with ``route_fn``."""
    missing_fields = [
        name for name in full_dtype.names if name not in partial_dtype.names
    ]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["records"], _RECORD_BYTES_PER_CHUNK):
                records, offsets = deserialize_record_lists(
                    batch["records"][chunk], partial_dtype
                )
                columns = {
                    name: np.repeat(batch[name][chunk].to_numpy(), np.diff(offsets))
                    for name in missing_fields
                }
                yield route_fn(to_records(full_dtype, records, **columns))

    return deferred_df.select("records", *missing_fields).mapInArrow(
        route_partition, PACKED_RECORDS_SCHEMA
    )


def _bucket_with_salting(
    keys: np.ndarray, records: np.ndarray, n_buckets: int, salt: np.ndarray
) -> pa.RecordBatch:
    """Pack records by key hash, salting hot keys to avoid skew.

    A key that is hot within this chunk is already a known duplicate, so its records go to a salted
    bucket. One representative goes to the unsalted bucket so that the key's records from other chunks
    are still detected as duplicates.
    """
    is_hot, representatives = _find_frequent_keys(_HOT_KEY_THRESHOLD, keys)
    routing_keys = keys.copy()
    routing_keys[is_hot] = mix64(keys[is_hot] + salt)
    if "scattered" in records.dtype.names:
        records["scattered"] = is_hot
        routing_keys[representatives] = keys[representatives]
    else:
        # Without the flag, a representative alone in the unsalted bucket would be dropped as unique, so send a copy.
        records = _concat_records([records, records.take(representatives)])
        routing_keys = np.append(routing_keys, keys[representatives])
    return pack_records(records, hash_to_bucket(routing_keys, n_buckets))


def _find_frequent_keys(
    threshold: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that occur more than ``threshold`` times, and the first index of each such key."""
    order, offsets = group_indices(keys)
    counts = np.diff(offsets)
    frequent_groups = np.flatnonzero(counts > threshold)
    is_frequent = np.zeros(len(keys), bool)
    is_frequent[
        order[concat_ranges(offsets[frequent_groups], counts[frequent_groups])]
    ] = True
    return is_frequent, order[offsets[frequent_groups]]


def _concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate records as bytes, since NumPy would copy them field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
