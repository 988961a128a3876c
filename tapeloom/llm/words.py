"""Vectorized word and shingle hashing for batches of texts, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
)

# Matches a word (a run of anything but ASCII whitespace) in both Spark and DuckDB regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class HashLists(NamedTuple):
    """One list of 64-bit hashes per text, stored as flat ``values`` and list offsets (``bounds``)."""

    values: np.ndarray
    bounds: np.ndarray


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each smaller than ``chunk_bytes`` plus the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to limit task memory usage."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, each followed by a space. Nulls count as empty."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")


def split_words(texts: pa.Array) -> HashLists:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash each word."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    return _hash_byte_runs(data, word_byte_mask(data), offsets)


def hash_normalized_words(texts: pa.Array) -> HashLists:
    """Lowercase all letters, split on whitespace and punctuation, and hash each word."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    in_word = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes start with E2 80.
    in_word[np.flatnonzero(data[:-1] == 0xC2)[:, None] + np.arange(2)] = False
    in_word[
        np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))[:, None]
        + np.arange(3)
    ] = False
    return _hash_byte_runs(data, in_word, offsets)


def shingles(words: HashLists, width: int) -> HashLists:
    """Hash each text's shingles of ``width`` words, in order. A shorter text has one shingle, or none if it has no words."""
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, width)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return HashLists(
        hash_spans(words.values, starts, starts + np.repeat(widths, counts)),
        lengths_to_offsets(counts),
    )


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span of words using prefix sums, so the cost per span is independent of its length."""
    n_words = len(word_hashes)
    prefix_sums = np.zeros(n_words + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(n_words, GOLDEN_GAMMA).cumprod(), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(n_words, _GOLDEN_GAMMA_INVERSE).cumprod()[starts]
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _hash_byte_runs(
    data: np.ndarray, in_word: np.ndarray, byte_offsets: np.ndarray
) -> HashLists:
    """Hash each run of word bytes, reading eight bytes at a time."""
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")
        return mix64(chunks + n_remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offset = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    return HashLists(hashes, np.searchsorted(starts, byte_offsets))
