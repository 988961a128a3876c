"""SimHash fingerprints and an index for exact search within a Hamming radius."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

from tapeloom.llm.arrays import distinct, concat_ranges

_N_BLOCKS = 5


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each span of weighted hashes. ``starts`` and ``ends`` must be non-decreasing.

    Each bit is set by a weighted majority vote of the span's hashes. Overlapping spans share prefix sums.
    """
    disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
    covered = concat_ranges(disjoint_starts, ends - disjoint_starts)
    bits = np.unpackbits(hashes[covered].view(np.uint8)).reshape(-1, 64).view(np.int8)
    prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[covered, None],
        axis=0,
        dtype=np.int32,
        out=prefix_sums[1:],
    )
    offsets = np.searchsorted(covered, starts)
    return np.packbits(
        prefix_sums[offsets + ends - starts] > prefix_sums[offsets]
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing: Norouzi, Punjani and Fleet, "Fast Search in Hamming Space" (2012).

    Fingerprints are split into five blocks, each indexed separately. By the pigeonhole principle, two
    fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 5`` bits in some
    block, so probing each block within that distance is guaranteed to find every match.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self._blocks = list(pairwise(64 * n // _N_BLOCKS for n in range(_N_BLOCKS + 1)))
        self._flips = [
            _enumerate_bit_masks(end - start, radius // _N_BLOCKS)
            for start, end in self._blocks
        ]

    def index(self, fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each block, its sorted values and the indices of the corresponding fingerprints."""
        return [
            (np.sort(values), np.argsort(values)) for values in self._cut(fingerprints)
        ]

    def near(
        self,
        queries: np.ndarray,
        fingerprints: np.ndarray,
        index: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius, nearest first."""
        pairs = []
        for values, flip_masks, (sorted_values, positions) in zip(
            self._cut(queries), self._flips, index, strict=True
        ):
            probes = (values[:, None] ^ flip_masks).ravel()
            match_starts = np.searchsorted(sorted_values, probes)
            n_matches = np.searchsorted(sorted_values, probes, "right") - match_starts
            hits = np.flatnonzero(n_matches)
            query_idx = np.repeat(hits // len(flip_masks), n_matches[hits])
            match_idx = positions[concat_ranges(match_starts[hits], n_matches[hits])]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ fingerprints[match_idx])
                <= self.radius
            )
            pairs.append(
                query_idx[within_radius] * len(fingerprints) + match_idx[within_radius]
            )
        query_idx, match_idx = np.divmod(
            distinct(np.concatenate(pairs)), len(fingerprints)
        )
        order = np.argsort(
            np.bitwise_count(queries[query_idx] ^ fingerprints[match_idx]),
            kind="stable",
        )
        return query_idx[order], match_idx[order]

    def _cut(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        return [
            ((fingerprints >> start) % 2 ** (end - start)).astype(np.uint16)
            for start, end in self._blocks
        ]


def _enumerate_bit_masks(n_bits: int, max_set_bits: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``max_set_bits`` bits set."""
    bit_combinations = (
        bits for n in range(max_set_bits + 1) for bits in combinations(range(n_bits), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint16
    )
