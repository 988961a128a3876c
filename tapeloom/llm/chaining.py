"""Chain the exact matches between two texts and align each chain at the word level."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count
from math import inf
from typing import NamedTuple

import numpy as np

from tapeloom.llm.arrays import lengths_to_offsets, run_start_mask
from tapeloom.llm.words import HashLists

# Maximum number of words to align beyond a match, either across a gap or at the ends of a chain.
MAX_ALIGNMENT_WORDS = 64

# Chain score per matched word. Each skipped word, in either text, costs 1.
_MATCH_REWARD = 8
# X-drop threshold: stop aligning once the score falls more than this many edits below its best.
_EDIT_DROPOFF = 6
_MAX_WORDS_PER_STEP = 256
_PRUNED_SENTINEL = -1000


class Match(NamedTuple):
    """A run of identical words in a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned spans of a text and its source that differ by ``n_edits`` word substitutions, insertions or deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class _SpanBatch(NamedTuple):
    """A batch of spans over a shared array of words."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def chosen(self, indices: np.ndarray, offset: np.ndarray | int = 0) -> _SpanBatch:
        return _SpanBatch(
            self.words, self.starts[indices] + offset, self.lengths[indices] - offset
        )

    def backwards(self) -> _SpanBatch:
        return _SpanBatch(
            self.words[::-1].copy(),
            len(self.words) - self.starts - self.lengths,
            self.lengths,
        )

    def lists(self, indices: np.ndarray) -> Iterator[list[int]]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return (self.words[start : start + length].tolist() for start, length in spans)


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int):
        self._nodes = [(-inf, -1)] * (size + 1)

    def store(self, index: int, value: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[int], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    A chain is increasing in both texts. It earns a reward for each matched word and loses 1 for each word
    in a gap. The gap cost separates into one term per match, so a sweep over the text only needs to query
    the best finished match that ends early enough in the source. Runs in O(n log n).
    """
    order = sorted(range(len(matches)), key=matches.__getitem__)
    if collinear_result := _collinear_chain_scores(matches, order):
        return collinear_result
    source_ends = sorted(match.source_end for match in matches)
    tree = _MaxFenwickTree(len(matches))
    pending = sorted(range(len(matches)), key=lambda i: -matches[i].end)
    scores = [0] * len(matches)
    predecessors = [-1] * len(matches)
    for i in order:
        match = matches[i]
        while matches[pending[-1]].end <= match.start:
            j = pending.pop()
            priority = scores[j] + matches[j].end + matches[j].source_end
            tree.store(bisect_left(source_ends, matches[j].source_end), (priority, j))
        priority, j = tree.best_before(bisect_right(source_ends, match.source_start))
        prefix_score = priority - match.start - match.source_start
        scores[i] = _MATCH_REWARD * match.length + max(prefix_score, 0)
        predecessors[i] = j if prefix_score > 0 else -1
    return scores, predecessors


def build_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the matches into chains, highest score first. Chains are split at gaps too wide to align."""
    scores, predecessors = compute_chain_scores(matches)
    visited = {-1}
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain: list[Match] = []
        while i not in visited and not (
            chain and _gap_length(matches[i], chain[-1]) > MAX_ALIGNMENT_WORDS
        ):
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def drop_covered_matches(matches: Sequence[Match], min_length: int) -> list[Match]:
    """Drop matches covered by others of at least ``min_length`` words, which already qualify as passages.

    Periodic text matches at every shift of its period, but only a few of those matches are needed to cover it.
    """
    cover: list[Match] = []
    short_matches: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.length, match.source_start)
    ):
        if cover and match.end <= cover[-1].end:
            continue
        if match.length < min_length:
            short_matches.append(match)
        elif len(cover) > 1 and match.start <= cover[-2].end:
            cover[-1] = match
        else:
            cover.append(match)
    return cover + short_matches


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Match], min_identity: int
) -> Iterator[Passage]:
    """Return the passages along a chain in which at least ``min_identity`` percent of the words are unedited.

    Matches are verified and merged across gaps, then each passage is extended both ways to its best score.
    """
    hash_lists = (
        HashLists(np.array(side), lengths_to_offsets([len(side)]))
        for side in (words, source)
    )
    matches = np.array(chain, np.int64).reshape(-1, 3)
    _, passages = align_chains(
        *hash_lists, np.zeros(len(matches), np.int64), matches, min_identity
    )
    return map(Passage._make, passages.tolist())


def align_chains(
    texts: HashLists,
    sources: HashLists,
    chain_ids: np.ndarray,
    matches: np.ndarray,
    min_identity: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized ``align_chain``, with one chain per text and source pair.

    ``chain_ids`` maps each match to its chain and must be ascending. Returns each passage's chain ID and a row
    of its ``Passage`` fields. Falls back to a per-span search only where the edit count is ambiguous.
    """
    words = texts.values, sources.values
    # Position arrays have two rows: one for the texts and one for their sources.
    lows, highs = (
        np.stack((texts.bounds[idx], sources.bounds[idx]))
        for idx in (chain_ids, chain_ids + 1)
    )
    starts, lengths = lows + matches.T[:2], matches[:, 2]
    verified = (
        _common_prefix_lengths(
            *map(_SpanBatch, words, starts, np.minimum(lengths, highs - starts))
        )
        == lengths
    )
    chain_ids, lows, highs, starts, ends = (
        arr[..., verified] for arr in (chain_ids, lows, highs, starts, starts + lengths)
    )

    successors = np.flatnonzero(~run_start_mask(chain_ids))
    gap_edits = _gap_edit_distances(
        *map(
            _SpanBatch,
            words,
            ends[:, successors - 1],
            starts[:, successors] - ends[:, successors - 1],
        ),
        min_identity,
    )
    first_matches = list(range(len(chain_ids)))
    total_edits = [0] * len(chain_ids)
    start_sums = starts.sum(axis=0).tolist()
    end_sums = ends.sum(axis=0).tolist()
    for i, n_edits in zip(successors.tolist(), gap_edits.tolist()):
        if (
            n_edits >= 0
            and _edit_slack(
                end_sums[i] - start_sums[first_matches[i - 1]],
                total_edits[i - 1] + n_edits,
                min_identity,
            )
            >= 0
        ):
            first_matches[i], total_edits[i] = (
                first_matches[i - 1],
                total_edits[i - 1] + n_edits,
            )
    heads = np.flatnonzero(run_start_mask(np.array(first_matches)))
    tails = np.roll(heads, -1) - 1
    lows, highs, starts, ends = (
        lows[:, heads],
        highs[:, heads],
        starts[:, heads],
        ends[:, tails],
    )

    lookback = np.minimum(starts - lows, MAX_ALIGNMENT_WORDS)
    backward = _extend_alignments(
        *(
            spans.backwards()
            for spans in map(_SpanBatch, words, starts - lookback, lookback)
        ),
        min_identity,
    )
    forward = _extend_alignments(
        *map(_SpanBatch, words, ends, np.minimum(highs - ends, MAX_ALIGNMENT_WORDS)),
        min_identity,
    )
    starts, ends = starts - backward[:2] - lows, ends + forward[:2] - lows
    edits = np.array(total_edits, np.int64)[tails] + backward[2] + forward[2]
    return chain_ids[heads], np.column_stack(
        (starts[0], ends[0], starts[1], ends[1], edits)
    )


def _collinear_chain_scores(
    matches: Sequence[Match], order: list[int]
) -> tuple[list[int], list[int]] | None:
    """Fast path for ``compute_chain_scores``. Return None unless each match follows the previous one in both texts."""
    scores = [0] * len(matches)
    predecessors = [-1] * len(matches)
    j, score, end, source_end = -1, 0, 0, 0
    for i in order:
        start, source_start, length = matches[i]
        if start < end or source_start < source_end:
            return None
        prefix_score = score - (start - end) - (source_start - source_end)
        scores[i] = score = _MATCH_REWARD * length + max(prefix_score, 0)
        predecessors[i] = j if prefix_score > 0 else -1
        j = i
        end = start + length
        source_end = source_start + length
    return scores, predecessors


def _common_prefix_lengths(left: _SpanBatch, right: _SpanBatch) -> np.ndarray:
    """Return the length of the common prefix of each pair of spans."""
    limits = np.minimum(left.lengths, right.lengths)
    prefix_lengths, active, width = (
        np.zeros(len(limits), np.int64),
        np.flatnonzero(limits > 0),
        2,
    )
    while len(active):
        offsets = prefix_lengths[active, None] + np.arange(width)
        left_words, right_words = (
            side.words.take(side.starts[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        equal = (left_words == right_words) & (offsets < limits[active, None])
        n_equal = equal.argmin(axis=1)
        all_equal = (n_equal == 0) & equal[:, 0]
        prefix_lengths[active] += np.where(all_equal, width, n_equal)
        active, width = active[all_equal], min(2 * width, _MAX_WORDS_PER_STEP)
    return prefix_lengths


def _gap_edit_distances(
    left: _SpanBatch, right: _SpanBatch, min_identity: int
) -> np.ndarray:
    """Return the edit distance of each pair of gaps, or -1 where the alignment hits the drop-off threshold."""

    def edit_distance(left_gap: list[int], right_gap: list[int]) -> int:
        target = len(left_gap), len(right_gap)
        return next(
            (
                n_edits
                for _, i, j, n_edits in _iter_wavefronts(
                    left_gap, right_gap, min_identity
                )
                if (i, j) == target
            ),
            -1,
        )

    affix_lengths = _common_prefix_lengths(left, right) + _common_prefix_lengths(
        left.backwards(), right.backwards()
    )
    edits = np.maximum(left.lengths, right.lengths) - np.minimum(
        affix_lengths, np.minimum(left.lengths, right.lengths)
    )
    ambiguous = np.flatnonzero(edits > 1)
    edits[ambiguous] = list(
        map(edit_distance, left.lists(ambiguous), right.lists(ambiguous))
    )
    return edits


def _extend_alignments(
    left: _SpanBatch, right: _SpanBatch, min_identity: int
) -> np.ndarray:
    """Vectorized ``_extend_alignment``. Return three rows: left lengths, right lengths and edit counts."""
    n_equal = _common_prefix_lengths(left, right)
    all_indices = np.arange(len(left.starts))
    extensions = np.stack((n_equal, n_equal, np.zeros_like(n_equal)))
    ambiguous = np.flatnonzero(
        _may_extend_spans(
            left.chosen(all_indices, n_equal),
            right.chosen(all_indices, n_equal),
            min_identity,
        )
    )
    for i, left_words, right_words in zip(
        ambiguous.tolist(), left.lists(ambiguous), right.lists(ambiguous)
    ):
        extensions[:, i] = _extend_alignment(left_words, right_words, min_identity)
    return extensions


def _may_extend_spans(
    left: _SpanBatch, right: _SpanBatch, min_identity: int
) -> np.ndarray:
    """Prefilter span pairs whose first words differ. False only if no wavefront recovers the cost of its edits."""
    may_extend = np.zeros(len(left.starts), bool)
    active = np.flatnonzero(left.lengths + right.lengths)
    wavefront = np.zeros((1, len(active)), np.int32)
    for n_edits in range(1, 2 * MAX_ALIGNMENT_WORDS + 1):
        active_left = left.chosen(active)
        active_right = right.chosen(active)
        padded = np.pad(wavefront, ((2, 2), (0, 0)), constant_values=_PRUNED_SENTINEL)
        wavefront = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
        shifts = np.arange(-n_edits, n_edits + 1, dtype=np.int32)[:, None]
        next_words = active_left.words.take(active_left.starts + wavefront, mode="clip")
        equal = next_words == active_right.words.take(
            active_right.starts + (wavefront + shifts), mode="clip"
        )
        diagonals, indices = np.nonzero(equal & (wavefront >= 0))
        offsets = wavefront[diagonals, indices]
        suffixes = active_left.chosen(indices, offsets), active_right.chosen(
            indices, offsets + diagonals - n_edits
        )
        wavefront[diagonals, indices] = offsets + _common_prefix_lengths(*suffixes)
        slack = np.where(
            wavefront >= 0,
            _edit_slack(2 * wavefront + shifts, n_edits, min_identity),
            200 * _PRUNED_SENTINEL,
        )
        best_slack = slack.max(axis=0)
        min_slack = -200 * _EDIT_DROPOFF
        may_extend[active[best_slack >= 0]] = True
        undecided = (min_slack <= best_slack) & (best_slack < 0)
        active = active[undecided]
        wavefront = np.where(slack < min_slack, _PRUNED_SENTINEL, wavefront).compress(
            undecided, axis=1
        )
        if not len(active):
            break
    return may_extend


def _gap_length(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def _edit_slack(total_words: int, n_edits: int, min_identity: int) -> int:
    """Return the remaining edit budget for two spans with a combined length of ``total_words``, scaled by 200."""
    return (100 - min_identity) * total_words - 200 * n_edits


def _extend_alignment(
    left: list[int], right: list[int], min_identity: int
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment as ``(left_length, right_length, n_edits)``."""
    n_equal = 0
    for left_word, right_word in zip(left, right):
        if left_word != right_word:
            break
        n_equal += 1
    if _may_extend_with_edits(left[n_equal:], right[n_equal:], min_identity):
        return max(_iter_wavefronts(left, right, min_identity))[1:]
    return n_equal, n_equal, 0


def _may_extend_with_edits(
    left: list[int], right: list[int], min_identity: int
) -> bool:
    """Prefilter lists whose first words differ, using a bound that skips most searches without changing results.

    A word can only be matched as many times as it occurs in the other list. Each extra occurrence costs an edit.
    """
    remaining, n_edits = Counter(right), 0
    for n_words, word in enumerate(left, 1):
        if remaining.get(word):
            remaining[word] -= 1
        else:
            n_edits += 1
        max_slack = (
            _edit_slack(2 * n_words, n_edits, min_identity)
            if n_edits
            else _edit_slack(2 * n_words + 1, 1, min_identity)
        )
        if not -200 * (_EDIT_DROPOFF + 1) <= max_slack < 0:
            return max_slack >= 0
    return False


def _iter_wavefronts(
    left: list[int], right: list[int], min_identity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the furthest-reaching point on each diagonal after 0, 1, 2... edits, as ``(slack, i, j, n_edits)``.

    See Ukkonen, "Algorithms for Approximate String Matching" (1985).
    """
    wavefront, best_slack = {0: 0}, 0
    for n_edits in count():
        next_wavefront: dict[int, int] = {}
        for shift, i in wavefront.items():
            j = i + shift
            while i < len(left) and j < len(right) and left[i] == right[j]:
                i, j = i + 1, j + 1
            slack = _edit_slack(i + j, n_edits, min_identity)
            best_slack = max(best_slack, slack)
            if best_slack - slack <= 200 * _EDIT_DROPOFF:
                yield slack, i, j, n_edits
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_i <= len(left)
                        and next_j <= len(right)
                        and next_i >= next_wavefront.get(next_j - next_i, 0)
                    ):
                        next_wavefront[next_j - next_i] = next_i
        if not next_wavefront:
            return
        wavefront = next_wavefront
