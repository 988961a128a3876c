"""Sparse binary matrix products and connected components, computed one block at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tapeloom.llm.arrays import (
    distinct,
    from_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Approximate number of dense multiplications that cost as much as enumerating one sparse pair.
_DENSE_SPEEDUP = 128
_PANEL_COLUMNS = 2048


def overlap_counts(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute ``left @ right.T`` for binary matrices whose rows are lists of nonzero column indices.

    Sparse columns are counted by enumerating their row pairs. Dense columns are multiplied in panels.
    """
    (left_columns, left_rows), (right_columns, right_rows) = _entries_by_column(
        left
    ), _entries_by_column(right)
    match_starts = np.searchsorted(right_columns, left_columns)
    n_matches = np.searchsorted(right_columns, left_columns, "right") - match_starts
    left_column_nnz = np.diff(run_offsets(left_columns))
    n_cells = len(left) * len(right)
    is_sparse = (
        np.repeat(left_column_nnz, left_column_nnz) * n_matches * _DENSE_SPEEDUP
        <= n_cells
    )

    matched_rows = right_rows[
        concat_ranges(match_starts[is_sparse], n_matches[is_sparse])
    ]
    flat_indices = (
        np.repeat(left_rows[is_sparse] * len(right), n_matches[is_sparse])
        + matched_rows
    )
    counts = np.bincount(flat_indices, minlength=n_cells).reshape(len(left), len(right))

    dense_columns = distinct(left_columns[~is_sparse])
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        left_panel = _build_dense_panel(
            panel_columns, left_columns, left_rows, len(left)
        )
        right_panel = _build_dense_panel(
            panel_columns, right_columns, right_rows, len(right)
        )
        counts += (left_panel @ right_panel.T).astype(np.int64)
    return counts


def connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an undirected edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def summarize_adjacency(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return, for each weighted node, the smallest node in its component and the total weight of its neighbours.

    ``adjacency`` has one row per node in ``left`` and one column per node in ``right``. As in Boruvka's
    algorithm, each node follows only one edge out of its component per iteration, so the full edge list
    is never materialized.
    """
    nodes = roots = np.arange(len(weights))
    neighbour_weights = np.zeros_like(weights)
    neighbour_weights[left] += adjacency @ weights[right]
    neighbour_weights[right] += (adjacency * weights[left, None]).sum(axis=0)
    while adjacency.any():
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        src = np.concatenate((nodes, left[rows], right[columns]))
        dst = np.concatenate(
            (
                roots,
                right[adjacency.argmax(axis=1)[rows]],
                left[adjacency.argmax(axis=0)[columns]],
            )
        )
        roots = connected_components(src, dst)[1]
        adjacency = adjacency & (roots[left, None] != roots[right])
    return np.array([roots, neighbour_weights])


def _entries_by_column(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    columns, offsets = from_list_array(rows)
    order = np.argsort(columns.to_numpy())
    return columns.to_numpy()[order], parent_indices(offsets)[order]


def _build_dense_panel(
    panel_columns: np.ndarray, columns: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    entry_range = slice(
        np.searchsorted(columns, panel_columns[0]),
        np.searchsorted(columns, panel_columns[-1], "right"),
    )
    positions = np.searchsorted(panel_columns, columns[entry_range])
    in_panel = panel_columns[positions] == columns[entry_range]
    panel = np.zeros((n_rows, len(panel_columns)), np.float32)
    panel[rows[entry_range][in_panel], positions[in_panel]] = 1
    return panel
