"""Exact top-k inner product search using vector-approximation files (VA-files).

See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods
in High-Dimensional Spaces" (1998). Vectors are stored in pages along with their grid cells, quantized to a
few bits per component. Using the negated inner product as the distance, each cell gives a lower and an
upper bound on that distance.

1. Filter: blocks of queries scan the quantized cells of all pages. The k-th highest lower bound on the
   score becomes the query's threshold (the ``floor`` column).
2. Refine: only pages with an upper bound that reaches the threshold are read. Their exact vectors are
   scored in descending order of upper bound, until no remaining vector can enter the top k.

Each phase emits at most k scores per query and page, regardless of ties.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tapeloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from tapeloom.llm.frames import checkpoint_result, checkpoint_step

_QUANTIZED_COLUMNS = ["page", "ids", "origin", "step", "cells"]
_PAGE_SCHEMA = "page int, ids array<bigint>, origin array<double>, step array<double>, cells binary, vectors binary"
_PAGES_PER_GROUP = 8
_LEAST, _GREATEST = -(2**63), 2**63 - 1
# Well above the relative rounding error of a double-precision inner product.
_ROUNDING_TOLERANCE = 2.0**-36


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table with one row per page, and an upper bound on the number of pages."""

    pages: DataFrame
    n_pages: int


def to_fixed_point(embedding: Column | str, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, bits: int = 6, page_rows: int = 2048
) -> VectorIndex:
    """Index rows of (``vec_id``, integer ``vector``), quantizing each component to ``bits`` bits (1 to 8).

    Rows with a null id, vector or component are dropped, and the rest are deduplicated.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has from 1 to 8 bits")

    def encode_page(rows: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(rows["vector"])
        origin = matrix.min(axis=0).astype(np.float64)
        step = np.ceil((matrix.max(axis=0) - origin + 1) / 2**bits)
        cells = (
            np.clip((matrix - origin) // step, 0, 2**bits - 1).astype(np.uint8).ravel()
        )
        bit_planes = np.packbits(
            cells >> np.arange(bits, dtype=np.uint8)[:, None] & 1, axis=1
        )
        fields = [
            rows["vec_id"].to_numpy(),
            origin,
            step,
            bit_planes.tobytes(),
            matrix.tobytes(),
        ]
        return pa.table(
            [rows["page"][:1], *([field] for field in fields)],
            [*_QUANTIZED_COLUMNS, "vectors"],
        )

    valid_vectors = _filter_valid_vectors(vectors)
    n_pages = 1 + vectors.count() // page_rows
    paged = valid_vectors.withColumn(
        "page", pmod(F.hash("vec_id", "vector"), lit(n_pages))
    )
    return VectorIndex(
        checkpoint_step(paged.groupBy("page").applyInArrow(encode_page, _PAGE_SCHEMA)),
        n_pages,
    )


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_queries: int = 512
) -> DataFrame:
    """Return the top ``k`` indexed rows by inner product for each query (``vec_id``, ``vector``).

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Rows with the query's own id
    are excluded, and if fewer than ``k`` remain, all are returned. Ties are broken by the lower id. Queries
    are filtered and deduplicated like indexed rows. The shorter of two vectors is zero-padded, and scores
    are clamped to the int64 range. An empty index or query table returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def run_search() -> DataFrame:
        valid_queries = checkpoint_step(
            _filter_valid_vectors(queries).withColumn(
                "query", monotonically_increasing_id()
            )
        )
        bounds = checkpoint_step(
            _scan_quantized_pages(index, valid_queries, k, block_queries)
        )
        candidates = (
            bounds.select("query", "page", "ceiling")
            .join(_score_thresholds(bounds, k), "query", "left")
            .withColumn("floor", coalesce("floor", lit(float("-inf"))))
            .filter(col("ceiling") >= col("floor"))
            .join(valid_queries, "query")
        )
        scores = _rescore_candidates(
            index, checkpoint_step(candidates), k, block_queries
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    return checkpoint_result(queries.sparkSession, run_search)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()


def _explode_range(n: Column) -> Column:
    return explode(sequence(lit(0), n - 1))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (by default, the longest vector's length)."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = values.to_numpy()
    return matrix[:, :width]


def _score_bounds(page: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper score bounds for each query and cell. Self-matches get ``-inf``."""
    ids, origin, step = (
        page[name][0].values.to_numpy() for name in ("ids", "origin", "step")
    )
    n_cells = len(ids) * len(step)
    bit_planes = np.frombuffer(page["cells"][0].as_buffer(), np.uint8).reshape(
        -1, max(-(-n_cells // 8), 1)
    )
    cells = (
        2.0 ** np.arange(len(bit_planes))
        @ np.unpackbits(bit_planes, axis=1, count=n_cells)
    ).reshape(len(ids), len(step))
    query_matrix = _to_padded_matrix(queries["vector"], len(step)).astype(np.float64)
    midpoint = query_matrix @ (origin + cells * step + (step - 1) / 2).T
    margin = (
        np.abs(query_matrix)
        @ ((step - 1) / 2 + _ROUNDING_TOLERANCE * (np.abs(origin) + 256 * step))
    )[:, None]
    is_self_match = queries["vec_id"].to_numpy()[:, None] == ids
    lower, upper = (
        np.clip(bound, _LEAST, _GREATEST, out=bound)
        for bound in (midpoint - margin, midpoint + margin)
    )
    lower[is_self_match] = upper[is_self_match] = -np.inf
    return lower, upper


def _top_k_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest scores per row, padded with ``-inf``, with the k-th highest in the first column."""
    padded = np.pad(
        scores, ((0, 0), (0, max(k - scores.shape[1], 0))), constant_values=-np.inf
    )
    padded.partition(-k, axis=1)
    return padded[:, -k:].copy()


def _scan_quantized_pages(
    index: VectorIndex, valid_queries: DataFrame, k: int, block_queries: int
) -> DataFrame:
    """Return the top ``k`` lower bounds (``sure``) and the highest upper bound (``ceiling``) per query and page.

    Pages that cannot reach the query's top ``k`` within their own page group (``shelf``) are pruned.
    """

    def scan_page_group(pages: pa.Table, queries: pa.Table) -> pa.Table:
        lower_bounds = np.empty((len(queries), len(pages), k))
        upper_bounds = np.empty((len(queries), len(pages)))
        for i in range(len(pages)):
            lower, upper = _score_bounds(pages.slice(i, 1), queries)
            lower_bounds[:, i], upper_bounds[:, i] = _top_k_scores(lower, k), upper.max(
                axis=1
            )
        thresholds = _top_k_scores(
            lower_bounds.reshape(len(queries), len(pages) * k), k
        )[:, :1]
        query_idx, page_idx = np.nonzero(upper_bounds >= thresholds)
        return pa.table(
            {
                "query": queries["query"].take(query_idx),
                "page": pages["page"].take(page_idx),
                "sure": to_list_array(
                    lower_bounds[query_idx, page_idx].ravel(),
                    lengths_to_offsets(np.full(len(query_idx), k)),
                ),
                "ceiling": upper_bounds[query_idx, page_idx],
            }
        )

    n_page_groups = lit(-(-index.n_pages // _PAGES_PER_GROUP))
    n_blocks = lit(1 + valid_queries.count() // block_queries)
    quantized_pages = index.pages.select(
        *_QUANTIZED_COLUMNS, (col("page") % n_page_groups).alias("shelf")
    )
    quantized_pages = quantized_pages.withColumn("block", _explode_range(n_blocks))
    query_blocks = valid_queries.withColumn("block", pmod(F.hash("query"), n_blocks))
    query_blocks = query_blocks.withColumn("shelf", _explode_range(n_page_groups))
    cogrouped = quantized_pages.groupBy("shelf", "block").cogroup(
        query_blocks.groupBy("shelf", "block")
    )
    return cogrouped.applyInArrow(
        scan_page_group, "query bigint, page int, sure array<double>, ceiling double"
    )


def _score_thresholds(bounds: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest lower bound, a score that at least ``k`` rows are guaranteed to reach."""
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("floor")))
    ranked = bounds.select("query", explode("sure").alias("floor")).withColumn(
        "place", rank
    )
    return ranked.filter(col("place") == k).drop("place")


def _rescore_candidates(
    index: VectorIndex, candidates: DataFrame, k: int, block_queries: int
) -> DataFrame:
    """Compute exact top scores for each candidate (query, page) pair. Hot pages are salted to spread the load."""

    def rescore_page(page: pa.Table, queries: pa.Table) -> pa.Table:
        ids = page["ids"][0].values.to_numpy()
        vectors = np.frombuffer(page["vectors"][0].as_py(), np.int64).reshape(
            len(ids), len(page["step"][0])
        )
        query_matrix = _to_padded_matrix(queries["vector"], vectors.shape[1])
        upper_bounds = _score_bounds(page, queries)[1]
        thresholds = queries["floor"].to_pylist()
        top_k = [
            top_k_in_page(*args, vectors, ids, k)[0]
            for args in zip(query_matrix, upper_bounds, thresholds, strict=True)
        ]
        query_rows = queries.take(
            parent_indices(lengths_to_offsets([len(rows) for rows in top_k]))
        )
        match_columns = np.concatenate([np.empty((0, 2), np.int64), *top_k]).T.copy()
        return pa.table(
            [query_rows["query"], query_rows["vec_id"], *match_columns],
            ["query", "query_id", "vec_id", "score"],
        )

    n_salts = ceil(count("*") / block_queries).cast("int")
    salt_counts = checkpoint_step(
        candidates.groupBy("page").agg(n_salts.alias("n_lots"))
    )
    salted_candidates = candidates.join(salt_counts, "page").withColumn(
        "lot", pmod(F.hash("query"), "n_lots")
    )
    replicated_pages = index.pages.join(salt_counts, "page").withColumn(
        "lot", _explode_range(col("n_lots"))
    )
    cogrouped = (
        replicated_pages.drop("n_lots")
        .groupBy("page", "lot")
        .cogroup(salted_candidates.groupBy("page", "lot"))
    )
    return cogrouped.applyInArrow(
        rescore_page, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )


def top_k_in_page(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, int]:
    """Return the top ``k`` ``(id, score)`` rows whose upper bound reaches ``threshold``, and the number of vectors read."""
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    top_k, n_read = np.empty((0, 2), np.int64), 0
    while n_read < len(candidates) and (
        len(top_k) < k or upper_bounds[candidates[n_read]] >= top_k[-1, 1]
    ):
        rows = candidates[n_read : n_read + max(k, n_read // 2)]
        top_k = np.concatenate(
            (top_k, np.column_stack((ids[rows], _dot_products(vectors[rows], query))))
        )
        top_k = top_k[np.lexsort((top_k[:, 0], ~top_k[:, 1]))[:k]]
        n_read += len(rows)
    return top_k, n_read


def _dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
    ).max() < _GREATEST / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LEAST, _GREATEST
    ).astype(np.int64)
