"""Find companies with similar returns using locality-sensitive hashing (LSH).

Each company is a unit vector of returns indexed by date. Each *pass* sorts companies by a random-hyperplane
hash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002), splits them into
equal-sized buckets (*cells*), and compares all pairs within each bucket. The cost of a pass per company is
therefore constant, regardless of company count or hash skew, and nothing is broadcast. Passes are added
until the estimated remaining gain in mean similarity is within tolerance. Only the peer selection is
approximate; the reported similarities are exact.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
)

from tapeloom.operators.series import with_global_row_number
from tapeloom.runtime import register_pickle_by_value
from tapeloom.sizing import get_shuffle_partitions
from tapeloom.storage.scratch import materialize

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_N_PLANES = 62
_MATMUL_BATCH_ROWS = 1024


@dataclass(frozen=True)
class PeerSearchConfig:
    """Settings for the approximate nearest-neighbor search.

    ``tolerance`` is the maximum estimated gap in mean similarity relative to an exact search.
    ``cell_size`` is the maximum number of companies compared pairwise in one bucket.
    """

    peers: int = 5
    min_returns: int = 20
    tolerance: float = 0.03
    cell_size: int = 512

    def __post_init__(self) -> None:
        if self.peers < 1 or self.cell_size < 2 * (self.peers + 1):
            raise ValueError("half a cell must hold a company and its peers")


DEFAULT_SEARCH_CONFIG = PeerSearchConfig()


def find_similar_companies(
    returns: DataFrame, config: PeerSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each company's top peers by cosine similarity of returns, as ``(cid, rank, peer_cid, similarity)``.

    Companies with too few returns, or only zero returns, are excluded.
    """
    vectors = materialize(_build_unit_vectors(returns, config.min_returns))
    n_companies = vectors.count()

    def run_passes(passes: range) -> DataFrame:
        return materialize(
            _select_top_peers(
                _find_bucket_neighbors(vectors, n_companies, passes, config),
                config.peers,
            )
        )

    n_passes, top_peers = 1, run_passes(range(1))
    # If all companies fit in one bucket, the first pass is already exact.
    similarity_gap = math.inf if n_companies > config.cell_size else 0
    while similarity_gap > config.tolerance:
        previous_peers = top_peers
        new_peers = run_passes(range(n_passes, 2 * n_passes))
        top_peers = materialize(
            _select_top_peers(previous_peers.union(new_peers), config.peers)
        )
        n_passes = 2 * n_passes
        similarity_gap = _estimate_similarity_gap(previous_peers, new_peers, top_peers)
    log.info("compared %d companies in %d passes", n_companies, n_passes)
    return top_peers.select("cid", "rank", "peer_cid", "similarity")


def _build_unit_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build L2-normalized sparse vectors ``(cid, days, weights)``, bounded at one entry per calendar day."""
    daily_return = col("daily_return")
    sorted_returns = sort_array(
        collect_list(struct(unix_date("date").alias("day"), daily_return))
    )
    return (
        returns.groupBy("cid")
        .agg(
            sorted_returns.alias("moves"),
            sqrt(F.sum(daily_return * daily_return)).alias("norm"),
            count("*").alias("n_returns"),
        )
        .filter((col("n_returns") >= min_returns) & (col("norm") > 0))
        .select(
            "cid",
            col("moves.day").alias("days"),
            transform("moves.daily_return", lambda value: value / col("norm")).alias(
                "weights"
            ),
        )
    )


def _find_bucket_neighbors(
    vectors: DataFrame, n_companies: int, passes: range, config: PeerSearchConfig
) -> DataFrame:
    """Return each company's nearest neighbors within its bucket, for each pass."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                days, matrix = _to_dense_matrix(chunk)
                for pass_index in passes:
                    hashes = (
                        matrix @ _generate_hyperplanes(days, pass_index) > 0
                    ) @ 2 ** np.arange(_N_PLANES)
                    yield pa.record_batch(
                        {
                            "cid": chunk["cid"],
                            "pass": np.full(len(chunk), pass_index),
                            "code": hashes,
                        }
                    )

    def find_neighbors(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("cid")
        ids = bucket["cid"].to_numpy()
        matrix = _to_dense_matrix(bucket)[1]
        similarity = matrix @ matrix.T
        np.fill_diagonal(similarity, -np.inf)
        peer_indices = np.argsort(-similarity, axis=1, kind="stable")[
            :, : min(config.peers, len(ids) - 1)
        ]
        columns = [
            np.repeat(ids, peer_indices.shape[1]),
            ids[peer_indices].ravel(),
            np.take_along_axis(similarity, peer_indices, 1).ravel(),
        ]
        return pa.table(columns, ["cid", "peer_cid", "similarity"])

    n_buckets = math.ceil(n_companies / config.cell_size)
    sorted_hashes = with_global_row_number(
        vectors.mapInArrow(hash_vectors, "cid bigint, pass bigint, code bigint"),
        ["pass", "code", "cid"],
    )
    bucket_id = expr(f"(position - 1) % {n_companies} * {n_buckets} div {n_companies}")
    return (
        sorted_hashes.select("cid", "pass", bucket_id.alias("cell"))
        .join(vectors, "cid")
        .repartition(get_shuffle_partitions(vectors.sparkSession), "pass", "cell")
        .groupBy("pass", "cell")
        .applyInArrow(find_neighbors, "cid bigint, peer_cid bigint, similarity double")
    )


def _select_top_peers(candidates: DataFrame, n_peers: int) -> DataFrame:
    rank_window = Window.partitionBy("cid").orderBy(desc("similarity"), "peer_cid")
    return (
        candidates.repartition("cid")
        .groupBy("cid", "peer_cid")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n_peers)
    )


def _estimate_similarity_gap(
    first_run: DataFrame, second_run: DataFrame, combined: DataFrame
) -> float:
    """Estimate how far the mean similarity of ``combined`` falls below that of an exact search.

    The two runs must be independent and of equal size. By capture-recapture, the fraction of peers found
    by both estimates the recall r of each, and their combined recall is r (2 - r). Similarity grows with
    log recall, so the gain from combining them is extrapolated to a recall of 1. Each company's
    contribution to r is weighted by its gain.
    """
    run_stats = (
        first_run.union(second_run)
        .groupBy("cid")
        .agg(
            avg("similarity").alias("apart"),
            (2 - 2 * size(collect_set("peer_cid")) / count("*")).alias("recall"),
        )
    )
    gain = greatest(col("together") - col("apart"), lit(0.0))
    mean_gain, weighted_recall = (
        combined.groupBy("cid")
        .agg(avg("similarity").alias("together"))
        .join(run_stats, "cid")
        .agg(avg(gain), avg(gain * col("recall")))
        .first()
    )
    recall = min(max(weighted_recall / (mean_gain or 1), 1e-9), 1 - 1e-6)
    return mean_gain * math.log(recall * (2 - recall)) / -math.log(2 - recall)


def _generate_hyperplanes(days: np.ndarray, pass_index: int) -> np.ndarray:
    """Generate a pass's hyperplane components for the given days, seeded by pass and day so all tasks agree."""
    return np.array(
        [
            np.random.default_rng([pass_index, day % 2**32]).normal(size=_N_PLANES)
            for day in days.tolist()
        ]
    )


def _to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days in the sparse vectors and a dense matrix of shape (vectors, days)."""
    days, column_indices = np.unique(
        pc.list_flatten(vectors["days"]).to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(vectors), len(days)))
    matrix[pc.list_parent_indices(vectors["days"]).to_numpy(), column_indices] = (
        pc.list_flatten(vectors["weights"])
    )
    return days, matrix
