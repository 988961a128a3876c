"""Tests for peer search, clustering and forecasting, validated against brute force and held-out data."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tapeloom.models.clusters import cluster_companies, build_company_profiles
from tapeloom.models.forecasts import (
    direction_cases,
    forecast_directions,
    forecast_volumes,
    volume_cases,
)
from tapeloom.models.peers import PeerSearchConfig, find_similar_companies
from tapeloom.plans import models
from tapeloom.plans.shared_sql import CLOSES_WITH_RETURN
from tapeloom.runtime import create_local_df
from tapeloom.sources.dataset import read_table, read_tables
from tests.support import assert_same_rows, make_bars, day, rows, query_duckdb

RETURNS_SQL = f"SELECT cid, date, daily_return FROM {CLOSES_WITH_RETURN} WHERE daily_return IS NOT NULL"
VOLUMES_SQL = "(SELECT cid, date, max(volume) AS top FROM daystocks WHERE cid <> 0 AND volume > 0 GROUP BY ALL)"
PROFILES_SQL = f"""
SELECT cid, median(abs(daily_return)), ln(1 + (SELECT count(*) FROM stocks WHERE cid = c.cid) / count(*))
FROM {CLOSES_WITH_RETURN} c GROUP BY cid HAVING count(daily_return) >= 20
"""


def assert_near_optimal_peers(actual, returns, min_returns=20):
    """Assert that each company has a full, ranked peer list with correct, near-optimal cosine similarities."""
    return_matrix = pd.DataFrame(returns).pivot(index=0, columns=1, values=2)
    return_matrix = return_matrix[
        (return_matrix.count(axis=1) >= min_returns)
        & return_matrix.fillna(0).any(axis=1)
    ].fillna(0)
    unit_vectors = return_matrix.div(np.linalg.norm(return_matrix, axis=1), axis=0)
    similarity = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool), -np.inf
    )
    n_peers = min(5, len(unit_vectors) - 1)

    assert [row[:2] for row in actual] == [
        (cid, rank + 1) for cid in unit_vectors.index for rank in range(n_peers)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(cid, peer) for cid, _, peer, _ in actual}) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [similarity.at[c, p] for c, _, p, _ in actual], abs=1e-9
    )
    assert (
        np.mean([row[3] for row in actual])
        >= np.sort(similarity)[:, -n_peers:].mean() - 0.05
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(compute_inertia(points, labels))
    return min(costs)


def make_train_test_split(source_sql, target, data_dir):
    """Return ``(train, test)`` rows with the target and its lag, for days with at least ten prior observations."""
    sql = f"""SELECT cid, date, {target}, lag({target}) OVER history FROM {source_sql}
    WINDOW history AS (PARTITION BY cid ORDER BY date) QUALIFY row_number() OVER history > 10"""
    samples = pd.DataFrame(
        query_duckdb(sql, data_dir), columns=["cid", "date", "target", "previous"]
    )
    is_train = samples.date < models.FIRST_SCORED_DAY
    return samples[is_train], samples[~is_train]


@pytest.mark.parametrize("data", ["large_sample_dir", "odd_dir"])
def test_approximate_peers_are_near_optimal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_near_optimal_peers(
        rows(models.approx_similar_companies(spark, data_dir)),
        query_duckdb(RETURNS_SQL, data_dir),
    )


def test_peer_search_handles_random_returns_with_many_duplicate_series(spark):
    return_matrix = np.random.default_rng(0).normal(size=(600, 40))
    return_matrix[:200] = return_matrix[0]
    returns = [
        (cid, day(n + 1), ret)
        for cid, series in enumerate(return_matrix)
        for n, ret in enumerate(series)
    ]

    returns_df = create_local_df(
        spark, returns, "cid bigint, date date, daily_return double"
    )
    peers_df = find_similar_companies(returns_df, PeerSearchConfig(cell_size=40))

    assert_near_optimal_peers(rows(peers_df), returns)


def test_comparison_count_scales_near_linearly_with_companies(spark, caplog):
    def count_comparisons(n_companies):
        rng = np.random.default_rng(0)
        sector_returns = rng.normal(size=(n_companies // 20, 30)).repeat(20, axis=0)
        return_matrix = rng.permutation(
            sector_returns + 0.4 * rng.normal(size=sector_returns.shape)
        )
        returns = [
            (cid, day(n + 1), ret)
            for cid, series in enumerate(return_matrix)
            for n, ret in enumerate(series)
        ]
        returns_df = create_local_df(
            spark, returns, "cid bigint, date date, daily_return double"
        )
        with caplog.at_level(logging.INFO, "tapeloom.models.peers"):
            assert_near_optimal_peers(
                rows(
                    find_similar_companies(returns_df, PeerSearchConfig(cell_size=200))
                ),
                returns,
            )
        return 200 * np.prod(caplog.records[-1].args)

    assert count_comparisons(4000) <= 20 * count_comparisons(400)


def test_near_duplicate_companies_remain_peer_candidates(spark):
    returns = [
        (cid, day(n), ret)
        for cid in range(20)
        for n, ret in ((1, 1.0), (2, 1e-5 * cid))
    ]
    returns_df = create_local_df(
        spark, returns, "cid bigint, date date, daily_return double"
    )
    peers_df = find_similar_companies(
        returns_df, PeerSearchConfig(min_returns=1)
    ).where("cid = 19")
    assert rows(peers_df, "rank", "peer_cid") == [
        (rank, 19 - rank) for rank in range(1, 6)
    ]


def test_two_companies_are_mutual_peers_and_single_company_has_none(spark):
    returns = [(1, day(1), 0.5), (2, day(1), -0.1), (3, day(1), 0.0)]
    returns_df = create_local_df(
        spark, returns, "cid bigint, date date, daily_return double"
    )

    assert rows(
        find_similar_companies(returns_df, PeerSearchConfig(min_returns=1))
    ) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert (
        rows(
            find_similar_companies(
                returns_df.where("cid > 1"), PeerSearchConfig(min_returns=1)
            )
        )
        == []
    )


def test_profiles_match_duckdb_on_edge_case_data(spark, odd_dir):
    profiles = build_company_profiles(
        *read_tables(spark, odd_dir, "daystocks", "stocks")
    )
    assert_same_rows(rows(profiles), query_duckdb(PROFILES_SQL, odd_dir))


def test_clustering_has_near_optimal_inertia_and_saves_model(
    spark, large_sample_dir, store
):
    clustered_df = models.company_clusters(spark, large_sample_dir, store.location)
    actual = rows(clustered_df)
    features = np.array([row[1:3] for row in actual])
    labels = np.array([row[3] for row in actual])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    assert_same_rows(
        [row[:3] for row in actual], query_duckdb(PROFILES_SQL, large_sample_dir)
    )
    assert set(labels) == set(range(5))
    assert compute_inertia(points, labels) <= 1.15 * best_kmeans_cost(points, 5)
    saved_model = PipelineModel.load(f"{store.location}/models/company_clusters")
    assert (
        rows(saved_model.transform(clustered_df.drop("cluster")), *clustered_df.columns)
        == actual
    )


@pytest.mark.parametrize(
    "swings", [[], [0.1], [0.1, 0.1, 0.2, 0.3], [0.1] * 500 + [0.1001, 0.1002, 0.2, 9]]
)
def test_cluster_count_equals_distinct_point_count_up_to_five(spark, store, swings):
    records = [(cid, swing, 1.0) for cid, swing in enumerate(swings)]
    profiles = create_local_df(spark, records, "cid int, swing double, activity double")
    assert len(set(rows(cluster_companies(profiles, store), "cluster"))) == len(
        set(swings)
    )


def test_volume_forecast_beats_linear_baseline_on_test_set(spark, sample_dir, store):
    train, test = make_train_test_split(VOLUMES_SQL, "ln(top)", sample_dir)
    baseline = np.polyval(np.polyfit(train.previous, train.target, 1), test.previous)

    predictions = rows(models.volume_forecast(spark, sample_dir, store.location))

    assert_same_rows([row[:4] for row in predictions], test.itertuples(index=False))
    mse_scores = [
        np.mean((forecast - test.target) ** 2)
        for forecast in ([row[4] for row in predictions], baseline)
    ]
    assert mse_scores[0] < mse_scores[1]
    assert_same_rows(
        rows(store.read("volume_forecast_scores")), [(len(predictions), *mse_scores)]
    )
    assert (
        PipelineModel.load(f"{store.location}/models/volume_forecast")
        .stages[-1]
        .coefficients.size
        > 0
    )


def test_direction_forecast_is_no_worse_than_base_rates_on_test_set(
    spark, sample_dir, store
):
    train, test = make_train_test_split(
        CLOSES_WITH_RETURN, "daily_return > 0", sample_dir
    )
    base_rates = test.previous.map(train.groupby("previous").target.mean())

    predictions = rows(models.direction_forecast(spark, sample_dir, store.location))

    assert [row[:3] for row in predictions] == [
        row[:3] for row in test.itertuples(index=False)
    ]
    probabilities = np.array([row[3] for row in predictions])
    log_losses = [
        -np.log(np.where(test.target, p, 1 - p)).mean()
        for p in (probabilities, base_rates)
    ]
    assert 0 < probabilities.min() <= probabilities.max() < 1
    assert log_losses[0] <= 1.01 * log_losses[1]
    assert_same_rows(
        rows(store.read("direction_forecast_scores")), [(len(predictions), *log_losses)]
    )


@pytest.mark.parametrize(
    ("cases", "target"), [(volume_cases, "actual"), (direction_cases, "rose")]
)
def test_features_do_not_leak_same_day_or_future_data(spark, odd_dir, cases, target):
    bars = read_table(spark, odd_dir, "daystocks")
    cutoff = day(50)
    factor = when(col("date") >= cutoff, 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: col(name) * factor for name in ("close", "volume")}
    )

    before, after = (
        rows(cases(df).where(col("date") == cutoff).drop(target))
        for df in (bars, perturbed_bars)
    )

    assert before
    assert_same_rows(after, before)


@pytest.mark.parametrize("cutoff", [day(1), day(12), day(14)])
def test_forecasts_handle_little_or_no_training_data(spark, store, cutoff):
    bars = make_bars(spark, {1: [5] * 15})

    assert rows(forecast_volumes(bars, cutoff, store), "predicted")[
        -1
    ] == pytest.approx((0,), abs=1e-6)
    probabilities = rows(forecast_directions(bars, cutoff, store), "probability")
    assert all(0 < probability <= 0.5 for (probability,) in probabilities)
