"""Cluster companies by volatility and trading activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    log1p,
    size,
    sort_array,
    zeroifnull,
)

from tapeloom.operators.closes import get_daily_closes, with_daily_return
from tapeloom.runtime import run_concurrently
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import TableStore

_FEATURE_COLUMNS = ["swing", "activity"]
# A k-means run converges once every centroid moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1 / 64


def build_company_profiles(
    bars: DataFrame, ticks: DataFrame, min_returns: int = 20
) -> DataFrame:
    """Compute ``swing`` (median absolute return) and ``activity`` (log1p of ticks per close) per company."""
    # A company has at most one return per calendar day, so the collected array is bounded.
    abs_returns = sort_array(collect_list(F.abs("daily_return")))
    middle_values = [
        get(abs_returns, floor((size(abs_returns) - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]
    volatility = (
        with_daily_return(get_daily_closes(bars))
        .groupBy("cid")
        .agg((sum(middle_values) / 2).alias("swing"), count("*").alias("n_closes"))
        .filter(col("n_closes") > min_returns)
    )
    activity = log1p(zeroifnull("count") / col("n_closes"))
    return volatility.join(ticks.groupBy("cid").count(), "cid", "left").select(
        "cid", "swing", activity.alias("activity")
    )


def cluster_companies(
    profiles: DataFrame, store: TableStore, k: int = 5, restarts: int = 6
) -> DataFrame:
    """Add a ``cluster`` column using k-means on the standardized profiles, keeping the best of several runs.

    The fitted scaler and centroids are saved as the MLlib model ``models/company_clusters``.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="measures")
    assembled = assembler.transform(profiles)
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(assembled)
    kmeans_model = _fit_best_kmeans(
        scaler.transform(assembler.transform(_deduplicate_points(profiles))),
        k,
        restarts,
    )

    model = PipelineModel([assembler, scaler, kmeans_model])
    model.write().overwrite().save(f"{store.location}/models/company_clusters")
    return model.transform(profiles).select(*profiles.columns, "cluster")


def _deduplicate_points(profiles: DataFrame) -> DataFrame:
    """Return the distinct feature points, each with its company count as ``weight``."""
    return materialize(
        profiles.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
    )


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    A single run often converges to a poor local optimum. One run uses random initialization, which
    guarantees k initial centroids.
    """
    column_params = {"weightCol": "weight", "predictionCol": "cluster"}
    # The default solver fails when all points are identical.
    make_kmeans = partial(
        KMeans, k=k, tol=_CONVERGENCE_TOLERANCE, solver="row", **column_params
    )
    estimators = [
        make_kmeans(seed=seed, initMode="k-means||" if seed else "random")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
