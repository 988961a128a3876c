"""Machine learning jobs over the daily trading history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeloom.models.clusters import cluster_companies, build_company_profiles
from tapeloom.models.forecasts import forecast_directions, forecast_volumes
from tapeloom.models.peers import find_similar_companies
from tapeloom.operators.closes import compute_daily_returns
from tapeloom.sources.dataset import read_table, read_tables
from tapeloom.storage.tables import TableStore

FIRST_SCORED_DAY = date(2020, 3, 1)


def approx_similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbors by similarity of daily returns."""
    return find_similar_companies(
        compute_daily_returns(read_table(spark, data_dir, "daystocks"))
    )


def company_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster companies into five groups by volatility and trading activity."""
    profiles = build_company_profiles(
        *read_tables(spark, data_dir, "daystocks", "stocks")
    )
    return cluster_companies(profiles, TableStore(spark, output_dir))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train a model to forecast the next daily volume, and score the days on or after ``cutoff``."""
    return forecast_volumes(
        read_table(spark, data_dir, "daystocks"), cutoff, TableStore(spark, output_dir)
    )


def direction_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train a model to predict the probability of a higher next close, and score the days on or after ``cutoff``."""
    return forecast_directions(
        read_table(spark, data_dir, "daystocks"), cutoff, TableStore(spark, output_dir)
    )
