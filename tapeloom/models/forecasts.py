"""Next-day forecasts of volume and price direction.

Each example (a *case*) is a company-day with enough history, and its features use only earlier days.
Models are trained on examples before a cutoff and evaluated on the rest, so metrics are out of sample.
Each model is saved under ``models/``, and its metric is written with a baseline's to a ``*_scores`` table.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    regr_slope,
    row_number,
    when,
    zeroifnull,
)

from tapeloom.functions.symbols import is_known_company
from tapeloom.operators.closes import (
    company_history_window,
    get_daily_closes,
    with_daily_return,
)
from tapeloom.runtime import run_concurrently
from tapeloom.storage.scratch import materialize
from tapeloom.storage.tables import TableStore

log = logging.getLogger(__name__)

MIN_HISTORY = 10

_MAX_ABS_RETURN = 0.1
_MIN_PROBABILITY = 1e-6


def volume_cases(bars: DataFrame) -> DataFrame:
    """Build examples with log volume as the ``actual`` label and its lags and trailing means as features."""
    return (
        bars.filter(is_known_company(col("cid")) & (col("volume") > 0))
        .groupBy("cid", "date")
        .agg(F.log(F.max("volume")).alias("actual"))
        .transform(
            _build_examples,
            "actual",
            previous=lag("actual").over(company_history_window()),
            before_previous=lag("actual", 2).over(company_history_window()),
            recent_level=avg("actual").over(_trailing_window(MIN_HISTORY)),
            usual_level=avg("actual").over(_trailing_window()),
        )
    )


def direction_cases(bars: DataFrame) -> DataFrame:
    """Build examples labeled ``rose``, with the last return, up and flat day rates, and trend as features."""
    history_window = company_history_window()
    daily_return = col("daily_return")
    up_flag = col("rose").cast("double")
    flat_flag = (daily_return == 0).cast("double")
    # Clip returns so that a single outlier doesn't dominate the features.
    clipped_return = when(
        daily_return.isNotNull(),
        _clamp(daily_return, -_MAX_ABS_RETURN, _MAX_ABS_RETURN),
    )
    return (
        with_daily_return(get_daily_closes(bars))
        .withColumn("rose", daily_return > 0)
        .transform(
            _build_examples,
            "rose",
            rose_before=lag(up_flag).over(history_window),
            stood_still_before=lag(flat_flag).over(history_window),
            last_move=lag(clipped_return).over(history_window),
            recent_trend=avg(clipped_return).over(_trailing_window(MIN_HISTORY)),
            recent_standstills=avg(flat_flag).over(_trailing_window(MIN_HISTORY)),
            usual_rises=avg(up_flag).over(_trailing_window()),
        )
    )


def forecast_volumes(bars: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Add the ``predicted`` log volume to examples on or after the cutoff, using linear regression.

    The baseline is a least-squares fit of ``actual`` on ``previous``. If there is no training data,
    the forecast falls back to the previous volume.
    """
    train_df, test_df = _train_test_split(volume_cases(bars), cutoff)
    output_columns = ["cid", "date", "actual", "previous", "predicted"]
    n_train, slope, mean_actual, mean_previous = train_df.agg(
        count("*"),
        zeroifnull(regr_slope("actual", "previous")),
        avg("actual"),
        avg("previous"),
    ).first()
    if n_train == 0:
        return test_df.withColumn("predicted", col("previous")).select(*output_columns)

    model = _fit_pipeline(
        LinearRegression(predictionCol="predicted", solver="normal", regParam=1e-6),
        train_df,
        "actual",
    )
    test_df = model.transform(test_df)
    forecasts = {
        "model": col("predicted"),
        "baseline": mean_actual + slope * (col("previous") - mean_previous),
    }
    squared_errors = {
        name: (forecast - col("actual")) ** 2 for name, forecast in forecasts.items()
    }
    _write_model_outputs(
        store, "volume_forecast", model, test_df, "squared_error", squared_errors
    )
    return test_df.select(*output_columns)


def forecast_directions(bars: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Add the ``probability`` of an up day to examples on or after the cutoff, using logistic regression.

    The baseline is the rate of up days, conditional on whether the previous day was up. If there is
    no training data, the probability falls back to 0.5.
    """
    train_df, test_df = _train_test_split(direction_cases(bars), cutoff)
    output_columns = ["cid", "date", "rose", "probability"]
    up_rates = dict(
        train_df.groupBy("rose_before").agg(avg(col("rose").cast("double"))).collect()
    )
    if not up_rates:
        return test_df.withColumn("probability", lit(0.5)).select(*output_columns)

    model = _fit_pipeline(
        LogisticRegression(probabilityCol="chances", regParam=1e-3, tol=1e-4),
        train_df,
        "rose",
    )
    test_df = model.transform(test_df).withColumn(
        "probability", _clip_probability(vector_to_array("chances")[1])
    )
    baseline = when(col("rose_before") == 1, up_rates.get(1, 0.5)).otherwise(
        up_rates.get(0, 0.5)
    )
    probabilities = {
        "model": col("probability"),
        "baseline": _clip_probability(baseline),
    }
    losses = {
        name: -F.log(when(col("rose"), p).otherwise(1 - p))
        for name, p in probabilities.items()
    }
    _write_model_outputs(
        store, "direction_forecast", model, test_df, "log_loss", losses
    )
    return test_df.select(*output_columns)


def _trailing_window(n_rows: int | None = None) -> WindowSpec:
    return company_history_window().rowsBetween(
        -n_rows if n_rows else Window.unboundedPreceding, -1
    )


def _build_examples(days: DataFrame, target: str, **features: Column) -> DataFrame:
    return (
        days.withColumns(
            {**features, "day_no": row_number().over(company_history_window())}
        )
        .filter(col("day_no") > MIN_HISTORY)
        .select("cid", "date", target, *features)
    )


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    return examples.filter(col("date") < cutoff), examples.filter(col("date") >= cutoff)


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, target: str
) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=train_df.drop("cid", "date", target).columns, outputCol="features"
    )
    return Pipeline(stages=[assembler, estimator]).fit(
        train_df.withColumn("label", col(target).cast("double"))
    )


def _write_model_outputs(
    store: TableStore,
    name: str,
    model: PipelineModel,
    predictions: DataFrame,
    metric: str,
    losses: dict[str, Column],
) -> None:
    mean_losses = [
        avg(loss).alias(f"{source}_{metric}") for source, loss in losses.items()
    ]
    scores, _ = run_concurrently(
        store.spark,
        partial(
            store.save,
            f"{name}_scores",
            predictions.agg(count("*").alias("n_cases"), *mean_losses),
        ),
        partial(model.write().overwrite().save, f"{store.location}/models/{name}"),
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, scores.first().asDict())


def _clip_probability(probability: Column) -> Column:
    return _clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
