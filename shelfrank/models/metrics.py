"""Evaluation metrics for regression models."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, try_divide, var_pop, when

from shelfrank.models.datasets import LABEL_COL, PREDICTION_COL, Dataset
from shelfrank.models.huber import HuberModel
from shelfrank.models.regressors import Huber


class Metrics(NamedTuple):
    """Regression metrics. ``r2`` can be negative, and is None when the labels are constant."""

    row_count: int
    r2: float | None
    mae: float
    rmse: float


def regression_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the :class:`Metrics` columns grouped by ``group_cols``, with R2 relative to each group's own mean."""
    error = col(PREDICTION_COL) - col(LABEL_COL)
    mean_squared_error = avg(error * error)
    r2 = when(
        F.max(LABEL_COL) > F.min(LABEL_COL),
        1 - try_divide(mean_squared_error, var_pop(LABEL_COL)),
    )
    return predictions_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        r2.alias("r2"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mean_squared_error).alias("rmse"),
    )


def evaluate(model: Model, data: Dataset) -> Metrics:
    """Compute the metrics of ``model`` on ``data``."""
    return Metrics(*regression_metrics(model.transform(data.rows)).first())


def rmse_per_round(model: GBTRegressionModel, data: Dataset) -> list[float]:
    """Return the RMSE on ``data`` after each boosting round, computed in a single pass."""
    return [math.sqrt(mse) for mse in _loss_per_round(model, data, "squared")]


def metrics_per_round(model: GBTRegressionModel, data: Dataset) -> list[Metrics]:
    """Like :func:`rmse_per_round`, but return all metrics."""
    count, variance = data.rows.agg(
        F.count("*"), when(F.max(LABEL_COL) > F.min(LABEL_COL), var_pop(LABEL_COL))
    ).first()
    errors = zip(
        _loss_per_round(model, data, "absolute"),
        rmse_per_round(model, data),
        strict=True,
    )
    return [
        Metrics(count, 1 - rmse**2 / variance if variance else None, mae, rmse)
        for mae, rmse in errors
    ]


def _loss_per_round(model: GBTRegressionModel, data: Dataset, loss: str) -> list[float]:
    return list(
        model.evaluateEachIteration(
            data.rows.withColumn(model.getWeightCol(), lit(1.0)), loss
        )
    )


def compute_huber_objective(model: HuberModel, params: Huber, data: Dataset) -> float:
    """Evaluate the objective that :mod:`shelfrank.models.huber` minimizes on ``data``."""
    sigma, epsilon = model.scale, params.epsilon
    abs_error = F.abs(col(LABEL_COL) - col(PREDICTION_COL))
    loss = when(abs_error < epsilon * sigma, abs_error * abs_error / sigma).otherwise(
        2 * epsilon * abs_error - epsilon**2 * sigma
    )
    total = model.transform(data.rows).agg(F.sum(sigma + loss)).first()[0]
    return total + params.alpha * float(model.coefficients.dot(model.coefficients))
