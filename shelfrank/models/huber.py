"""Huber regression by iterative aggregation, fitting many folds and hyperparameter settings in shared passes.

The objective is ``sum(sigma * (1 + H(residual / sigma))) + alpha * sum(coefficient^2)``, over the coefficients, an
intercept and the scale sigma. ``H(z)`` is ``z^2`` while ``|z|`` is below epsilon, and linear beyond that.

MLlib supports this objective too, but when one best seller is an extreme outlier its gradient-based solver takes
hundreds of passes and can stop far from the minimum. Here each pass aggregates the weighted cross products of the
rows, and the parameter update is computed from those sums. Convergence typically takes ten to twenty passes.
"""

import json
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, get, inline, lit

from shelfrank.models.datasets import INPUT_VECTOR_COL, LABEL_COL, PREDICTION_COL
from shelfrank.runtime import drop_materialized, materialize, ship_package

# Outliers add no curvature, so a pure Newton step can overshoot. Each pass tries one step for each of these fractions
# of their least-squares curvature, plus an IRLS step that never increases the objective, and keeps the best.
_OUTLIER_CURVATURES = (0.3, 0.03, 1e-9)
_MAX_SCALE_DECREASE = 0.9
_MIN_SCALE = 1e-15

# Up to this many trials, a pass explodes each row per trial in SQL. Above it, NumPy is worth the Python UDF overhead.
_MAX_SQL_TRIALS = 8
_RESIDUAL_BLOCK_SIZE = 1 << 15

_MODELS_SCHEMA = "array<array<array<struct<plane: int, terms: array<double>>>>>"
_TRIALS_SCHEMA = "array<struct<plane: int, repeat_no: int, held_out: int, threshold: double, terms: array<double>>>"
_SUMS_SCHEMA = "plane bigint, is_outlier boolean, rows bigint, products array<double>"


class HuberModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted Huber regression model with the same interface as MLlib's linear models."""

    solution = Param(
        Params._dummy(),
        "solution",
        "the coefficients, then the intercept and the scale",
    )

    def __init__(self, solution: Sequence[float] = ()) -> None:
        super().__init__()
        self.set(self.solution, [float(value) for value in solution])

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.solution)[:-2])

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.solution)[-2]

    @property
    def scale(self) -> float:
        return self.getOrDefault(self.solution)[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = vector_to_array(col(INPUT_VECTOR_COL))
        terms = (
            inputs[index] * float(coef) for index, coef in enumerate(self.coefficients)
        )
        return dataset.withColumn(
            PREDICTION_COL, reduce(operator.add, terms, lit(self.intercept))
        )


class HuberFit(NamedTuple):
    """The hyperparameters, repeat and held-out fold of one model to fit. ``held_out=0`` trains on all folds."""

    alpha: float
    epsilon: float
    max_iter: int
    tol: float
    repeat_no: int = 1
    held_out: int = 0

    @property
    def problem(self) -> "HuberFit":
        """The fit without its stopping criteria. Fits of the same problem share steps, which are evaluated once."""
        return self._replace(max_iter=0, tol=0.0)


_Trials = Sequence[tuple[HuberFit, np.ndarray]]


def fit_huber_models(
    rows: DataFrame, inputs: Sequence[str], fits: Sequence[HuberFit]
) -> list[np.ndarray]:
    """Return the coefficients, intercept and scale of each fit. ``rows`` must have ``repeat_no`` and ``fold_no``.

    A fit stops when the relative decrease in its objective falls below ``tol``, or after ``max_iter`` passes.
    """
    deduped_df = _count_duplicate_rows(rows, inputs)
    initial_solution = np.append(np.zeros(len(inputs) + 1), 1.0)
    initial_trials = [
        (problem, initial_solution)
        for problem in dict.fromkeys(fit.problem for fit in fits)
    ]
    best = {
        result.fit: result for result in _measure(deduped_df, inputs, initial_trials)
    }
    solutions, iteration = {}, 0
    while active_fits := [fit for fit in fits if fit not in solutions]:
        previous = {fit.problem: best[fit.problem] for fit in active_fits}
        trials = [
            (problem, step)
            for problem, result in previous.items()
            for step in result.next_steps()
        ]
        for result in _measure(deduped_df, inputs, trials):
            if result.objective < best[result.fit].objective:
                best[result.fit] = result
        iteration += 1
        for fit in active_fits:
            if iteration >= fit.max_iter or best[fit.problem].objective >= previous[
                fit.problem
            ].objective * (1 - fit.tol):
                solutions[fit] = best[fit.problem].solution
    drop_materialized(deduped_df)
    return [solutions[fit] for fit in fits]


def with_out_of_fold_predictions(
    rows: DataFrame, inputs: Sequence[str], models: _Trials
) -> DataFrame:
    """Return each row once per model that held out its fold, with the model's index (``plane``) and prediction."""
    num_repeats = max(fit.repeat_no for fit, _ in models)
    num_folds = max(fit.held_out for fit, _ in models)
    models_by_fold = [[[] for _ in range(num_folds + 1)] for _ in range(num_repeats)]
    for index, (fit, solution) in enumerate(models):
        models_by_fold[fit.repeat_no - 1][fit.held_out].append(
            {"plane": index, "terms": solution[:-1].tolist()}
        )
    fold_models = get(
        get(
            from_json(lit(json.dumps(models_by_fold)), _MODELS_SCHEMA),
            col("repeat_no") - 1,
        ),
        "fold_no",
    )
    prediction = " + ".join(
        f"terms[{index}] * {value}" for index, value in enumerate([*inputs, "1"])
    )
    return rows.select("*", inline(fold_models)).withColumn(
        PREDICTION_COL, expr(prediction)
    )


@dataclass(frozen=True)
class _TrialSolution:
    """A trial solution and the weighted cross products of (inputs, 1, residual / scale) for inliers and outliers."""

    fit: HuberFit
    solution: np.ndarray
    row_count: int
    outlier_count: int
    inliers: np.ndarray
    outliers: np.ndarray

    @property
    def objective(self) -> float:
        coefs = self.solution[:-2]
        scale = self.solution[-1]
        total_loss = (
            self.inliers[-1, -1]
            + 2 * self.outliers[-1, -1]
            - self.fit.epsilon**2 * self.outlier_count
        )
        return scale * (self.row_count + total_loss) + self.fit.alpha * coefs @ coefs

    def next_steps(self) -> list[np.ndarray]:
        params = self.solution[:-1]
        scale = self.solution[-1]
        penalty = np.diag([self.fit.alpha] * (len(params) - 1) + [0, 0])
        clipped_squares = (
            self.inliers[-1, -1] + self.fit.epsilon**2 * self.outlier_count
        )
        neg_gradient = (self.inliers + self.outliers)[-1] - penalty @ self.solution
        neg_gradient[-1] = (clipped_squares - self.row_count) / 2

        irls_hessian = (self.inliers + self.outliers) / scale + penalty
        steps = [
            (
                _solve_min_norm(irls_hessian[:-1, :-1], neg_gradient[:-1]),
                scale * math.sqrt(clipped_squares / self.row_count),
            )
        ]
        for fraction in _OUTLIER_CURVATURES:
            hessian = (self.inliers + fraction * self.outliers) / scale + penalty
            scale_delta = max(
                _solve_min_norm(hessian, neg_gradient)[-1], -_MAX_SCALE_DECREASE * scale
            )
            steps.append(
                (
                    _solve_min_norm(
                        hessian[:-1, :-1],
                        neg_gradient[:-1] - hessian[:-1, -1] * scale_delta,
                    ),
                    scale + scale_delta,
                )
            )
        return [
            np.append(params + delta, max(new_scale, _MIN_SCALE))
            for delta, new_scale in steps
        ]


def _count_duplicate_rows(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Deduplicate each fold's rows, counting them in ``copies``, and materialize a narrow table for repeated scans."""
    columns = ["repeat_no", "fold_no", LABEL_COL, *inputs]
    partitioned_df = rows.select(*columns).repartition(
        max(rows.rdd.getNumPartitions(), 1), *columns
    )
    return materialize(
        partitioned_df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .sortWithinPartitions(*columns)
    )


def _measure(
    rows: DataFrame, inputs: Sequence[str], trials: _Trials
) -> list[_TrialSolution]:
    """Evaluate all trials in one pass over the deduplicated rows, collecting inlier and outlier sums for each."""
    upper_indices = np.triu_indices(len(inputs) + 2)
    sums_df = (
        _compute_sums_sql if len(trials) <= _MAX_SQL_TRIALS else _compute_sums_numpy
    )(rows, inputs, trials)
    counts = np.zeros((len(trials), 2), dtype=np.int64)
    products = np.zeros((len(trials), 2, len(inputs) + 2, len(inputs) + 2))
    for trial_index, is_outlier, count, values in sums_df.collect():
        counts[trial_index, int(is_outlier)] = count
        matrix = products[trial_index, int(is_outlier)]
        matrix[upper_indices] = matrix.T[upper_indices] = values

    results = []
    for (fit, solution), (inlier_count, outlier_count), matrices in zip(
        trials, counts, products, strict=True
    ):
        scales = np.append(np.ones(len(inputs) + 1), solution[-1])
        results.append(
            _TrialSolution(
                fit,
                solution,
                inlier_count + outlier_count,
                outlier_count,
                *(matrices / np.outer(scales, scales)),
            )
        )
    return results


def _compute_sums_sql(
    rows: DataFrame, inputs: Sequence[str], trials: _Trials
) -> DataFrame:
    """Aggregate the row count and the upper triangle of the cross-product matrix by trial and outlier flag."""
    trial_params = [
        {
            **fit._asdict(),
            "plane": index,
            "threshold": fit.epsilon * solution[-1],
            "terms": solution[:-1].tolist(),
        }
        for index, (fit, solution) in enumerate(trials)
    ]
    values = [*inputs, "1", "residual"]
    prediction = " + ".join(
        f"trial.terms[{index}] * {value}" for index, value in enumerate(values[:-1])
    )
    sum_exprs = (
        f"sum(copies * weight * {left} * {right})"
        for left, right in combinations_with_replacement(values, 2)
    )
    return (
        rows.withColumn(
            "trial", explode(from_json(lit(json.dumps(trial_params)), _TRIALS_SCHEMA))
        )
        .filter("repeat_no = trial.repeat_no AND fold_no <> trial.held_out")
        .withColumn("residual", col(LABEL_COL) - expr(prediction))
        .withColumn(
            "weight", expr("trial.threshold / greatest(abs(residual), trial.threshold)")
        )
        .groupBy("trial.plane", col("weight") < 1)
        .agg(F.sum("copies"), expr(f"array({', '.join(sum_exprs)})"))
    )


def _compute_sums_numpy(
    rows: DataFrame, inputs: Sequence[str], trials: _Trials
) -> DataFrame:
    """Compute the same sums as :func:`_compute_sums_sql`, reading each row once regardless of the number of trials."""
    ship_package(rows.sparkSession)
    input_df = rows.select("repeat_no", "fold_no", "copies", LABEL_COL, *inputs)
    partials_df = input_df.mapInArrow(
        partial(_compute_partial_sums, inputs=inputs, trials=trials), _SUMS_SCHEMA
    )
    sum_exprs = (
        f"sum(products[{index}])" for index in range(math.comb(len(inputs) + 3, 2))
    )
    return partials_df.groupBy("plane", "is_outlier").agg(
        F.sum("rows"), expr(f"array({', '.join(sum_exprs)})")
    )


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch], inputs: Sequence[str], trials: _Trials
) -> Iterator[pa.RecordBatch]:
    trial_repeats, held_out = np.array(
        [(fit.repeat_no, fit.held_out) for fit, _ in trials]
    ).T
    params = np.array([solution[:-1] for _, solution in trials])
    thresholds = np.array([[fit.epsilon * solution[-1]] for fit, solution in trials])
    size = len(inputs) + 2
    counts = np.zeros((len(trials), 2), np.int64)
    products = np.zeros((len(trials), 2, size, size))
    for batch in batches:
        repeat_nos, fold_nos, copies, labels, *columns = (
            column.to_numpy() for column in batch.columns
        )
        design_matrix = np.column_stack([*columns, np.ones(len(batch))])
        for repeat_no in np.unique(trial_repeats):
            trial_idx = np.flatnonzero(trial_repeats == repeat_no)
            row_idx = np.flatnonzero(repeat_nos == repeat_no)
            for block in np.array_split(
                row_idx, 1 + len(trial_idx) * len(row_idx) // _RESIDUAL_BLOCK_SIZE
            ):
                residuals = labels[block] - params[trial_idx] @ design_matrix[block].T
                weights = thresholds[trial_idx] / np.maximum(
                    np.abs(residuals), thresholds[trial_idx]
                )
                is_train = fold_nos[block] != held_out[trial_idx, None]
                is_outlier = weights < 1
                for group, mask in enumerate(
                    [is_train & ~is_outlier, is_train & is_outlier]
                ):
                    row_counts = mask * copies[block].astype(float)
                    counts[trial_idx, group] += row_counts.sum(axis=1).astype(np.int64)
                    products[trial_idx, group] += _cross_products(
                        design_matrix[block], residuals, weights * row_counts
                    )
    upper_rows, upper_cols = np.triu_indices(size)
    yield pa.record_batch(
        {
            "plane": np.arange(len(trials)).repeat(2),
            "is_outlier": np.tile([False, True], len(trials)),
            "rows": counts.ravel(),
            "products": list(
                products.reshape(-1, size, size)[:, upper_rows, upper_cols]
            ),
        }
    )


def _cross_products(
    design_matrix: np.ndarray, residuals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one matrix per row of ``residuals`` and ``weights``, with the weighted products in its upper triangle."""
    size = design_matrix.shape[1]
    weighted_residuals = weights * residuals
    outer_products = (design_matrix[:, :, None] * design_matrix[:, None]).reshape(
        -1, size * size
    )
    products = np.zeros((len(weights), size + 1, size + 1))
    products[:, :-1, :-1] = (weights @ outer_products).reshape(-1, size, size)
    products[:, :-1, -1], products[:, -1, -1] = (
        weighted_residuals @ design_matrix,
        np.einsum("ij,ij->i", weighted_residuals, residuals),
    )
    return products


def _solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution, which stays well defined with constant or collinear features."""
    return np.linalg.lstsq(matrix, rhs, rcond=1e-15)[0]
