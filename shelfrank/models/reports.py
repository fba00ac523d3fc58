"""Report DataFrames for hyperparameter searches and cross-validation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.datasets import Folds, Split
from shelfrank.models.grids import Effort
from shelfrank.models.importance import positions
from shelfrank.models.regressors import Regressor
from shelfrank.models.validation import Search, cross_validate, mean_of_known, search
from shelfrank.runtime import create_local_df

log = logging.getLogger(__name__)

_SQL_TYPES = {int: "int", float: "double"}


def build_search_report(
    spark: SparkSession, search_result: Search, metric: str
) -> DataFrame:
    """Return one row per candidate with its parameters, per-fold and mean ``metric``, and test score (best only)."""
    best_params = search_result.best.regressor.parameters
    params_schema = ", ".join(
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in best_params.items()
    )
    rows = []
    for trial in search_result.trials:
        is_best = trial is search_result.best
        test_score = getattr(search_result.test, metric) if is_best else None
        rows.append(
            (
                *trial.regressor.parameters.values(),
                trial.scores(metric),
                trial.mean(metric),
                is_best,
                test_score,
            )
        )
    metrics_schema = f"fold_{metric} array<double>, mean_{metric} double, is_best boolean, test_{metric} double"
    return create_local_df(spark, rows, f"{params_schema}, {metrics_schema}")


def leaderboard(split: Split, effort: Effort) -> DataFrame:
    """Rank each regressor type by mean R2 on the same folds. Refit the best one and log its test R2."""
    names = list(effort.leaderboard)
    search_result = search(
        list(effort.leaderboard.values()), split, effort.leaderboard_folds
    )
    ranks = positions(names, [trial.mean("r2") for trial in search_result.trials])
    log.info(
        "the leader on %s is %s, with test R2 %s",
        split.train.inputs,
        names[ranks.index(1)],
        search_result.test.r2,
    )
    rows = [
        (
            name,
            len(trial.folds),
            trial.mean("r2"),
            trial.mean("mae"),
            trial.mean("rmse"),
            rank,
        )
        for name, trial, rank in zip(names, search_result.trials, ranks, strict=True)
    ]
    schema = "model string, fold_count int, mean_r2 double, mean_mae double, mean_rmse double, position int"
    return create_local_df(split.rows.sparkSession, rows, schema)


def build_stability_report(regressor: Regressor, folds: Folds) -> DataFrame:
    """Return the row count and R2 for each repeat and fold, along with the overall mean R2 and mean absolute R2."""
    (trial,) = cross_validate([regressor], folds)
    means = (
        trial.mean("r2"),
        mean_of_known(abs(r2) for r2 in trial.scores("r2") if r2 is not None),
    )
    rows = [
        (*fold_key, fold.row_count, fold.r2, *means)
        for fold_key, fold in zip(folds.numbers, trial.folds, strict=True)
    ]
    schema = "repeat_no int, fold_no int, row_count bigint, r2 double, mean_r2 double, mean_abs_r2 double"
    return create_local_df(folds.dealt.rows.sparkSession, rows, schema)
