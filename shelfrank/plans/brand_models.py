"""Jobs that tune and validate the models for the fortnightly and recency-weighted brand scores."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.models.datasets import (
    SEED,
    Dataset,
    assign_folds,
    prepare_trainable_dataset,
)
from shelfrank.models.grids import effort_named, random_hubers
from shelfrank.models.importance import importances
from shelfrank.models.metrics import regression_metrics, rmse_per_round
from shelfrank.models.regressors import Boosting, Huber
from shelfrank.models.reports import (
    leaderboard,
    build_search_report,
    build_stability_report,
)
from shelfrank.models.validation import mean_of_known, out_of_fold_predictions, search
from shelfrank.operators.features import build_features_per_mode
from shelfrank.operators.joins import union_with_label
from shelfrank.operators.modes import RECENT_FEEDS, ScoringMode, fortnight, recency_mode
from shelfrank.plans.defaults import AS_OF_TIME, DEFAULT_EFFORT
from shelfrank.plans.steps import load_features
from shelfrank.runtime import materialize, run_concurrently, create_local_df
from shelfrank.sources.feeds import read_feeds

log = logging.getLogger(__name__)


def brand_boosting_mae_search(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    effort: str = DEFAULT_EFFORT,
) -> DataFrame:
    """Tune boosted trees by mean absolute error for the fortnightly and recency brand models."""
    grid = effort_named(effort).brand_boosting

    def tune(mode: ScoringMode, dataset: Dataset) -> DataFrame:
        search_result = search(grid.candidates, dataset.train_test(), grid.folds, "mae")
        gains = dict(
            zip(dataset.inputs, importances(spark, search_result.model), strict=True)
        )
        log.info(
            "best %s model: %s, with mean gains %s",
            mode.name,
            search_result.best.regressor.describe(),
            gains,
        )
        return build_search_report(spark, search_result, "mae")

    return _run_for_both_modes(spark, data_dir, as_of, tune)


def brand_boosting_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    folds: int = 10,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Estimate the error of the fortnightly and recency brand models by shuffled cross-validation over all brands."""

    def cross_validate(_: ScoringMode, dataset: Dataset) -> DataFrame:
        predictions_df = materialize(
            out_of_fold_predictions(
                Boosting(rounds=rounds), assign_folds(dataset, folds)
            )
        )
        fold_rmses = [
            fold.rmse
            for fold in sorted(
                regression_metrics(predictions_df, ["fold_no"]).collect()
            )
        ]
        return predictions_df.withColumns(
            {
                "fold_rmse": element_at(lit(fold_rmses), col("fold_no")),
                "mean_rmse": lit(mean_of_known(fold_rmses)),
            }
        )

    return _run_for_both_modes(spark, data_dir, as_of, cross_validate)


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Report train and test RMSE per boosting round of the fortnightly and recency brand models to spot overfitting."""

    def compute_learning_curve(_: ScoringMode, dataset: Dataset) -> DataFrame:
        split = dataset.train_test()
        model = Boosting(rounds=rounds).fit(split.train)
        rmse_pairs = zip(
            rmse_per_round(model, split.train),
            rmse_per_round(model, split.test),
            strict=True,
        )
        return create_local_df(
            spark,
            [
                (round_no, split.train.count, split.test.count, *pair)
                for round_no, pair in enumerate(rmse_pairs, start=1)
            ],
            "round_no int, train_count bigint, test_count bigint, train_rmse double, test_rmse double",
        )

    return _run_for_both_modes(spark, data_dir, as_of, compute_learning_curve)


def recency_huber_random_search(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    draws: int = 10,
    folds: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Tune Huber regression on recency-weighted brand signals by random search, including the default parameters."""
    dataset = prepare_trainable_dataset(
        load_features(spark, data_dir, recency_mode(as_of, rate), "brand")
    )
    search_result = search(random_hubers(draws, seed), dataset.train_test(), folds)
    coefficients = dict(
        zip(dataset.inputs, importances(spark, search_result.model), strict=True)
    )
    log.info(
        "best model: %s, with coefficients %s",
        search_result.best.regressor.describe(),
        coefficients,
    )
    rows = []
    for candidate_no, trial in enumerate(search_result.trials):
        is_best = trial is search_result.best
        huber = trial.regressor
        rows.append(
            (
                candidate_no,
                huber.epsilon,
                huber.alpha,
                trial.mean("r2"),
                is_best,
                search_result.test.r2 if is_best else None,
            )
        )
    return create_local_df(
        spark,
        rows,
        "candidate_no int, epsilon double, alpha double, mean_r2 double, is_best boolean, test_r2 double",
    )


def recency_huber_repeated_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    folds: int = 10,
    repeats: int = 10,
) -> DataFrame:
    """Estimate the stability of Huber regression on recency-weighted brand signals by repeated cross-validation."""
    dataset = prepare_trainable_dataset(
        load_features(spark, data_dir, recency_mode(as_of, rate), "brand")
    )
    cv_folds = assign_folds(dataset.train_test().train, folds, repeats)
    return build_stability_report(Huber(), cv_folds).withColumnRenamed(
        "row_count", "brand_count"
    )


def brand_regressor_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    effort: str = DEFAULT_EFFORT,
) -> DataFrame:
    """Compare eight regressor types on fortnightly and recency-weighted brand signals, to benchmark boosting."""
    search_config = effort_named(effort)
    return _run_for_both_modes(
        spark,
        data_dir,
        as_of,
        lambda _, dataset: leaderboard(dataset.train_test(), search_config),
    )


def _run_for_both_modes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    study: Callable[[ScoringMode, Dataset], DataFrame],
) -> DataFrame:
    modes = [fortnight(as_of.date()), recency_mode(as_of)]
    feature_tables = build_features_per_mode(
        read_feeds(spark, data_dir, RECENT_FEEDS), modes, "brand"
    )
    results = run_concurrently(
        spark,
        lambda features: study(features.mode, prepare_trainable_dataset(features)),
        feature_tables,
    )
    return union_with_label(
        "mode", {mode.name: result for mode, result in zip(modes, results, strict=True)}
    )
