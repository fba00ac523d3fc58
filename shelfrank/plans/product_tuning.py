"""Jobs that tune, compare and cross-validate the product models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.datasets import assign_folds
from shelfrank.models.grids import effort_named
from shelfrank.models.regressors import UNLIMITED_DEPTH, Huber
from shelfrank.models.reports import (
    leaderboard,
    build_search_report,
    build_stability_report,
)
from shelfrank.models.saved import build_pipeline_model
from shelfrank.models.selection import (
    Contest,
    choose_model,
    selection_values,
    tune_contenders,
)
from shelfrank.models.validation import Search
from shelfrank.operators.modes import ALL_TIME
from shelfrank.operators.scoring import sort_by_score, score_features
from shelfrank.plans.defaults import DEFAULT_EFFORT
from shelfrank.plans.steps import load_product_features, load_product_split
from shelfrank.runtime import create_local_df
from shelfrank.sources.outputs import OutputStores

# Trees never reach either depth limit, so forests with these limits reuse the same fitted models.
_FOREST_DEPTHS = (UNLIMITED_DEPTH, 80)


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    effort: str = DEFAULT_EFFORT,
) -> DataFrame:
    """Tune the random forest by cross-validated grid search, then refit, evaluate and save the best candidate."""
    return _grid_search(spark, data_dir, "forest", effort, output_dir)


def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    effort: str = DEFAULT_EFFORT,
) -> DataFrame:
    """Tune the boosted trees by cross-validated grid search, then refit, evaluate and save the best candidate."""
    return _grid_search(spark, data_dir, "boosting", effort, output_dir)


def huber_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    effort: str = DEFAULT_EFFORT,
) -> DataFrame:
    """Tune Huber regression by cross-validated grid search, then refit, evaluate and save the best candidate."""
    return _grid_search(spark, data_dir, "huber", effort, output_dir)


def best_model_selection(
    spark: SparkSession, data_dir: str, *, effort: str = DEFAULT_EFFORT
) -> DataFrame:
    """Evaluate the three tuned regressors on the test set, and report which would supply the score weights.

    ``chosen`` uses the absolute R2 for tree models; ``best_signed`` marks the best model by signed R2.
    """
    search_config = effort_named(effort)
    searches = tune_contenders(load_product_split(spark, data_dir), search_config)
    test_r2 = {name: search.test.r2 for name, search in searches.items()}
    values = selection_values(test_r2)
    chosen = choose_model(test_r2)
    best_signed = choose_model(test_r2, signed=True)
    rows = [
        (
            *(
                name,
                search.best.regressor.describe(),
                search.test.row_count,
                search.best.mean("r2"),
            ),
            *(
                search.test.r2,
                search.test.mae,
                values[name],
                name == chosen,
                name == best_signed,
            ),
        )
        for name, search in searches.items()
    ]
    return create_local_df(
        spark,
        rows,
        "model string, parameters string, test_count bigint, cv_r2 double, "
        "test_r2 double, test_mae double, selection_value double, chosen boolean, best_signed boolean",
    )


def full_model_search_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Tune the main job's three regressors over their full grids, and report each candidate's R2 per fold.

    This takes hours. Results are checkpointed after each fit, so a rerun with the same ``output_dir`` resumes where
    the last run stopped. Saves each regressor's best model and exports product scores based on the selected one.
    """
    search_config, outputs = effort_named("full"), OutputStores(spark, output_dir)
    forests = [
        replace(forest, max_depth=depth)
        for depth in _FOREST_DEPTHS
        for forest in search_config.forest.candidates
    ]
    search_config = replace(
        search_config, forest=replace(search_config.forest, candidates=forests)
    )
    selection = Contest.hold(
        load_product_features(spark, data_dir),
        search_config,
        journal_dir=outputs.path("fold_results"),
    )

    rows = []
    for name, search in selection.searches.items():
        _save_best_model(outputs, name, search)
        for candidate_no, trial in enumerate(search.trials, start=1):
            is_best = trial is search.best
            trial_summary = (
                trial.mean("r2"),
                is_best,
                search.test.r2 if is_best else None,
                is_best and name == selection.chosen,
            )
            for fold_no, fold in enumerate(trial.folds, start=1):
                rows.append(
                    (
                        name,
                        candidate_no,
                        fold_no,
                        fold.row_count,
                        fold.r2,
                        *trial_summary,
                    )
                )
    outputs.snapshot("model_report").replace(selection.report())
    scores = score_features(selection.features, selection.weights)
    outputs.export_csv("product_scores_csv", sort_by_score(scores, "product_id"))
    return create_local_df(
        spark,
        rows,
        "model string, candidate_no int, fold_no int, product_count bigint, r2 double, "
        "mean_r2 double, is_best boolean, test_r2 double, chosen boolean",
    )


def regressor_leaderboard(
    spark: SparkSession, data_dir: str, *, effort: str = DEFAULT_EFFORT
) -> DataFrame:
    """Compare eight regressor types on the same folds, as a cross-check on model selection."""
    search_config = effort_named(effort)
    return leaderboard(load_product_split(spark, data_dir), search_config)


def huber_repeated_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 10, repeats: int = 10
) -> DataFrame:
    """Estimate the stability of Huber regression with repeated k-fold cross-validation on the training set."""
    cv_folds = assign_folds(load_product_split(spark, data_dir).train, folds, repeats)
    return build_stability_report(Huber(), cv_folds).withColumnRenamed(
        "row_count", "product_count"
    )


def _grid_search(
    spark: SparkSession, data_dir: str, model: str, effort: str, output_dir: str | None
) -> DataFrame:
    search_config = effort_named(effort)
    outputs = OutputStores(spark, output_dir)
    checkpoint_dir = output_dir and outputs.path("fold_results")
    search = tune_contenders(
        load_product_split(spark, data_dir), search_config, [model], checkpoint_dir
    )[model]
    _save_best_model(outputs, model, search)
    return build_search_report(spark, search, "r2")


def _save_best_model(outputs: OutputStores, name: str, search: Search) -> None:
    """Save the best model as a ``PipelineModel`` that requires only the three scaled input columns."""
    outputs.snapshot(f"{name}_model").replace_with(
        build_pipeline_model(search.model, ALL_TIME.signals.inputs).save
    )
