"""Tests for model training, tuning and validation jobs, using reference implementations and holdout accuracy."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfrank.errors import TrainingError
from shelfrank.plans import brand_models, feature_tables, product_models, product_tuning
from shelfrank.sources.tables import Snapshot
from tests.helpers import (
    fit_reference_huber,
    huber_loss,
    min_max_scale,
    reference_r2,
    fit_reference_ridge,
    query_to_pandas,
)

INPUT_COLUMNS = ["clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart"]
SCALED_INPUT_COLUMNS = ["scaled_clicks", "scaled_wishlist", "scaled_cart"]
TREES, ROUNDS = 10, 3

JOB_OPTIONS = {
    feature_tables.product_train_test_split: {},
    product_models.forest_purchase_predictions: {"trees": TREES},
    product_models.boosted_purchase_predictions: {"rounds": ROUNDS},
    product_models.huber_purchase_predictions: {},
    product_models.holdout_regression_metrics: {"trees": TREES, "rounds": ROUNDS},
    product_models.forest_signal_importance: {"trees": TREES},
    product_models.boosted_signal_importance: {"rounds": ROUNDS},
    product_tuning.best_model_selection: {"effort": "quick"},
    product_tuning.regressor_leaderboard: {"effort": "quick"},
    feature_tables.product_fold_assignment: {"folds": 3, "repeats": 2},
    product_tuning.huber_repeated_cross_validation: {"folds": 3, "repeats": 2},
    brand_models.brand_boosting_cross_validation: {"folds": 4, "rounds": ROUNDS},
    brand_models.boosting_learning_curve: {"rounds": ROUNDS},
    brand_models.brand_boosting_mae_search: {"effort": "quick"},
    brand_models.recency_huber_random_search: {"draws": 2, "folds": 3},
    brand_models.brand_regressor_leaderboard: {"effort": "quick"},
    brand_models.recency_huber_repeated_cross_validation: {},
}


@pytest.fixture(scope="module")
def run(spark, planted_dir):
    """Yield a function that returns a job's result.

    All jobs are submitted up front and run concurrently, since scheduling overhead dominates fits on so few rows.
    """

    def run_job(job):
        pdf = job(spark, planted_dir, **JOB_OPTIONS[job]).toPandas()
        return pdf.set_index("product_id").sort_index() if "product_id" in pdf else pdf

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOB_OPTIONS}
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def split(run):
    return run(feature_tables.product_train_test_split)


@pytest.fixture(scope="module")
def predictions(run):
    return {
        "forest": run(product_models.forest_purchase_predictions),
        "boosting": run(product_models.boosted_purchase_predictions),
        "huber": run(product_models.huber_purchase_predictions),
    }


def test_train_test_split_contains_scaled_signals(split, planted_dir):
    reference = query_to_pandas("product_feature_tables", planted_dir).sort_values(
        "product_id"
    )
    expected = reference[[*SCALED_INPUT_COLUMNS, "scaled_unique_purchases"]].to_numpy()
    assert split[[*INPUT_COLUMNS, "label"]].to_numpy() == pytest.approx(expected)
    assert split.is_test.sum() == 18


def test_models_share_split_and_predict_test_set_accurately(split, predictions):
    for pdf in predictions.values():
        assert pdf[["label", "is_test"]].equals(split[["label", "is_test"]])
        assert reference_r2(pdf.label[pdf.is_test], pdf.prediction[pdf.is_test]) > 0.9


def test_huber_flags_outliers_beyond_threshold(split, predictions):
    huber = predictions["huber"]
    train = split[~split.is_test]
    solution, _ = fit_reference_huber(train[INPUT_COLUMNS], train.label)
    assert huber.prediction.to_numpy() == pytest.approx(
        split[INPUT_COLUMNS] @ solution[:3] + solution[3], abs=1e-4
    )
    assert huber.is_outlier.equals(
        (huber.label - huber.prediction).abs() > 1.35 * huber.sigma
    )
    assert 0 < huber.is_outlier.sum() < len(huber)


def test_holdout_metrics_match_predictions(run, split, predictions):
    train = split[~split.is_test]
    *coefs, intercept, _ = fit_reference_ridge(train[INPUT_COLUMNS], train.label)
    predictions_by_model = {
        **predictions,
        "ridge": split.assign(prediction=split[INPUT_COLUMNS] @ coefs + intercept),
    }
    metrics = run(product_models.holdout_regression_metrics)
    assert len(metrics) == 8
    for model, subset, *actual in metrics.itertuples(index=False):
        rows = predictions_by_model[model][split.is_test == (subset == "test")]
        error = rows.prediction - rows.label
        expected = [
            len(rows),
            reference_r2(rows.label, rows.prediction),
            error.abs().mean(),
            (error**2).mean() ** 0.5,
        ]
        assert actual == pytest.approx(expected)


def test_tree_importances_rank_wishlist_first(run):
    forest = run(product_models.forest_signal_importance).set_index("feature")
    assert forest.importance.sum() == pytest.approx(1)
    assert (
        forest.position[INPUT_COLUMNS[1]] == 1
        and forest.importance[INPUT_COLUMNS[1]] > 0.5
    )

    boosting = run(product_models.boosted_signal_importance).set_index("feature")
    assert boosting.gain_share.idxmax() == INPUT_COLUMNS[1]
    assert boosting.split_share.to_numpy() == pytest.approx(
        boosting.split_count / boosting.split_count.sum()
    )
    assert (
        set(boosting.rounds) == {ROUNDS} and boosting.split_count.sum() <= 63 * ROUNDS
    )


def test_ridge_coefficients(spark, dirty_dir):
    reference = query_to_pandas("product_feature_tables", dirty_dir)
    *coefs, intercept, r2 = fit_reference_ridge(
        reference[SCALED_INPUT_COLUMNS], reference.scaled_unique_purchases
    )
    result = (
        product_models.ridge_signal_coefficients(spark, dirty_dir)
        .toPandas()
        .set_index("feature")
        .loc[INPUT_COLUMNS]
    )
    ranked = sorted(coefs, reverse=True)
    expected = [
        [coef, coef / sum(coefs), ranked.index(coef) + 1, intercept, r2]
        for coef in coefs
    ]
    assert result.to_numpy() == pytest.approx(np.array(expected))


@pytest.mark.parametrize("shop", ["dirty_dir", "sample_dir"])
def test_huber_coefficients_minimize_objective(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    reference = query_to_pandas("product_feature_tables", data_dir)
    inputs = reference[SCALED_INPUT_COLUMNS].to_numpy()
    label = reference.scaled_unique_purchases
    result = (
        product_models.huber_signal_coefficients(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[INPUT_COLUMNS]
    )
    coefs = result.coefficient.to_numpy()
    fit = result.iloc[0]
    assert fit.objective == pytest.approx(
        huber_loss(label - inputs @ coefs - fit.intercept, coefs, fit.sigma)
    )
    assert fit.objective == pytest.approx(
        fit_reference_huber(inputs, label)[1], rel=1e-3
    )


@pytest.mark.parametrize("shop", ["flat_dir", "empty_dir"])
def test_constant_signal_or_empty_input_returns_no_rows_or_raises(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    for job in (
        feature_tables.product_train_test_split,
        feature_tables.product_fold_assignment,
        product_models.ridge_signal_coefficients,
        product_models.huber_signal_coefficients,
        product_models.category_signal_models,
    ):
        assert job(spark, data_dir).collect() == []
    with pytest.raises(TrainingError):
        product_models.forest_purchase_predictions(spark, data_dir)


def test_fits_one_model_per_category_with_enough_products(spark, sample_dir):
    products = query_to_pandas("product_feature_tables", sample_dir).merge(
        query_to_pandas("product_categories", sample_dir)
    )
    expected = {}
    for category, group in products.groupby("category"):
        scaled = min_max_scale(
            group[[*INPUT_COLUMNS, "no_of_unique_purchases"]]
        ).dropna()
        if len(scaled) >= 8:
            expected[category] = pytest.approx(
                (
                    len(scaled),
                    *fit_reference_ridge(scaled[INPUT_COLUMNS], scaled.iloc[:, 3]),
                )
            )
    assert 0 < len(expected) < products.category.nunique()
    assert {
        row[0]: row[1:]
        for row in product_models.category_signal_models(spark, sample_dir).collect()
    } == expected


def verify_and_get_best_row(results, metric):
    """Assert that only the search candidate with the best mean score is flagged as best, and return its row."""
    means = results[f"mean_{metric}"]
    best_idx = means.idxmax() if metric == "r2" else means.idxmin()
    assert (
        results.index[results.is_best].tolist()
        == results.index[results[f"test_{metric}"].notna()].tolist()
        == [best_idx]
    )
    if f"fold_{metric}" in results:
        assert means.tolist() == pytest.approx(
            [np.mean(scores) for scores in results[f"fold_{metric}"]]
        )
    return results.loc[best_idx]


def test_model_selection_chooses_linear_model(run):
    selection = run(product_tuning.best_model_selection).set_index("model")
    assert (
        selection.index[selection.chosen].tolist()
        == selection.index[selection.best_signed].tolist()
        == ["huber"]
    )
    assert set(selection.test_count) == {18}


@pytest.mark.parametrize("name", ["forest", "boosting", "huber"])
def test_grid_search_saves_model_used_in_model_selection(
    spark, run, split, planted_dir, tmp_path, name
):
    job = getattr(product_tuning, f"{name}_grid_search")
    best = verify_and_get_best_row(
        job(spark, planted_dir, output_dir=str(tmp_path), effort="quick").toPandas(),
        "r2",
    )
    saved_model = PipelineModel.load(
        Snapshot(spark, f"{tmp_path}/{name}_model").folder()
    )
    test = split[split.is_test]
    predicted = saved_model.transform(
        spark.createDataFrame(test[INPUT_COLUMNS].to_numpy().tolist(), INPUT_COLUMNS)
    ).toPandas()
    assert reference_r2(test.label, predicted.prediction) == pytest.approx(best.test_r2)
    selection_row = (
        run(product_tuning.best_model_selection).set_index("model").loc[name]
    )
    assert (best.mean_r2, best.test_r2) == (selection_row.cv_r2, selection_row.test_r2)


def test_linear_models_rank_highest_on_linear_data(run):
    leaderboard = run(product_tuning.regressor_leaderboard).sort_values("position")
    assert leaderboard.position.tolist() == list(range(1, 9))
    assert (
        leaderboard.mean_r2.is_monotonic_decreasing
        and (leaderboard.mean_mae <= leaderboard.mean_rmse).all()
    )
    assert set(leaderboard.model[:4]) == {
        "least_squares",
        "lasso",
        "elastic_net",
        "huber",
    }


def test_repeated_cross_validation_uses_published_fold_assignment(run, split):
    folds = run(feature_tables.product_fold_assignment).dropna().join(split)
    result = run(product_tuning.huber_repeated_cross_validation)
    assert len(result) == 6
    for row in result.itertuples():
        repeat = folds[folds.repeat_no == row.repeat_no]
        train = repeat[repeat.fold_no != row.fold_no]
        test = repeat[repeat.fold_no == row.fold_no]
        solution, _ = fit_reference_huber(train[INPUT_COLUMNS], train.label)
        assert row.product_count == len(test)
        assert row.r2 == pytest.approx(
            reference_r2(test.label, test[INPUT_COLUMNS] @ solution[:3] + solution[3]),
            abs=1e-5,
        )
        assert (row.mean_r2, row.mean_abs_r2) == pytest.approx(
            (result.r2.mean(), result.r2.abs().mean())
        )


def test_brand_cross_validation_rmse_matches_predictions(run):
    result = run(brand_models.brand_boosting_cross_validation)
    assert result.groupby(["mode", "fold_no"]).size().tolist() == [15] * 8
    for _, brands in result.groupby("mode"):
        rmse_by_fold = ((brands.label - brands.prediction) ** 2).groupby(
            brands.fold_no
        ).mean() ** 0.5
        assert brands.fold_rmse.to_numpy() == pytest.approx(
            rmse_by_fold[brands.fold_no].to_numpy()
        )
        assert brands.mean_rmse.to_numpy() == pytest.approx(rmse_by_fold.mean())
        assert 0 < rmse_by_fold.mean() < brands.label.std() / 3


def test_training_rmse_decreases_each_boosting_round(run):
    curves = run(brand_models.boosting_learning_curve)
    assert set(curves["mode"]) == {"fortnight", "recency"}
    for _, curve in curves.groupby("mode"):
        assert curve.round_no.tolist() == [1, 2, 3]
        assert (
            curve.train_rmse.is_monotonic_decreasing
            and (curve.train_rmse < curve.test_rmse).all()
        )
        assert (set(curve.train_count), set(curve.test_count)) == ({42}, {18})


def test_brand_searches_flag_one_best_candidate(run):
    by_mode = run(brand_models.brand_boosting_mae_search).groupby("mode")
    assert [
        verify_and_get_best_row(results, "mae").test_mae < 0.1 for _, results in by_mode
    ] == [True, True]
    random_search = run(brand_models.recency_huber_random_search)
    assert random_search.candidate_no.tolist() == [0, 1, 2]
    assert verify_and_get_best_row(random_search, "r2").test_r2 > 0.9


def test_brand_models_are_ranked_and_cross_validated_on_training_set(run):
    leaderboards = run(brand_models.brand_regressor_leaderboard)
    assert (
        leaderboards.groupby("mode").position.agg(sorted).tolist()
        == [list(range(1, 9))] * 2
    )
    assert (leaderboards.mean_r2[leaderboards.position == 1] > 0.99).all()
    cv_results = run(brand_models.recency_huber_repeated_cross_validation)
    assert cv_results.groupby("repeat_no").brand_count.sum().tolist() == [42] * 10
    assert cv_results.r2.median() > 0.9
