"""Tests for datasets, regressors and searches, using data where purchases depend only on the wishlist signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from shelfrank.errors import TrainingError
from shelfrank.models.datasets import (
    LABEL_COL,
    SHUFFLE_POSITION_COL,
    assign_folds,
    prepare_dataset,
    prepare_trainable_dataset,
)
from shelfrank.models.huber import (
    HuberFit,
    _measure,
    fit_huber_models,
    with_out_of_fold_predictions,
)
from shelfrank.models.importance import (
    importances,
    positions,
    validate_importances,
    normalize_importances,
)
from shelfrank.models.metrics import (
    evaluate,
    compute_huber_objective,
    regression_metrics,
    rmse_per_round,
)
from shelfrank.models.regressors import Boosting, ElasticNet, Forest, Huber, Ridge, Tree
from shelfrank.models.trees import SavedForest, compute_split_statistics
from shelfrank.operators.features import FeatureTable
from shelfrank.operators.modes import ALL_TIME
from shelfrank.runtime import create_local_df
from tests.helpers import fit_reference_huber, fit_reference_ridge, collect_rows
from tests.shops import make_wishlist_driven_counts

INPUT_COLUMNS = list(ALL_TIME.signals.inputs)


def make_features(spark, counts):
    rows = [
        (product, *signals, float(signals[-1])) for product, signals in counts.items()
    ]
    schema = "product_id bigint, a bigint, b bigint, c bigint, d bigint, e double"
    return FeatureTable(
        create_local_df(spark, rows, schema).toDF("product_id", *ALL_TIME.signals),
        "product_id",
        ALL_TIME,
    )


def features_to_pandas(data):
    return data.rows.select("product_id", *INPUT_COLUMNS, LABEL_COL).toPandas()


def collect_product_ids(data):
    return {row.product_id for row in data.rows.select("product_id").collect()}


def collect_predictions(model, data):
    return np.array(
        [row.prediction for row in sorted(model.transform(data.rows).collect())]
    )


@pytest.fixture(scope="module")
def features(spark):
    return make_features(spark, make_wishlist_driven_counts(201))


@pytest.fixture(scope="module")
def products(features):
    return prepare_trainable_dataset(features)


@pytest.fixture(scope="module")
def split(products):
    return products.train_test()


def test_split_holds_out_thirty_percent_rounded_up(split):
    assert (
        (len(collect_product_ids(split.train)), len(collect_product_ids(split.test)))
        == (split.train.count, split.test.count)
        == (140, 61)
    )
    assert 80 < np.mean(list(collect_product_ids(split.test))) < 120


def test_split_depends_on_seed_but_not_row_order_or_partitioning(features, split):
    reordered = replace(
        features, raw=features.raw.orderBy(desc("product_id")).repartition(5)
    )
    assert collect_product_ids(
        prepare_dataset(reordered).train_test().test
    ) == collect_product_ids(split.test)
    assert collect_product_ids(
        prepare_dataset(features, seed=7).train_test().test
    ) != collect_product_ids(split.test)


def test_folds_are_balanced_and_differ_between_repeats(split):
    folds = assign_folds(split.train, folds=9, repeats=3)
    rows = folds.dealt.rows.select("product_id", "repeat_no", "fold_no").toPandas()
    assignments = rows.pivot(index="product_id", columns="repeat_no").fold_no
    assert set(assignments.index) == collect_product_ids(split.train)
    for repeat_no in (1, 2, 3):
        assert sorted(assignments[repeat_no].value_counts()) == [15] * 4 + [16] * 5
    assert len(assignments.groupby([1, 2])) > 50
    assert set(assignments.index[assignments[1] == 4]) == collect_product_ids(
        assign_folds(split.train, 9).split(1, 4).test
    )
    assert set(assignments.index[assignments[3] == 4]) == collect_product_ids(
        folds.split(3, 4).test
    )


def test_fold_count_is_reduced_to_avoid_single_row_folds(spark):
    folds = assign_folds(
        prepare_trainable_dataset(make_features(spark, make_wishlist_driven_counts(9))),
        10,
    )
    splits = [folds.split(*fold_key) for fold_key in folds.numbers]
    assert [
        (len(collect_product_ids(fold.test)), fold.test.count) for fold in splits
    ] == [(3, 3), (2, 2), (2, 2), (2, 2)]


def test_too_few_rows_or_constant_signal_raises(spark):
    with pytest.raises(TrainingError, match="only 7 occur"):
        prepare_trainable_dataset(make_features(spark, make_wishlist_driven_counts(7)))
    with pytest.raises(TrainingError, match="constant signal no_of_adds_to_cart"):
        prepare_trainable_dataset(
            make_features(
                spark,
                {product: (product, product, 1, product) for product in range(20)},
            )
        )


@pytest.mark.parametrize("alpha", [0.0, 1.0, 25.0])
def test_ridge_matches_closed_form_solution(products, alpha):
    pdf = features_to_pandas(products)
    model = Ridge(alpha).fit(products)
    actual = (*model.coefficients, model.intercept, evaluate(model, products).r2)
    assert actual == pytest.approx(
        fit_reference_ridge(pdf[INPUT_COLUMNS], pdf[LABEL_COL], alpha), abs=1e-8
    )


def test_lasso_zeroes_out_noise_features(spark, products):
    clicks, wishlist, cart = importances(spark, ElasticNet(l1_ratio=1.0).fit(products))
    assert (clicks, cart) == (0, 0)
    assert wishlist > 0.9


@pytest.mark.parametrize("huber", [Huber(), Huber(alpha=0.9, epsilon=1.05)])
def test_huber_converges_and_is_robust_to_outliers(spark, huber):
    counts = {
        product: (*row[:3], 900 if product % 20 == 0 else row[3])
        for product, row in make_wishlist_driven_counts(200).items()
    }
    data = prepare_trainable_dataset(make_features(spark, counts))
    pdf = features_to_pandas(data)
    model = huber.fit(data)
    _, min_objective = fit_reference_huber(
        pdf[INPUT_COLUMNS], pdf[LABEL_COL], huber.epsilon, huber.alpha
    )
    assert compute_huber_objective(model, huber, data) == pytest.approx(
        min_objective, rel=1e-3
    )
    inliers = replace(data, rows=data.rows.where("product_id % 20 <> 0"))
    assert (
        evaluate(model, inliers).mae
        < evaluate(Ridge(alpha=0.0).fit(data), inliers).mae / 10
    )


def test_huber_converges_with_high_leverage_point(spark):
    data = prepare_trainable_dataset(
        make_features(
            spark, {**make_wishlist_driven_counts(300), 0: (10**7, 10**6, 10**6, 10**5)}
        )
    )
    pdf = features_to_pandas(data)
    _, min_objective = fit_reference_huber(pdf[INPUT_COLUMNS], pdf[LABEL_COL])
    assert compute_huber_objective(Huber().fit(data), Huber(), data) == pytest.approx(
        min_objective, rel=1e-6
    )


def test_huber_handles_exact_fit_and_collinear_features(spark):
    data = prepare_trainable_dataset(
        make_features(
            spark,
            {
                product: (product, product, product % 3, product)
                for product in range(12)
            },
        )
    )
    model = Huber().fit(data)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [0.5, 0.5, 0, 0], abs=1e-6
    )
    assert 0 < model.scale < 1e-9


@pytest.mark.parametrize(
    "regressor", [Forest(tree_count=10), Boosting(rounds=4), Tree()]
)
def test_tree_models_learn_signal_without_test_label_leakage(
    spark, products, split, regressor
):
    model = regressor.fit(split.train)
    assert evaluate(model, split.test).r2 > 0.9
    assert normalize_importances(importances(spark, model))[1] > 0.5

    corrupted_df = products.rows.withColumn(
        LABEL_COL,
        when(col(SHUFFLE_POSITION_COL) > split.train.count, 0.5).otherwise(
            col(LABEL_COL)
        ),
    )
    refit_model = regressor.fit(replace(products, rows=corrupted_df).train_test().train)
    assert (
        collect_predictions(refit_model, products).tolist()
        == collect_predictions(model, products).tolist()
    )


def test_tree_distinguishes_best_sellers_in_long_tailed_data(spark):
    counts = {
        rank: (10**6 // rank, 10**5 // rank, 10**4 // rank, 10**5 // rank)
        for rank in range(1, 3001)
    }
    data = prepare_trainable_dataset(make_features(spark, counts))
    assert evaluate(Tree().fit(data), data).r2 > 0.99


def test_boosting_learns_signal_when_extreme_label_is_held_out(spark):
    data = prepare_trainable_dataset(
        make_features(
            spark, {**make_wishlist_driven_counts(300), 0: (50, 50, 50, 10**6)}
        )
    )
    train = data.split(col("product_id") == 0, 1).train
    model = Boosting(rounds=3).fit(train)
    assert evaluate(model, train).r2 > 0.9
    assert normalize_importances(importances(spark, model))[1] > 0.5


def test_all_hundred_boosted_trees_have_splits(spark):
    data = prepare_trainable_dataset(
        make_features(
            spark, {**make_wishlist_driven_counts(300), 0: (50, 50, 50, 10**4)}
        )
    )
    model = Boosting(max_depth=2).fit(data)
    assert model.getNumTrees == 100 and all(tree.numNodes > 1 for tree in model.trees)


def test_tree_splits_between_all_distinct_values_unless_max_bins_is_set(spark):
    data = prepare_trainable_dataset(
        make_features(
            spark, {n: (1000 + n, 1 + (n == 0), 1 + (n == 0), n) for n in range(500)}
        )
    )
    assert len(set(collect_predictions(Tree().fit(data), data))) == 500
    assert len(set(collect_predictions(Tree(max_bins=10).fit(data), data))) <= 11


def spy_on_fits(monkeypatch, regressor_cls):
    calls, original_fit = [], regressor_cls.fit
    monkeypatch.setattr(
        regressor_cls,
        "fit",
        lambda regressor, data: calls.append(regressor)
        or original_fit(regressor, data),
    )
    return calls


def test_truncated_forest_averages_first_trees_of_full_forest(spark, split):
    full_forest = Forest(max_depth=3, tree_count=5).fit(split.train)
    expected = np.mean(
        [collect_predictions(tree, split.test) for tree in full_forest.trees[:2]],
        axis=0,
    )
    assert collect_predictions(
        SavedForest(spark, full_forest).cut(2, 2), split.test
    ) == pytest.approx(expected)


def test_nodes_below_min_samples_split_are_not_split(split):
    forests = [
        Forest(max_depth=5, min_samples_split=size, tree_count=2).fit(split.train)
        for size in (2, 30, 1000)
    ]
    full_count, pruned_count, root_only_count = (
        len(set(collect_predictions(forest, split.train))) for forest in forests
    )
    assert full_count > pruned_count > root_only_count == 1
    assert evaluate(forests[1], split.test).r2 > 0.9


def test_each_boosting_round_shrinks_residual_by_learning_rate(spark):
    counts = {
        product: (1 + product % 2, 1 + product // 2 % 2, 1 + product // 4 % 2, 1)
        for product in range(16)
    }
    counts = {
        product: (a, b, c, 1 + 8 * (a - 1) + 2 * (b - 1))
        for product, (a, b, c, _) in counts.items()
    }
    data = prepare_trainable_dataset(make_features(spark, counts))
    model = Boosting(max_depth=1, rounds=3, learning_rate=0.3).fit(data)
    assert rmse_per_round(model, data) == pytest.approx([0.1, 0.07, 0.049], abs=1e-6)
    counts, gains = zip(*compute_split_statistics(spark, model), strict=True)
    assert counts == (1, 2, 0)
    assert gains == pytest.approx(
        [16 * 0.4**2, 16 * (0.1**2 + 0.07**2) / 2, 0], abs=1e-5
    )


def test_metrics_per_group(spark):
    rows = [("a", 0.0, 1.0), ("a", 2.0, 5.0), ("flat", 0.1, 0.1), ("flat", 0.1, 0.1)]
    metrics = regression_metrics(
        create_local_df(spark, rows, "g string, label double, prediction double"), ["g"]
    )
    assert sorted(collect_rows(metrics)) == [
        ("a", 2, -4.0, 2.0, 5**0.5),
        ("flat", 2, None, 0.0, 0.0),
    ]


def test_importance_normalization_ranking_and_validation():
    assert normalize_importances([-1.0, 2.0, 1.0]) == [-0.5, 1.0, 0.5]
    assert normalize_importances([-1.0, 1.0, 0.0]) == [None] * 3
    assert positions(["d", "c", "b", "a"], [1.0, 1.0, -2.0, None]) == [2, 1, 3, 4]
    with pytest.raises(TrainingError, match="no split"):
        validate_importances([0, 0, 0], "boosting")


def test_batched_huber_fits_share_passes_without_exploding_rows(split, monkeypatch):
    folds = assign_folds(split.train, folds=2, repeats=2)
    folds_df = folds.dealt.rows
    input_cols = folds.dealt.inputs
    fits = [
        HuberFit(0.001, epsilon, 3, 0.0, *fold_key)
        for epsilon in (1.2, 1.35, 1.9)
        for fold_key in folds.numbers
    ]
    unbatched = [
        fit_huber_models(folds_df, input_cols, [fit])[0] for fit in (fits[0], fits[-1])
    ]
    query_plans = []
    original_collect = type(folds_df).collect

    def collect_spy(df):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(folds_df), "collect", collect_spy)
    first, *_, last = fit_huber_models(folds_df, input_cols, fits)
    assert np.array([first, last]) == pytest.approx(np.array(unbatched))
    assert len(query_plans) == 4 and not any("Generate" in plan for plan in query_plans)


@pytest.mark.parametrize("epsilons", [(1.35,), (1.35, 1.5, 1.9)])
def test_huber_deduplicates_rows_and_weights_them_by_count(
    spark, monkeypatch, epsilons
):
    repeated = [
        signals
        for product, signals in make_wishlist_driven_counts(40).items()
        for _ in range(1 + product % 7)
    ]
    data = prepare_trainable_dataset(make_features(spark, dict(enumerate(repeated))))
    row_counts = set()

    def measure_spy(df, *args):
        row_counts.add(df.count())
        return _measure(df, *args)

    monkeypatch.setattr("shelfrank.models.huber._measure", measure_spy)
    train_df = data.rows.withColumns({"repeat_no": lit(1), "fold_no": lit(1)})
    solution, *_ = fit_huber_models(
        train_df,
        INPUT_COLUMNS,
        [HuberFit(0.0001, epsilon, 100, 1e-12) for epsilon in epsilons],
    )
    pdf = features_to_pandas(data)
    assert solution[:-1] == pytest.approx(
        fit_reference_huber(pdf[INPUT_COLUMNS], pdf[LABEL_COL])[0], abs=1e-6
    )
    assert row_counts == {len(set(map(tuple, repeated)))}


def test_out_of_fold_predictions_use_only_models_that_held_out_the_row(split):
    folds = assign_folds(split.train, 3)
    fold_models = [
        (HuberFit(0.0, 1.35, 1, 0.0, 1, fold_no), np.array([0, 0, 0, fold_no, 1.0]))
        for fold_no in (1, 2, 3)
    ]
    predicted = with_out_of_fold_predictions(
        folds.dealt.rows, folds.dealt.inputs, fold_models
    ).collect()
    assert len(predicted) == split.train.count
    assert all(row.prediction == row.fold_no == row.plane + 1 for row in predicted)
