"""Jobs that fit and inspect untuned regressors of purchases on clicks, wishlist moves and cart adds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfrank.models.datasets import (
    LABEL_COL,
    MIN_TRAINING_ROWS,
    PREDICTION_COL,
    Split,
    prepare_dataset,
)
from shelfrank.models.importance import importances, positions, normalize_importances
from shelfrank.models.metrics import compute_huber_objective, regression_metrics
from shelfrank.models.regressors import Boosting, Forest, Huber, Regressor, Ridge
from shelfrank.models.trees import compute_split_statistics
from shelfrank.operators.categories import with_product_category
from shelfrank.operators.joins import union_with_label
from shelfrank.operators.modes import ALL_TIME
from shelfrank.operators.scaling import min_max_scale
from shelfrank.operators.statistics import fit_ridge_per_group
from shelfrank.plans.steps import (
    load_product_features,
    load_product_split,
    load_signals,
)
from shelfrank.runtime import materialize, run_concurrently, create_local_df
from shelfrank.sources.feeds import read_feed
from shelfrank.sources.schemas import VIEWS

_INPUT_COLUMNS = ALL_TIME.signals.inputs
_TRAINING_COLUMNS = (*_INPUT_COLUMNS, ALL_TIME.signals.label)
_PREDICTION_COLUMNS = ("product_id", LABEL_COL, "is_test", PREDICTION_COL)


def forest_purchase_predictions(
    spark: SparkSession, data_dir: str, *, trees: int = Forest.tree_count
) -> DataFrame:
    """Predict purchases for all products with a random forest fitted on the training set."""
    return _fit_and_predict(
        Forest(tree_count=trees), load_product_split(spark, data_dir)
    )


def boosted_purchase_predictions(
    spark: SparkSession, data_dir: str, *, rounds: int = Boosting.rounds
) -> DataFrame:
    """Predict purchases for all products with boosted trees fitted on the training set."""
    return _fit_and_predict(
        Boosting(rounds=rounds), load_product_split(spark, data_dir)
    )


def huber_purchase_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchases with Huber regression, and flag products with large residuals as outliers."""
    split = load_product_split(spark, data_dir)
    huber = Huber()
    model = huber.fit(split.train)
    residual = col(LABEL_COL) - col(PREDICTION_COL)
    return model.transform(split.rows).select(
        *_PREDICTION_COLUMNS,
        residual.alias("residual"),
        lit(model.scale).alias("sigma"),
        (F.abs(residual) > huber.epsilon * model.scale).alias("is_outlier"),
    )


def holdout_regression_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = Forest.tree_count,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Evaluate the untuned regressors by R2, MAE and RMSE on the training and test sets."""
    split = load_product_split(spark, data_dir)
    regressors = {
        "forest": Forest(tree_count=trees),
        "boosting": Boosting(rounds=rounds),
        "huber": Huber(),
        "ridge": Ridge(),
    }
    predictions = run_concurrently(
        spark, lambda regressor: _fit_and_predict(regressor, split), regressors.values()
    )
    predictions_df = union_with_label(
        "model", dict(zip(regressors, predictions, strict=True))
    )
    evaluation_df = predictions_df.withColumn(
        "subset", when(col("is_test"), "test").otherwise("train")
    )
    return regression_metrics(evaluation_df, ["model", "subset"]).withColumnRenamed(
        "row_count", "product_count"
    )


def forest_signal_importance(
    spark: SparkSession, data_dir: str, *, trees: int = Forest.tree_count
) -> DataFrame:
    """Rank the signals by random forest feature importance: their share of the reduction in squared error."""
    values = importances(
        spark, Forest(tree_count=trees).fit(load_product_split(spark, data_dir).train)
    )
    rows = zip(_INPUT_COLUMNS, values, positions(_INPUT_COLUMNS, values), strict=True)
    return create_local_df(
        spark, rows, "feature string, importance double, position int"
    )


def boosted_signal_importance(
    spark: SparkSession, data_dir: str, *, rounds: int = Boosting.rounds
) -> DataFrame:
    """Compute each signal's feature importance in the boosted trees, by mean gain and by split count."""
    model = Boosting(rounds=rounds).fit(load_product_split(spark, data_dir).train)
    counts, gains = zip(*compute_split_statistics(spark, model), strict=True)
    return create_local_df(
        spark,
        zip(
            _INPUT_COLUMNS,
            counts,
            gains,
            normalize_importances(counts),
            normalize_importances(gains),
            strict=True,
        ),
        "feature string, split_count bigint, mean_gain double, split_share double, gain_share double",
    ).withColumn("rounds", lit(model.getNumTrees))


def ridge_signal_coefficients(
    spark: SparkSession, data_dir: str, *, alpha: float = Ridge.alpha
) -> DataFrame:
    """Fit ridge regression on all products, and normalize its coefficients into ranked importance shares.

    Returns an empty DataFrame if there are no products or a signal is constant.
    """
    scaled = load_product_features(spark, data_dir).scaled.dropna(
        subset=_TRAINING_COLUMNS
    )
    count, coefs, intercept, r2 = fit_ridge_per_group(
        scaled, _INPUT_COLUMNS, ALL_TIME.signals.label, [], alpha
    ).first()
    rows = (
        zip(
            _INPUT_COLUMNS,
            coefs,
            normalize_importances(coefs),
            positions(_INPUT_COLUMNS, coefs),
            strict=True,
        )
        if count
        else []
    )
    return create_local_df(
        spark,
        [(*row, intercept, r2) for row in rows],
        "feature string, coefficient double, share double, position int, intercept double, r2 double",
    )


def huber_signal_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    epsilon: float = Huber.epsilon,
    alpha: float = Huber.alpha,
) -> DataFrame:
    """Fit Huber regression to convergence on all products, and normalize its coefficients into importance shares.

    Returns an empty DataFrame if there are no products or a signal is constant.
    """
    schema = "feature string, coefficient double, share double, intercept double, sigma double, objective double"
    products = prepare_dataset(load_product_features(spark, data_dir))
    huber = Huber(alpha=alpha, epsilon=epsilon)
    if products.count == 0:
        return create_local_df(spark, [], schema)
    model = huber.fit(products)
    coefs = importances(spark, model)
    fit_stats = (
        model.intercept,
        model.scale,
        compute_huber_objective(model, huber, products),
    )
    return create_local_df(
        spark,
        [
            (*row, *fit_stats)
            for row in zip(
                _INPUT_COLUMNS, coefs, normalize_importances(coefs), strict=True
            )
        ],
        schema,
    )


def category_signal_models(
    spark: SparkSession, data_dir: str, *, alpha: float = Ridge.alpha
) -> DataFrame:
    """Fit one ridge regression per category to estimate each signal's influence on purchases.

    Each product is assigned the category it was most often viewed under. Categories with fewer than eight products
    or a constant signal are skipped.
    """
    products = load_signals(spark, data_dir, ALL_TIME, "product_id")
    categorized = with_product_category(
        products, read_feed(spark, data_dir, VIEWS)
    ).select("category", *_TRAINING_COLUMNS)
    scaled = min_max_scale(
        materialize(categorized), _TRAINING_COLUMNS, by=["category"]
    ).dropna()
    models = fit_ridge_per_group(
        scaled, _INPUT_COLUMNS, ALL_TIME.signals.label, ["category"], alpha
    )
    coef_columns = [
        col("coefficients")[i].alias(f"coef_{name}")
        for i, name in enumerate(["clicks", "wishlist", "cart"])
    ]
    return models.filter(col("row_count") >= MIN_TRAINING_ROWS).select(
        "category",
        col("row_count").alias("product_count"),
        *coef_columns,
        "intercept",
        "r2",
    )


def _fit_and_predict(regressor: Regressor, split: Split) -> DataFrame:
    return regressor.fit(split.train).transform(split.rows).select(*_PREDICTION_COLUMNS)
