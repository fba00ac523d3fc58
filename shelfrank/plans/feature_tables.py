"""Jobs that build the feature tables used for scoring and model training."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.models.datasets import (
    LABEL_COL,
    SEED,
    assign_folds,
    prepare_dataset,
    build_training_table,
    with_repeat_numbers,
)
from shelfrank.operators.modes import ALL_TIME, fortnight, recency_mode
from shelfrank.operators.scaling import min_max_scale, scale_numeric_columns
from shelfrank.operators.signals import AMOUNT_COLUMNS
from shelfrank.plans.defaults import AS_OF_DATE, AS_OF_TIME
from shelfrank.plans.steps import load_features, load_product_features, load_signals
from shelfrank.runtime import run_concurrently
from shelfrank.sources.outputs import OutputStores

_SCALED_COLUMNS = (
    "scaled_clicks",
    "scaled_wishlist",
    "scaled_cart",
    "scaled_unique_purchases",
    "scaled_purchases",
)


def product_feature_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the four all-time feeds by product, and write the raw feature table and the scaled training table.

    Only products present in all four feeds are kept. Returns both their raw and scaled signals.
    """
    outputs = OutputStores(spark, output_dir)
    features = load_product_features(spark, data_dir)
    tables = {
        "product_features": features.raw,
        "product_training": build_training_table(features),
    }
    run_concurrently(
        spark, lambda name: outputs.snapshot(name).replace(tables[name]), tables
    )
    return min_max_scale(
        features.raw, dict(zip(ALL_TIME.signals, _SCALED_COLUMNS, strict=True))
    )


def brand_signals_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four all-time feeds by brand, and scale every count and amount to [0, 1]."""
    return scale_numeric_columns(
        load_features(spark, data_dir, ALL_TIME, "brand", AMOUNT_COLUMNS).raw, "brand"
    )


def fortnight_brand_signals(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build the unscaled brand feature table for the last 14 days."""
    return load_signals(spark, data_dir, fortnight(as_of), "brand", AMOUNT_COLUMNS)


def recency_brand_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE
) -> DataFrame:
    """Build the unscaled, recency-weighted brand feature table."""
    return load_signals(spark, data_dir, recency_mode(as_of, rate), "brand")


def product_train_test_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Build the product training table and hold out a reproducible random 30% of it for testing."""
    split = prepare_dataset(load_product_features(spark, data_dir), seed).train_test()
    return split.rows.select("product_id", *split.train.inputs, LABEL_COL, "is_test")


def product_fold_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 10,
    repeats: int = 10,
    seed: int = SEED
) -> DataFrame:
    """Assign the training products to balanced random folds for repeated k-fold cross-validation."""
    split = prepare_dataset(load_product_features(spark, data_dir), seed).train_test()
    folds_df = assign_folds(split.train, folds, repeats, seed).dealt.rows.select(
        "product_id", "repeat_no", "fold_no"
    )
    test_df = with_repeat_numbers(split.test.rows.select("product_id"), repeats)
    return folds_df.unionByName(test_df, allowMissingColumns=True)
