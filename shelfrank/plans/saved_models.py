"""Jobs that train and save models, and load them later for batch scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.models.datasets import split_for_scoring
from shelfrank.models.regressors import Boosting, Forest, Huber
from shelfrank.models.saved import ScoringModel
from shelfrank.models.selection import CONTENDERS
from shelfrank.operators.events import filter_by_arrival_time
from shelfrank.operators.features import build_features
from shelfrank.operators.joins import union_with_label
from shelfrank.operators.modes import ALL_TIME
from shelfrank.plans.defaults import TRAINING_CUTOFF
from shelfrank.plans.steps import load_product_features
from shelfrank.runtime import run_concurrently
from shelfrank.sources.feeds import read_feeds
from shelfrank.sources.outputs import OutputStores


def train_product_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    arrived_before: datetime | None = None,
    trees: int = Forest.tree_count,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Fit a random forest, boosted trees and Huber regression, and save each as a self-contained scoring model.

    Returns the feature table used for training. No model is saved unless all three fits succeed.
    """
    feeds = read_feeds(spark, data_dir, ALL_TIME.feeds)
    if arrived_before:
        feeds = filter_by_arrival_time(feeds, None, arrived_before)
    features = build_features(feeds, ALL_TIME, "product_id")
    train_set = split_for_scoring(features).train
    stores = OutputStores(spark, model_dir)
    regressors = dict(
        zip(
            CONTENDERS,
            (Forest(tree_count=trees), Boosting(rounds=rounds), Huber()),
            strict=True,
        )
    )
    fitted = run_concurrently(
        spark,
        lambda name: ScoringModel.of(name, regressors[name].fit(train_set), features),
        regressors,
    )
    models = dict(zip(regressors, fitted, strict=True))
    run_concurrently(
        spark, lambda name: models[name].save(stores.snapshot(name)), models
    )
    return features.raw


def score_with_saved_models(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Score every product and predict its purchases with each saved model, without retraining.

    Signals are scaled with the training data's min and max, so new events for one product don't affect the others.
    """
    stores = OutputStores(spark, model_dir)
    models = run_concurrently(
        spark, lambda name: ScoringModel.load(stores.snapshot(name)), CONTENDERS
    )
    totals = load_product_features(spark, data_dir).raw.select(
        "product_id", *ALL_TIME.signals.scored
    )
    return union_with_label(
        "model",
        {
            name: model.score(totals)
            for name, model in zip(CONTENDERS, models, strict=True)
        },
    )


def saved_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    arrived_before: datetime = TRAINING_CUTOFF,
    trees: int = Forest.tree_count,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Train and save models on the rows that arrived before a cutoff, then load them and score all rows.

    ``is_new`` flags the products that weren't scorable at the cutoff.
    """
    model_dir = OutputStores(spark, model_dir).folder
    train_kwargs = {
        "model_dir": model_dir,
        "arrived_before": arrived_before,
        "trees": trees,
        "rounds": rounds,
    }
    known_products = train_product_models(spark, data_dir, **train_kwargs).select(
        "product_id", lit(False).alias("is_new")
    )
    scores = score_with_saved_models(spark, data_dir, model_dir=model_dir)
    flagged_scores = scores.join(known_products, "product_id", "left").fillna(
        {"is_new": True}
    )
    return flagged_scores.select("model", "product_id", "is_new", *scores.columns[2:])
