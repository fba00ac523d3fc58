"""Scoring jobs that use supplied feature importances instead of training a model."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.numbers import comparable
from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.operators.categories import with_product_category
from shelfrank.operators.joins import blocked_cross_join
from shelfrank.operators.modes import (
    ALL_TIME,
    RECENT_SIGNALS,
    recency_mode,
    trailing_mode,
)
from shelfrank.operators.ranking import top_n_rows
from shelfrank.operators.scaling import rescale_score
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    Importances,
    ScoreWeights,
    sort_by_score,
    popularity_score,
    with_profile_weights,
)
from shelfrank.plans.defaults import AS_OF_DATE, AS_OF_TIME, DEFAULT_IMPORTANCES
from shelfrank.plans.steps import (
    compute_all_time_product_scores,
    load_product_features,
    compute_mode_scores,
    compute_scores_per_mode,
)
from shelfrank.sources.feeds import read_feed
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import IMPORTANCE_PROFILES, VIEWS


def trailing_product_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DATE,
    periods: Sequence[str] = ("fortnight", "month"),
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Score products over trailing periods (fortnight and month by default), highest score first within each period."""
    modes = [trailing_mode(period, as_of) for period in dict.fromkeys(periods)]
    scores = compute_scores_per_mode(spark, data_dir, modes, "product_id", importances)
    return sort_by_score(
        scores.toDF("period", "product_id", *RECENT_SIGNALS.scored, SCORE_COLUMN),
        "product_id",
        by=["period"],
    )


def recency_product_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Score products with time decay so that old and seasonal items rank lower, highest score first."""
    return sort_by_score(
        compute_mode_scores(
            spark, data_dir, recency_mode(as_of, rate), "product_id", importances
        ),
        "product_id",
    )


def category_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Compute all-time category scores, highest score first."""
    return sort_by_score(
        compute_mode_scores(spark, data_dir, ALL_TIME, "category", importances),
        "category",
    )


def top_products_per_category(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Return the top ``count`` products by score in each category, for category pages."""
    scores = compute_all_time_product_scores(spark, data_dir, importances).filter(
        col(SCORE_COLUMN).isNotNull()
    )
    categorized_scores = with_product_category(
        scores, read_feed(spark, data_dir, VIEWS)
    )
    top_products = top_n_rows(
        categorized_scores,
        [comparable(col(SCORE_COLUMN)).desc(), "product_id"],
        count,
        by=["category"],
    )
    return top_products.select("category", "position", "product_id", SCORE_COLUMN)


def product_scores_by_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score all products under each analyst-defined importance profile.

    Profiles that yield no valid weights are excluded and written to ``unusable_profiles`` with the reason.
    """
    profiles = with_profile_weights(
        IMPORTANCE_PROFILES.require(read_feed(spark, data_dir, IMPORTANCE_PROFILES))
    )
    invalid_profiles = profiles.filter(col("problem").isNotNull()).drop(
        *ScoreWeights._fields
    )
    OutputStores(spark, output_dir).snapshot("unusable_profiles").replace(
        invalid_profiles
    )

    valid_profiles = profiles.filter(col("problem").isNull()).select(
        "profile_id", *ScoreWeights._fields
    )
    products = blocked_cross_join(
        load_product_features(spark, data_dir).scaled, valid_profiles, "product_id"
    )
    score = popularity_score(
        ALL_TIME.signals.scored, ScoreWeights(*map(col, ScoreWeights._fields))
    )
    scores = products.select(
        "profile_id", "product_id", *ScoreWeights._fields, score.alias(SCORE_COLUMN)
    )
    return rescale_score(scores, SCORE_COLUMN, "rescaled_score", by=["profile_id"])
