"""Jobs that compare rankings across scoring modes and decay rates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.operators.events import conform
from shelfrank.operators.features import compute_entity_totals, select_scorable_signals
from shelfrank.operators.history import compute_signals_per_decay_rate
from shelfrank.operators.modes import (
    ALL_TIME,
    RECENCY_SIGNALS,
    RECENT_FEEDS,
    RECENT_PURCHASE_WEIGHT,
    RECENT_SIGNALS,
    fortnight,
    month,
    recency_mode,
)
from shelfrank.operators.ranking import with_score_rank
from shelfrank.operators.scaling import min_max_scale
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    Importances,
    fixed_weights,
    compute_importance_shares,
    popularity_score,
    score_within_groups,
)
from shelfrank.plans.defaults import AS_OF_TIME, DEFAULT_IMPORTANCES
from shelfrank.plans.steps import compute_scores_per_mode
from shelfrank.runtime import materialize
from shelfrank.sources.feeds import read_feeds
from shelfrank.sources.schemas import VIEWS


def brand_ranks_across_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Compare each brand's score and rank across the all-time, fortnightly, monthly and recency-weighted modes."""
    modes = [
        ALL_TIME,
        fortnight(as_of.date()),
        month(as_of.date()),
        recency_mode(as_of, rate),
    ]
    scores_df = compute_scores_per_mode(
        spark, data_dir, modes, "brand", importances
    ).select("mode", "brand", SCORE_COLUMN)
    ranked_df = with_score_rank(scores_df, SCORE_COLUMN, "brand", by=["mode"])
    all_time_position = F.max(when(col("mode") == ALL_TIME.name, col("position")))
    return ranked_df.withColumn(
        "all_time_position", all_time_position.over(Window.partitionBy("brand"))
    )


def recency_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rates: Sequence[float] = (0.51, 1.0, 1.3, 2.0),
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Compute brand signals and scores for several inverse decay rates, to help choose one."""
    weights = fixed_weights(
        compute_importance_shares(importances), RECENT_PURCHASE_WEIGHT
    )
    signals_df = compute_signals_per_decay_rate(
        read_feeds(spark, data_dir, RECENT_FEEDS), "brand", as_of, rates
    )
    signal_cols = RECENCY_SIGNALS.scored
    return score_within_groups(
        materialize(signals_df.select("rate", "brand", *signal_cols)),
        signal_cols,
        weights,
        ["rate"],
    )


def new_product_recency_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Compare product ranks with and without recency weighting, by first-seen date, to check new products gain."""
    mode = recency_mode(as_of, rate)
    weights = fixed_weights(
        compute_importance_shares(importances), mode.purchase_weight
    )
    feeds = read_feeds(spark, data_dir, mode.feeds)
    unweighted_cols = RECENT_SIGNALS.scored
    weighted_cols = mode.signals.scored
    signals_df = materialize(
        select_scorable_signals(
            compute_entity_totals(feeds, mode, "product_id"),
            mode,
            "product_id",
            unweighted_cols,
        )
    )

    ranked_df = min_max_scale(signals_df, [*unweighted_cols, *weighted_cols]).select(
        "product_id",
        popularity_score(unweighted_cols, weights).alias("plain_score"),
        popularity_score(weighted_cols, weights).alias("recency_score"),
    )
    for variant in ("plain", "recency"):
        ranked_df = with_score_rank(
            ranked_df, f"{variant}_score", "product_id", name=f"{variant}_position"
        )

    views_df = conform(feeds[VIEWS], VIEWS, ["product_id", "arrival_date"])
    first_seen_df = views_df.groupBy("product_id").agg(
        F.min("arrival_date").alias("first_seen")
    )
    rank_gain = col("plain_position") - col("recency_position")
    return first_seen_df.join(ranked_df, "product_id").withColumn(
        "places_gained", rank_gain
    )
