"""Derive signal weights from importances and compute the popularity score."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from shelfrank.errors import SettingError
from shelfrank.functions.numbers import is_finite
from shelfrank.operators.features import FeatureTable
from shelfrank.operators.ranking import sort_descending
from shelfrank.operators.scaling import min_max_scale

SCORE_COLUMN = "popularity_score"

# The non-key columns of a serving table.
SERVING_COLUMNS = (
    "clicks",
    "no_of_purchases",
    "no_of_unique_purchases",
    "adds_to_cart_from_wishlist",
    "no_of_adds_to_cart",
    SCORE_COLUMN,
)

# The adaptive purchase weight is the largest share, minus the shift if above the pivot and plus the shift otherwise.
ADAPTIVE_PIVOT = 0.5
ADAPTIVE_SHIFT = 0.15

PROFILE_IMPORTANCE_COLUMNS = (
    "click_importance",
    "wishlist_importance",
    "cart_importance",
)

Importances = Sequence[float]
"""Relative importances of the click, wishlist and cart signals, in that order and on any scale."""


class ScoreWeights(NamedTuple):
    """The four signal weights of a score, which sum to 1."""

    w_purchase: Column
    w_clicks: Column
    w_wishlist: Column
    w_cart: Column


def compute_importance_shares(importances: Importances) -> list[Column]:
    """Normalize importances by their signed sum, without clamping. Raise ``SettingError`` if they are invalid."""
    if importances is None or len(importances) != 3:
        raise SettingError(
            f"three importances are needed, for clicks, wishlist and cart, not {importances}"
        )
    if any(value is None or not math.isfinite(value) for value in importances):
        raise SettingError(f"an importance is missing or not finite: {importances}")
    if reduce(operator.add, importances) == 0:
        raise SettingError(f"the importances sum to 0: {importances}")
    return _normalize_by_sum([lit(float(value)) for value in importances])


def fixed_weights(
    shares: Sequence[Column], purchase_weight: float | Column
) -> ScoreWeights:
    """Assign ``purchase_weight`` to units sold and split the remainder among the other signals by their shares."""
    w_purchase = lit(purchase_weight)
    return ScoreWeights(w_purchase, *(share * (1 - w_purchase) for share in shares))


def adaptive_weights(
    shares: Sequence[Column],
    pivot: float = ADAPTIVE_PIVOT,
    shift: float = ADAPTIVE_SHIFT,
) -> ScoreWeights:
    """Return weights whose purchase weight is the largest share, moved by ``shift`` in the direction of ``pivot``."""
    max_share = greatest(*shares)
    return fixed_weights(
        shares, when(max_share > pivot, max_share - shift).otherwise(max_share + shift)
    )


def popularity_score(scaled_cols: Sequence[str], weights: ScoreWeights) -> Column:
    """Return the weighted mean of the scaled clicks, wishlist, cart and units columns, or null if any is null."""
    ordered_weights = (
        weights.w_clicks,
        weights.w_wishlist,
        weights.w_cart,
        weights.w_purchase,
    )
    terms = [
        weight * col(signal)
        for weight, signal in zip(ordered_weights, scaled_cols, strict=True)
    ]
    return reduce(operator.add, terms) / reduce(operator.add, ordered_weights)


def score_features(features: FeatureTable, weights: ScoreWeights) -> DataFrame:
    """Return the key, the four scaled signals and the popularity score of every entity."""
    signal_cols = features.mode.signals.scored
    return features.scaled.select(
        features.key,
        *signal_cols,
        popularity_score(signal_cols, weights).alias(SCORE_COLUMN),
    )


def score_within_groups(
    df: DataFrame, signal_cols: Sequence[str], weights: ScoreWeights, by: Sequence[str]
) -> DataFrame:
    """Add a score computed from signals scaled within each ``by`` group. The output keeps the unscaled signals."""
    scaled_cols = {signal: f"_scaled_{signal}" for signal in signal_cols}
    score = popularity_score(list(scaled_cols.values()), weights)
    return min_max_scale(df, scaled_cols, by).select(
        *df.columns, score.alias(SCORE_COLUMN)
    )


def with_detail_columns(
    scores_df: DataFrame, details: Mapping[str, Column]
) -> DataFrame:
    """Insert explanatory columns immediately before the score column."""
    return scores_df.withColumns(dict(details)).select(
        *scores_df.drop(SCORE_COLUMN).columns, *details, SCORE_COLUMN
    )


def sort_by_score(scores_df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Sort by descending score for output, breaking ties by ``key``."""
    return sort_descending(scores_df, SCORE_COLUMN, key, by=by)


def with_profile_weights(profiles_df: DataFrame) -> DataFrame:
    """Add adaptive weights to each manually configured profile, or a validation error in ``problem`` if invalid."""
    importances = [col(column) for column in PROFILE_IMPORTANCE_COLUMNS]
    total = reduce(operator.add, importances)
    error = (
        when(total.isNull(), "an importance is missing")
        .when(~is_finite(total), "an importance is not finite")
        .when(total == 0, "the importances sum to 0")
    )
    weights = adaptive_weights(_normalize_by_sum(importances))._asdict()
    return profiles_df.withColumns(
        {
            "problem": error,
            **{name: when(error.isNull(), weight) for name, weight in weights.items()},
        }
    )


def _normalize_by_sum(values: Sequence[Column]) -> list[Column]:
    total = reduce(operator.add, values)
    return [try_divide(value, total) for value in values]
