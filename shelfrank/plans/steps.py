"""Shared job steps that build features, training data and scores from a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, monotonically_increasing_id

from shelfrank.models.datasets import Split, prepare_trainable_dataset
from shelfrank.operators.events import filter_by_event_date
from shelfrank.operators.features import (
    FeatureTable,
    build_features,
    compute_entity_totals,
    select_scorable_signals,
    compute_signals_per_mode,
)
from shelfrank.operators.history import (
    compute_daily_totals,
    fortnight_start,
    compute_fortnight_totals,
    score_fortnights,
)
from shelfrank.operators.modes import (
    ALL_TIME,
    RECENT_FEEDS,
    RECENT_PURCHASE_WEIGHT,
    ScoringMode,
    SignalColumns,
)
from shelfrank.operators.ranking import with_row_number
from shelfrank.operators.scaling import min_max_scale
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    Importances,
    adaptive_weights,
    fixed_weights,
    compute_importance_shares,
    popularity_score,
    score_features,
)
from shelfrank.runtime import materialize
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.feeds import read_feeds


def load_features(
    spark: SparkSession,
    data_dir: str,
    mode: ScoringMode,
    key: str,
    extra_columns: Sequence[str] = (),
) -> FeatureTable:
    """Read a mode's feeds and build its feature table."""
    return build_features(
        read_feeds(spark, data_dir, mode.feeds), mode, key, extra_columns
    )


def load_signals(
    spark: SparkSession,
    data_dir: str,
    mode: ScoringMode,
    key: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a feature table's rows without materializing them, for jobs that read them only once."""
    totals = compute_entity_totals(
        read_feeds(spark, data_dir, mode.feeds), mode, key, extra_columns
    )
    return select_scorable_signals(totals, mode, key, extra_columns)


def load_product_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Build the all-time product feature table."""
    return load_features(spark, data_dir, ALL_TIME, "product_id")


def load_product_split(spark: SparkSession, data_dir: str) -> Split:
    """Return the train/test split shared by all product models."""
    return prepare_trainable_dataset(
        load_product_features(spark, data_dir)
    ).train_test()


def load_brand_fortnight_totals(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute brand totals for the 14-day window ending on each of ``as_of_dates``, in a single pass over the data."""
    feeds = read_feeds(spark, data_dir, RECENT_FEEDS)
    filtered_feeds = filter_by_event_date(
        feeds, fortnight_start(min(as_of_dates)), max(as_of_dates)
    )
    return compute_fortnight_totals(
        compute_daily_totals(filtered_feeds, "brand"), "brand", as_of_dates
    )


def compute_all_time_product_scores(
    spark: SparkSession, data_dir: str, importances: Importances
) -> DataFrame:
    """Compute the all-time score of every product, using the adaptive purchase weight."""
    weights = adaptive_weights(compute_importance_shares(importances))
    return score_features(load_product_features(spark, data_dir), weights)


def compute_mode_scores(
    spark: SparkSession,
    data_dir: str,
    mode: ScoringMode,
    key: str,
    importances: Importances,
) -> DataFrame:
    """Compute the score of every entity in a mode, using the mode's fixed purchase weight."""
    weights = fixed_weights(
        compute_importance_shares(importances), mode.purchase_weight
    )
    return score_features(load_features(spark, data_dir, mode, key), weights)


def compute_scores_per_mode(
    spark: SparkSession,
    data_dir: str,
    modes: Sequence[ScoringMode],
    key: str,
    importances: Importances,
) -> DataFrame:
    """Like :func:`compute_mode_scores` for several modes; returns ``mode``, the key, four scaled signals and the score."""
    purchase_weights = create_map(
        *(lit(value) for mode in modes for value in (mode.name, mode.purchase_weight))
    )
    weights = fixed_weights(
        compute_importance_shares(importances), purchase_weights[col("mode")]
    )
    feeds = read_feeds(
        spark,
        data_dir,
        list(dict.fromkeys(feed for mode in modes for feed in mode.feeds)),
    )
    signal_columns = SignalColumns(*SignalColumns._fields).scored
    scaled = min_max_scale(
        materialize(compute_signals_per_mode(feeds, modes, key)),
        signal_columns,
        by=["mode"],
    )
    return scaled.select(
        "mode",
        key,
        *signal_columns,
        popularity_score(signal_columns, weights).alias(SCORE_COLUMN)
    )


def compute_fortnight_scores(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date],
    importances: Importances,
) -> DataFrame:
    """Compute brand scores for the 14-day window ending on each of ``as_of_dates``."""
    weights = fixed_weights(
        compute_importance_shares(importances), RECENT_PURCHASE_WEIGHT
    )
    return score_fortnights(
        load_brand_fortnight_totals(spark, data_dir, as_of_dates), "brand", weights
    )


def read_ranking(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export and add each row's ``position``, ordered by file name and then by line."""
    export_df = read_csv(spark, path, schema).select(
        "*",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    sort_columns = ["file_name", "file_block_start", "line"]
    return with_row_number(export_df, sort_columns).drop(*sort_columns)
