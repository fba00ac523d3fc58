"""Jobs that track signals and fortnightly scores over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from shelfrank.functions.numbers import comparable
from shelfrank.operators.history import (
    date_range,
    score_fortnights,
    find_peak_view_windows,
)
from shelfrank.operators.modes import FORTNIGHT_DAYS, RECENT_PURCHASE_WEIGHT, fortnight
from shelfrank.operators.ranking import with_score_rank
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    Importances,
    fixed_weights,
    compute_importance_shares,
)
from shelfrank.operators.signals import UNITS_SOLD
from shelfrank.operators.statistics import rank_correlation_matrix
from shelfrank.plans.defaults import AS_OF_DATE, FIRST_AS_OF_DATE, DEFAULT_IMPORTANCES
from shelfrank.plans.steps import compute_fortnight_scores, load_brand_fortnight_totals
from shelfrank.runtime import materialize
from shelfrank.sources.feeds import read_feed
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import VIEWS

_FORTNIGHT = timedelta(days=FORTNIGHT_DAYS)


def fortnight_scores_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_as_of: date = FIRST_AS_OF_DATE,
    last_as_of: date = AS_OF_DATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Backfill the fortnightly brand scores for each date in a range, leaving other stored dates unchanged."""
    dates = date_range(first_as_of, last_as_of)
    history = OutputStores(spark, output_dir).dated("fortnight_score_history", "as_of")
    history.replace_dates(
        compute_fortnight_scores(spark, data_dir, dates, importances), dates
    )
    return history.read(dates)


def fortnight_rank_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Find the brands that rose, fell, entered or left the ranking between two consecutive fortnights."""
    periods = {"previous": as_of - _FORTNIGHT, "current": as_of}
    scores = compute_fortnight_scores(
        spark, data_dir, list(periods.values()), importances
    ).select("as_of", "brand", SCORE_COLUMN)
    ranked = with_score_rank(scores.dropna(), SCORE_COLUMN, "brand", by=["as_of"])
    pivoted = ranked.groupBy("brand").agg(
        *(
            F.max(when(col("as_of") == day, col(column))).alias(f"{period}_{name}")
            for name, column in {"score": SCORE_COLUMN, "position": "position"}.items()
            for period, day in periods.items()
        )
    )
    rank_gain = col("previous_position") - col("current_position")
    movement = (
        when(col("previous_position").isNull(), "entered")
        .when(col("current_position").isNull(), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return pivoted.withColumns({"places_gained": rank_gain, "movement": movement})


def fortnight_score_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_as_of: date = FIRST_AS_OF_DATE,
    last_as_of: date = AS_OF_DATE - _FORTNIGHT,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Backtest whether the fortnightly score predicts the next fortnight's sales better than clicks or past sales.

    Returns each predictor's Spearman correlation with the units that the scored brands sold in the next 14 days.
    """
    weights = fixed_weights(
        compute_importance_shares(importances), RECENT_PURCHASE_WEIGHT
    )
    totals = materialize(
        load_brand_fortnight_totals(
            spark, data_dir, date_range(first_as_of, last_as_of + _FORTNIGHT)
        )
    )
    scores = score_fortnights(
        totals.filter(col("as_of") <= last_as_of), "brand", weights
    ).dropna()
    outcomes = totals.select(
        date_sub("as_of", FORTNIGHT_DAYS).alias("as_of"),
        "brand",
        col(UNITS_SOLD).alias("outcome"),
    )
    scores_with_outcomes = scores.join(outcomes, ["as_of", "brand"], "left").fillna(
        {"outcome": 0.0}
    )

    predictors = [SCORE_COLUMN, "clicks", UNITS_SOLD]
    backtest_df = materialize(
        scores_with_outcomes.withColumn(SCORE_COLUMN, comparable(col(SCORE_COLUMN)))
    )
    matrix = rank_correlation_matrix(
        backtest_df, [*predictors, "outcome"], "brand", ["as_of"]
    )
    return matrix.filter(
        col("signal_a").isin(predictors) & (col("signal_b") == "outcome")
    ).select(
        "as_of",
        col("signal_a").alias("predictor"),
        col("entities").alias("brand_count"),
        col("correlation").alias("rank_correlation"),
    )


def seasonal_peak_products(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE, days: int = 7
) -> DataFrame:
    """Find each product's peak window of views (a week by default), to detect festival spikes that inflate all-time scores."""
    peaks = find_peak_view_windows(
        read_feed(spark, data_dir, VIEWS), days, fortnight(as_of).first_date
    )
    return peaks.withColumnRenamed("recent_clicks", "fortnight_clicks")
