"""Jobs that profile signal distributions and correlations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators.events import conform, filter_by_event_date
from shelfrank.operators.history import fortnight_start
from shelfrank.operators.joins import union_with_label
from shelfrank.operators.modes import ALL_TIME, FORTNIGHT_DAYS, ScoringMode, fortnight
from shelfrank.operators.sketches import (
    find_frequent_values,
    estimate_quantiles,
    estimate_trailing_distinct_counts,
)
from shelfrank.operators.statistics import (
    correlation_matrix,
    variance_inflation_factors,
)
from shelfrank.plans.defaults import AS_OF_DATE, FIRST_AS_OF_DATE
from shelfrank.plans.steps import load_signals
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.schemas import VIEWS

PERCENTILES = (25, 50, 75, 90, 99)


def signal_correlation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute the correlation matrix of the signals and purchases, for products and for the last fortnight's brands."""
    columns = ["clicks", "wishlist", "cart", "unique_purchases"]

    def compute_correlations(mode: ScoringMode, key: str) -> DataFrame:
        signals = load_signals(spark, data_dir, mode, key).select(
            *mode.signals.inputs, mode.signals.label
        )
        return correlation_matrix(signals.toDF(*columns), columns)

    matrices = {
        "product": compute_correlations(ALL_TIME, "product_id"),
        "fortnight_brand": compute_correlations(fortnight(as_of), "brand"),
    }
    return union_with_label("scope", matrices)


def signal_multicollinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's variance inflation factor, since multicollinearity makes learned weights unstable."""
    products = load_signals(spark, data_dir, ALL_TIME, "product_id")
    return variance_inflation_factors(
        products, ALL_TIME.signals.inputs
    ).withColumnRenamed("row_count", "product_count")


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each product signal, to show how much a few best sellers skew min-max scaling."""
    products = load_signals(spark, data_dir, ALL_TIME, "product_id")
    return estimate_quantiles(
        products, ALL_TIME.signals, PERCENTILES
    ).withColumnRenamed("row_count", "product_count")


def approx_fortnight_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_as_of: date = FIRST_AS_OF_DATE,
    last_as_of: date = AS_OF_DATE
) -> DataFrame:
    """Estimate, for each day, the number of distinct products and brands viewed in the trailing 14-day window."""
    feeds = filter_by_event_date(
        read_feeds(spark, data_dir, [VIEWS]), fortnight_start(first_as_of), last_as_of
    )
    views = conform(feeds[VIEWS], VIEWS, ["product_id", "brand", "event_date"])
    distinct_columns = {"product_estimate": "product_id", "brand_estimate": "brand"}
    estimates = estimate_trailing_distinct_counts(
        views, distinct_columns, FORTNIGHT_DAYS
    )
    return estimates.filter(
        col("as_of").between(first_as_of, last_as_of)
    ).withColumnRenamed("row_count", "clicks")


def approx_most_viewed_products(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the products with at least ``share`` of all views, using memory independent of catalogue size."""
    views = conform(read_feed(spark, data_dir, VIEWS), VIEWS, ["product_id"])
    return find_frequent_values(views, "product_id", share).toDF(
        "product_id", "click_estimate", "total_clicks"
    )
