"""Category resolution for brands, products and order lines that have no category of their own."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shelfrank.operators.events import conform
from shelfrank.operators.joins import join_lookup
from shelfrank.runtime import materialize
from shelfrank.sources.schemas import ORDERS, VIEWS

DEFAULT_CATEGORY = "not set"


def get_latest_brand_categories(views: DataFrame) -> DataFrame:
    """Return each brand's ``category`` and ``last_viewed`` time from its latest view. Supports streaming input.

    Views are ordered by event time, then id, then category, so the result does not depend on arrival order.
    """
    return (
        _get_branded_views(views)
        .groupBy("brand")
        .agg(_latest_view())
        .select("brand", "last.category", "last.last_viewed")
    )


def get_brand_category_details(views: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_brand_categories` plus each brand's distinct category count."""
    per_category = (
        _get_branded_views(views).groupBy("brand", "category").agg(_latest_view())
    )
    brands = per_category.groupBy("brand").agg(
        F.max("last").alias("last"), count("category").alias("category_count")
    )
    return brands.select("brand", "last.category", "last.last_viewed", "category_count")


def fill_line_categories(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill null order line categories with the brand's category, or 'not set'. Rows of other feeds are unchanged."""
    keyed_events = events.withColumn(
        "_asked", when(col("category").isNull(), col("brand"))
    )
    keyed_lookup = lookup.select(
        col("brand").alias("_asked"), col("category").alias("_brand_category")
    )
    joined = join_lookup(keyed_events, keyed_lookup, ["_asked"])
    fallback = when(
        col("feed") == ORDERS.name, coalesce("_brand_category", lit(DEFAULT_CATEGORY))
    )
    return joined.withColumn("category", coalesce("category", fallback)).select(
        *events.columns
    )


def clean_order_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop the placeholder rows for unreadable orders and fill missing categories. Supports streaming input."""
    return fill_line_categories(lines.filter(col("feed") == ORDERS.name), lookup).drop(
        "feed"
    )


def aggregate_with_line_categories(
    events: DataFrame,
    lookup: DataFrame,
    group_by: Sequence[str],
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Compute ``aggregate(events, group_by)`` as if order line categories had been filled first.

    Events are pre-aggregated before the lookup join, so the join processes one row per brand instead of every line.
    All measures must therefore be sums or counts.
    """
    pre_agg_keys = list(dict.fromkeys([*group_by, "feed", "brand", "category"]))
    if "brand" not in group_by:
        needs_lookup = (col("feed") == ORDERS.name) & col("category").isNull()
        events = events.withColumn("brand", when(needs_lookup, col("brand")))
    filled = fill_line_categories(materialize(aggregate(events, pre_agg_keys)), lookup)
    return filled.groupBy(*group_by).agg(
        *(
            F.sum(column).alias(column)
            for column in filled.columns
            if column not in pre_agg_keys
        )
    )


def with_product_category(products: DataFrame, views: DataFrame) -> DataFrame:
    """Add each product's most viewed ``category``, breaking ties in ascending order and defaulting to 'not set'."""
    view_counts = (
        conform(views, VIEWS, ["product_id", "category"])
        .dropna()
        .groupBy("product_id", "category")
        .count()
    )
    most_viewed = F.min(struct(-col("count"), "category"))["category"]
    categories = view_counts.groupBy("product_id").agg(most_viewed.alias("category"))
    return products.join(categories, "product_id", "left").fillna(
        {"category": DEFAULT_CATEGORY}
    )


def _get_branded_views(views: DataFrame) -> DataFrame:
    return conform(views, VIEWS, ["id", "brand", "category", "event_time"]).filter(
        col("brand").isNotNull()
    )


def _latest_view() -> Column:
    return F.max(
        struct(col("event_time").alias("last_viewed"), "id", "category")
    ).alias("last")
