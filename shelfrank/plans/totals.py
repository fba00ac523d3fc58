"""Jobs that aggregate the feeds by product, brand and category."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, try_divide, when

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE, DecayConfig
from shelfrank.operators.categories import (
    get_latest_brand_categories,
    aggregate_with_line_categories,
)
from shelfrank.operators.events import (
    conform,
    build_order_line_events,
    build_shop_events,
    with_recency,
    filter_by_event_date,
)
from shelfrank.operators.modes import RECENT_FEEDS, fortnight
from shelfrank.operators.ranking import with_row_number
from shelfrank.operators.signals import (
    COUNT_COLUMNS,
    GRAIN_KEYS,
    UNITS_SOLD,
    feed_totals,
    explode_by_grain,
    signal_totals,
)
from shelfrank.plans.defaults import AS_OF_DATE, AS_OF_TIME, SAMPLE_BRAND
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.schemas import (
    CART_ADDS,
    EVENT_FEEDS,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
    Feed,
)

_GRAIN_GROUP_KEYS = ("grain", "entity")
_PURCHASE_TOTALS = {
    "event_count": COUNT_COLUMNS[ORDERS],
    "quantity_sum": UNITS_SOLD,
    "price_sum": "price_sum",
}


def click_counts_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all-time views by product, brand and category."""
    return with_row_number(
        _aggregate_by_grain(spark, data_dir, VIEWS),
        [desc("clicks"), "entity"],
        ["grain"],
    )


def wishlist_move_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time wishlist-to-cart moves by product, brand and category."""
    return _aggregate_by_grain(spark, data_dir, WISHLIST_MOVES, "price")


def wishlist_add_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time wishlist adds by product, brand and category."""
    return _aggregate_by_grain(spark, data_dir, WISHLIST_ADDS, "price")


def cart_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time cart adds by product, brand and category."""
    return _aggregate_by_grain(spark, data_dir, CART_ADDS, "price", "quantity")


def purchase_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time order lines by product, brand and category. Prices are summed per line, not per unit."""
    feeds = read_feeds(spark, data_dir, [ORDERS, VIEWS])
    keys = list(GRAIN_KEYS.values())
    order_lines = build_order_line_events(feeds[ORDERS], [*keys, "price", "quantity"])
    base_totals = aggregate_with_line_categories(
        order_lines, get_latest_brand_categories(feeds[VIEWS]), keys, feed_totals
    )
    sum_exprs = [
        F.sum(column).alias(alias) for column, alias in _PURCHASE_TOTALS.items()
    ]
    return explode_by_grain(base_totals).groupBy(*_GRAIN_GROUP_KEYS).agg(*sum_exprs)


def brand_purchase_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = SAMPLE_BRAND,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Spot-check one brand's purchase totals, over all time and over the last 14 days."""
    order_lines = build_order_line_events(
        read_feed(spark, data_dir, ORDERS), ["brand", "price", "quantity", "event_date"]
    )
    is_recent = col("event_date") >= fortnight(as_of).first_date
    periods = when(is_recent, lit(["all_time", "fortnight"])).otherwise(
        lit(["all_time"])
    )
    brand_lines = order_lines.filter(col("brand") == brand).withColumn(
        "period", explode(periods)
    )
    totals = feed_totals(brand_lines, ["period", "brand"]).withColumnsRenamed(
        _PURCHASE_TOTALS
    )
    return totals.select("period", "brand", *_PURCHASE_TOTALS.values())


def brand_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's conversion rates between views, cart adds, wishlist events and purchases.

    The rates are ratios of event counts and do not track individual shoppers, so they may exceed 1.
    """
    events = build_shop_events(read_feeds(spark, data_dir, EVENT_FEEDS), ["brand"])
    totals = signal_totals(events, ["brand"], list(COUNT_COLUMNS.values())).filter(
        col("brand").isNotNull()
    )
    ratios = {
        "purchases_per_click": (ORDERS, VIEWS),
        "purchases_per_cart_add": (ORDERS, CART_ADDS),
        "purchases_per_wishlist_move": (ORDERS, WISHLIST_MOVES),
        "moves_per_wishlist_add": (WISHLIST_MOVES, WISHLIST_ADDS),
    }
    return totals.withColumns(
        {
            name: try_divide(COUNT_COLUMNS[num], COUNT_COLUMNS[denom])
            for name, (num, denom) in ratios.items()
        }
    )


def fortnight_category_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Aggregate each feed by category over the last 14 days, imputing order categories only from views in that window."""
    feeds = filter_by_event_date(
        read_feeds(spark, data_dir, RECENT_FEEDS), fortnight(as_of).first_date
    )
    totals = _aggregate_by_category(
        build_shop_events(feeds, ["brand", "category", "price", "quantity"]),
        feeds[VIEWS],
    )
    has_quantity = col("feed").isin(CART_ADDS.name, ORDERS.name)
    return totals.withColumn("quantity_sum", when(has_quantity, col("quantity_sum")))


def recency_category_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE
) -> DataFrame:
    """Aggregate each feed by category, weighting events by recency."""
    decay = DecayConfig(as_of, rate)
    feeds = read_feeds(spark, data_dir, RECENT_FEEDS)
    events = with_recency(
        build_shop_events(feeds, ["brand", "category", "event_time"]), decay
    )
    totals = _aggregate_by_category(events, feeds[VIEWS])
    return totals.withColumn("weighted_events", col("event_count") * col("weight_sum"))


def _aggregate_by_grain(
    spark: SparkSession, data_dir: str, feed: Feed, *summed: str
) -> DataFrame:
    events = conform(
        read_feed(spark, data_dir, feed), feed, [*GRAIN_KEYS.values(), *summed]
    )
    return feed_totals(explode_by_grain(events), _GRAIN_GROUP_KEYS).withColumnRenamed(
        "event_count", COUNT_COLUMNS[feed]
    )


def _aggregate_by_category(events: DataFrame, views: DataFrame) -> DataFrame:
    totals = aggregate_with_line_categories(
        events, get_latest_brand_categories(views), ["feed", "category"], feed_totals
    )
    return totals.filter(col("category").isNotNull())
