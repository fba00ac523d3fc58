"""Jobs that audit the feeds for data quality issues that would distort scores."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    when,
)

from shelfrank.operators.accounting import count_row_outcomes
from shelfrank.operators.events import conform, conform_all, build_order_line_events
from shelfrank.operators.features import compute_entity_totals
from shelfrank.operators.joins import union_with_label
from shelfrank.operators.modes import ALL_TIME, fortnight, month, recency_mode
from shelfrank.operators.order_lines import (
    ITEM_COUNTS,
    inspect_orders,
    item_key_profile,
)
from shelfrank.operators.quality import (
    profile_arrival_delays,
    profile_columns,
    profile_duplicates,
    find_brand_spelling_variants,
)
from shelfrank.operators.ranking import top_n_rows, with_row_number
from shelfrank.operators.signals import has_events_in_all_feeds
from shelfrank.plans.defaults import AS_OF_DATE
from shelfrank.runtime import materialize
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import EVENT_FEEDS, ORDERS, VIEWS


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's row count, and every column's type and number of populated values."""
    feeds = read_feeds(spark, data_dir, EVENT_FEEDS)
    return union_with_label(
        "feed", {feed.name: profile_columns(df) for feed, df in feeds.items()}
    )


def order_payload_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report daily counts of orders dropped for missing or malformed payloads, and quarantine the malformed ones."""
    inspected_df = materialize(inspect_orders(read_feed(spark, data_dir, ORDERS)))
    malformed_df = inspected_df.filter(col("status") == "unreadable").select(
        "broken_order.*"
    )
    OutputStores(spark, output_dir).snapshot("order_quarantine").replace(malformed_df)
    return inspected_df.groupBy("event_date", "status").agg(
        F.count("*").alias("orders"), *(F.sum(name).alias(name) for name in ITEM_COUNTS)
    )


def order_item_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the item schema of order payloads: which keys occur, and with which value types."""
    return item_key_profile(read_feed(spark, data_dir, ORDERS))


def repeated_event_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each feed, since scoring does not deduplicate rows."""
    feeds = read_feeds(spark, data_dir, EVENT_FEEDS)
    return union_with_label(
        "feed",
        {
            feed.name: profile_duplicates(feed.require(df, "id"))
            for feed, df in feeds.items()
        },
    )


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and clock-skewed events per feed and day, since they shift windows and weights."""
    return profile_arrival_delays(
        conform_all(
            read_feeds(spark, data_dir, EVENT_FEEDS), ["event_time", "arrival_time"]
        )
    )


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands whose views are split across several spellings, each of which is scored as a separate brand."""
    return find_brand_spelling_variants(
        conform(read_feed(spark, data_dir, VIEWS), VIEWS, ["brand"])
    )


def unscored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that have no all-time score because they are absent from a feed, with their missing signals."""
    totals_df = compute_entity_totals(
        read_feeds(spark, data_dir, ALL_TIME.feeds), ALL_TIME, "product_id"
    )
    signals = ALL_TIME.signals
    signal_cols = {
        "clicks": signals.clicks,
        "wishlist": signals.wishlist,
        "cart": signals.cart,
        "purchases": signals.label,
    }
    missing_signals = concat_ws(
        ",", *(when(col(column) == 0, name) for name, column in signal_cols.items())
    )
    unscored_df = totals_df.filter(
        col("product_id").isNotNull() & ~has_events_in_all_feeds(ALL_TIME.feeds)
    )
    return unscored_df.withColumn("missing_signals", missing_signals)


def scoring_row_accounting(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Report per mode and feed how many records contribute to a product score, and which stage drops the rest."""
    modes = [
        ALL_TIME,
        fortnight(as_of),
        month(as_of),
        recency_mode(datetime.combine(as_of, time.max)),
    ]
    return count_row_outcomes(read_feeds(spark, data_dir, EVENT_FEEDS), modes)


def distinct_brands_viewed(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count distinct brands viewed over all time and in the last 14 days. Null counts as one distinct brand."""
    views_df = conform(
        read_feed(spark, data_dir, VIEWS), VIEWS, ["brand", "event_date"]
    )
    brands_df = views_df.groupBy("brand").agg(F.max("event_date").alias("last_date"))
    counts_df = brands_df.agg(
        F.count("*").alias("all_time"),
        count_if(col("last_date") >= fortnight(as_of).first_date).alias("fortnight"),
    )
    return counts_df.unpivot([], None, "period", "brand_count")


def largest_order_lines(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """List the top order lines by quantity, to find bulk purchases that distort scores."""
    fields = ["item_no", "product_id", "brand", "price", "quantity"]
    lines_df = build_order_line_events(
        read_feed(spark, data_dir, ORDERS), ["id", *fields]
    ).filter(col("feed") == ORDERS.name)
    sort_order = [
        desc("quantity"),
        desc("price"),
        *map(asc_nulls_last, ["id", "item_no", "product_id", "brand"]),
    ]
    return top_n_rows(lines_df, sort_order, count).select(
        "position", col("id").alias("order_id"), *fields
    )


def views_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the full view history by descending event time, with invalid timestamps last."""
    fields = ["event_time", "id", "product_id", "brand"]
    views_df = conform(read_feed(spark, data_dir, VIEWS), VIEWS, fields)
    # Exact duplicates are interchangeable. Adding a unique row ID as a tie-breaker lets the sort distribute them
    # across partitions.
    indexed_df = views_df.select(*fields, monotonically_increasing_id().alias("copy"))
    sort_order = [
        desc_nulls_last("event_time"),
        *map(asc_nulls_last, fields[1:]),
        "copy",
    ]
    return with_row_number(indexed_df, sort_order).select("position", *fields)
