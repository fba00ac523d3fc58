"""Row count reconciliation: trace each input record to a product's score or to the stage that drops it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    explode_outer,
    lit,
    size,
    when,
)

from shelfrank.functions.payloads import parse_payload_items
from shelfrank.operators.events import conform
from shelfrank.operators.joins import union_all
from shelfrank.operators.modes import ScoringMode
from shelfrank.operators.order_lines import get_item_key_types, clean_items
from shelfrank.runtime import repartition_small_scan
from shelfrank.sources.schemas import ORDERS, Feed, Feeds

_COUNTED = "counted"


def count_row_outcomes(feeds: Feeds, modes: Sequence[ScoringMode]) -> DataFrame:
    """Compute ``record_count`` and distinct ``product_count`` by ``mode``, ``feed`` and ``outcome`` in one pass.

    A record is a feed row, or an order line for orders that have lines. Its outcome is the first match among
    'no_lines', 'undated' and 'too_old' (both only in windowed modes), 'no_product', 'not_in_all_feeds' and 'scored'.
    """
    records_df = union_all(_records(df, feed) for feed, df in feeds.items())
    stage_cols = [_filter_stage(mode).alias(mode.name) for mode in modes]
    counts_df = records_df.groupBy("product_id", "feed", *stage_cols).agg(
        count("*").alias("records")
    )
    per_mode_df = counts_df.unpivot(
        ["product_id", "feed", "records"], None, "mode", "stage"
    ).dropna(subset="stage")

    # After aggregation, each product has only a few rows per mode, regardless of its record count.
    counted_feed = when(col("stage") == _COUNTED, col("feed"))
    feed_count = size(
        collect_set(counted_feed).over(Window.partitionBy("product_id", "mode"))
    )
    required_feed_counts = create_map(
        *(lit(item) for mode in modes for item in (mode.name, len(mode.feeds)))
    )
    outcome = (
        when(col("stage") != _COUNTED, col("stage"))
        .when(feed_count < required_feed_counts[col("mode")], "not_in_all_feeds")
        .otherwise("scored")
    )
    agg_exprs = F.sum("records").alias("record_count"), count_distinct(
        "product_id"
    ).alias("product_count")
    return (
        per_mode_df.withColumn("outcome", outcome)
        .groupBy("mode", "feed", "outcome")
        .agg(*agg_exprs)
    )


def _records(df: DataFrame, feed: Feed) -> DataFrame:
    if feed != ORDERS:
        return conform(df, feed, ["product_id", "event_date"]).withColumn(
            "no_lines", lit(False)
        )
    orders_df = conform(repartition_small_scan(df), feed, ["event_date", "products"])
    items_df = orders_df.withColumn(
        "item",
        explode_outer(
            parse_payload_items(col("products"), get_item_key_types(["product_id"]))
        ),
    )
    lines_df = clean_items(items_df, ["product_id"])
    return lines_df.select(
        "feed", "product_id", "event_date", col("item").isNull().alias("no_lines")
    )


def _filter_stage(mode: ScoringMode) -> Column:
    """Return the first row-level filter a record fails, or 'counted'. Null if the mode doesn't read its feed."""
    stage = when(~col("feed").isin(*(feed.name for feed in mode.feeds)), None).when(
        col("no_lines"), "no_lines"
    )
    if mode.first_date:
        event_date = col("event_date")
        stage = stage.when(event_date.isNull(), "undated").when(
            event_date < mode.first_date, "too_old"
        )
    return stage.when(col("product_id").isNull(), "no_product").otherwise(_COUNTED)
