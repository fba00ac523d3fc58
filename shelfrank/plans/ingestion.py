"""Jobs that load, conform and clean the raw feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE, DecayConfig
from shelfrank.operators.categories import (
    get_latest_brand_categories,
    get_brand_category_details,
    clean_order_lines,
)
from shelfrank.operators.deliveries import (
    get_valid_records,
    get_malformed_records,
    parse_records,
)
from shelfrank.operators.events import (
    UNREADABLE_ORDER,
    conform,
    conform_all,
    log_invalid_timestamps,
    observe_invalid_rows,
    whole_lines,
    with_recency,
)
from shelfrank.operators.order_lines import LINE_FIELDS, explode_items, flatten_items
from shelfrank.plans.defaults import AS_OF_TIME
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.sources.csv_files import read_feed_csv
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import CSV_RECORDS, EVENT_FEEDS, ORDERS, VIEWS, Feed


def feed_csv_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the five feeds as CSV with headers and read them back with their declared schemas.

    Quoting is lossless; only empty strings and NaN are read back as null.
    """
    outputs = OutputStores(spark, output_dir)

    def round_trip_csv(feed: Feed) -> DataFrame:
        csv_dir = outputs.export_csv(
            feed.name, feed.require(read_feed(spark, data_dir, feed))
        )
        return feed.require(read_feed_csv(spark, csv_dir, feed))

    feeds = dict(
        zip(
            EVENT_FEEDS,
            run_concurrently(spark, round_trip_csv, EVENT_FEEDS),
            strict=True,
        )
    )
    columns = [
        "id",
        "product_id",
        "brand",
        "category",
        "name",
        "price",
        "quantity",
        "original_timestamp",
        "products",
    ]
    return conform_all(feeds, columns)


def csv_delivery_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse a batch of raw CSV records into one typed table per feed, and quarantine malformed records.

    The tables are keyed by record ID, so reloading a batch is idempotent. Returns every record's status and
    main columns.
    """
    outputs = OutputStores(spark, output_dir)
    parsed = materialize(parse_records(read_feed(spark, data_dir, CSV_RECORDS)))
    batches = {feed.name: get_valid_records(parsed, feed) for feed in EVENT_FEEDS}
    batches["record_quarantine"] = get_malformed_records(parsed)
    run_concurrently(
        spark,
        lambda name: outputs.keyed(name, ["record_id"]).insert_new(batches[name]),
        batches,
    )
    columns = [
        "id",
        "product_id",
        "brand",
        "category",
        "price",
        "quantity",
        "original_timestamp",
        "products",
    ]
    records = parsed.withColumn("product_id", coalesce("product_id", "f0_"))
    return records.select("record_id", "feed", "status", *columns)


def feed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all five feeds to a common product ID column, parsed event and arrival times, and an event date."""
    feeds = read_feeds(spark, data_dir, EVENT_FEEDS)
    log_invalid_timestamps(feeds, ["event_date", "arrival_date"])
    events = conform_all(feeds, ["id", "product_id", "event_time", "arrival_time"])
    return events.withColumn("event_date", col("event_time").cast("date"))


def order_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every parseable order to one row per item, keeping the raw values of both main and fallback keys."""
    orders = conform(
        read_feed(spark, data_dir, ORDERS),
        ORDERS,
        ["id", "original_timestamp", "products"],
    ).drop("feed")
    items = explode_items(orders.withColumnRenamed("id", "order_id"), LINE_FIELDS)
    return flatten_items(
        observe_invalid_rows(items, col("item").isNull(), "order payloads")
    )


def order_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean order lines: apply fallback keys, cast numbers, fill defaults and impute categories by brand."""
    feeds = read_feeds(spark, data_dir, [ORDERS, VIEWS])
    lines = observe_invalid_rows(
        whole_lines(feeds[ORDERS]), col("feed") == UNREADABLE_ORDER, "order payloads"
    )
    return clean_order_lines(lines, get_latest_brand_categories(feeds[VIEWS]))


def brand_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand to the category of its latest view, used to fill missing categories in order lines."""
    return get_brand_category_details(read_feed(spark, data_dir, VIEWS))


def view_recency_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE
) -> DataFrame:
    """Compute the age in days and the recency weight of each view."""
    decay = DecayConfig(as_of, rate)
    views = conform(
        read_feed(spark, data_dir, VIEWS), VIEWS, ["id", "product_id", "event_time"]
    )
    return with_recency(views, decay).drop("feed")
