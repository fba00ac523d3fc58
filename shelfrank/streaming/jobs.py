"""Streaming jobs. Each processes the files that arrived since its last run and returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.operators.categories import (
    get_latest_brand_categories,
    clean_order_lines,
)
from shelfrank.operators.events import conform, whole_lines
from shelfrank.operators.features import (
    FeatureTable,
    compute_entity_totals,
    select_scorable_signals,
)
from shelfrank.operators.modes import ALL_TIME, FORTNIGHT_DAYS, recency_mode
from shelfrank.operators.order_lines import unreadable_orders
from shelfrank.operators.ranking import top_n_rows
from shelfrank.operators.scoring import (
    Importances,
    adaptive_weights,
    fixed_weights,
    compute_importance_shares,
    score_features,
)
from shelfrank.operators.signals import has_events_in_all_feeds
from shelfrank.plans.defaults import AS_OF_TIME, DEFAULT_IMPORTANCES
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.files import short_hash, qualify_path
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import ORDERS, VIEWS
from shelfrank.sources.tables import BatchId
from shelfrank.streaming.deliveries import DeliveryScores
from shelfrank.streaming.increments import (
    ViewDeduplicationStore,
    get_dates_in_affected_windows,
    sum_clicks_per_window,
    get_affected_window_ends,
)
from shelfrank.streaming.sinks import append_rows, apply_changes, upsert_changes
from shelfrank.streaming.sources import stream_feeds, stream_file_paths

DEFAULT_BATCH_COUNT = 3


def stream_product_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain all-time signal totals per product from the four feed streams."""
    outputs = OutputStores(spark, output_dir)
    totals_df = compute_entity_totals(
        stream_feeds(spark, data_dir, ALL_TIME.feeds, outputs, batches),
        ALL_TIME,
        "product_id",
    )
    products_df = totals_df.filter(col("product_id").isNotNull()).withColumn(
        "scorable", has_events_in_all_feeds(ALL_TIME.feeds)
    )
    table = outputs.keyed("product_signals", ["product_id"])
    upsert_changes(products_df, table, outputs.path("progress/product_signals"))
    return table.read()


def stream_order_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Flatten and clean streaming orders, appending order lines to a table and quarantining malformed orders."""
    outputs = OutputStores(spark, output_dir)
    orders_df = stream_feeds(spark, data_dir, [ORDERS], outputs, batches)[ORDERS]
    streams = {
        "order_lines": clean_order_lines(
            whole_lines(orders_df),
            get_latest_brand_categories(read_feed(spark, data_dir, VIEWS)),
        ),
        "unreadable_orders": unreadable_orders(orders_df),
    }
    run_concurrently(
        spark,
        lambda name: append_rows(
            streams[name], outputs.path(name), outputs.path(f"progress/{name}")
        ),
        streams,
    )
    return spark.read.schema(streams["order_lines"].schema).parquet(
        outputs.path("order_lines")
    )


def stream_brand_category_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain the brand-to-category lookup table. A late-arriving view never overwrites a newer one."""
    outputs = OutputStores(spark, output_dir)
    views_df = stream_feeds(spark, data_dir, [VIEWS], outputs, batches)[VIEWS]
    table = outputs.keyed("brand_categories", ["brand"])
    upsert_changes(
        get_latest_brand_categories(views_df),
        table,
        outputs.path("progress/brand_categories"),
    )
    return table.read()


def stream_sliding_fortnight_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain click counts per brand over a 14-day window that slides daily.

    Views are pre-aggregated by day, so only the daily totals are exploded into their 14 windows. Windows are
    partitioned by end date, and a batch overwrites only those that contain its views.
    """
    outputs = OutputStores(spark, output_dir)
    daily_table = outputs.dated("daily_brand_clicks", "event_date")
    windows_table = outputs.dated("fortnight_window_clicks", "last_date")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        increments_df = materialize(
            batch_df.groupBy("event_date", "brand")
            .agg(F.count("*").alias("clicks"))
            .dropna()
        )
        changed_dates = daily_table.accumulate(
            increments_df, ["brand"], BatchId(VIEWS.name, batch_number)
        )
        daily_df = daily_table.read(
            get_dates_in_affected_windows(
                daily_table.dates(), changed_dates, FORTNIGHT_DAYS
            )
        )
        end_dates = get_affected_window_ends(changed_dates, FORTNIGHT_DAYS)
        windows_table.replace_dates(
            sum_clicks_per_window(daily_df, "brand", end_dates, FORTNIGHT_DAYS),
            end_dates,
        )

    views_df = stream_feeds(spark, data_dir, [VIEWS], outputs, batches)[VIEWS]
    apply_changes(
        conform(views_df, VIEWS, ["brand", "event_date"]),
        process_batch,
        outputs.path("progress/fortnight_clicks"),
    )
    return windows_table.read()


def stream_recency_brand_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    as_of: datetime = AS_OF_TIME,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Refresh the published recency-weighted brand scores after every micro-batch of the four feeds.

    The running totals depend on ``as_of`` and ``rate``, so each combination gets its own totals table and checkpoint.
    """
    mode = recency_mode(as_of, rate)
    weights = fixed_weights(
        compute_importance_shares(importances), mode.purchase_weight
    )
    outputs = OutputStores(spark, output_dir)
    totals_name = f"recency_brand_totals_{as_of:%Y%m%dT%H%M%S}_{float(rate)}"
    totals_table = outputs.keyed(totals_name, ["brand"])
    scores_table = outputs.keyed("recency_brand_scores", ["brand"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        totals_table.upsert(batch_df)
        # A single brand can shift the min-max scaling bounds, so rescore all brands.
        features = FeatureTable(
            materialize(select_scorable_signals(totals_table.read(), mode, "brand")),
            "brand",
            mode,
        )
        scores_table.upsert(score_features(features, weights))

    totals_df = compute_entity_totals(
        stream_feeds(spark, data_dir, mode.feeds, outputs, batches), mode, "brand"
    )
    apply_changes(
        totals_df.filter(col("brand").isNotNull()),
        process_batch,
        outputs.path(f"progress/{totals_name}"),
    )
    return scores_table.read()


def stream_daily_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    count: int = 10,
) -> DataFrame:
    """Maintain the ``count`` most viewed products per day, deduplicating redelivered views."""
    outputs = OutputStores(spark, output_dir)
    dedup_store = ViewDeduplicationStore(spark, outputs.path("seen_views"))
    clicks_table = outputs.dated("daily_product_clicks", "event_date")
    top_products_table = outputs.dated("daily_top_products", "event_date")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        increments_df = dedup_store.take_in(batch_df, batch_number)
        changed_dates = clicks_table.accumulate(
            increments_df, ["product_id"], BatchId(VIEWS.name, batch_number)
        )
        top_df = top_n_rows(
            clicks_table.read(changed_dates),
            [desc("clicks"), "product_id"],
            count,
            by=["event_date"],
        )
        top_products_table.replace_dates(
            top_df.select("event_date", "position", "product_id", "clicks"),
            changed_dates,
        )

    views_df = stream_feeds(spark, data_dir, [VIEWS], outputs, batches)[VIEWS]
    valid_views_df = conform(
        views_df, VIEWS, ["id", "product_id", "event_date"]
    ).dropna(subset=["product_id", "event_date"])
    apply_changes(
        valid_views_df, process_batch, outputs.path("progress/daily_top_products")
    )
    return top_products_table.read()


def stream_csv_delivery_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Add new CSV deliveries to the stored totals and republish all product scores after each micro-batch.

    Only the first run reads the feeds in ``data_dir``, to bootstrap the totals. A delivery is a CSV file with a header
    at any depth under ``landing_dir``, in a directory named after its feed. Redelivered files are ignored.
    """
    outputs = OutputStores(spark, output_dir)
    scores = DeliveryScores(
        outputs, adaptive_weights(compute_importance_shares(importances))
    )
    scores.start(lambda: read_feeds(spark, data_dir, ALL_TIME.feeds))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scores.take_in([row.path for row in batch_df.collect()])

    paths_df = stream_file_paths(spark, landing_dir, files_per_batch)
    apply_changes(
        paths_df,
        process_batch,
        outputs.path(
            f"progress/deliveries-{short_hash(qualify_path(spark, landing_dir))}"
        ),
    )
    return scores.published.read()
