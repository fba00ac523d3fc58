"""A common event schema for the five feeds, with shared filters and recency weighting."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, date_add, explode, lit, when

from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.recency import DecayConfig, age_in_days, recency_weight
from shelfrank.functions.times import parse_event_date, parse_event_time
from shelfrank.operators.joins import union_all
from shelfrank.operators.order_lines import LINE_FIELDS, explode_items, clean_items
from shelfrank.sources.schemas import ORDERS, Feed, Feeds, column_type

log = logging.getLogger(__name__)

# The ``feed`` value of the placeholder row for an unreadable order. The row has no product, brand or category.
UNREADABLE_ORDER = "unreadable_order"

# Maps each derived time field to its source column and parser.
_TIME_FIELDS = {
    "event_time": ("original_timestamp", parse_event_time),
    "event_date": ("original_timestamp", parse_event_date),
    "arrival_time": ("timestamp", parse_event_time),
    "arrival_date": ("timestamp", parse_event_date),
}


def conform(df: DataFrame, feed: Feed, fields: Sequence[str]) -> DataFrame:
    """Project a feed onto the common schema: ``feed`` plus ``fields``, with nulls for fields the feed lacks."""
    return df.select(
        lit(feed.name).alias("feed"),
        *(_resolve_field(df, feed, field).alias(field) for field in fields),
    )


def conform_all(feeds: Feeds, fields: Sequence[str]) -> DataFrame:
    """Apply :func:`conform` to each feed and union the results. Orders are not exploded into lines."""
    return union_all(conform(df, feed, fields) for feed, df in feeds.items())


def build_order_line_events(orders: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like :func:`conform`, but return one row per cleaned order line and one placeholder per unreadable order.

    ``fields`` may include ``item_no``.
    """
    line_fields = [field for field in fields if field in LINE_FIELDS]
    lines = clean_items(explode_items(orders, line_fields), line_fields)
    feed = when(col("item").isNull(), UNREADABLE_ORDER).otherwise(ORDERS.name)
    line_columns = {*line_fields, "item_no"}
    return lines.select(
        feed.alias("feed"),
        *(
            (
                field
                if field in line_columns
                else _resolve_field(lines, ORDERS, field).alias(field)
            )
            for field in fields
        ),
    )


def whole_lines(orders: DataFrame) -> DataFrame:
    """Return :func:`build_order_line_events` with ``order_id``, ``item_no``, ``event_time`` and all line fields."""
    return build_order_line_events(
        orders, ["id", "item_no", "event_time", *LINE_FIELDS]
    ).withColumnRenamed("id", "order_id")


def build_shop_events(feeds: Feeds, fields: Sequence[str]) -> DataFrame:
    """Union the feeds into the event table used for scoring, with orders exploded into lines.

    The result has ``fields`` plus ``units_sold``, which is only set for order lines. Aggregating the union takes a
    single shuffle, whereas aggregating each feed and joining would take one per feed.
    """

    def build_feed_events(feed: Feed) -> DataFrame:
        if feed != ORDERS:
            return conform(feeds[feed], feed, fields).withColumn(
                "units_sold", lit(None).cast("double")
            )
        lines = build_order_line_events(
            feeds[feed], list(dict.fromkeys([*fields, "quantity"]))
        )
        return lines.select("feed", *fields, col("quantity").alias("units_sold"))

    return union_all(map(build_feed_events, feeds))


def filter_by_event_date(
    feeds: Feeds, start_date: date, end_date: date | None = None
) -> Feeds:
    """Keep rows from ``start_date`` to the optional ``end_date``, inclusive. Rows with no valid date are dropped."""
    raw_timestamp = col("original_timestamp")
    # Valid timestamps sort lexicographically, and filtering on the raw string enables file skipping.
    in_range = raw_timestamp >= start_date.isoformat()
    if end_date is not None:
        in_range &= raw_timestamp < (end_date + timedelta(days=1)).isoformat()
    predicate = in_range & parse_event_date(raw_timestamp).isNotNull()
    return {
        feed: feed.require(df, "original_timestamp").filter(predicate)
        for feed, df in feeds.items()
    }


def filter_by_arrival_time(
    feeds: Feeds, start: datetime | None, end: datetime | None, undated: bool = False
) -> Feeds:
    """Keep rows that arrived in ``[start, end)``. If ``undated``, also keep rows with no valid arrival time."""
    raw_timestamp = col("timestamp")
    arrival_time = parse_event_time(col("timestamp"))
    predicate = arrival_time.isNotNull()
    # The raw string comparisons are logically redundant, but enable file skipping.
    if start:
        predicate &= (raw_timestamp >= start.date().isoformat()) & (
            arrival_time >= lit(start.isoformat()).cast("timestamp_ntz")
        )
    if end:
        predicate &= (raw_timestamp < f"{end.date().isoformat()}~") & (
            arrival_time < lit(end.isoformat()).cast("timestamp_ntz")
        )
    if undated:
        predicate |= arrival_time.isNull()
    return {
        feed: feed.require(df, "timestamp").filter(predicate)
        for feed, df in feeds.items()
    }


def with_recency(events: DataFrame, decay: DecayConfig) -> DataFrame:
    """Add ``age_days`` and ``recency_weight`` columns derived from ``event_time``."""
    events_with_age = events.withColumn(
        "age_days", age_in_days(col("event_time"), decay.as_of)
    )
    return events_with_age.withColumn(
        "recency_weight", recency_weight(col("age_days"), decay.rate)
    )


def explode_trailing_windows(
    df: DataFrame, days: int, output_column: str = "as_of"
) -> DataFrame:
    """Emit each row once per window of ``days`` days containing its ``event_date``, adding the window's end date."""
    return df.withColumn(
        output_column,
        explode(array(*(date_add("event_date", offset) for offset in range(days)))),
    )


def count_invalid_timestamps(
    feeds: Feeds, fields: Sequence[str] = ("event_date",)
) -> dict[str, dict[str, int]]:
    """Count missing or unparseable timestamps per feed and time field."""
    counts = [count_if(col(field).isNull()).alias(field) for field in fields]
    rows = conform_all(feeds, fields).groupBy("feed").agg(*counts).collect()
    counts_by_feed = {row.feed: {field: row[field] for field in fields} for row in rows}
    return {
        feed.name: counts_by_feed.get(feed.name, dict.fromkeys(fields, 0))
        for feed in feeds
    }


def log_invalid_timestamps(
    feeds: Feeds, fields: Sequence[str] = ("event_date",)
) -> None:
    """Count and log missing or unparseable timestamps."""
    for feed, counts in count_invalid_timestamps(feeds, fields).items():
        for field, count in counts.items():
            log_invalid_count(f"times in {feed}.{_TIME_FIELDS[field][0]}", count)


def observe_invalid_timestamps(feeds: Feeds) -> tuple[Feeds, Callable[[], None]]:
    """Return the feeds with an observation counting invalid event times, and a callback to log them after an action."""
    observations = {feed: Observation() for feed in feeds}

    def log_counts() -> None:
        for feed, observation in observations.items():
            _log_observed_count(f"times in {feed.name}.original_timestamp", observation)

    counts = {
        feed: count_if(_resolve_field(df, feed, "event_date").isNull())
        for feed, df in feeds.items()
    }
    return {
        feed: df.observe(observations[feed], counts[feed]) for feed, df in feeds.items()
    }, log_counts


def observe_invalid_rows(df: DataFrame, is_invalid: Column, what: str) -> DataFrame:
    """Return ``df`` with an observation that counts invalid rows, logged when the first action completes."""
    observation = Observation()
    observed = df.observe(observation, count_if(is_invalid))
    Thread(target=_log_observed_count, args=(what, observation), daemon=True).start()
    return observed


def _log_observed_count(what: str, watcher: Observation) -> None:
    # The metric is unavailable if the session stops before an action runs, or if Spark optimizes away an empty scan.
    with suppress(Py4JError):
        log_invalid_count(what, sum(watcher.get.values()))


def log_invalid_count(what: str, count: int) -> None:
    """Log the number of skipped values, at WARNING level if it is nonzero and INFO otherwise."""
    log.log(
        logging.WARNING if count else logging.INFO,
        "skipped %d unreadable %s",
        count,
        what,
    )


def _resolve_field(df: DataFrame, feed: Feed, field: str) -> Column:
    if field in _TIME_FIELDS:
        column, parse = _TIME_FIELDS[field]
        feed.require(df, column)
        return parse(col(column))
    column = feed.product_column if field == "product_id" else field
    if column not in feed.columns:
        return lit(None).cast(column_type(column))
    feed.require(df, column)
    return nan_to_null(col(column)) if column_type(column) == "double" else col(column)
