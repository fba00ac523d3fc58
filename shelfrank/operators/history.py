"""Historical signals. Events are pre-aggregated by day, and only the daily totals are expanded into windows."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from shelfrank.errors import SettingError
from shelfrank.functions.recency import age_in_days, validate_rate, recency_weight
from shelfrank.operators.events import (
    conform,
    explode_trailing_windows,
    build_shop_events,
)
from shelfrank.operators.modes import FORTNIGHT_DAYS, RECENT_FEEDS, RECENT_SIGNALS
from shelfrank.operators.scoring import ScoreWeights, score_within_groups
from shelfrank.operators.signals import (
    MEASURES,
    WEIGHT_SUM_COLUMNS,
    has_events_in_all_feeds,
    unweighted_measures,
    signal_totals,
    with_weighted_signals,
)
from shelfrank.runtime import materialize
from shelfrank.sources.schemas import VIEWS, Feeds


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise SettingError(
            f"the last date, {end_date}, lies before the first, {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def fortnight_start(end_date: date) -> date:
    """Return the first date of the 14-day window ending on ``end_date``."""
    return end_date - timedelta(days=FORTNIGHT_DAYS - 1)


def compute_daily_totals(feeds: Feeds, key: str) -> DataFrame:
    """Compute per-feed row counts and units sold for each non-null ``key`` and ``event_date``."""
    events = build_shop_events(feeds, [key, "event_date"])
    totals = signal_totals(events, [key, "event_date"], unweighted_measures(feeds))
    return totals.filter(col(key).isNotNull() & col("event_date").isNotNull())


def compute_half_day_counts(feeds: Feeds, key: str, run_time: time) -> DataFrame:
    """Count shop events per feed, ``key`` and time bucket, splitting each day into two buckets at ``run_time``.

    Each ``event_time`` is rounded up to the end of its bucket. This preserves both its date and its age at
    ``run_time`` on any day, so the counts produce the same signals as the raw events in every mode.
    """

    def timestamp_at(time_of_day: time) -> Column:
        since_midnight = datetime.combine(date.min, time_of_day) - datetime.min
        return col("event_time").cast("date").cast("timestamp_ntz") + lit(
            since_midnight
        )

    cutoff = timestamp_at(run_time)
    bucket_end = (
        when(col("event_time") <= cutoff, cutoff)
        .otherwise(timestamp_at(time.max))
        .alias("event_time")
    )
    aggregations = count("*").alias("event_count"), F.sum("units_sold").alias(
        "units_sold"
    )
    return (
        build_shop_events(feeds, [key, "event_time"])
        .groupBy("feed", key, bucket_end)
        .agg(*aggregations)
    )


def compute_fortnight_totals(
    daily_totals: DataFrame, key: str, as_of_dates: Collection[date]
) -> DataFrame:
    """Sum the output of :func:`compute_daily_totals` over the 14-day window ending on each of ``as_of_dates``."""
    sums = [
        F.sum(column).alias(column)
        for column in daily_totals.columns
        if column not in (key, "event_date")
    ]
    # Repartitioning by key is cheap at one row per entity and date, and avoids shuffling the 14 copies of each row.
    windows = explode_trailing_windows(daily_totals.repartition(key), FORTNIGHT_DAYS)
    return (
        windows.filter(col("as_of").isin(*as_of_dates)).groupBy("as_of", key).agg(*sums)
    )


def score_fortnights(totals: DataFrame, key: str, weights: ScoreWeights) -> DataFrame:
    """Score the output of :func:`compute_fortnight_totals` within each ``as_of``. Signals are returned unscaled."""
    signals = totals.filter(has_events_in_all_feeds(RECENT_FEEDS)).select(
        "as_of", key, *RECENT_SIGNALS.scored
    )
    return score_within_groups(
        materialize(signals), RECENT_SIGNALS.scored, weights, ["as_of"]
    )


def compute_signals_per_decay_rate(
    feeds: Feeds, key: str, as_of: datetime, rates: Sequence[float]
) -> DataFrame:
    """Compute recency-weighted signals per scorable entity and ``rate``, with one pass and one shuffle."""
    weight_fields = {
        validate_rate(rate): f"weight_{index}" for index, rate in enumerate(rates)
    }
    if not weight_fields:
        raise SettingError("at least one inverse decay rate is needed")
    events = build_shop_events(feeds, [key, "event_time"])
    events_with_age = events.withColumn(
        "age_days", age_in_days(col("event_time"), as_of)
    )
    weights = {
        field: recency_weight(col("age_days"), rate)
        for rate, field in weight_fields.items()
    }

    def sum_weights(rate: float, field: str) -> Column:
        sums = (
            replace(MEASURES[name], field=field).aggregate().alias(name)
            for name in WEIGHT_SUM_COLUMNS
        )
        return struct(lit(rate).alias("rate"), *sums)

    volumes = [
        MEASURES[name].aggregate().alias(name)
        for name in unweighted_measures(RECENT_FEEDS)
    ]
    per_rate = array(*starmap(sum_weights, weight_fields.items())).alias("per_rate")
    totals = events_with_age.withColumns(weights).groupBy(key).agg(*volumes, per_rate)
    scorable = totals.filter(
        col(key).isNotNull() & has_events_in_all_feeds(RECENT_FEEDS)
    )
    return with_weighted_signals(
        scorable.select("*", inline("per_rate")).drop("per_rate")
    )


def find_peak_view_windows(views: DataFrame, days: int, recent_from: date) -> DataFrame:
    """Find each product's most viewed window of ``days`` days, with its total views and views since ``recent_from``."""
    view_events = conform(views, VIEWS, ["product_id", "event_date"])
    daily_views = (
        view_events.groupBy("product_id", "event_date")
        .agg(count("*").alias("views"))
        .dropna()
    )
    forward_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(0, days - 1)
    )
    rolling_views = daily_views.withColumn(
        "run_views", F.sum("views").over(forward_window)
    )
    return rolling_views.groupBy("product_id").agg(
        F.sum("views").alias("clicks"),
        min_by("event_date", struct(-col("run_views"), "event_date")).alias(
            "peak_start"
        ),
        F.max("run_views").alias("peak_clicks"),
        (F.max("run_views") / F.sum("views")).alias("peak_share"),
        F.sum(when(col("event_date") >= recent_from, col("views")).otherwise(0)).alias(
            "recent_clicks"
        ),
    )
