"""Feature tables with one row of signals per product, brand or category that occurs in all four feeds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, least, lit, struct

from shelfrank.errors import SettingError
from shelfrank.operators.categories import (
    get_latest_brand_categories,
    aggregate_with_line_categories,
)
from shelfrank.operators.events import (
    log_invalid_count,
    build_shop_events,
    with_recency,
    filter_by_event_date,
)
from shelfrank.operators.modes import ScoringMode
from shelfrank.operators.scaling import min_max_scale
from shelfrank.operators.signals import (
    COUNT_COLUMNS,
    GRAIN_KEYS,
    MEASURES,
    UNREADABLE_PAYLOADS,
    WEIGHT_SUM_COLUMNS,
    WEIGHTED_SIGNALS,
    has_events_in_all_feeds,
    unweighted_measures,
    signal_totals,
    with_weighted_signals,
)
from shelfrank.runtime import materialize
from shelfrank.sources.schemas import VIEWS, Feeds


@dataclass(frozen=True)
class FeatureTable:
    """A materialized feature table and the number of orders skipped because of unreadable payloads."""

    raw: DataFrame
    key: str
    mode: ScoringMode
    unreadable_payloads: int = 0

    @cached_property
    def scaled(self) -> DataFrame:
        """The table with its five signals min-max scaled. A constant signal becomes null."""
        return min_max_scale(self.raw, self.mode.signals)


def compute_entity_totals(
    feeds: Feeds, mode: ScoringMode, key: str, extra_measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``key`` the sums and counts needed for a mode's signals, plus any ``extra_measures``.

    Supports streaming input when grouping by product or brand.
    """
    if key not in GRAIN_KEYS.values():
        raise SettingError(
            f"the key must be one of {', '.join(GRAIN_KEYS.values())}, not {key!r}"
        )
    feeds = {feed: feeds[feed] for feed in mode.feeds}
    if mode.first_date:
        feeds = filter_by_event_date(feeds, mode.first_date)

    measures = [*unweighted_measures(mode.feeds), *extra_measures]
    fields = [key, *sorted({MEASURES[name].field for name in extra_measures} - {None})]
    if key == "category":
        fields.append("brand")
    if mode.decay:
        events = with_recency(
            build_shop_events(feeds, [*fields, "event_time"]), mode.decay
        )
        measures += WEIGHT_SUM_COLUMNS
    else:
        events = build_shop_events(feeds, fields)

    aggregate = partial(signal_totals, measures=measures)
    if key == "category":
        return aggregate_with_line_categories(
            events, get_latest_brand_categories(feeds[VIEWS]), [key], aggregate
        )
    return aggregate(events, [key])


def select_scorable_signals(
    totals: DataFrame, mode: ScoringMode, key: str, extra_measures: Sequence[str] = ()
) -> DataFrame:
    """Select signals from :func:`compute_entity_totals` for entities that occur in all of the mode's feeds."""
    scorable = totals.filter(col(key).isNotNull() & has_events_in_all_feeds(mode.feeds))
    if mode.decay:
        scorable = with_weighted_signals(scorable)
    return scorable.select(key, *mode.signals, *extra_measures)


def build_features(
    feeds: Feeds, mode: ScoringMode, key: str, extra_measures: Sequence[str] = ()
) -> FeatureTable:
    """Build the feature table in one pass over the feeds, which also counts the unreadable order payloads."""
    totals = compute_entity_totals(
        feeds, mode, key, [*extra_measures, UNREADABLE_PAYLOADS]
    )
    return _build_features_from_totals(
        materialize(totals.filter(_is_scorable_or_unreadable(mode))),
        mode,
        key,
        extra_measures,
    )


def build_features_per_mode(
    feeds: Feeds, modes: Sequence[ScoringMode], key: str
) -> list[FeatureTable]:
    """Build a product or brand feature table for each mode, reading and parsing every event only once.

    At most one mode may use recency weighting.
    """
    if all(mode.first_date for mode in modes):
        feeds = filter_by_event_date(feeds, min(mode.first_date for mode in modes))
    events = build_shop_events(feeds, [key, "event_time"])
    if decays := {mode.decay for mode in modes} - {None}:
        events = with_recency(events, *decays)
    modes_by_name = {f"mode_{index}": mode for index, mode in enumerate(modes)}
    events = events.withColumns(
        {name: _is_in_window(mode) for name, mode in modes_by_name.items()}
    )

    def aggregate_mode(name: str, mode: ScoringMode) -> Column:
        measures = [
            *unweighted_measures(mode.feeds),
            UNREADABLE_PAYLOADS,
            *(WEIGHT_SUM_COLUMNS if mode.decay else ()),
        ]
        return struct(
            *(
                MEASURES[measure].aggregate(col(name)).alias(measure)
                for measure in measures
            )
        ).alias(name)

    totals = materialize(
        events.groupBy(key).agg(*starmap(aggregate_mode, modes_by_name.items()))
    )
    return [
        _build_features_from_totals(
            materialize(
                totals.select(key, f"{name}.*").filter(_is_scorable_or_unreadable(mode))
            ),
            mode,
            key,
        )
        for name, mode in modes_by_name.items()
    ]


def compute_signals_per_mode(
    feeds: Feeds, modes: Sequence[ScoringMode], key: str
) -> DataFrame:
    """Compute product or brand signals for several modes with one pass over the feeds and one shuffle.

    Returns one row per ``mode`` and entity that is scorable in that mode. Signal columns are named by role:
    clicks, wishlist, cart, label and units. At most one mode may use recency weighting.
    """
    if all(mode.first_date for mode in modes):
        feeds = filter_by_event_date(feeds, min(mode.first_date for mode in modes))
    return compute_signals_from_counts(
        build_shop_events(feeds, [key, "event_time"]).withColumn("event_count", lit(1)),
        modes,
        key,
    )


def compute_signals_from_counts(
    events: DataFrame, modes: Sequence[ScoringMode], key: str
) -> DataFrame:
    """Like :func:`compute_signals_per_mode`, for pre-aggregated rows that each represent ``event_count`` events."""
    if decays := {mode.decay for mode in modes} - {None}:
        events = with_recency(events, *decays).withColumn(
            "recency_weight", expr("recency_weight * event_count")
        )
    sum_measures = {
        name: replace(measure, field=measure.field or "event_count")
        for name, measure in MEASURES.items()
    }

    def aggregate_mode(mode: ScoringMode) -> Column:
        in_window = _is_in_window(mode)
        measure_names = [
            *unweighted_measures(mode.feeds),
            *(WEIGHT_SUM_COLUMNS if mode.decay else ()),
        ]
        totals = {
            name: sum_measures[name].aggregate(in_window) for name in measure_names
        }
        if mode.decay:
            totals |= {
                name: totals[volume] * totals[weight]
                for name, (volume, weight) in WEIGHTED_SIGNALS.items()
            }
        return struct(
            lit(mode.name).alias("mode"),
            (least(*(totals[COUNT_COLUMNS[feed]] for feed in mode.feeds)) > 0).alias(
                "scorable"
            ),
            *(
                totals[name].cast("double").alias(role)
                for role, name in mode.signals._asdict().items()
            ),
        )

    entities = events.groupBy(key).agg(
        array(*map(aggregate_mode, modes)).alias("modes")
    )
    return (
        entities.select(key, inline("modes"))
        .filter(col(key).isNotNull() & col("scorable"))
        .drop("scorable")
    )


def _is_in_window(mode: ScoringMode) -> Column:
    return (
        col("event_time").cast("date") >= mode.first_date
        if mode.first_date
        else lit(True)
    )


def _is_scorable_or_unreadable(mode: ScoringMode) -> Column:
    return has_events_in_all_feeds(mode.feeds) | (col(UNREADABLE_PAYLOADS) > 0)


def _build_features_from_totals(
    totals: DataFrame, mode: ScoringMode, key: str, extra_measures: Sequence[str] = ()
) -> FeatureTable:
    skipped_count = totals.agg(F.sum(UNREADABLE_PAYLOADS)).first()[0] or 0
    log_invalid_count(f"order payloads in mode {mode.name}", skipped_count)
    return FeatureTable(
        select_scorable_signals(totals, mode, key, extra_measures),
        key,
        mode,
        skipped_count,
    )
