"""Totals of events. All are sums and counts, so each task combines its rows before anything is shuffled."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from shelfrank.operators.events import UNREADABLE_ORDER
from shelfrank.sources.schemas import (
    CART_ADDS,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
    Feed,
)

GRAIN_KEYS = {"product": "product_id", "brand": "brand", "category": "category"}

# The name of each feed's row count.
COUNT_COLUMNS = {
    VIEWS: "clicks",
    WISHLIST_ADDS: "no_of_adds_to_wishlist",
    WISHLIST_MOVES: "adds_to_cart_from_wishlist",
    CART_ADDS: "no_of_adds_to_cart",
    ORDERS: "no_of_unique_purchases",
}
UNITS_SOLD = "no_of_purchases"
UNREADABLE_PAYLOADS = "unreadable_payloads"
AMOUNT_COLUMNS = ("purchase_price", "wishlist_price", "cart_price", "cart_quantity")
WEIGHT_SUM_COLUMNS = (
    "click_weight",
    "wishlist_weight",
    "cart_weight",
    "purchase_weight",
)

# Each recency-weighted signal is a volume times the summed weights of the same events.
WEIGHTED_SIGNALS = {
    "weighted_clicks": ("clicks", "click_weight"),
    "weighted_adds_to_wishlist": ("no_of_adds_to_wishlist", "wishlist_weight"),
    "weighted_adds_to_cart": ("no_of_adds_to_cart", "cart_weight"),
    "weighted_unique_purchases": ("no_of_unique_purchases", "purchase_weight"),
    "weighted_purchases": (UNITS_SOLD, "purchase_weight"),
}


@dataclass(frozen=True)
class Measure:
    """The sum of ``field`` over the events of some feeds, or their number if there is no field."""

    feeds: tuple[str, ...]
    field: str | None = None

    def aggregate(self, condition: Column | None = None) -> Column:
        """The measure of the events that meet ``condition``, or of all."""
        counts = col("feed").isin(*self.feeds)
        if condition is not None:
            counts &= condition
        return (
            count_if(counts)
            if self.field is None
            else sum_or_zero(when(counts, col(self.field)))
        )


MEASURES = {
    **{name: Measure((feed.name,)) for feed, name in COUNT_COLUMNS.items()},
    UNITS_SOLD: Measure((ORDERS.name,), "units_sold"),
    UNREADABLE_PAYLOADS: Measure((UNREADABLE_ORDER,)),
    "purchase_price": Measure((ORDERS.name,), "price"),
    "wishlist_price": Measure((WISHLIST_ADDS.name, WISHLIST_MOVES.name), "price"),
    "cart_price": Measure((CART_ADDS.name,), "price"),
    "cart_quantity": Measure((CART_ADDS.name,), "quantity"),
    "click_weight": Measure((VIEWS.name,), "recency_weight"),
    "wishlist_weight": Measure((WISHLIST_ADDS.name,), "recency_weight"),
    "cart_weight": Measure((CART_ADDS.name,), "recency_weight"),
    "purchase_weight": Measure((ORDERS.name,), "recency_weight"),
}

_FEED_SUM_COLUMNS = {
    "price": "price_sum",
    "quantity": "quantity_sum",
    "recency_weight": "weight_sum",
}


def sum_or_zero(value: Column | str) -> Column:
    """The sum of the non-null values, 0 if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def unweighted_measures(feeds: Iterable[Feed]) -> list[str]:
    """The row count of each of ``feeds``, in their usual order, and the units sold."""
    wanted = set(feeds)
    return [
        *(name for feed, name in COUNT_COLUMNS.items() if feed in wanted),
        UNITS_SOLD,
    ]


def signal_totals(
    events: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """One row per group of ``by``, null keys included, and one column per name in ``measures``."""
    return events.groupBy(*by).agg(
        *(MEASURES[name].aggregate().alias(name) for name in measures)
    )


def feed_totals(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """``event_count`` per group of ``by``, and the sums of whichever of price, quantity and weight the events have."""
    sums = [
        sum_or_zero(field).alias(name)
        for field, name in _FEED_SUM_COLUMNS.items()
        if field in events.columns
    ]
    return events.groupBy(*by).agg(count("*").alias("event_count"), *sums)


def has_events_in_all_feeds(feeds: Iterable[Feed]) -> Column:
    """Whether a row of totals has events in all of ``feeds``. Only such entities get a score."""
    return least(*(COUNT_COLUMNS[feed] for feed in feeds)) > 0


def with_weighted_signals(totals: DataFrame) -> DataFrame:
    """Add the recency-weighted signals. As volume times summed weights, they grow with the square of traffic."""
    return totals.withColumns(
        {
            name: col(volume) * col(weight)
            for name, (volume, weight) in WEIGHTED_SIGNALS.items()
        }
    )


def explode_by_grain(rows: DataFrame) -> DataFrame:
    """Repeat each row under its product, brand and category as ``grain`` and ``entity``, skipping null ones."""
    others = [column for column in rows.columns if column not in GRAIN_KEYS.values()]
    entities = [
        col(column).cast("string").alias(grain) for grain, column in GRAIN_KEYS.items()
    ]
    return rows.unpivot(others, entities, "grain", "entity").filter(
        col("entity").isNotNull()
    )
