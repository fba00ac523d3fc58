"""The four scoring modes: all time, trailing fortnight, trailing month and recency-weighted."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from shelfrank.errors import SettingError
from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE, DecayConfig
from shelfrank.operators.signals import WEIGHTED_SIGNALS, unweighted_measures
from shelfrank.sources.schemas import (
    CART_ADDS,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
    Feed,
)

FORTNIGHT_DAYS = 14

# The wishlist signal counts wishlist-to-cart moves in all-time mode, and wishlist adds in the other modes.
ALL_TIME_FEEDS = (VIEWS, WISHLIST_MOVES, CART_ADDS, ORDERS)
RECENT_FEEDS = (VIEWS, WISHLIST_ADDS, CART_ADDS, ORDERS)

# Fixed weight of units sold in the score.
ALL_TIME_PURCHASE_WEIGHT = 0.5
RECENT_PURCHASE_WEIGHT = 0.35


class SignalColumns(NamedTuple):
    """The column name for each signal role. Models predict ``label`` (order lines); scores use ``units``."""

    clicks: str
    wishlist: str
    cart: str
    label: str
    units: str

    @property
    def inputs(self) -> tuple[str, str, str]:
        """The feature columns used as model inputs."""
        return self.clicks, self.wishlist, self.cart

    @property
    def scored(self) -> tuple[str, str, str, str]:
        """The columns whose weighted mean is the score."""
        return *self.inputs, self.units


RECENT_SIGNALS = SignalColumns(*unweighted_measures(RECENT_FEEDS))
RECENCY_SIGNALS = SignalColumns(*WEIGHTED_SIGNALS)


@dataclass(frozen=True)
class ScoringMode:
    """The feeds, time window and weighting used to compute a score."""

    name: str
    feeds: tuple[Feed, ...]
    signals: SignalColumns
    purchase_weight: float
    first_date: date | None = None
    decay: DecayConfig | None = None


ALL_TIME = ScoringMode(
    "all_time",
    ALL_TIME_FEEDS,
    SignalColumns(*unweighted_measures(ALL_TIME_FEEDS)),
    ALL_TIME_PURCHASE_WEIGHT,
)


def fortnight(as_of: date) -> ScoringMode:
    """Return the mode for events dated after ``as_of`` minus 14 days.

    There is no upper bound, so events that are future-dated due to clock skew are included.
    """
    return _mode_after_cutoff("fortnight", as_of - timedelta(days=FORTNIGHT_DAYS))


def month(as_of: date) -> ScoringMode:
    """Return the mode for events dated after ``as_of`` minus one month, clamped to that month's last day."""
    prev_month_end = as_of.replace(day=1) - timedelta(days=1)
    days_in_prev_month = calendar.monthrange(prev_month_end.year, prev_month_end.month)[
        1
    ]
    return _mode_after_cutoff(
        "month", prev_month_end.replace(day=min(as_of.day, days_in_prev_month))
    )


def trailing_mode(period: str, as_of: date) -> ScoringMode:
    """Return the trailing-window mode for ``period``, either 'fortnight' or 'month'."""
    mode_factories = {"fortnight": fortnight, "month": month}
    if period not in mode_factories:
        raise SettingError(
            f"the period must be one of {', '.join(mode_factories)}, not {period!r}"
        )
    return mode_factories[period](as_of)


def recency_mode(
    as_of: datetime, rate: float = DEFAULT_INVERSE_DECAY_RATE
) -> ScoringMode:
    """Return the mode that includes all events, with weights that decay by age at ``as_of``."""
    return ScoringMode(
        "recency",
        RECENT_FEEDS,
        RECENCY_SIGNALS,
        RECENT_PURCHASE_WEIGHT,
        decay=DecayConfig(as_of, rate),
    )


def _mode_after_cutoff(name: str, cutoff: date) -> ScoringMode:
    first_date = date.fromordinal(cutoff.toordinal() + 1)
    return ScoringMode(
        name,
        RECENT_FEEDS,
        RECENT_SIGNALS,
        RECENT_PURCHASE_WEIGHT,
        first_date=first_date,
    )
