"""Time-decay weighting of events by age."""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, ln, try_divide, when

from shelfrank.errors import SettingError

DEFAULT_INVERSE_DECAY_RATE = 1.3
INVERSE_DECAY_RATE_FLOOR = 0.5


def age_in_days(event_time: Column, as_of: datetime) -> Column:
    """Return the number of 24-hour periods from ``event_time`` to ``as_of``, floored, so future events are negative."""
    # Shift both timestamps so that as_of falls at the end of its day, which aligns the periods with calendar days.
    end_of_day_offset = datetime.combine(as_of.date(), time.max, as_of.tzinfo) - as_of
    return datediff(
        lit(as_of.date()), (event_time + lit(end_of_day_offset)).cast("date")
    ).cast("bigint")


def recency_weight(age: Column, rate: float | Column) -> Column:
    """Return 1 at age 0, otherwise ``1 / ln(rate * age)``. Null if the age is negative or the logarithm is 0.

    The weight is not clamped: at age 1 it is 3.8 for rate 1.3, and negative for rates below 1.
    """
    return when(age == 0, 1.0).otherwise(try_divide(lit(1.0), ln(age * rate)))


def validate_rate(rate: float) -> float:
    """Validate an inverse decay rate and return it as a float."""
    if not INVERSE_DECAY_RATE_FLOOR < rate < float("inf"):
        raise SettingError(
            f"the inverse decay rate must be a finite number above {INVERSE_DECAY_RATE_FLOOR}, not {rate}"
        )
    return float(rate)


@dataclass(frozen=True)
class DecayConfig:
    """Time-decay settings: the reference time for event ages and the inverse decay rate."""

    as_of: datetime
    rate: float = DEFAULT_INVERSE_DECAY_RATE

    def __post_init__(self) -> None:
        validate_rate(self.rate)
