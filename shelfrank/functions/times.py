"""Parsers for the feeds' timestamp strings. Results are timezone-naive, so session settings don't affect them."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, substring_index, when

# yyyy-MM-dd HH:mm:ss with up to six fractional digits, followed by the end of the string or a space before the zone.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?: |\z)"
)


def parse_event_time(text: Column) -> Column:
    """Parse ``text`` as a wall-clock timestamp, or return null if invalid. Any time zone is dropped, not converted."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        substring_index(text, " ", 2).try_cast("timestamp_ntz"),
    )


def parse_event_date(text: Column) -> Column:
    """Return the date part of :func:`parse_event_time` without the cost of parsing the full timestamp."""
    return when(text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 10).try_cast("date"))


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, including fractional seconds."""
    return interval.cast("decimal(20,6)").cast("double")
