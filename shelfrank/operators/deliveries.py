"""Parsing for deliveries of raw CSV records, which interleave records from all five feeds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, get, lit, size, try_element_at, when

from shelfrank.functions.numbers import parse_as
from shelfrank.functions.text import split_csv_record, unquote_cell
from shelfrank.runtime import repartition_small_scan
from shelfrank.sources.schemas import CSV_RECORDS, EVENT_FEEDS, Feed, column_type

OK = "ok"
HEADER = "header"
MALFORMED = "malformed"

_ALL_FEED_COLUMNS = tuple(
    dict.fromkeys(column for feed in EVENT_FEEDS for column in feed.columns)
)


def parse_records(records: DataFrame) -> DataFrame:
    """Add each record's ``status`` and, for 'ok' records, the typed columns of its feed.

    A record is malformed if it has an unknown feed, invalid quoting or the wrong number of cells. Only malformed
    records keep their ``record_text``. An unparseable numeric cell becomes null without invalidating the record.
    """
    status = (
        when(
            col("record_text") == _lookup_by_feed(lambda feed: ",".join(feed.columns)),
            HEADER,
        )
        .when(size("cells") == _lookup_by_feed(lambda feed: len(feed.columns)), OK)
        .otherwise(MALFORMED)
    )
    return (
        repartition_small_scan(CSV_RECORDS.require(records))
        .withColumn("cells", split_csv_record(col("record_text")))
        .withColumn("status", status)
        .withColumns({column: _get_cell(column) for column in _ALL_FEED_COLUMNS})
        .withColumns(
            {column: unquote_cell(col(column)) for column in _ALL_FEED_COLUMNS}
        )
        .withColumns(
            {
                column: parse_as(col(column), column_type(column))
                for column in _ALL_FEED_COLUMNS
            }
        )
        .withColumn("record_text", when(col("status") == MALFORMED, col("record_text")))
        .drop("cells")
    )


def get_valid_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records of one feed, with ``record_id`` followed by the columns of the feed's schema."""
    return parsed.filter((col("feed") == feed.name) & (col("status") == OK)).select(
        "record_id", *feed.columns
    )


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records in their original raw form."""
    return parsed.filter(col("status") == MALFORMED).select(*CSV_RECORDS.columns)


def _get_cell(column: str) -> Column:
    index = _lookup_by_feed(
        lambda feed: feed.columns.index(column) if column in feed.columns else None
    )
    return when(col("status") == OK, get("cells", index))


def _lookup_by_feed(get_value: Callable[[Feed], object]) -> Column:
    values = {feed.name: get_value(feed) for feed in EVENT_FEEDS}
    entries = [
        lit(part)
        for name, value in values.items()
        if value is not None
        for part in (name, value)
    ]
    return try_element_at(create_map(*entries), col("feed"))
