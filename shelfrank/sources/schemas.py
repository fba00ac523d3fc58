"""Schema definitions for all input feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.errors import FeedError

# Columns not listed here are strings.
_NUMERIC_COLUMN_TYPES = {
    "f0_": "bigint",
    "product_id": "bigint",
    "record_id": "bigint",
    "profile_id": "bigint",
    "price": "double",
    "quantity": "double",
    "click_importance": "double",
    "wishlist_importance": "double",
    "cart_importance": "double",
}


def column_type(column: str) -> str:
    """Return the Spark SQL type of an input column, which is the same across all feeds."""
    return _NUMERIC_COLUMN_TYPES.get(column, "string")


@dataclass(frozen=True)
class Feed:
    """A named input and its columns, in source order."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{column}` {column_type(column)}" for column in self.columns)

    @property
    def product_column(self) -> str:
        """The name of the product ID column. Two of the exports use the auto-generated name ``f0_``."""
        return "f0_" if "f0_" in self.columns else "product_id"

    def require(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return ``df``, raising ``FeedError`` if it lacks any of ``columns`` (by default, all of the feed's columns)."""
        missing = [
            column for column in columns or self.columns if column not in df.columns
        ]
        if missing:
            raise FeedError(
                f"feed {self.name} lacks the needed column(s): {', '.join(missing)}"
            )
        return df


_TIMESTAMP_COLUMNS = ("original_timestamp", "timestamp")

VIEWS = Feed(
    "product_viewed",
    (
        "id",
        "brand",
        "category",
        "event",
        "event_text",
        "name",
        *_TIMESTAMP_COLUMNS,
        "price",
        "f0_",
    ),
)
ORDERS = Feed(
    "order_completed", ("id", "event", "event_text", *_TIMESTAMP_COLUMNS, "products")
)
WISHLIST_MOVES = Feed(
    "wishlist_to_cart", ("id", "f0_", "brand", "category", "price", *_TIMESTAMP_COLUMNS)
)
WISHLIST_ADDS = Feed(
    "wishlist_adds",
    ("id", "product_id", "brand", "category", "price", *_TIMESTAMP_COLUMNS),
)
CART_ADDS = Feed(
    "cart_adds",
    ("id", "product_id", "brand", "category", "price", "quantity", *_TIMESTAMP_COLUMNS),
)

EVENT_FEEDS = (VIEWS, ORDERS, WISHLIST_MOVES, WISHLIST_ADDS, CART_ADDS)

CSV_RECORDS = Feed("csv_records", ("record_id", "feed", "file_name", "record_text"))
IMPORTANCE_PROFILES = Feed(
    "importance_profiles",
    (
        "profile_id",
        "profile_name",
        "click_importance",
        "wishlist_importance",
        "cart_importance",
    ),
)

Feeds = dict[Feed, DataFrame]
