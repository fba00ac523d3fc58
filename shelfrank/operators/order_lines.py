"""Parsing of raw order payloads into typed, cleaned order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from shelfrank.functions.numbers import parse_as, whole_number
from shelfrank.functions.payloads import parse_payload_items, payload_value_kinds
from shelfrank.functions.times import parse_event_date
from shelfrank.runtime import repartition_small_scan
from shelfrank.sources.schemas import ORDERS, column_type

LINE_FIELDS = ("product_id", "brand", "name", "category", "price", "quantity")

# Alternative payload key that some apps use for each field.
FALLBACK_KEYS = {
    "product_id": "item_id",
    "brand": "item_brand",
    "name": "item_name",
    "price": "item_price",
    "quantity": "item_quantity",
}
# Sentinel that the apps send for a missing value.
PLACEHOLDER = "0"

ITEM_COUNTS = ("item_count", "items_without_id", "items_without_brand")


def get_item_key_types(fields: Sequence[str]) -> dict[str, str]:
    """Map the primary and fallback payload keys of ``fields`` to their data types."""
    return {
        key: column_type(field)
        for field in fields
        for key in (field, FALLBACK_KEYS.get(field))
        if key
    }


def filter_orders_with_payload(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null payload, repartitioned if needed so that parsing uses all cores."""
    return repartition_small_scan(
        ORDERS.require(orders, "products").filter(col("products").isNotNull())
    )


def explode_items(orders: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode orders into one row per item, adding a 1-based ``item_no`` and ``item`` with the raw text of ``fields``.

    An unreadable payload produces a single row with a null ``item``, so that it can be counted in the same pass.
    """
    items = coalesce(
        parse_payload_items(col("products"), get_item_key_types(fields)),
        array(lit(None)),
    )
    return (
        filter_orders_with_payload(orders)
        .select("*", posexplode(items).alias("item_no", "item"))
        .withColumn("item_no", col("item_no") + 1)
        .drop("products")
    )


def flatten_items(items: DataFrame) -> DataFrame:
    """Flatten non-null items into one typed column per primary and fallback key, without cleaning the values."""
    typed_columns = [
        parse_as(col("item")[key], dtype).alias(key)
        for key, dtype in get_item_key_types(LINE_FIELDS).items()
    ]
    return (
        items.filter(col("item").isNotNull()).select("*", *typed_columns).drop("item")
    )


def clean_items(items: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``fields`` to exploded items by resolving fallback keys, parsing numbers and then applying defaults.

    A missing price defaults to 0, and a missing or zero quantity to 1. A missing category stays null, to be filled
    later from the brand lookup.
    """
    defaults = {
        "price": coalesce("price", lit(0.0)),
        "quantity": when(col("quantity") != 0, col("quantity")).otherwise(1.0),
    }
    return (
        items.withColumns(
            {field: _coalesce_field_text(col("item"), field) for field in fields}
        )
        .withColumns(
            {field: parse_as(col(field), column_type(field)) for field in fields}
        )
        .withColumns(
            {field: default for field, default in defaults.items() if field in fields}
        )
    )


def unreadable_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose payload is non-null but can't be parsed, including the raw payload."""
    return filter_orders_with_payload(orders).filter(
        parse_payload_items(col("products"), ["product_id"]).isNull()
    )


def inspect_orders(orders: DataFrame) -> DataFrame:
    """Return each order's ``event_date``, payload ``status`` and ``ITEM_COUNTS`` columns.

    The status is 'missing', 'unreadable', 'empty' or 'ok'. For unreadable orders, ``broken_order`` holds the full row.
    """
    parsed = repartition_small_scan(
        ORDERS.require(orders, "original_timestamp", "products")
    ).withColumn(
        "items",
        parse_payload_items(
            col("products"), get_item_key_types(["product_id", "brand"])
        ),
    )
    status = (
        when(col("products").isNull(), "missing")
        .when(col("items").isNull(), "unreadable")
        .when(F.size("items") == 0, "empty")
        .otherwise("ok")
    )
    without_id = F.filter(
        "items",
        lambda item: whole_number(_coalesce_field_text(item, "product_id")).isNull(),
    )
    without_brand = F.filter(
        "items", lambda item: _coalesce_field_text(item, "brand").isNull()
    )
    sizes = [
        coalesce(array_size(items), lit(0))
        for items in ("items", without_id, without_brand)
    ]
    return parsed.select(
        parse_event_date(col("original_timestamp")).alias("event_date"),
        status.alias("status"),
        *(size.alias(name) for name, size in zip(ITEM_COUNTS, sizes, strict=True)),
        when(status == "unreadable", struct(*orders.columns)).alias("broken_order"),
    )


def item_key_profile(orders: DataFrame) -> DataFrame:
    """Count the items containing each payload key, in total and by value type."""
    entries = filter_orders_with_payload(orders).select(
        inline(payload_value_kinds(col("products")))
    )
    kind_counts = [
        count_if(col("kind") == kind).alias(f"{kind}_values")
        for kind in ("null", "text", "number", "other")
    ]
    return entries.groupBy("item_key").agg(count("*").alias("item_count"), *kind_counts)


def _coalesce_field_text(item: Column, field: str) -> Column:
    primary_value = when(item[field] != PLACEHOLDER, item[field])
    if field not in FALLBACK_KEYS:
        return primary_value
    return coalesce(primary_value, item[FALLBACK_KEYS[field]], item[field])
