"""Builders for small shop datasets used in tests. All brands, products and orders, valid or malformed, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.schemas import (
    CART_ADDS,
    CSV_RECORDS,
    EVENT_FEEDS,
    IMPORTANCE_PROFILES,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
    column_type,
)

NAN = float("nan")
RECENT_TIMESTAMP = "2023-06-25 10:00:00 UTC"

BRANDS = [
    "Velmorrix",
    "velmorrix",
    "Velmorrix ",
    "Café",
    "Cafe\u0301",
    "",
    "0",
    'Say "Hi", Co',
    "$$ o'k",
    "निखार",
]
BRANDS += ["\U0001f338", "\uff21", "None", "back\\slash", "Plain"]
CATEGORIES = ["skin", "Skin", "hands, feet", "", "not set", "0"]
PRODUCT_IDS = [0, -5, 2**40, 2**53 + 1, *range(101, 127)]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2023-06-20",
    "2023-06-25T08:30:00Z",
    "2023-06-31 10:15:00 UTC",
    "2023-06-20 24:00:00",
    "2023-06-20 23:59:60",
    " 2023-06-20 10:00:00",
    "2023-06-20 10:00:00.1234567",
    "2023-06-20 10:00:00\n",
    "0000-00-00 00:00:00 UTC",
    "Invalid Date",
    "0002-01-01 00:00:00 UTC",
    "1970-01-01 00:00:01 UTC",
    "2023-09-03 00:30:00 UTC",
    "2023-06-17 23:59:59.999999",
    "2023-06-18 00:00:00 +05:30",
    "2023-06-01 23:59:59 GMT +0100",
    "2023-06-30 12:00:00",
    "2023-06-30 12:00:00.5",
    "2023-07-01 12:00:00",
    "2023-07-01 12:00:01",
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[]",
    " [ ] ",
    "[{}]",
    "[object Object]",
    "[null]",
    '{"product_id": 101}',
    '[{"product_id": 101}] + []',
    '[{"product_id": 101},]',
    '[{"product_id": 101, "price": NaN}]',
    "[{'product_id': 100 + 1, 'quantity': len('ab')}]",
    '[{"product_id": 101, "brand": "Pla',
    '[{"product_id": 102, "product_id": 103, "Brand": "x", "brand": 12.50, "extras": [1, {"a": 2}]}]',
    "[{'product_id': '0', 'brand': '0', 'category': '0', 'price': 0, 'quantity': '0', 'gift_wrap': True}]",
    "[{'product_id': 0.0, 'item_id': 104, 'price': '0.0', 'item_price': 9, 'quantity': 0.0, 'item_quantity': 7}]",
    '[{"product_id": 9007199254740993.0, "brand": "Plain", "price": "1e2", "quantity": 1e999}]',
    '[{"product_id": "9223372036854775808", "item_brand": "never viewed"}]',
]

PROFILES = [
    (1.0, 6.0, 3.0),
    (1.0, 2.0, 1.0),
    (-1.0, -2.0, -5.0),
    (-0.5, 1.25, 0.25),
    (1.0, -1.0, 0.0),
    (2.0, None, 1.0),
    (NAN, 1.0, 1.0),
    (float("inf"), 1.0, 1.0),
]

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def make_feed_table(feed, rows):
    """Build an Arrow table with the feed's schema from dicts. ``f0_`` defaults to ``product_id``; missing columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[column_type(column)]) for column in feed.columns]
    )
    return pa.Table.from_pylist(
        [{"f0_": row.get("product_id"), **row} for row in rows], schema
    )


def make_feed_df(spark, feed, rows):
    return spark.createDataFrame(make_feed_table(feed, rows))


def write_shop(data_dir, shop):
    """Write each input feed as ``NAME.parquet``, empty if ``shop`` has no rows for it, and return the data directory."""
    Path(data_dir).mkdir(exist_ok=True)
    for feed in (*EVENT_FEEDS, CSV_RECORDS, IMPORTANCE_PROFILES):
        pq.write_table(
            make_feed_table(feed, shop.get(feed, [])), f"{data_dir}/{feed.name}.parquet"
        )
    return str(data_dir)


def land_files(data_dir, shop, file_name):
    """Simulate an event collector by writing one Parquet file per feed in ``shop``, and return the data directory."""
    for feed, rows in shop.items():
        Path(f"{data_dir}/{feed.name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_feed_table(feed, rows),
            f"{data_dir}/{feed.name}.parquet/{file_name}.parquet",
        )
    return str(data_dir)


def make_shop_from_counts(counts_by_product):
    """Build a clean shop dataset from per-product counts of views, wishlist events, cart adds and order lines."""
    shop = {feed: [] for feed in EVENT_FEEDS}
    for product_id, (
        view_count,
        wishlist_count,
        cart_count,
        line_count,
    ) in counts_by_product.items():
        item = {
            "product_id": product_id,
            "brand": f"brand {product_id}",
            "category": f"aisle {product_id % 2}",
            "price": 5.0,
        }
        event = {
            **item,
            "quantity": 1.0,
            "original_timestamp": RECENT_TIMESTAMP,
            "timestamp": RECENT_TIMESTAMP,
        }
        for feed, count in {
            VIEWS: view_count,
            WISHLIST_MOVES: wishlist_count,
            WISHLIST_ADDS: wishlist_count,
            CART_ADDS: cart_count,
        }.items():
            shop[feed] += [event] * count
        shop[ORDERS].append(
            {**event, "products": json.dumps([{**item, "quantity": 2}] * line_count)}
        )
    return {**shop, IMPORTANCE_PROFILES: _make_profile_rows()}


def make_wishlist_driven_counts(num_products=60):
    """Generate per-product counts where purchases depend only on wishlist events; views and cart adds are noise."""
    randint = random.Random(7).randint
    wishlist_counts = {
        product_id: randint(1, 30) for product_id in range(1, num_products + 1)
    }
    return {
        product_id: (randint(1, 40), count, randint(1, 20), 2 * count + randint(0, 2))
        for product_id, count in wishlist_counts.items()
    }


def make_wishlist_driven_shop():
    return make_shop_from_counts(make_wishlist_driven_counts())


def make_dirty_shop(seed=11):
    """Build a shop dataset with nulls, duplicates, malformed values and skew (one product has a third of the events)."""
    rng = random.Random(seed)
    row_counts = {
        VIEWS: 1500,
        WISHLIST_MOVES: 300,
        WISHLIST_ADDS: 600,
        CART_ADDS: 600,
        ORDERS: 400,
    }
    shop = {
        feed: [_make_dirty_event(rng) for _ in range(row_count)]
        for feed, row_count in row_counts.items()
    }
    for order in shop[ORDERS]:
        items = [_make_dirty_item(rng) for _ in range(rng.choice([1, 1, 2, 5]))]
        order["products"] = rng.choice([json.dumps, repr])(items)
    shop[ORDERS] += [
        {**_make_dirty_event(rng), "products": payload}
        for payload in EDGE_CASE_PAYLOADS
    ]
    shop[VIEWS] += [
        {**_make_dirty_event(rng), "product_id": 999},
        {"brand": "undated", "category": "skin"},
    ]
    for rows in shop.values():
        duplicates = rng.sample(rows, 20)
        rows += [
            *duplicates,
            *(
                {**row, "timestamp": "2023-07-01 11:00:00 UTC"}
                for row in duplicates[:8]
            ),
            {},
            {},
        ]
        rng.shuffle(rows)
    return {**shop, IMPORTANCE_PROFILES: _make_profile_rows()}


def _make_profile_rows():
    columns = IMPORTANCE_PROFILES.columns
    return [
        dict(zip(columns, (profile_id, None, *values), strict=True))
        for profile_id, values in enumerate(PROFILES, start=1)
    ]


def _maybe_corrupt(rng, value, replacements):
    return value if rng.random() < 0.85 else rng.choice(replacements)


def _make_dirty_event(rng):
    product_index = (
        4 if rng.random() < 1 / 3 else int(rng.triangular(0, len(PRODUCT_IDS), 0))
    )
    event_time = datetime(2023, 7, 1, 12) - timedelta(days=rng.triangular(0, 87, 0))
    arrival_time = event_time + timedelta(
        days=_maybe_corrupt(rng, 0, [-0.001, 1, 14, 25])
    )
    return {
        "id": _maybe_corrupt(rng, f"{rng.getrandbits(48):x}", [None, "", "shared"]),
        "product_id": _maybe_corrupt(rng, PRODUCT_IDS[product_index], [None]),
        "brand": _maybe_corrupt(
            rng, BRANDS[product_index % len(BRANDS)], [None, *BRANDS]
        ),
        "category": _maybe_corrupt(
            rng, CATEGORIES[product_index % 3], [None, None, None, *CATEGORIES]
        ),
        "name": rng.choice(
            [
                "Balm",
                "None Such",
                'True 6" stick',
                "day\\night",
                "two\nlines",
                " it's, False ",
                None,
            ]
        ),
        "price": _maybe_corrupt(rng, 10.25 + product_index, [None, NAN, 0.0]),
        "quantity": _maybe_corrupt(rng, 1.0, [None, NAN, 0.0, -1.0, 2.5]),
        "original_timestamp": _maybe_corrupt(
            rng, f"{event_time:%Y-%m-%d %H:%M:%S.%f} UTC", EDGE_CASE_TIMESTAMPS
        ),
        "timestamp": _maybe_corrupt(
            rng, f"{arrival_time:%Y-%m-%d %H:%M:%S.%f} UTC", EDGE_CASE_TIMESTAMPS
        ),
    }


def _make_dirty_item(rng):
    event = _make_dirty_event(rng)
    product_id = event["product_id"]
    primary_fields = {
        "product_id": _maybe_corrupt(
            rng,
            product_id,
            [f"{product_id}", f"{product_id}.0", f"{product_id}.5", "sku-12", ""],
        ),
        "brand": event["brand"],
        "name": event["name"],
        "price": _maybe_corrupt(rng, 12.5, ["12.5", "n/a", "NaN", "1,249.00", None, 0]),
        "quantity": _maybe_corrupt(
            rng, rng.randint(1, 4), ["3", "two", 0, -1, None, 0.5]
        ),
    }
    fallback_fields = {
        f"item_{key.removeprefix('product_')}": value
        for key, value in primary_fields.items()
    }
    placeholders = dict.fromkeys([*primary_fields, "category"], rng.choice([0, "0"]))
    return _maybe_corrupt(
        rng,
        {**primary_fields, "category": event["category"]},
        [fallback_fields, {**placeholders, **fallback_fields}],
    )
