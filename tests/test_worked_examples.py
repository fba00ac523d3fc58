"""Test jobs against hand-calculated results on small datasets covering ties, nulls and time window boundaries."""

import json
from datetime import date
from math import log

import pytest

from shelfrank.catalog import JOBS
from shelfrank.sources.schemas import (
    CART_ADDS,
    EVENT_FEEDS,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.shops import NAN, write_shop

# Jobs are run as of 1 July 2023 at noon.
TODAY = "2023-06-30 12:00:00.000001"
YESTERDAY = "2023-06-30 12:00:00"
FUTURE = "2023-07-01 12:00:01"
JUST_INSIDE = "2023-06-18 00:00:00"
JUST_OUTSIDE = "2023-06-17 23:59:59.999999"
MAY = "2023-05-12 12:00:00"
ONE_DAY_DECAY_WEIGHT = 1 / log(1.3)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, shop, expected, **options):
        assert_same_rows(
            collect_rows(JOBS[job](spark, write_shop(tmp_path, shop), **options)),
            expected,
        )

    return assert_job_output


def make_event(time=TODAY, **columns):
    return {"original_timestamp": time, "timestamp": time, **columns}


def make_order(*items, time=TODAY, **columns):
    return make_event(time, products=json.dumps(items), **columns)


def make_shop_from_activity(*entries):
    """Build event feeds from tuples of (item attributes, time, views, wishlist events, cart adds, order line quantity)."""
    shop = {feed: [] for feed in EVENT_FEEDS}
    for item, time, views, wishlist_events, cart_adds, quantity in entries:
        for feed, count in {
            VIEWS: views,
            WISHLIST_ADDS: wishlist_events,
            WISHLIST_MOVES: wishlist_events,
            CART_ADDS: cart_adds,
        }.items():
            shop[feed] += [make_event(time, **item)] * count
        shop[ORDERS] += [make_order({**item, "quantity": quantity}, time=time)] * bool(
            quantity
        )
    return shop


A, B, C, D = ({"brand": name} for name in "ABCD")


def test_repeated_event_inflation(check):
    views = [make_event(id="a", price=NAN)] * 3 + [
        make_event(id="a", price=1.0),
        make_event(id="A"),
        make_event(),
        make_event(),
    ]
    empty_feed_rows = [(feed.name, 0, 0, 0, 0, None) for feed in EVENT_FEEDS[1:]]
    check(
        "repeated_event_inflation",
        {VIEWS: views},
        [(VIEWS.name, 7, 4, 2, 1, 1.75), *empty_feed_rows],
    )


def test_late_event_profile(check):
    event_times = [
        "06-20 12:00:00",
        "06-20 12:00:00.5",
        "06-19 12:00:00.5",
        "06-19 12:00:00",
        "06-06 12:00:00",
        "13-01",
    ]
    cart_adds = [
        make_event(f"2023-{time}", timestamp="2023-06-20 12:00:00 UTC")
        for time in event_times
    ] + [make_event(timestamp="")]
    expected = [(CART_ADDS.name, date(2023, 6, 20), 6, 1, 1, 2, 1, 1209600.0)]
    check(
        "late_event_profile",
        {CART_ADDS: cart_adds},
        [*expected, (CART_ADDS.name, None, 1, 1, 0, 0, 0, None)],
    )


def test_brand_spelling_variants(check):
    clicks_by_spelling = {"Cafe\u0301": 2, " café ": 2, "CAFÉ": 1}
    brands = [
        *(brand for brand, clicks in clicks_by_spelling.items() for _ in range(clicks)),
        "Cafe",
        "ca fé",
        "",
        " ",
        None,
    ]
    expected = [
        (brand, "café", " café ", clicks, 5)
        for brand, clicks in clicks_by_spelling.items()
    ]
    check(
        "brand_spelling_variants",
        {VIEWS: [make_event(brand=brand) for brand in brands]},
        expected,
    )


def test_distinct_brands_viewed(check):
    time_by_brand = {
        "A": JUST_OUTSIDE,
        "a": JUST_INSIDE,
        "": FUTURE,
        None: TODAY,
        "undated": "soon",
    }
    views = [make_event(time, brand=brand) for brand, time in time_by_brand.items()] * 2
    check("distinct_brands_viewed", {VIEWS: views}, [("all_time", 5), ("fortnight", 3)])


def test_largest_order_lines(check):
    five_unit_line = {"product_id": 1, "quantity": 5, "price": 2}
    orders = [
        make_order(five_unit_line),
        make_order({"quantity": 0}, five_unit_line, id="b"),
        make_order({**five_unit_line, "price": 3}),
    ]
    orders += [make_order(five_unit_line, id="a")] * 2
    ranked_lines = [
        (1, None, 1, 3.0),
        (2, "a", 1, 2.0),
        (3, "a", 1, 2.0),
        (4, "b", 2, 2.0),
        (5, None, 1, 2.0),
    ]
    check(
        "largest_order_lines",
        {ORDERS: orders},
        [(*line, 1, None, price, 5.0) for *line, price in ranked_lines],
        count=5,
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        ("wishlist_move_totals_by_grain", WISHLIST_MOVES),
        ("wishlist_add_totals_by_grain", WISHLIST_ADDS),
    ],
)
def test_wishlist_totals_by_grain(check, job, feed):
    rows = [make_event(product_id=2**40, brand="A", price=1.5)] * 2 + [
        make_event(None, brand="A", category="", price=NAN)
    ]
    shop = {
        WISHLIST_MOVES: [make_event(**D)],
        WISHLIST_ADDS: [make_event(**D)],
        feed: [*rows, make_event(brand="A ")],
    }
    expected = [
        ("product", "1099511627776", 2, 3.0),
        ("brand", "A", 3, 3.0),
        ("brand", "A ", 1, 0.0),
    ]
    check(job, shop, [*expected, ("category", "", 1, 0.0)])


def test_purchase_totals_by_grain(check):
    line = {"product_id": 1, "brand": "A", "price": 10}
    orders = [
        make_order({**line, "quantity": 3}, {**line, "quantity": -1}, {}, time=None),
        make_event(products="[{"),
    ]
    entities = [("product", "1"), ("brand", "A"), ("category", "skin")]
    expected = [
        *((*entity, 2, 2.0, 20.0) for entity in entities),
        ("category", "not set", 1, 1.0, 0.0),
    ]
    check(
        "purchase_totals_by_grain",
        {ORDERS: orders, VIEWS: [make_event(**A, category="skin")]},
        expected,
    )


def test_brand_conversion_rates(check):
    shop = make_shop_from_activity(
        (A, MAY, 4, 2, 1, 9),
        (B, None, 0, 0, 0, 1),
        (C, TODAY, 1, 0, 0, 0),
        ({}, TODAY, 1, 1, 1, 1),
    )
    shop[WISHLIST_MOVES] += [make_event(**A)] * 3
    expected = [
        ("A", 4, 2, 5, 1, 1, 0.25, 1.0, 0.2, 2.5),
        ("B", 0, 0, 0, 0, 1, None, None, None, None),
    ]
    check(
        "brand_conversion_rates",
        shop,
        [*expected, ("C", 1, 0, 0, 0, 0, 0.0, None, None, None)],
    )


def test_fortnight_category_totals(check):
    shop = {
        VIEWS: [
            make_event(JUST_OUTSIDE, **A, category="old"),
            make_event(JUST_INSIDE, **B, category="hair", price=NAN),
        ],
        CART_ADDS: [
            make_event(FUTURE, category="", price=2.0),
            make_event(None, category=""),
            make_event(quantity=4.0),
        ],
        ORDERS: [
            make_order({**A, "price": 5, "quantity": 3}, B),
            make_order(B, time=JUST_OUTSIDE),
        ],
    }
    expected = [(VIEWS.name, "hair", 1, 0.0, None), (CART_ADDS.name, "", 1, 2.0, 0.0)]
    expected += [
        (ORDERS.name, "not set", 1, 5.0, 3.0),
        (ORDERS.name, "hair", 1, 0.0, 1.0),
    ]
    check("fortnight_category_totals", shop, expected)


def test_recency_category_totals(check):
    views = [
        make_event(time, **A, category="skin")
        for time in (TODAY, YESTERDAY, FUTURE, None)
    ]
    shop = {
        VIEWS: views,
        WISHLIST_ADDS: [make_event(FUTURE, category=""), make_event()],
        ORDERS: [make_order(A, A)],
    }
    expected = [
        (VIEWS.name, "skin", 4, 1 + ONE_DAY_DECAY_WEIGHT, 4 + 4 * ONE_DAY_DECAY_WEIGHT),
        (WISHLIST_ADDS.name, "", 1, 0.0, 0.0),
    ]
    check(
        "recency_category_totals", shop, [*expected, (ORDERS.name, "skin", 2, 2.0, 4.0)]
    )


def test_brand_signals_scaled(check):
    cheap_item = {"brand": "", "price": 1.0}
    expensive_item = {"brand": "0", "price": 4.0}
    shop = make_shop_from_activity(
        (cheap_item, MAY, 1, 1, 2, 1),
        (expensive_item, None, 5, 2, 1, 3),
        (A, TODAY, 2, 3, 1, 5),
        (B, TODAY, 99, 9, 9, 0),
    )
    expected = [
        ("", 0.0, 0.0, 1.0, None, 0.0, 0.25, 0.125, 0.5, None),
        ("0", 1.0, 0.5, 0.0, None, 0.5, 1.0, 1.0, 1.0, None),
        ("A", 0.25, 1.0, 0.0, None, 1.0, 0.0, 0.0, 0.0, None),
    ]
    check("brand_signals_scaled", shop, expected)


def test_recency_product_scores(check):
    product_1, product_2, product_3 = (
        {"product_id": product_id} for product_id in (1, 2, 3)
    )
    shop = make_shop_from_activity(
        (product_1, FUTURE, 9, 9, 9, 9),
        (product_2, TODAY, 2, 4, 2, 8),
        (product_3, YESTERDAY, 1, 1, 1, 1),
    )
    scores_before_decay = [
        1 / 4,
        1 / 16,
        1 / 4,
        1 / 8,
        0.065 / 4 + 0.39 / 16 + 0.195 / 4 + 0.35 / 8,
    ]
    check(
        "recency_product_scores",
        shop,
        [
            (1, *[0.0] * 5),
            (2, *[1.0] * 5),
            (3, *(ONE_DAY_DECAY_WEIGHT * score for score in scores_before_decay)),
        ],
    )


def test_category_scores(check):
    skin, blank, unset = ({"category": name} for name in ("skin", "", "not set"))
    shop = make_shop_from_activity(
        (skin, MAY, 3, 1, 2, 1),
        (blank, None, 1, 5, 1, 2),
        (unset, MAY, 2, 2, 3, 0),
        ({}, TODAY, 9, 9, 9, 5),
    )
    expected = [("skin", 1.0, 0.0, 0.5, 0.0, 0.125), ("", 0.0, 1.0, 0.0, 0.25, 0.425)]
    check("category_scores", shop, [*expected, ("not set", 0.5, 0.25, 1.0, 1.0, 0.75)])


def test_fortnight_rank_movers(check):
    previous = [
        (brand, JUST_OUTSIDE, *[count] * 4) for brand, count in [(A, 1), (B, 3), (C, 2)]
    ]
    current = [
        (brand, JUST_INSIDE, *[count] * 4) for brand, count in [(A, 2), (B, 2), (D, 1)]
    ]
    expected = [("A", 0.0, 1.0, 3, 1, 2, "up"), ("B", 1.0, 1.0, 1, 2, -1, "down")]
    expected += [
        ("C", 0.5, None, 2, None, None, "left"),
        ("D", None, 0.0, None, 3, None, "entered"),
    ]
    check(
        "fortnight_rank_movers",
        make_shop_from_activity(
            *previous, *current, (C, "2023-07-02 00:00:00", 1, 1, 1, 1)
        ),
        expected,
    )


def test_fortnight_score_backtest(check):
    history = [
        (A, JUST_OUTSIDE, 3, 1, 1, 1),
        (B, JUST_OUTSIDE, 2, 2, 2, 1),
        (C, JUST_OUTSIDE, 1, 3, 3, 2),
    ]
    sales = [
        (B, JUST_INSIDE, 4),
        (C, "2023-07-01 23:59:59", 5),
        (A, "2023-07-02 00:00:00", 9),
    ]
    shop = make_shop_from_activity(
        *history, *((brand, time, 0, 0, 0, quantity) for brand, time, quantity in sales)
    )
    cutoff_date = date(2023, 6, 17)
    expected = [
        (cutoff_date, "popularity_score", 3, 1.0),
        (cutoff_date, "clicks", 3, -1.0),
        (cutoff_date, "no_of_purchases", 3, 0.75**0.5),
    ]
    check("fortnight_score_backtest", shop, expected)


def test_seasonal_peak_products(check):
    days = ["06-01", "06-07", "06-08", "06-17", "06-18"]
    views = [make_event(f"2023-{day} 10:00:00", product_id=1) for day in days] + [
        make_event(None, product_id=1),
        make_event(),
    ]
    expected = [
        (1, 5, date(2023, 6, 1), 2, 0.4, 1),
        (2, 2, date(2023, 5, 12), 2, 1.0, 0),
    ]
    check(
        "seasonal_peak_products",
        {VIEWS: views + [make_event(MAY, product_id=2)] * 2},
        expected,
    )


def test_brand_ranks_across_modes(check):
    shop = make_shop_from_activity(
        (A, TODAY, 1, 1, 1, 1),
        (B, None, 3, 3, 3, 3),
        (C, "2023-06-02 00:00:00", 2, 2, 2, 2),
    )
    for feed in (VIEWS, WISHLIST_ADDS, CART_ADDS, ORDERS):
        shop[feed].append(make_order(D, **D))
    # C's events are 29 days old. It has the maximum for all three input signals (4 * decay_weight each),
    # and its weighted purchase quantity is 2 * decay_weight.
    decay_weight = 1 / log(1.3 * 29)
    same_day_score = 0.35 + 0.65 / (4 * decay_weight)
    expected = [
        ("all_time", "B", 1.0, 1, 1),
        ("all_time", "C", 0.5, 2, 2),
        ("all_time", "A", 0.0, 3, 3),
    ]
    expected += [("fortnight", "A", None, 1, 3), ("fortnight", "D", None, 2, None)]
    expected += [
        ("month", "C", 1.0, 1, 2),
        ("month", "A", 0.0, 2, 3),
        ("month", "D", 0.0, 3, None),
    ]
    expected += [
        ("recency", "A", same_day_score, 1, 3),
        ("recency", "D", same_day_score, 2, None),
    ]
    expected += [
        ("recency", "C", 0.65 + 0.7 * decay_weight, 3, 2),
        ("recency", "B", 0.0, 4, 1),
    ]
    check("brand_ranks_across_modes", shop, expected)


def test_recency_rate_sweep(check):
    one_day_weight_by_rate = {
        0.51: 1 / log(0.51),
        1.0: 0.0,
        1.3: ONE_DAY_DECAY_WEIGHT,
        2.0: 1 / log(2),
    }
    expected = [
        (rate, "A", 1.0, 1.0, 1.0, 2.0, {1.3: 0.0, 2.0: 0.35}.get(rate, 1.0))
        for rate in one_day_weight_by_rate
    ]
    expected += [
        (rate, "B", *[weight] * 4, {1.3: 1.0, 2.0: 0.65}.get(rate, 0.0))
        for rate, weight in one_day_weight_by_rate.items()
    ]
    check(
        "recency_rate_sweep",
        make_shop_from_activity((A, TODAY, 1, 1, 1, 2), (B, YESTERDAY, 1, 1, 1, 1)),
        expected,
    )


def test_new_product_recency_lift(check):
    product_1, product_2, product_3 = (
        {"product_id": product_id} for product_id in (1, 2, 3)
    )
    shop = make_shop_from_activity(
        (product_1, None, 5, 5, 5, 5),
        (product_2, TODAY, 1, 1, 1, 1),
        (product_3, TODAY, 1, 1, 1, 1),
    )
    first_seen_date = date(2023, 6, 30)
    expected = [
        (1, None, 1.0, 0.0, 1, 3, -2),
        (2, first_seen_date, 0.0, 1.0, 2, 1, 1),
        (3, first_seen_date, 0.0, 1.0, 3, 2, 1),
    ]
    check("new_product_recency_lift", shop, expected)


def test_scoring_row_accounting(spark, tmp_path):
    shop = make_shop_from_activity(
        ({"product_id": 1}, TODAY, 2, 1, 1, 1),
        ({"product_id": 2}, JUST_OUTSIDE, 1, 1, 1, 1),
    )
    shop[ORDERS] += [
        make_order(),
        make_event(products=None),
        make_order({"product_id": 2}, {}),
        make_order({"product_id": 1}, time=None),
    ]
    outcomes_df = JOBS["scoring_row_accounting"](
        spark, write_shop(tmp_path, shop)
    ).filter(f"feed = '{ORDERS.name}'")
    actual = {
        (row.mode, row.outcome): (row.record_count, row.product_count)
        for row in outcomes_df.collect()
    }
    dropped_counts = {"no_lines": (2, 0), "no_product": (1, 0)}
    expected = {
        "all_time": {**dropped_counts, "scored": (4, 2)},
        "recency": {**dropped_counts, "scored": (4, 2)},
        "month": {**dropped_counts, "undated": (1, 1), "scored": (3, 2)},
        "fortnight": {
            **dropped_counts,
            **dict.fromkeys(
                ["undated", "too_old", "not_in_all_feeds", "scored"], (1, 1)
            ),
        },
    }
    assert actual == {
        (mode, outcome): counts
        for mode, counts_by_outcome in expected.items()
        for outcome, counts in counts_by_outcome.items()
    }
