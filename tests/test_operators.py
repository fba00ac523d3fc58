"""Test operators against worked examples and reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from shelfrank.errors import SettingError
from shelfrank.operators.categories import (
    get_latest_brand_categories,
    clean_order_lines,
)
from shelfrank.operators.events import (
    count_invalid_timestamps,
    whole_lines,
    filter_by_event_date,
)
from shelfrank.operators.features import build_features, compute_entity_totals
from shelfrank.operators.joins import join_lookup, salted_join, join_aggregate
from shelfrank.operators.modes import (
    ALL_TIME,
    fortnight,
    month,
    recency_mode,
    trailing_mode,
)
from shelfrank.operators.quality import profile_columns
from shelfrank.operators.ranking import with_average_rank, with_row_number
from shelfrank.operators.scaling import min_max_scale, rescale_score
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    adaptive_weights,
    fixed_weights,
    compute_importance_shares,
    score_features,
)
from shelfrank.operators.signals import with_weighted_signals
from shelfrank.operators.sketches import (
    find_frequent_values,
    estimate_quantiles,
    estimate_trailing_distinct_counts,
)
from shelfrank.operators.statistics import (
    correlation_matrix,
    fit_ridge_per_group,
    variance_inflation_factors,
)
from shelfrank.runtime import create_local_df
from shelfrank.sources.schemas import (
    CART_ADDS,
    ORDERS,
    VIEWS,
    WISHLIST_ADDS,
    WISHLIST_MOVES,
)
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    fit_reference_ridge,
    collect_rows,
)
from tests.shops import NAN, make_feed_df

AS_OF = datetime(2023, 4, 20, 12)


@pytest.fixture(scope="module")
def example(spark):
    """Return feeds for four synthetic products, small enough to score by hand."""
    views = [
        ("v1", 1, "A", "skin", "2023-04-01 09:00:00 UTC"),
        ("v2", 1, "A", "skin", "2023-04-06 23:59:59 UTC"),
        ("v3", 2, "B", "hair", "2023-04-07 00:00:00 UTC"),
        ("v4", 3, "C", None, "2023-04-18 12:00:00 UTC"),
        ("v5", 2, "B", "hair", "2023-04-19 12:00:00 UTC"),
        ("v6", 1, "A", "makeup", "2023-04-19 12:00:00.5 UTC"),
        ("v7", 4, "D", "bath", "2023-04-20 08:00:00 UTC"),
        ("v8", None, "D", "bath", "2023-04-21 08:00:00 UTC"),
    ]
    payloads = [
        '[{"product_id":1,"brand":"A","category":"skin","price":10,"quantity":2},'
        '{"item_id":"2","item_brand":"B","item_price":"20","item_quantity":5}]',
        "[{'product_id':'1','brand':'A','price':10,'quantity':0},{'product_id':'0','item_id':'3','brand':'C'}]",
        None,
        "[]",
        "[{'product_id':",
    ]
    columns = ("id", "product_id", "brand", "category", "original_timestamp")
    events_by_feed = {
        VIEWS: [dict(zip(columns, view, strict=True)) for view in views],
        ORDERS: [{"products": payload} for payload in payloads],
        WISHLIST_MOVES: [
            {"product_id": product_id} for product_id in (1, 2, 2, 2, 3, 3)
        ],
        WISHLIST_ADDS: [],
        CART_ADDS: [{"product_id": product_id} for product_id in (1, 1, 1, 2, 3, 3)],
    }
    return {
        feed: make_feed_df(spark, feed, events)
        for feed, events in events_by_feed.items()
    }


def test_clean_order_lines_fills_missing_and_invalid_fields(example):
    lookup_df = get_latest_brand_categories(example[VIEWS])
    assert dict(collect_rows(lookup_df.select("brand", "category"))) == {
        "A": "makeup",
        "B": "hair",
        "C": None,
        "D": "bath",
    }
    lines_df = clean_order_lines(whole_lines(example[ORDERS]), lookup_df)
    assert sorted(
        collect_rows(
            lines_df.select("product_id", "brand", "category", "price", "quantity")
        )
    ) == [
        (1, "A", "makeup", 10, 1),
        (1, "A", "skin", 10, 2),
        (2, "B", "hair", 20, 5),
        (3, "C", "not set", 0, 1),
    ]


def test_only_products_in_all_four_feeds_get_features(example):
    features = build_features(example, ALL_TIME, "product_id")
    assert sorted(collect_rows(features.raw)) == [
        (1, 3, 1, 3, 2, 3.0),
        (2, 2, 3, 1, 1, 5.0),
        (3, 1, 2, 2, 1, 1.0),
    ]
    assert features.unreadable_payloads == 1


def test_scores_with_adaptive_and_fixed_weights(example):
    features = build_features(example, ALL_TIME, "product_id")
    shares = compute_importance_shares([1, 6, 3])

    def collect_scores(scores_df):
        return [row[SCORE_COLUMN] for row in sorted(scores_df.collect())]

    assert collect_scores(
        score_features(features, adaptive_weights(shares))
    ) == pytest.approx([0.445, 0.8075, 0.2475])
    assert collect_scores(
        score_features(features, fixed_weights(shares, 0.35))
    ) == pytest.approx([0.435, 0.7725, 0.2925])
    half_weight_df = score_features(features, fixed_weights(shares, 0.5))
    assert collect_scores(
        rescale_score(half_weight_df, SCORE_COLUMN, SCORE_COLUMN)
    ) == pytest.approx([0.375, 1, 0])


@pytest.mark.parametrize(
    ("importances", "weights"),
    [
        ((1, 2, 1), (0.65, 0.0875, 0.175, 0.0875)),
        ((-1, -6, -3), (0.45, 0.055, 0.33, 0.165)),
        ((-0.5, 1.25, 0.25), (1.1, 0.05, -0.125, -0.025)),
    ],
)
def test_adaptive_weights(spark, importances, weights):
    assert spark.range(1).select(
        *adaptive_weights(compute_importance_shares(importances))
    ).first() == pytest.approx(weights)


@pytest.mark.parametrize(
    "importances", [None, (1, 2), (1, None, 2), (1, NAN, 2), (1, -1, 0)]
)
def test_rejects_invalid_importances(importances):
    with pytest.raises(SettingError):
        compute_importance_shares(importances)


def test_weighted_clicks_equal_count_times_sum_of_weights(example):
    totals_df = with_weighted_signals(
        compute_entity_totals(example, recency_mode(AS_OF), "brand")
    ).dropna()
    weighted_clicks = dict(collect_rows(totals_df.select("brand", "weighted_clicks")))
    assert weighted_clicks == pytest.approx(
        {"A": 4.996589, "B": 8.330375, "C": 1.046560, "D": 2}, abs=1e-6
    )


def test_fortnight_window_excludes_cutoff_date_and_has_no_upper_bound(example):
    filtered_df = filter_by_event_date(example, fortnight(AS_OF.date()).first_date)[
        VIEWS
    ]
    assert sorted(row.id for row in filtered_df.collect()) == [
        "v3",
        "v4",
        "v5",
        "v6",
        "v7",
        "v8",
    ]


@pytest.mark.parametrize(
    ("as_of", "first"),
    [
        (date(2023, 7, 1), date(2023, 6, 2)),
        (date(2024, 3, 31), date(2024, 3, 1)),
        (date(2023, 1, 15), date(2022, 12, 16)),
    ],
)
def test_month_window_looks_back_one_calendar_month(as_of, first):
    assert month(as_of).first_date == first


def test_rejects_unknown_periods_and_keys(example):
    with pytest.raises(SettingError, match="fortnight, month"):
        trailing_mode("week", AS_OF.date())
    with pytest.raises(SettingError, match="product_id, brand, category"):
        compute_entity_totals(example, ALL_TIME, "name")


def test_counts_invalid_timestamps_per_feed(example):
    counts = {
        feed: count["event_date"]
        for feed, count in count_invalid_timestamps(example).items()
    }
    assert counts == {
        VIEWS.name: 0,
        ORDERS.name: 5,
        WISHLIST_MOVES.name: 6,
        WISHLIST_ADDS.name: 0,
        CART_ADDS.name: 6,
    }


def test_scaling_within_groups(spark):
    df = create_local_df(
        spark,
        [("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", 7.0), ("b", None)],
        "g string, x double",
    )
    expected_group_a = [("a", 0.0), ("a", 0.25), ("a", 1.0)]
    assert_same_rows(
        collect_rows(min_max_scale(df, ["x"], ["g"])),
        [*expected_group_a, ("b", None), ("b", None)],
    )
    assert_same_rows(
        collect_rows(rescale_score(df, "x", "x", ["g"])),
        [*expected_group_a, ("b", 0.0), ("b", None)],
    )


def test_profile_treats_nan_as_missing_and_empty_string_as_populated(spark):
    df = create_local_df(
        spark, [("", NAN), (None, 0.0), ("0", None)], "brand string, price double"
    )
    assert collect_rows(profile_columns(df)) == [
        ("brand", "string", 3, 2),
        ("price", "double", 3, 1),
    ]
    assert collect_rows(profile_columns(df.limit(0))) == [
        ("brand", "string", 0, 0),
        ("price", "double", 0, 0),
    ]


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as a large table would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed():
    rng = random.Random(2)
    rows = [
        (i, rng.choice(["hot", "hot", f"g{rng.randint(1, 5)}"]), rng.randint(0, 9))
        for i in range(900)
    ]
    return pd.DataFrame(rows, columns=["number", "g", "x"])


@pytest.mark.usefixtures("uncoalesced")
def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed)
    sorted_pdf = skewed.sort_values(["x", "number"], ascending=[False, True])
    global_df = with_row_number(df, [desc("x"), "number"])
    assert dict(collect_rows(global_df.select("position", "number"))) == dict(
        enumerate(sorted_pdf.number, start=1)
    )
    grouped_df = with_row_number(df, [desc("x"), "number"], ["g"])
    assert (
        dict(collect_rows(grouped_df.select("number", "position")))
        == (sorted_pdf.groupby("g").cumcount() + 1).to_dict()
    )
    assert (
        grouped_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(skewed) / 4
    )


@pytest.mark.usefixtures("uncoalesced")
def test_ties_get_average_rank(spark, skewed):
    ranked_df = with_average_rank(spark.createDataFrame(skewed), "x", "number", ["g"])
    assert (
        dict(collect_rows(ranked_df.select("number", "mean_rank")))
        == skewed.groupby("g").x.rank().to_dict()
    )


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    keys = [hot_key] * 3000 + [f"k{i}" for i in range(600)]
    df = create_local_df(spark, [(key,) for key in keys], "key string").repartition(40)
    labels = {"hot": "H", **{f"k{i}": f"L{i}" for i in range(0, 900, 2)}}
    lookup_df = create_local_df(spark, labels.items(), "key string, label string")
    expected = [(key, labels.get(key)) for key in keys]

    broadcast_df = join_lookup(df, lookup_df, ["key"])
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert_same_rows(collect_rows(broadcast_df), expected)

    salted_df = join_lookup(
        df, lookup_df, ["key"], max_broadcast_bytes=1000, rows_per_salt=20
    )
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    joined_rows = collect_rows(salted_df.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:2] for row in joined_rows], expected)
    assert max(Counter(row[2] for row in joined_rows).values()) < len(keys) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).select(
        "id", expr("if(id % 3 = 0, 7, nullif(id % 11, 0)) AS key")
    )
    lookup_df = spark.range(20).select(expr("id % 9 AS key"), col("id").alias("value"))
    salted_df = salted_join(df, lookup_df, ["key"], how, rows_per_salt=25)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("groups", [3, 6000])
def test_join_aggregate_matches_all_rows_for_any_group_count(spark, groups):
    df = spark.range(12_000).select((col("id") % groups).alias("key"))
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert collect_rows(joined_df.groupBy("count").count()) == [
        (12_000 // groups, 12_000)
    ]


@pytest.fixture
def measured():
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.random((200, 3)), columns=["a", "b", "c"])
    pdf["c"] += pdf.a
    return pdf.assign(
        y=pdf.a - 2 * pdf.b + rng.normal(0, 0.1, 200), g=np.arange(200) % 2, flat=0.1
    )


def test_correlation_matrix_matches_pandas(spark, measured):
    columns = ["a", "c", "y", "flat"]
    matrix_df = correlation_matrix(spark.createDataFrame(measured), columns)
    pearson = measured[columns].corr()
    expected = [
        (a, b, 200, None if "flat" in (a, b) else float(pearson[a][b]))
        for a in columns
        for b in columns
    ]
    assert_same_rows(collect_rows(matrix_df), expected)


def test_variance_inflation_matches_reference(spark, measured):
    expected = []
    for feature in "abc":
        *_, r2 = fit_reference_ridge(
            measured[[other for other in "abc" if other != feature]],
            measured[feature],
            alpha=0,
        )
        expected.append((feature, 200, r2, 1 / (1 - r2)))
    assert_same_rows(
        collect_rows(
            variance_inflation_factors(spark.createDataFrame(measured), ["a", "b", "c"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("third", "count"),
    [("flat", 200), ("3 * a - b + 1", 200), ("2 * a", 200), ("c", 3), ("c", 0)],
)
def test_variance_inflation_is_null_for_rank_deficient_input(
    spark, measured, third, count
):
    df = spark.createDataFrame(measured).withColumn("c", expr(third)).limit(count)
    assert collect_rows(variance_inflation_factors(df, ["a", "b", "c"])) == [
        (feature, count, None, None) for feature in "abc"
    ]


def test_detects_exact_collinearity_with_extreme_outlier(spark, measured):
    counts_pdf = (measured[["a", "b"]] * 50).round()
    counts_pdf.loc[0] = [3e5, 7e4]
    df = spark.createDataFrame(counts_pdf.assign(c=2 * counts_pdf.a + 3 * counts_pdf.b))
    assert collect_rows(variance_inflation_factors(df, ["a", "b", "c"])) == [
        (feature, 200, None, None) for feature in "abc"
    ]


def test_ridge_per_group_matches_reference(spark, measured):
    models = fit_ridge_per_group(
        spark.createDataFrame(measured), ["a", "b", "c"], "y", ["g"], alpha=1.0
    ).collect()
    expected = [
        (int(g), 100, *fit_reference_ridge(pdf[["a", "b", "c"]], pdf.y))
        for g, pdf in measured.groupby("g")
    ]
    assert_same_rows(
        [(m.g, m.row_count, *m.coefficients, m.intercept, m.r2) for m in models],
        expected,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value = (
        when(id_col % 3 == 0, -1)
        .when(id_col % 1500 == 1, -2)
        .when((id_col % 1500).isin(2, 4, 5), -3)
    )
    df = spark.range(600_000, numPartitions=5).select(
        coalesce(value, id_col).alias("value")
    )
    rows_by_value = {
        row.value: row for row in find_frequent_values(df, "value", 0.002).collect()
    }
    assert {
        value: row.estimate for value, row in rows_by_value.items()
    } == pytest.approx({-1: 200_000, -3: 1200}, abs=600)
    assert rows_by_value[-1].total == 600_000
    assert find_frequent_values(df.where("value < -3"), "value", 0.002).isEmpty()


def test_quantile_estimates_are_within_rank_error_tolerance(spark):
    estimates = estimate_quantiles(
        spark.range(1, 200_001, numPartitions=7), ["id"], [25, 50, 99]
    ).collect()
    assert [row.estimate for row in estimates] == pytest.approx(
        [50_000, 100_000, 198_000], abs=200
    )
    assert {(row.row_count, row.min_value, row.max_value) for row in estimates} == {
        (200_000, 1, 200_000)
    }


def test_estimates_distinct_counts_over_trailing_windows(spark):
    start_date = date(2023, 6, 1)
    df = spark.range(300_000).select(
        date_add(lit(start_date), (col("id") / 100_000).cast("int")).alias(
            "event_date"
        ),
        (col("id") % 150_000).alias("product"),
        when(col("id") % 2 == 0, "").alias("brand"),
    )
    windows = sorted(
        estimate_trailing_distinct_counts(
            df, {"products": "product", "brands": "brand"}, days=2
        ).collect()
    )
    assert [row.as_of for row in windows] == [
        start_date + timedelta(days=offset) for offset in range(4)
    ]
    assert [row.row_count for row in windows] == [100_000, 200_000, 200_000, 100_000]
    assert [row.products for row in windows] == pytest.approx(
        [100_000, 150_000, 150_000, 100_000], rel=0.05
    )
    assert [row.brands for row in windows] == [1, 1, 1, 1]
