"""Tests that compare the profiling, statistics and sketch jobs with exact reference results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans import audits, signal_analysis
from shelfrank.sources.schemas import EVENT_FEEDS, column_type
from tests.helpers import (
    assert_same_rows,
    fit_reference_ridge,
    collect_rows,
    run_duckdb_query,
    query_to_pandas,
)


def get_expected_signals(data_dir, mode, grain):
    joined_pdf = query_to_pandas("joined_signals", data_dir)
    return joined_pdf[
        (joined_pdf["mode"] == mode) & (joined_pdf.grain == grain)
    ].rename(columns={"line_count": "unique_purchases"})


@pytest.mark.parametrize("shop", ["dirty_dir", "empty_dir"])
def test_column_profile(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected = []
    for feed in EVENT_FEEDS:
        feed_pdf = pd.read_parquet(f"{data_dir}/{feed.name}.parquet")
        expected += [
            (
                feed.name,
                column,
                column_type(column),
                len(feed_pdf),
                int(feed_pdf[column].count()),
            )
            for column in feed_pdf
        ]
    assert_same_rows(
        collect_rows(audits.feed_column_profile(spark, data_dir)), expected
    )


def test_signal_correlation(spark, dirty_dir, empty_dir):
    signal_cols, expected = ["clicks", "wishlist", "cart", "unique_purchases"], []
    for scope, mode, grain in [
        ("product", "all_time", "product"),
        ("fortnight_brand", "fortnight", "brand"),
    ]:
        signals_pdf = get_expected_signals(dirty_dir, mode, grain)[signal_cols]
        expected += [
            (scope, a, b, len(signals_pdf), float(signals_pdf[a].corr(signals_pdf[b])))
            for a in signal_cols
            for b in signal_cols
        ]
    assert_same_rows(
        collect_rows(signal_analysis.signal_correlation(spark, dirty_dir)), expected
    )
    expected_when_empty = [(*row[:3], 0, None) for row in expected]
    assert_same_rows(
        collect_rows(signal_analysis.signal_correlation(spark, empty_dir)),
        expected_when_empty,
    )


def test_signal_multicollinearity(spark, dirty_dir):
    features_pdf = query_to_pandas("product_feature_tables", dirty_dir).iloc[:, 1:4]
    r2_by_feature = {
        name: fit_reference_ridge(
            features_pdf.drop(columns=name), features_pdf[name], alpha=0
        )[-1]
        for name in features_pdf
    }
    expected = [
        (name, len(features_pdf), r2, 1 / (1 - r2))
        for name, r2 in r2_by_feature.items()
    ]
    assert_same_rows(
        collect_rows(signal_analysis.signal_multicollinearity(spark, dirty_dir)),
        expected,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir, empty_dir):
    products_pdf = query_to_pandas("product_feature_tables", sample_dir)
    estimates = signal_analysis.approx_signal_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 25
    for row in estimates:
        values = np.sort(products_pdf[row.signal])
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert (
            np.abs(ranks - len(values) * row.percentile / 100).min()
            <= 0.001 * len(values) + 1
        )
        assert (row.product_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
    assert signal_analysis.approx_signal_quantiles(spark, empty_dir).collect() == []


@pytest.mark.parametrize("shop", ["dirty_dir", "sample_dir"])
def test_approx_distinct_counts_per_fortnight_window(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    columns, rows = run_duckdb_query("feed_rows", data_dir)
    events_pdf = pd.DataFrame(rows, columns=columns, dtype=object).dropna(
        subset="event_date"
    )
    views_pdf = events_pdf[events_pdf.feed == "product_viewed"]
    expected = {}
    for as_of in pd.date_range(date(2023, 4, 18), date(2023, 7, 1)).date:
        window_pdf = views_pdf[
            views_pdf.event_date.between(as_of - timedelta(days=13), as_of)
        ]
        if len(window_pdf):
            distinct_counts = (
                window_pdf.product_id.nunique(),
                window_pdf.brand.nunique(),
            )
            expected[as_of] = (
                len(window_pdf),
                *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
            )
    result_df = signal_analysis.approx_fortnight_distinct_counts(spark, data_dir)
    assert {row.as_of: row[1:] for row in result_df.collect()} == expected


def test_most_viewed_products(spark, sample_dir):
    view_counts = pd.read_parquet(
        f"{sample_dir}/product_viewed.parquet", dtype_backend="pyarrow"
    ).f0_.value_counts()
    total_views = view_counts.sum()
    heavy_hitters = {
        row.product_id: row
        for row in signal_analysis.approx_most_viewed_products(
            spark, sample_dir
        ).collect()
    }
    assert (
        set(view_counts.index[view_counts >= 0.002 * total_views])
        <= set(heavy_hitters)
        <= set(view_counts.index[view_counts >= 0.001 * total_views])
    )
    for product_id, row in heavy_hitters.items():
        assert (row.click_estimate, row.total_clicks) == (
            pytest.approx(view_counts[product_id], abs=0.001 * total_views),
            total_views,
        )
