"""Streams that are stopped, resumed and fed late files end where a batch job over all rows would."""

import csv

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.errors import FeedError
from shelfrank.operators.categories import get_latest_brand_categories
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.modes import ALL_TIME
from shelfrank.operators.order_lines import unreadable_orders
from shelfrank.sources.feeds import read_feed
from shelfrank.sources.schemas import EVENT_FEEDS, ORDERS, VIEWS
from shelfrank.sources.tables import VersionedStore
from shelfrank.streaming import jobs
from shelfrank.streaming.sinks import append_rows
from shelfrank.streaming.sources import read_feed_stream
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tests.shops import make_dirty_shop, make_feed_table, land_files

TABLE_MAINTAINING_JOBS = [
    jobs.stream_product_signals,
    jobs.stream_brand_category_lookup,
    jobs.stream_sliding_fortnight_clicks,
    jobs.stream_recency_brand_scores,
    jobs.stream_daily_top_products,
]


def land_half_of_rows(folder, half, feeds=EVENT_FEEDS):
    shop = make_dirty_shop()
    return land_files(
        folder / "data", {feed: shop[feed][half::2] for feed in feeds}, f"half-{half}"
    )


@pytest.mark.parametrize("job", TABLE_MAINTAINING_JOBS)
def test_a_stream_that_stops_just_after_a_write_recounts_nothing(
    spark, tmp_path, monkeypatch, job
):
    output_dir = f"{tmp_path}/out"
    job(spark, land_half_of_rows(tmp_path, 0), output_dir=output_dir)
    data_dir = land_half_of_rows(tmp_path, 1)

    commit = VersionedStore._commit

    def commit_and_stop(*args, **kwargs):
        commit(*args, **kwargs)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionedStore, "_commit", commit_and_stop)
        job(spark, data_dir, output_dir=output_dir)

    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir), job.__name__, data_dir
    )


def test_order_lines_and_quarantine_hold_each_order_once_after_a_repeated_batch(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    # Lines take their category from the views known at the time, so all views are there from the start.
    land_half_of_rows(tmp_path, 1, [VIEWS])
    jobs.stream_order_lines(
        spark, land_half_of_rows(tmp_path, 0), output_dir=output_dir
    )
    # Without its commit record a batch counts as unfinished, and runs again.
    for record in tmp_path.glob("out/progress/*/commits/*0*"):
        record.unlink()
    data_dir = land_half_of_rows(tmp_path, 1)

    lines = jobs.stream_order_lines(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(lines, "stream_order_lines", data_dir)
    quarantined = collect_rows(spark.read.parquet(f"{output_dir}/unreadable_orders"))
    assert len(quarantined) >= 9
    assert_same_rows(
        quarantined, collect_rows(unreadable_orders(read_feed(spark, data_dir, ORDERS)))
    )


def test_a_stored_table_is_replayed_in_batches_and_only_once(
    spark, dirty_dir, tmp_path
):
    for _ in range(2):
        lookup = jobs.stream_brand_category_lookup(
            spark, dirty_dir, output_dir=str(tmp_path), batches=4
        )
    assert len(list(tmp_path.glob("brand_categories/versions/*.json"))) == 4
    assert_matches_sql(lookup, "stream_brand_category_lookup", dirty_dir)


def test_a_late_view_rewrites_only_its_own_windows(spark, tmp_path):
    def land(file_name, *views):
        rows = [
            {"brand": brand, "original_timestamp": f"2023-{day} 10:00:00"}
            for brand, day in views
        ]
        data_dir = land_files(tmp_path / "data", {VIEWS: rows}, file_name)
        return jobs.stream_sliding_fortnight_clicks(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )

    land(
        "first",
        ("A", "05-01"),
        ("A", "05-02"),
        ("A", "05-28"),
        ("A", "05-29"),
        ("B", "05-15"),
    )
    windows = land("late", ("A", "05-15")).collect()
    assert sum(window.clicks for window in windows) == 6 * 14

    version = VersionedStore(spark, f"{tmp_path}/out/fortnight_window_clicks").version()
    last_write = version.write_of_date["2023-05-15"]
    own_dates = [f"2023-05-{day}" for day in range(15, 29)]
    assert (
        sorted(
            day for day, write in version.write_of_date.items() if write == last_write
        )
        == own_dates
    )
    (folder,) = tmp_path.glob(f"out/fortnight_window_clicks/data/*{last_write}")
    rewritten = sorted(spark.read.parquet(str(folder)).collect())
    assert sorted({str(window.last_date) for window in rewritten}) == own_dates
    assert [window.clicks for window in rewritten if window.brand == "A"] == [
        2,
        *[1] * 12,
        2,
    ]


def test_repeats_are_known_without_stream_state_and_only_touched_dates_change(
    spark, tmp_path
):
    def land(file_name, *views):
        rows = [
            {"id": view, "product_id": 7, "original_timestamp": f"2023-{day} 10:00:00"}
            for view, day in views
        ]
        data_dir = land_files(tmp_path / "data", {VIEWS: rows}, file_name)
        lists = jobs.stream_daily_top_products(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        return [row.clicks for row in sorted(lists.collect())], set(
            tmp_path.glob("out/seen_views/*/*.parquet")
        )

    clicks, before = land(
        "first", ("a", "05-01"), ("a", "05-01"), (None, "05-01"), ("b", "06-01")
    )
    assert clicks == [2, 1]
    clicks, after = land("late", ("a", "05-01"), (None, "05-01"), ("b", "05-01"))
    assert clicks == [4, 1]
    assert {file.parent.name for file in before ^ after} == {"event_date=2023-05-01"}
    assert not list(tmp_path.glob("out/progress/*/state"))


def test_a_csv_file_that_lands_after_a_run_is_picked_up(spark, tmp_path):
    folder = tmp_path / f"{VIEWS.name}.csv"
    folder.mkdir()

    def land(file_name, columns, **cells):
        (folder / file_name).write_text(
            f"{','.join(columns)}\n{','.join(cells.get(name, '') for name in columns)}\n"
        )
        lookup = jobs.stream_brand_category_lookup(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return dict(collect_rows(lookup.select("brand", "category")))

    assert land("a.csv", VIEWS.columns, brand="A", category="skin") == {"A": "skin"}
    assert land("b.csv", VIEWS.columns[::-1], brand="B", category="hair") == {
        "A": "skin",
        "B": "hair",
    }
    with pytest.raises(FeedError, match="a.csv has changed"):
        land("a.csv", VIEWS.columns, brand="A", category="hands")


def test_a_stream_joins_a_lookup_that_is_too_large_to_broadcast(spark, tmp_path):
    data_dir = land_half_of_rows(tmp_path, 0, [VIEWS])
    views = read_feed(spark, data_dir, VIEWS)
    stream = read_feed_stream(
        spark, f"{data_dir}/{VIEWS.name}.parquet", VIEWS, files_per_batch=1
    )
    joined = join_lookup(
        stream.select("brand", "id"),
        get_latest_brand_categories(views),
        ["brand"],
        max_broadcast_bytes=0,
    )
    append_rows(joined, f"{tmp_path}/joined", f"{tmp_path}/progress")
    expected = views.select("brand", "id").join(
        get_latest_brand_categories(views), "brand", "left"
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/joined")), collect_rows(expected)
    )


def land_csv_files(folder, shop, file_name):
    for feed in ALL_TIME.feeds:
        (folder / feed.name).mkdir(parents=True, exist_ok=True)
        with (folder / feed.name / file_name).open("w", newline="") as file:
            writer = csv.DictWriter(file, feed.columns[::-1], lineterminator="\n")
            writer.writeheader()
            writer.writerows(make_feed_table(feed, shop[feed]).to_pylist())
