"""Tests that incremental jobs produce the same results as a full recompute."""

import shutil
from datetime import date, datetime

import pytest

from shelfrank.errors import FeedError, SettingError
from shelfrank.plans import supplied_scores
from shelfrank.plans.daily_runs import (
    daily_scores_refresh_job,
    daily_signals_incremental_merge,
    refresh_daily_scores,
)
from shelfrank.plans.steps import compute_all_time_product_scores
from shelfrank.sources.schemas import EVENT_FEEDS, VIEWS
from shelfrank.sources.tables import DatedTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
)
from tests.shops import RECENT_TIMESTAMP, make_dirty_shop, land_files, write_shop

INCREMENTAL_MERGE_JOB = "daily_signals_incremental_merge"


def test_incremental_merge_resumes_from_first_unapplied_batch(
    spark, dirty_dir, tmp_path, monkeypatch
):
    original_replace_dates = DatedTable.replace_dates

    def fail_on_second_batch(table, df, dates, batch):
        if table.exists():
            raise OSError("stopped by the test")
        original_replace_dates(table, df, dates, batch)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(DatedTable, "replace_dates", fail_on_second_batch)
        daily_signals_incremental_merge(spark, dirty_dir, output_dir=str(tmp_path))

    for data_dir, cutoffs in [
        (dirty_dir, [date(2023, 5, 1), date(2023, 6, 10)]),
        (f"{dirty_dir}/", []),
    ]:
        merged_df = daily_signals_incremental_merge(
            spark, data_dir, output_dir=str(tmp_path), cutoffs=cutoffs
        )
        assert_matches_sql(merged_df, INCREMENTAL_MERGE_JOB, dirty_dir)
    assert (
        DatedTable(spark, f"{tmp_path}/daily_product_signals", "event_date")
        .version()
        .number
        == 3
    )


def test_incremental_merge_applies_new_files_skips_copies_and_rejects_modified_files(
    spark, tmp_path
):
    def run_merge(input_dir):
        return daily_signals_incremental_merge(
            spark, str(input_dir), output_dir=f"{tmp_path}/out", cutoffs=[]
        )

    data_dir = land_files(tmp_path / "first 100%", make_dirty_shop(), "history")
    run_merge(data_dir)
    late_views = [
        {
            "product_id": 101,
            "original_timestamp": RECENT_TIMESTAMP,
            "timestamp": "2023-04-06 00:00:00",
        }
    ] * 100
    land_files(data_dir, {VIEWS: late_views}, "later")
    assert_matches_sql(run_merge(data_dir), INCREMENTAL_MERGE_JOB, data_dir)
    assert_matches_sql(
        run_merge(shutil.copytree(data_dir, tmp_path / "again")),
        INCREMENTAL_MERGE_JOB,
        data_dir,
    )

    land_files(data_dir, {VIEWS: late_views * 2}, "later")
    with pytest.raises(FeedError, match="later.parquet has changed"):
        run_merge(data_dir)


def recompute_scores(spark, data_dir, run_time):
    scores_by_mode = {
        "all_time": compute_all_time_product_scores(spark, data_dir, (0.1, 0.6, 0.3)),
        "recency": supplied_scores.recency_product_scores(
            spark, data_dir, as_of=run_time
        ),
    }
    rows = [
        (mode, row)
        for mode, scores_df in scores_by_mode.items()
        for row in scores_df.collect()
    ]
    trailing_df = supplied_scores.trailing_product_scores(
        spark, data_dir, as_of=run_time.date()
    )
    rows += [(row.period, row) for row in trailing_df.collect()]
    return [
        (run_time.date(), mode, row.product_id, row.popularity_score)
        for mode, row in rows
    ]


def test_daily_refresh_matches_full_recompute_of_received_events(spark, tmp_path):
    shop = make_dirty_shop()
    for arrival_time in (
        "2023-06-30 12:00:00",
        "2023-06-30 12:00:00.000001",
        "2023-07-01 12:00:00.000001",
    ):
        shop[VIEWS] += [
            {
                "product_id": 102,
                "original_timestamp": "2023-06-29 12:00:00",
                "timestamp": arrival_time,
            }
        ] * 9
    data_dir = write_shop(tmp_path / "data", shop)
    output_dir = f"{tmp_path}/out"
    first_run = datetime(2023, 6, 30, 12)
    last_run = datetime(2023, 7, 1, 12)
    date_range = {"first_as_of": first_run.date(), "last_as_of": last_run.date()}
    history_rows = collect_rows(
        daily_scores_refresh_job(spark, data_dir, output_dir=output_dir, **date_range)
    )

    parsed_timestamps = dict(run_duckdb_query("readable_times", data_dir)[1])
    expected = {}
    for run_time in (first_run, last_run):
        received_events = {
            feed: [
                row
                for row in shop[feed]
                if parsed_timestamps.get(row.get("timestamp"), first_run) <= run_time
            ]
            for feed in EVENT_FEEDS
        }
        expected[run_time] = recompute_scores(
            spark, write_shop(tmp_path / f"{run_time:%d}", received_events), run_time
        )
    assert_same_rows(history_rows, expected[first_run] + expected[last_run])

    rerun_df = refresh_daily_scores(
        spark, "no events are read again", output_dir=output_dir, as_of=first_run.date()
    )
    assert_same_rows(collect_rows(rerun_df), expected[first_run])
    with pytest.raises(SettingError, match="later run"):
        refresh_daily_scores(
            spark, data_dir, output_dir=output_dir, as_of=date(2023, 6, 1)
        )


def test_daily_refresh_returns_no_scores_for_empty_input(spark, empty_dir, tmp_path):
    assert refresh_daily_scores(
        spark, empty_dir, output_dir=str(tmp_path), as_of=date(2023, 7, 1)
    ).isEmpty()
