"""Tests for jobs that learn signal weights, using data where purchases depend only on the wishlist signal."""

import logging
import os

import pandas as pd
import pytest
from shelfrank.operators.time_audit import (
    AUDIT_DIR_SETTING,
    log_invalid_timestamps_per_file,
)
from shelfrank.sources.schemas import VIEWS
from tests.helpers import session_setting, query_to_pandas
from tests.shops import land_files

WEIGHT_COLUMNS = ["w_clicks", "w_wishlist", "w_cart"]


def assert_sorted_by_score_desc(scores, key_col):
    assert (
        scores[key_col].tolist()
        == scores.sort_values(["popularity_score", key_col], ascending=[False, True])[
            key_col
        ].tolist()
    )


def verify_and_get_signals(scores, data_dir, mode, grain):
    """Assert that the four signal columns after the key match the reference SQL's scaled signals, and return them."""
    expected = query_to_pandas("scaled_signals", data_dir)
    expected = expected[
        (expected["mode"] == mode) & (expected.grain == grain)
    ].set_index("entity")
    keys = scores.iloc[:, 0].astype(str)
    signals = scores.iloc[:, 1:5].to_numpy()
    assert sorted(keys) == sorted(expected.index)
    assert signals == pytest.approx(
        expected.loc[keys, ["clicks", "wishlist", "cart", "units"]].to_numpy()
    )
    return signals


def test_timestamp_audit_reuses_stored_counts_for_unchanged_files(
    spark, tmp_path, caplog
):
    def land_and_audit(file_name, timestamps):
        data_dir = land_files(
            tmp_path / "a b",
            {VIEWS: [{"original_timestamp": ts} for ts in timestamps]},
            file_name,
        )
        with caplog.at_level(logging.INFO, "shelfrank"), session_setting(
            spark, AUDIT_DIR_SETTING, f"{tmp_path}/audit"
        ):
            log_invalid_timestamps_per_file(spark, data_dir, [VIEWS])
        return caplog.records[-1].args[0]

    assert land_and_audit("old", ["2023-04-05 10:00:00", "never", None]) == 2
    # Corrupt the old file but preserve its size and mtime, so it looks unchanged and any re-read would fail.
    old_file = tmp_path / "a b/product_viewed.parquet/old.parquet"
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert land_and_audit("new", [""]) == 3
    assert land_and_audit("new", ["2023-07-01 10:00:00"]) == 2
