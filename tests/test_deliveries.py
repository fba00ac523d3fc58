"""Tests for the outputs that jobs write, including after interrupted runs and reruns."""

from datetime import date

import pytest

from shelfrank.plans import audits, feature_tables, score_history, supplied_scores
from shelfrank.sources.tables import DatedTable, Snapshot
from tests.helpers import assert_same_rows, collect_rows
from tests.shops import EDGE_CASE_PAYLOADS


def test_training_table_excludes_rows_with_nulls(spark, flat_dir, tmp_path):
    feature_tables.product_feature_tables(spark, flat_dir, output_dir=str(tmp_path))
    assert Snapshot(spark, f"{tmp_path}/product_features").read().count() == 12
    assert Snapshot(spark, f"{tmp_path}/product_training").read().count() == 0


def test_unparseable_orders_are_quarantined_with_raw_payload(
    spark, dirty_dir, tmp_path
):
    audit_df = audits.order_payload_audit(spark, dirty_dir, output_dir=str(tmp_path))
    quarantined_payloads = [
        row.products
        for row in Snapshot(spark, f"{tmp_path}/order_quarantine").read().collect()
    ]
    assert len(quarantined_payloads) == sum(
        row.orders for row in audit_df.collect() if row.status == "unreadable"
    )
    assert "[object Object]" in quarantined_payloads and set(
        quarantined_payloads
    ) <= set(EDGE_CASE_PAYLOADS)


def test_invalid_profiles_are_reported_with_reason(spark, dirty_dir, tmp_path):
    supplied_scores.product_scores_by_profile(
        spark, dirty_dir, output_dir=str(tmp_path)
    )
    report_df = (
        Snapshot(spark, f"{tmp_path}/unusable_profiles")
        .read()
        .select("profile_id", "problem")
    )
    assert dict(collect_rows(report_df)) == {
        5: "the importances sum to 0",
        6: "an importance is missing",
        7: "an importance is not finite",
        8: "an importance is not finite",
    }


def test_scores_are_sorted_descending_within_each_period(spark, dirty_dir):
    scores = supplied_scores.trailing_product_scores(spark, dirty_dir).collect()
    assert scores == sorted(
        scores, key=lambda row: (row.period, -row.popularity_score, row.product_id)
    )


def test_backfill_overwrites_only_requested_dates(
    spark, dirty_dir, empty_dir, tmp_path
):
    history_table = DatedTable(spark, f"{tmp_path}/fortnight_score_history", "as_of")
    all_rows = collect_rows(
        score_history.fortnight_scores_backfill(
            spark, dirty_dir, output_dir=str(tmp_path)
        )
    )
    backfill_kwargs = {
        "output_dir": str(tmp_path),
        "first_as_of": date(2023, 6, 10),
        "last_as_of": date(2023, 6, 11),
    }

    score_history.fortnight_scores_backfill(spark, empty_dir, **backfill_kwargs)
    assert_same_rows(
        collect_rows(history_table.read()),
        [row for row in all_rows if row[0] not in backfill_kwargs.values()],
    )
    score_history.fortnight_scores_backfill(spark, dirty_dir, **backfill_kwargs)
    assert_same_rows(collect_rows(history_table.read()), all_rows)
