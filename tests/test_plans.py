"""Test the physical plan properties that the jobs rely on at scale."""

import logging
import random
import re
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfrank.operators.events import whole_lines
from shelfrank.operators.features import build_features, build_features_per_mode
from shelfrank.operators.modes import RECENT_FEEDS, fortnight, recency_mode
from shelfrank.operators.order_lines import (
    inspect_orders,
    item_key_profile,
    unreadable_orders,
)
from shelfrank.plans import (
    audits,
    brand_models,
    feature_tables,
    ingestion,
    supplied_scores,
    totals,
)
from shelfrank.plans.defaults import AS_OF_TIME
from shelfrank.runtime import create_local_df
from shelfrank.sources.feeds import read_feed, read_feeds
from shelfrank.sources.schemas import ORDERS
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    scans_during,
)
from tests.shops import make_dirty_shop, land_files


def test_feature_table_uses_one_shuffle_and_no_join(spark, tmp_path):
    for file_name in ("first", "second"):
        data_dir = land_files(tmp_path, make_dirty_shop(), file_name)
    plan = get_physical_plan(feature_tables.recency_brand_signals(spark, data_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize("file_count", [1, 2])
def test_orders_in_few_files_are_parsed_on_all_cores(spark, tmp_path, file_count):
    num_cores = spark.sparkContext.defaultParallelism
    rng = random.Random(0)
    for i in range(min(file_count, num_cores // 2)):
        orders = [
            {"products": f'[{{"name": "{rng.randbytes(2000).hex()}"}}]'}
            for _ in range(80 * num_cores)
        ]
        data_dir = land_files(tmp_path, {ORDERS: orders}, f"part-{i}")
    lines_df = whole_lines(read_feed(spark, data_dir, ORDERS))
    assert lines_df.select(spark_partition_id()).distinct().count() == num_cores


@pytest.mark.parametrize(
    "job", [ingestion.order_items_flat, ingestion.order_lines_clean]
)
def test_counts_malformed_orders_without_extra_scan(spark, dirty_dir, caplog, job):
    expected_message = f"skipped {unreadable_orders(read_feed(spark, dirty_dir, ORDERS)).count()} unreadable order payloads"
    with caplog.at_level(logging.INFO, "shelfrank"), scans_during(spark) as scans:
        job(spark, dirty_dir).collect()
        deadline = time.monotonic() + 30
        while expected_message not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
    assert expected_message in caplog.text
    assert sum(f"{ORDERS.name}.parquet" in scan for scan in scans) == 1
    assert not any("item_no" in scan for scan in scans)


def test_learning_curve_for_both_brand_modes_scans_each_feed_once(spark, planted_dir):
    with scans_during(spark) as scans:
        brand_models.boosting_learning_curve(spark, planted_dir, rounds=1)
    assert [
        sum(f"{feed.name}.parquet" in scan for scan in scans) for feed in RECENT_FEEDS
    ] == [1, 1, 1, 1]


def test_single_pass_features_match_separately_built_features(spark, dirty_dir):
    feeds = read_feeds(spark, dirty_dir, RECENT_FEEDS)
    modes = [fortnight(AS_OF_TIME.date()), recency_mode(AS_OF_TIME)]
    # Add a synthetic truncated payload so the fortnight window also contains a malformed order.
    malformed_df = create_local_df(
        spark, [(str(AS_OF_TIME), "[{")], "original_timestamp string, products string"
    )
    feeds[ORDERS] = feeds[ORDERS].unionByName(malformed_df, allowMissingColumns=True)
    for mode, actual in zip(
        modes, build_features_per_mode(feeds, modes, "brand"), strict=True
    ):
        expected = build_features(feeds, mode, "brand")
        assert actual.raw.dtypes == expected.raw.dtypes and actual.raw.count() > 0
        assert actual.unreadable_payloads == expected.unreadable_payloads > 0
        assert_same_rows(collect_rows(actual.raw), collect_rows(expected.raw))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, dirty_dir):
    plan = get_physical_plan(feature_tables.fortnight_brand_signals(spark, dirty_dir))
    assert plan.count("GreaterThanOrEqual(original_timestamp,2023-06-18)") == 4
    read_columns = {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert read_columns == {
        "brand",
        "original_timestamp",
        "price",
        "quantity",
        "products",
    }


def test_feed_count_reads_only_key_column(spark, dirty_dir):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(audits.unscored_products(spark, dirty_dir)),
        )
    )
    assert schemas == {"f0_:bigint", "product_id:bigint", "products:string"}


@pytest.mark.parametrize(
    "job", [audits.unscored_products, totals.brand_purchase_lookup]
)
def test_filtering_order_lines_does_not_reparse_payloads(spark, dirty_dir, job):
    assert get_physical_plan(job(spark, dirty_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "operator", [whole_lines, inspect_orders, item_key_profile, unreadable_orders]
)
def test_payload_is_parsed_once(spark, dirty_dir, operator):
    assert (
        get_physical_plan(operator(read_feed(spark, dirty_dir, ORDERS))).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.views_newest_first,
        totals.click_counts_by_grain,
        supplied_scores.product_scores_by_profile,
    ],
)
def test_ranking_and_scaling_avoid_single_partition_and_cross_join(
    spark, dirty_dir, job
):
    assert not re.search(
        "Window|SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(job(spark, dirty_dir)),
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, dirty_dir):
    plan = get_physical_plan(
        supplied_scores.top_products_per_category(spark, dirty_dir)
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)
