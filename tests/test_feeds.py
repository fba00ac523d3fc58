"""Tests for reading Parquet and CSV feeds and ingesting raw CSV records. All rows, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.errors import FeedError
from shelfrank.plans.feature_tables import product_feature_tables
from shelfrank.plans.ingestion import csv_delivery_ingest
from shelfrank.plans.totals import cart_totals_by_grain
from shelfrank.runtime import LINE_BREAKS_SETTING
from shelfrank.sources.csv_files import read_feed_csv, write_csv
from shelfrank.sources.feeds import FeedPaths, read_feed
from shelfrank.sources.schemas import CART_ADDS, CSV_RECORDS, EVENT_FEEDS, VIEWS
from shelfrank.sources.tables import KeyedTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_setting,
)
from tests.shops import make_feed_df, make_wishlist_driven_shop, write_shop


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "null",
        "निखार",
        "\ufeff",
        "\x00",
        "'",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(1500)]
    rows = [
        {"id": a, "name": b, "brand": c}
        for a, b, c in zip(texts[::3], texts[1::3], texts[2::3], strict=True)
    ]
    rows += [
        {},
        {"product_id": 2**63 - 1, "price": 0.1 + 0.2},
        {"product_id": -1, "price": float("inf")},
    ]
    views_df = make_feed_df(spark, VIEWS, rows)
    write_csv(views_df.repartition(3), str(tmp_path / "with space"))
    assert_same_rows(
        collect_rows(read_feed_csv(spark, str(tmp_path / "with space"), VIEWS)),
        collect_rows(views_df),
    )


@pytest.mark.parametrize("further_files", [0, 20])
def test_csv_columns_are_resolved_from_each_file_header(
    spark, tmp_path, monkeypatch, further_files
):
    for i in range(further_files):
        (tmp_path / f"no rows {i}.csv").write_text("price,brand,product_id\n")
        # With this many files, headers must be read on the executors rather than the driver.
        monkeypatch.delattr("shelfrank.sources.files.first_line", raising=False)
    (tmp_path / "a.csv").write_text("product_id,brand,price\n1,A,2.5\n")
    (tmp_path / "b.csv").write_bytes(
        b'\xef\xbb\xbfprice,channel,brand,product_id\r\nNaN,web,"B, Ltd",2.0\r\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"brand,price,product_id\n,n/a,2.5\n")
    )
    (tmp_path / "d.csv").write_text("")
    cart_df = read_feed_csv(spark, str(tmp_path), CART_ADDS)
    assert cart_df.dtypes == [
        ("product_id", "bigint"),
        ("brand", "string"),
        ("price", "double"),
    ]
    assert_same_rows(
        collect_rows(cart_df), [(1, "A", 2.5), (2, "B, Ltd", None), (None, None, None)]
    )


def test_numeric_columns_parse_only_decimal_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price\n12d\n1f\n0x10\ninf\n1e2\n-Infinity\n")
    assert collect_rows(read_feed_csv(spark, str(tmp_path), CART_ADDS)) == [
        *[(None,)] * 4,
        (100.0,),
        (float("-inf"),),
    ]


def test_csv_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "brand,product_id\n" + "".join(f'"A, ""B""",{n}\n' for n in range(3000))
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 10_000):
        assert (
            read_feed_csv(spark, str(tmp_path), CART_ADDS).rdd.getNumPartitions() == 1
        )
        with session_setting(spark, LINE_BREAKS_SETTING, "false"):
            cart_df = read_feed_csv(spark, str(tmp_path), CART_ADDS)
        assert cart_df.rdd.getNumPartitions() > 3
        assert sorted(collect_rows(cart_df)) == [(n, 'A, "B"') for n in range(3000)]


def test_supports_per_feed_paths_and_formats(spark, planted_dir, tmp_path):
    path_overrides = {
        VIEWS.name: f"{tmp_path}/looks",
        CART_ADDS.name: f"{tmp_path}/baskets.csv",
    }
    write_csv(read_feed(spark, planted_dir, VIEWS), path_overrides[VIEWS.name])
    read_feed(spark, planted_dir, CART_ADDS).write.parquet(
        path_overrides[CART_ADDS.name]
    )
    default_dir = write_shop(
        tmp_path / "others", {**make_wishlist_driven_shop(), VIEWS: [], CART_ADDS: []}
    )
    features_df = product_feature_tables(spark, FeedPaths(default_dir, path_overrides))
    assert_matches_sql(features_df, "product_feature_tables", planted_dir)
    with pytest.raises(FeedError, match="cart_adds has no file"):
        read_feed(
            spark,
            FeedPaths(default_dir, {CART_ADDS.name: f"{tmp_path}/absent"}),
            CART_ADDS,
        )


def test_job_output_is_the_same_for_csv_and_parquet_input(spark, planted_dir, tmp_path):
    for feed in EVENT_FEEDS:
        write_csv(
            read_feed(spark, planted_dir, feed).select(*reversed(feed.columns)),
            f"{tmp_path}/{feed.name}.csv",
        )
    assert_matches_sql(
        product_feature_tables(spark, str(tmp_path)),
        "product_feature_tables",
        planted_dir,
    )


def test_parquet_columns_are_cast_to_schema_types(spark, tmp_path):
    source_table = pa.table(
        {"quantity": [2, None], "product_id": [5000000001.0, 1.5], "other": ["x", "y"]}
    )
    pq.write_table(source_table, tmp_path / "cart_adds.parquet")
    assert collect_rows(read_feed(spark, str(tmp_path), CART_ADDS)) == [
        (5000000001, 2.0),
        (None, None),
    ]


def test_error_names_the_missing_feed_or_column(spark, tmp_path):
    with pytest.raises(FeedError, match="cart_adds.parquet"):
        cart_totals_by_grain(spark, str(tmp_path))
    (tmp_path / "cart_adds.csv").write_text(
        "product_id,brand,category,price\n1,A,skin,2.5\n"
    )
    with pytest.raises(FeedError, match="cart_adds lacks .* quantity"):
        cart_totals_by_grain(spark, str(tmp_path))


CSV_DELIVERY_RECORDS = [
    ("cart_adds", ",".join(CART_ADDS.columns)),
    ("cart_adds", 'c1,12.0," A ""B"", C",day\\night,1e1,two,t1,t2'),
    ("cart_adds", 'c2,12.5,"",,NaN,-1,,'),
    ("wishlist_to_cart", 'w1,7,"two\nlines",skin,2.5,t1,t2'),
    ("order_completed", 'o1,e,E,t1,t2,"[{""product_id"": 7}]"'),
    ("cart_adds", 'c3,1,"cut off,skin,1,1,t1,t2'),
    ("cart_adds", "c4,1,A,skin,1,1,t1"),
    ("cart_adds", "c5,1,A,skin,1,1,t1,t2,web"),
    ("returns", "r1,1,A,skin,1,1,t1,t2"),
]


def write_csv_records(data_dir, records):
    rows = [
        dict(zip(CSV_RECORDS.columns, (n, feed, "a.csv", text), strict=True))
        for n, (feed, text) in records
    ]
    return write_shop(data_dir, {CSV_RECORDS: rows})


def test_csv_ingest_casts_types_and_quarantines_malformed_records(spark, tmp_path):
    result_df = csv_delivery_ingest(
        spark,
        write_csv_records(tmp_path, enumerate(CSV_DELIVERY_RECORDS)),
        output_dir=f"{tmp_path}/out",
    )
    assert sorted(collect_rows(result_df)) == [
        (0, "cart_adds", "header", *[None] * 8),
        (
            1,
            "cart_adds",
            "ok",
            "c1",
            12,
            ' A "B", C',
            "day\\night",
            10.0,
            None,
            "t1",
            None,
        ),
        (2, "cart_adds", "ok", "c2", None, None, None, None, -1.0, None, None),
        (
            3,
            "wishlist_to_cart",
            "ok",
            "w1",
            7,
            "two\nlines",
            "skin",
            2.5,
            None,
            "t1",
            None,
        ),
        (
            4,
            "order_completed",
            "ok",
            "o1",
            None,
            None,
            None,
            None,
            None,
            "t1",
            '[{"product_id": 7}]',
        ),
        *(
            (record_id, CSV_DELIVERY_RECORDS[record_id][0], "malformed", *[None] * 8)
            for record_id in range(5, 9)
        ),
    ]

    def read_output_rows(table_name):
        return sorted(
            collect_rows(
                KeyedTable(spark, f"{tmp_path}/out/{table_name}", ["record_id"]).read()
            )
        )

    assert read_output_rows("wishlist_to_cart") == [
        (3, "w1", 7, "two\nlines", "skin", 2.5, "t1", "t2")
    ]
    assert (
        read_output_rows("record_quarantine")
        == [
            (n, feed, "a.csv", text)
            for n, (feed, text) in enumerate(CSV_DELIVERY_RECORDS)
        ][5:]
    )
    assert read_output_rows("product_viewed") == []


def test_csv_ingest_is_idempotent(spark, tmp_path):
    records = list(enumerate(CSV_DELIVERY_RECORDS))
    for batch_name, batch_records in {
        "first": records[:2],
        "second": records,
        "again": records,
    }.items():
        csv_delivery_ingest(
            spark,
            write_csv_records(tmp_path / batch_name, batch_records),
            output_dir=f"{tmp_path}/out",
        )
    cart_table = KeyedTable(spark, f"{tmp_path}/out/cart_adds", ["record_id"])
    assert sorted(row.id for row in cart_table.read().collect()) == ["c1", "c2"]
    assert cart_table.version().number == 2


def reference_parse_record(feed, record_text):
    """Parse a record with Python's ``csv`` module and return its status and main fields."""
    if record_text == ",".join(feed.columns):
        return "header", *[None] * 8
    try:
        (values,) = csv.reader(io.StringIO(record_text, newline=""), strict=True)
        fields = {
            column: value or None
            for column, value in zip(feed.columns, values, strict=True)
        }
    except (csv.Error, ValueError):
        return "malformed", *[None] * 8

    def parse_number(column):
        return (
            float(fields[column])
            if re.fullmatch(r"-?\d+(\.\d+)?", fields.get(column) or "")
            else None
        )

    product_id = parse_number(feed.product_column)
    return (
        *(
            "ok",
            fields["id"],
            (
                int(product_id)
                if product_id is not None and product_id.is_integer()
                else None
            ),
        ),
        *(
            fields.get("brand"),
            fields.get("category"),
            parse_number("price"),
            parse_number("quantity"),
        ),
        *(fields["original_timestamp"], fields.get("products")),
    )


def test_csv_ingest_matches_python_csv_parser_on_sample_data(spark, sample_dir):
    feeds_by_name = {feed.name: feed for feed in EVENT_FEEDS}
    expected = [
        (
            record["record_id"],
            record["feed"],
            *reference_parse_record(
                feeds_by_name[record["feed"]], record["record_text"]
            ),
        )
        for record in pq.read_table(f"{sample_dir}/csv_records.parquet").to_pylist()
    ]
    assert {row[2] for row in expected} == {"ok", "header", "malformed"}
    assert_same_rows(collect_rows(csv_delivery_ingest(spark, sample_dir)), expected)
