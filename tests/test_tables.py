"""Test stored tables and the serving database."""

import json
import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from shelfrank.errors import BatchKeyError, SettingError
from shelfrank.runtime import create_local_df
from shelfrank.sources import files
from shelfrank.sources.csv_files import publish_csv
from shelfrank.sources.tables import BatchId, DatedTable, KeyedTable, Snapshot
from tests.helpers import collect_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 6, day) for day in (5, 6, 7))


@pytest.fixture
def scores(spark):
    return lambda *rows: create_local_df(spark, rows, "brand string, score double")


@pytest.fixture
def daily(spark):
    return lambda *rows: create_local_df(
        spark, rows, "day date, brand string, clicks bigint"
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["brand"])


@pytest.fixture
def dated(spark, tmp_path):
    return DatedTable(spark, str(tmp_path), "day")


def test_upsert_updates_inserts_and_preserves_unmatched_rows(keyed, scores):
    with pytest.raises(FileNotFoundError):
        keyed.read()
    keyed.upsert(scores(("A", 1.0), ("B", 2.0), ("B ", 5.0)))
    for _ in range(2):
        keyed.upsert(scores(("B", None), ("C", 3.0)).select("score", "brand"))
        assert dict(collect_rows(keyed.read())) == {
            "A": 1.0,
            "B": None,
            "B ": 5.0,
            "C": 3.0,
        }


@pytest.mark.parametrize(
    ("batch", "problem"),
    [([(None, 1.0)], "null"), ([("B", 1.0), ("B", 1.0)], "repeated")],
)
def test_upsert_with_null_or_duplicate_key_leaves_table_unchanged(
    keyed, scores, batch, problem
):
    keyed.upsert(scores(("A", 1.0)))
    with pytest.raises(BatchKeyError, match=problem):
        keyed.upsert(scores(*batch))
    assert collect_rows(keyed.read()) == [("A", 1.0)]
    assert len(keyed.unused_folders()) == 1


def test_failed_upsert_leaves_table_readable_and_retry_succeeds(keyed, scores):
    keyed.upsert(scores(("A", 1.0)))
    batch_df = scores(("A", 2.0), ("B", 2.0)).repartition(2)
    with pytest.raises(PySparkException):
        keyed.upsert(
            batch_df.withColumn(
                "score", when(col("brand") == "B", raise_error("stop")).otherwise(2.0)
            )
        )
    assert collect_rows(keyed.read()) == [("A", 1.0)]
    keyed.upsert(batch_df)
    assert dict(collect_rows(keyed.read())) == {"A": 2.0, "B": 2.0}


def test_compacts_batches_to_stay_within_max_writes(keyed, scores):
    keyed.MAX_WRITES = 3
    for i in range(6):
        keyed.upsert(scores(("latest", float(i)), (f"only {i}", 0.0)))
        assert keyed.version().number == i + 1
        assert len(keyed.version().writes) <= 3
    assert dict(collect_rows(keyed.read())) == {
        "latest": 5.0,
        **{f"only {i}": 0.0 for i in range(6)},
    }


def test_compacting_small_batches_does_not_rewrite_large_base(keyed, scores):
    keyed.MAX_WRITES = 3
    keyed.upsert(scores(*((f"brand {i}", float(i)) for i in range(5000))))
    (base_write_id,) = keyed.version().writes
    for i in range(6):
        keyed.upsert(scores(("brand 0", -1.0 - i), (f"brand {i + 1}", None)))
        assert (
            keyed.version().writes[0] == base_write_id
            and len(keyed.version().writes) <= 3
        )
    scores_by_brand = dict(collect_rows(keyed.read()))
    assert len(scores_by_brand) == 5000 and [
        scores_by_brand[f"brand {i}"] for i in range(8)
    ] == [-6.0, *[None] * 6, 7.0]


def test_publish_csv_replaces_only_previous_exports(spark, scores, tmp_path):
    for df in (scores(("A", 1.0), ("B", 2.0)).repartition(2), scores(("C", 3.0))):
        publish_csv(df, f"{tmp_path}/ranking")
    assert [file.read_text() for file in tmp_path.glob("ranking/*.csv")] == [
        "brand,score\nC,3.0\n"
    ]
    assert len(list(tmp_path.glob("ranking.earlier/*/*.csv"))) == 2
    with pytest.raises(SettingError, match="other than an earlier export"):
        publish_csv(scores(), str(tmp_path))


def test_snapshot_replace_overwrites_all_rows(spark, scores, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.replace(scores(("A", 1.0), ("B", 2.0)))
    previous_dir = snapshot.folder()
    snapshot.replace(scores(("C", 3.0)))
    assert collect_rows(snapshot.read()) == [("C", 3.0)]
    assert snapshot.unused_folders() == [previous_dir]


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text_file_atomic(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        files.create_text_file_atomic(spark, f"{tmp_path}/note", "second")
    assert files.first_line(spark, f"{tmp_path}/note") == "first"


def test_replace_dates_overwrites_only_specified_dates(dated, daily):
    dated.replace_dates(
        daily((MONDAY, "A", 1), (TUESDAY, "A", 2), (WEDNESDAY, "A", 3)),
        [MONDAY, TUESDAY, WEDNESDAY],
    )
    dated.replace_dates(daily((TUESDAY, "B", 9)), [TUESDAY, WEDNESDAY])
    assert sorted(collect_rows(dated.read())) == [(MONDAY, "A", 1), (TUESDAY, "B", 9)]
    assert collect_rows(dated.read([TUESDAY])) == [(TUESDAY, "B", 9)]
    assert collect_rows(dated.read([date(2020, 1, 1)])) == []


def test_accumulate_is_idempotent_per_batch_id(dated, daily):
    first_df = daily((MONDAY, "A", 1), (TUESDAY, "A", 2))
    second_df = daily((TUESDAY, "A", 5), (TUESDAY, "B", 1))
    for batch_number, batch_df in [
        (0, first_df),
        (0, first_df),
        (1, second_df),
        (0, first_df),
        (1, second_df),
        (2, daily()),
    ]:
        dated.accumulate(batch_df, ["brand"], BatchId("web", batch_number))
    assert sorted(collect_rows(dated.read())) == [
        (MONDAY, "A", 1),
        (TUESDAY, "A", 7),
        (TUESDAY, "B", 1),
    ]
    dated.accumulate(first_df, ["brand"], BatchId("app", 0))
    assert collect_rows(dated.read([MONDAY])) == [(MONDAY, "A", 2)]
