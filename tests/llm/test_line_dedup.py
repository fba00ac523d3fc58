import random
from collections import defaultdict

import numpy as np
import pytest

from shelfrank.llm.cuckoo import CuckooFilter
from shelfrank.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.corpora import make_corpus_df, sort_rows, make_edge_case_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def normalize_line(line):
    return line.encode().strip().lower()


def reference_line_dedup(rows, indexed_rows, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or len(doc_ids_by_line[normalize_line(line)]) < min_documents
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


def make_multiline_documents(doc_ids, num_distinct_lines):
    return [
        (
            n,
            "\n".join(
                f"line {line}"
                for line in random.Random(n).choices(range(num_distinct_lines), k=30)
            ),
        )
        for n in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    retained, deleted, never_inserted = np.split(
        np.random.default_rng(0).integers(2**64, size=90_000, dtype=np.uint64), 3
    )
    cuckoo = CuckooFilter.holding(np.concatenate([retained, deleted]))
    cuckoo.delete(deleted)
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(retained).all()
    assert (
        cuckoo.contains(deleted).sum() < 15
        and cuckoo.contains(never_inserted).sum() < 15
    )


def test_cuckoo_filter_reaches_90_percent_load_and_reports_overflow():
    hashes = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    cuckoo = CuckooFilter(np.zeros((1024, 4), np.uint16))
    assert cuckoo.insert(hashes[:3700]) and cuckoo.contains(hashes[:3700]).all()
    assert not cuckoo.insert(hashes[3700:])


def test_drops_lines_found_in_at_least_ten_documents(spark):
    rows = [
        (n, f"Ten\n\n own {n}\n\tTEN \r\n{'nine' if n else 'É'}\né") for n in range(10)
    ]
    rows += [
        (20, "ten"),
        (1, "nine"),
        (21, "often\n" * 20),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    documents_df = make_corpus_df(spark, rows)
    result_df = drop_common_lines(documents_df)
    assert sort_rows(
        result_df.select(RESULT_COLUMNS).collect()
    ) == reference_line_dedup(rows, rows, 10)
    assert result_df.columns == [*documents_df.columns, "n_dropped"]
    assert result_df.filter("doc_id = 3").select("text", "lines").first() == (
        "\n own 3\nnine",
        "extra",
    )


@pytest.fixture(scope="module")
def grown(spark):
    """Return an index before and after a second insert that overflows its filters, plus both batches of rows."""
    first_batch = make_multiline_documents(range(10), 60)
    second_batch = make_multiline_documents(range(10, 70), 400)
    initial_index = LineIndex.empty(spark, min_documents=4, shards=2).insert(
        make_corpus_df(spark, first_batch)
    )
    return (
        initial_index,
        initial_index.insert(make_corpus_df(spark, second_batch + first_batch[:3])),
        first_batch,
        second_batch,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_incremental_inserts_match_bulk_insert(spark, grown, max_broadcast_bytes):
    _, index, first_batch, second_batch = grown
    rows = [*first_batch, *second_batch, (999, "line 1\nnever indexed")]
    result_df = index.drop_common_lines(
        make_corpus_df(spark, rows), max_broadcast_bytes
    )
    assert sort_rows(
        result_df.select(RESULT_COLUMNS).collect()
    ) == reference_line_dedup(rows, first_batch + second_batch, 4)


def test_deleting_documents_restores_previous_index_state(spark, grown, tmp_path):
    initial_index, index, first_batch, second_batch = grown
    index.save(str(tmp_path / "index"))
    pruned_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        make_corpus_df(spark, [*second_batch, *second_batch, (12345, "unknown")])
    )
    assert sort_rows(pruned_index.counts().collect()) == sort_rows(
        initial_index.counts().collect()
    )
    for row in pruned_index.filters.collect():
        assert (
            np.count_nonzero(CuckooFilter.from_bytes(row.tags).buckets) == row.members
        )
    assert sort_rows(pruned_index.filters.drop("tags").collect()) == sort_rows(
        initial_index.filters.drop("tags").collect()
    )
    result_df = pruned_index.drop_common_lines(
        make_corpus_df(spark, first_batch + second_batch)
    )
    assert sort_rows(
        result_df.select(RESULT_COLUMNS).collect()
    ) == reference_line_dedup(first_batch + second_batch, first_batch, 4)


def test_shard_count_doubles_and_false_positives_drop_no_lines(spark):
    indexed_rows = [(0, "\n".join(f"common {i}" for i in range(5000)))]
    index = LineIndex.empty(
        spark, min_documents=1, shards=1, keys_per_shard=700
    ).insert(make_corpus_df(spark, indexed_rows))
    assert index.shards == index.filters.count() == 8
    unindexed_rows = [(1, "\n".join(f"rare {i}" for i in range(200_000)))]
    result_df = index.drop_common_lines(
        make_corpus_df(spark, indexed_rows + unindexed_rows)
    )
    assert dict(result_df.select("doc_id", "n_dropped").collect()) == {0: 5000, 1: 0}
