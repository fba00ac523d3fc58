import random
import re
from itertools import combinations

import pytest

from shelfrank.llm.decontamination import drop_contaminated, find_contamination
from shelfrank.llm.inverted_index import PositionalIndex
from tests.llm.corpora import make_corpus_df, sort_rows, make_edge_case_rows

PHRASE_SCHEMA = "query_id int, terms array<string>"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_spans(words, terms, slop):
    spans = set()
    for start in (pos for pos, word in enumerate(words) if terms and word == terms[0]):
        for next_positions in combinations(
            range(start + 1, min(start + len(terms) + slop, len(words))), len(terms) - 1
        ):
            if [words[pos] for pos in next_positions] == terms[1:]:
                spans.add((start, max((start, *next_positions)) + 1))
    return spans


@pytest.fixture(scope="module")
def babble(spark, tmp_path_factory):
    """An index with a few documents per segment, plus its texts and query phrases.

    The vocabulary is small enough that matches overlap.
    """
    rng = random.Random(5)
    texts = {
        doc_id: " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(0, 25)))
        for doc_id in range(60)
    }
    phrases = dict(
        enumerate(
            [
                *(rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(40)),
                ["a", "absent"],
                [],
            ]
        )
    )
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(
        make_corpus_df(spark, list(texts.items())), index_dir, segment_bytes=400
    )
    return PositionalIndex.load(spark, index_dir), texts, phrases


def test_exact_search_matches_brute_force_scan(spark, babble):
    index, texts, phrases = babble
    results = index.search(
        spark.createDataFrame(list(phrases.items()), PHRASE_SCHEMA),
        phrases_per_block=15,
    ).collect()
    assert sorted(row.doc_id for row in results) == list(texts)
    for row in results:
        words = texts[row.doc_id].split()
        expected = {
            (str(query_id), *span)
            for query_id, terms in phrases.items()
            for span in reference_spans(words, terms, 0)
        }
        assert (row.n_words, [tuple(match) for match in row.matches]) == (
            len(words),
            sorted(expected),
        )


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_has_no_false_positives_or_missed_documents(
    spark, babble, slop
):
    index, texts, phrases = babble
    for row in index.search(
        spark.createDataFrame(list(phrases.items()), PHRASE_SCHEMA), slop
    ).collect():
        words = texts[row.doc_id].split()
        valid_matches = {
            (str(query_id), *span)
            for query_id, terms in phrases.items()
            for span in reference_spans(words, terms, slop)
        }
        assert {tuple(match) for match in row.matches} <= valid_matches
        assert {match.query_id for match in row.matches} == {
            query_id for query_id, _, _ in valid_matches
        }


def test_hits_are_counted_once_and_never_span_documents(spark):
    item_words = [f"w{i}" for i in range(12)]
    texts = [
        f"so: {', '.join(item_words).upper()}!",
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        f"{' '.join(item_words[:10])} é É",
    ]
    benchmark_df = make_corpus_df(
        spark,
        [
            (10, " ".join(item_words)),
            (9, " ".join(item_words[1:11])),
            (8, "é"),
            (7, None),
        ],
        "benchmark",
    )
    result_df = find_contamination(
        PositionalIndex.build(
            make_corpus_df(spark, list(enumerate(texts))).coalesce(1)
        ),
        benchmark_df,
    )
    assert sorted(map(tuple, result_df.drop("matches").collect())) == [
        (0, 13, 12, ["10", "9"], True),
        (1, 9, 0, [], False),
        (2, 3, 0, [], False),
        (3, 12, 11, ["10", "8"], True),
    ]


def test_drops_only_documents_containing_benchmark_passage(spark):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    longest_row = max(make_edge_case_rows(), key=lambda row: len(row[1] or ""))
    benchmark_df = make_corpus_df(
        spark, [(1, " ".join(split_words(longest_row[1])[-10:]))], "benchmark"
    )
    expected = [row for row in documents_df.collect() if row.doc_id != longest_row[0]]
    assert sort_rows(
        drop_contaminated(documents_df, benchmark_df).collect()
    ) == sort_rows(expected)
