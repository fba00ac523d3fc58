import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from shelfrank.llm.language_id import MODEL_SIZE, LanguageIdentifier
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus_df,
    make_edge_case_rows,
    make_clean_rows,
    generate_text,
)

NGRAM_ORDERS = (0, 5, 4, 3, 2, 1)


def extract_ngrams(word, order):
    padded = word if order == 1 else f" {word} "
    return (
        [word]
        if order == 0
        else [padded[start : start + order] for start in range(len(padded) - order + 1)]
    )


def reference_language_prediction(training_rows, text):
    counts = {
        (lang, order): Counter() for lang in sorted(SYLLABLES) for order in NGRAM_ORDERS
    }
    for _, training_text, lang in training_rows:
        for word in regex.findall(r"\p{L}+", training_text):
            for order in NGRAM_ORDERS:
                counts[lang, order].update(extract_ngrams(word, order))
    log_scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    unseen_probability = len(counts) / MODEL_SIZE / 10
    for word in text.lower().split():
        for order in NGRAM_ORDERS:
            if known_ngrams := [
                ngram
                for ngram in extract_ngrams(word, order)
                if any(counts[lang, order][ngram] for lang in log_scores)
            ]:
                for lang in log_scores:
                    ngram_counts = counts[lang, order]
                    log_scores[lang] += sum(
                        math.log(
                            ngram_counts[ngram] / ngram_counts.total()
                            or unseen_probability
                        )
                        for ngram in known_ngrams
                    ) / len(known_ngrams)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        make_corpus_df(
            spark,
            [*make_clean_rows(), (500, None, "north"), (501, "unlabelled zzz", None)],
        )
    )


def predict_languages(spark, identifier, texts):
    predictions = (
        identifier.predict(make_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in predictions]


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark, identifier):
    texts = [
        "ga",
        "la ga",
        "GALA",
        "lamipedoraso",
        "zoz",
        "a o e",
        "vinla dosk кола",
        "ee",
    ]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        assert (lang, pytest.approx(score, abs=1e-5)) == reference_language_prediction(
            make_clean_rows(), text
        )


def test_small_model_identifies_held_out_texts(spark):
    small_model = LanguageIdentifier.fit(
        make_corpus_df(spark, make_clean_rows()), model_size=2000
    )
    assert sum(len(table.gains) for table in small_model.tables.values()) <= 2000
    languages = list(SYLLABLES) * 20
    texts = [generate_text(1000 + i, 5, lang) for i, lang in enumerate(languages)]
    assert [
        lang for lang, _ in predict_languages(spark, small_model, texts)
    ] == languages


@pytest.mark.parametrize("model_size", [1, 2000])
def test_rare_word_scores_are_independent_of_broadcast_size(
    spark, identifier, tmp_path, model_size
):
    LanguageIdentifier.fit(
        make_corpus_df(spark, make_clean_rows()), model_size=model_size
    ).save(spark, str(tmp_path))
    texts = [
        "ga",
        "ga",
        "la ga",
        "GALA",
        "lamipedoraso",
        "zoz",
        "a o e",
        "vinla dosk кола",
        "ee",
        "la 日本語",
        "日本語",
    ]
    texts += [None, "", "12 + 3", generate_text(1000), *make_clean_rows()[0][1].split()]
    expected = [
        (lang, pytest.approx(score, abs=1e-5))
        for lang, score in predict_languages(spark, identifier, texts)
    ]
    assert (
        predict_languages(spark, LanguageIdentifier.load(spark, str(tmp_path)), texts)
        == expected
    )


def test_word_seen_once_in_large_corpus_predicts_its_language(spark):
    rows = [(0, "a " * 3_000_000 + "bob", "north"), (1, "bobo abob", "south")]
    assert (
        predict_languages(
            spark, LanguageIdentifier.fit(make_corpus_df(spark, rows)), ["bob"]
        )[0][0]
        == "north"
    )


def test_long_text_is_scored_without_truncation(spark, identifier):
    assert predict_languages(
        spark,
        identifier,
        [f"{generate_text(1, 3000)} {generate_text(2, 9000, 'south')}"],
    ) == [("south", 1.0)]


def test_texts_without_known_ngrams_score_zero(spark, identifier):
    texts = [None, "", "12 + 3", "\u0301", "日本語"]
    assert predict_languages(spark, identifier, texts) == [("und", 0.0)] * 4 + [
        ("east", 0.0)
    ]
    assert predict_languages(
        spark,
        LanguageIdentifier.fit(make_corpus_df(spark, [(1, "no label")])),
        ["words"],
    ) == [("und", 0.0)]


def test_filter_leaves_retained_rows_unchanged(spark, identifier):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    filtered_df = identifier.keep_identified(documents_df)
    assert filtered_df.exceptAll(documents_df).isEmpty()
    assert [
        row.doc_id
        for row in filtered_df.filter("doc_id IN (9000, 9001, 9002, 9100)").collect()
    ] == [9100, 9100]


def test_filter_returns_same_rows_when_rare_words_are_joined(spark, identifier):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    small_model = LanguageIdentifier.fit(
        make_corpus_df(spark, make_clean_rows()), model_size=2000
    )
    filtered_df = small_model.keep_identified(documents_df)
    expected_df = identifier.keep_identified(documents_df)
    assert Counter(filtered_df.collect()) == Counter(expected_df.collect())


def test_rare_word_lookups_are_deduplicated_per_batch_and_sharding_preserves_scores(
    spark, identifier, monkeypatch
):
    small_model = LanguageIdentifier.fit(
        make_corpus_df(spark, make_clean_rows()), model_size=2000
    )
    texts = [generate_text(7, 2), "lamipedoraso"]

    def get_lookup_keys(num_copies):
        input_batch = pa.record_batch(
            {"digest": [b""] * num_copies, "text": ["lamipedoraso"] * num_copies}
        )
        return [
            key
            for batch in small_model._requests(small_model._pack([input_batch]), 3)
            for key in batch["keys"].flatten().to_pylist()
        ]

    monkeypatch.setattr("shelfrank.llm.language_id.first_id_of_task", lambda: 0)
    assert get_lookup_keys(500) == get_lookup_keys(1) != []
    monkeypatch.setattr("shelfrank.llm.language_id._BYTES_PER_STRIPE", 10_000)
    expected = [
        (lang, pytest.approx(score, abs=1e-6))
        for lang, score in predict_languages(spark, identifier, texts)
    ]
    assert predict_languages(spark, small_model, texts) == expected
