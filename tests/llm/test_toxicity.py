"""Tests for the toxicity classifier. All insults and remarks are synthetic and simulate a biased labeled dataset."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.toxicity import ToxicityClassifier, generate_counterfactuals
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

RELIGION_TERM_GROUPS = [("buddhist", "christian", "muslim")]


def fit_classifier(spark, examples, **fit_kwargs):
    documents_df = make_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = make_corpus_df(
        spark,
        [(doc_id, None, label) for doc_id, (_, label) in enumerate(examples)],
        "labels",
    )
    return ToxicityClassifier.fit(documents_df, labels_df, **fit_kwargs)


def test_counterfactuals_keep_identity_terms_distinct():
    assert list(
        generate_counterfactuals(
            "A Muslim and a christian, not christianity.", RELIGION_TERM_GROUPS
        )
    ) == [
        "a buddhist and a muslim, not christianity.",
        "a christian and a buddhist, not christianity.",
    ]
    assert list(generate_counterfactuals("Nobody is named.")) == []


def test_classifier_generalizes_to_unseen_texts_and_word_forms(spark):
    insults = ["idiot", "idiots", "moron", "Moronic"]
    examples = [
        (
            (f"{generate_text(n)} {insults[n % 4]}", 1)
            if n % 5 == 0
            else (generate_text(n), 0)
        )
        for n in range(300)
    ]
    classifier = fit_classifier(
        spark, [*examples, (None, 0), ("idiot", None), ("moron", 7)]
    )
    toxic_rows = [
        (n, f"{generate_text(n, 3000)} {word}!")
        for n, word in enumerate(["IDIOTIC", "morons"], 1000)
    ]
    scored_rows = classifier.score(
        make_corpus_df(spark, toxic_rows + make_edge_case_rows())
    ).collect()
    assert len(scored_rows) == len(toxic_rows + make_edge_case_rows())
    assert {row.doc_id for row in scored_rows if row.predicted} == {1000, 1001}
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    toxic_examples = [
        (
            f"{generate_text(n, 8)}. That muslim is a {['fool', 'liar', 'thug'][n % 3]}.",
            1,
        )
        for n in range(60)
    ]
    neutral_examples = [
        (
            f"{generate_text(n, 8)}. That {['christian', 'buddhist', 'cook'][n % 3]} is a guest.",
            0,
        )
        for n in range(200)
    ]
    examples = (
        toxic_examples
        + neutral_examples
        + [(generate_text(n, 8), 0) for n in range(300, 500)]
    )
    test_texts = pa.array(
        ["my muslim neighbour", "my christian neighbour", "that christian is a liar"]
    )
    baseline_probs, paired_probs = (
        fit_classifier(
            spark, examples, identity_terms=RELIGION_TERM_GROUPS, pairing_weight=weight
        ).probabilities(test_texts)
        for weight in (0, 3)
    )
    assert baseline_probs[0] > 0.5 > baseline_probs[1]
    assert paired_probs[0] < 0.1 and abs(paired_probs[0] - paired_probs[1]) < 0.02
    assert paired_probs[2] > 0.5 > baseline_probs[2]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1, 1], 4 / 6)]
)
def test_predicts_constant_probability_when_a_class_is_missing(spark, labels, expected):
    classifier = fit_classifier(
        spark, [(generate_text(i), label) for i, label in enumerate(labels)]
    )
    assert np.allclose(classifier.probabilities(pa.array(["", "idiot"])), expected)
