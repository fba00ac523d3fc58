import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfrank.errors import SettingError
from shelfrank.llm.monotone_trees import MonotoneBoosting
from shelfrank.llm.quality import COUNT_COLUMNS, QualityModel
from shelfrank.llm.sampling import bounded_sample
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def generate_junk_text(seed):
    """Generate one of three kinds of synthetic low-quality text."""
    words = generate_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "\n"], [9, 4, 1, 1], k=n)))
        for n in range(80)
    ]
    rows += [
        (100, "1 2 3 4 5 6 7 8 9 " * 2 + generate_text(1, 42)),
        (101, "1 2 3 4 5 6 7 8 9 " * 2 + generate_text(1, 41)),
    ]
    rows += [row[:2] for row in make_edge_case_rows()]
    untrained_model = QualityModel.fit(
        make_corpus_df(spark, rows), make_corpus_df(spark, [], "labels")
    )
    result_df = untrained_model.judge(make_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (doc_id, *(metrics := reference_quality_metrics(text)), not metrics[-1])
        for doc_id, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_rejects_only_low_quality_held_out_documents(spark):
    documents_df = make_corpus_df(
        spark,
        [(n, generate_text(n) if n % 4 else generate_junk_text(n)) for n in range(400)],
    )
    labels_df = make_corpus_df(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], "labels"
    )
    result_df = QualityModel.fit(documents_df, labels_df, max_documents=200).judge(
        documents_df.filter("doc_id >= 300")
    )
    assert {row.doc_id for row in result_df.collect() if not row.kept} == set(
        range(300, 400, 4)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        rng.random(3000)
        < 0.5
        + 0.2 * np.sin(9 * features[:, 0])
        + 0.3 * (features[:, 0] - features[:, 1]) * features[:, 2]
    )
    unconstrained, constrained = (
        MonotoneBoosting().fit(features, labels.astype(int), constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )

    def compute_probability_deltas(model, feature_index):
        grid = np.repeat(features[:50, None], 101, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 101)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(50, 101))

    assert compute_probability_deltas(unconstrained, 0).min() < -0.01
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 0).max() > 0
    )
    assert (
        compute_probability_deltas(constrained, 1).max() <= 1e-12
        and compute_probability_deltas(constrained, 1).min() < 0
    )


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(1).random((400, 2))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    model = MonotoneBoosting(rounds=20).fit(features, labels.astype(int), [0, 0])

    def get_leaf_value(node, row):
        while model.left[node] != node:
            node = model.left[node] + (row[model.feature[node]] > model.threshold[node])
        return model.value[node]

    expected_logits = np.array(
        [
            model.bias + sum(get_leaf_value(root, row) for root in model.roots)
            for row in features
        ]
    )
    assert np.allclose(
        model.probabilities(features), 1 / (1 + np.exp(-expected_logits))
    )
    assert ((expected_logits > 0) == labels).mean() > 0.97


def test_rejects_unknown_features(spark):
    with pytest.raises(SettingError):
        QualityModel.fit(
            make_corpus_df(spark, []),
            make_corpus_df(spark, [], "labels"),
            features={"charm": 1},
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    single_partition_sample, multi_partition_sample = (
        sorted(bounded_sample(ids_df.repartition(num_partitions), 70).collect())
        for num_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 70
        and single_partition_sample == multi_partition_sample
    )
    assert bounded_sample(ids_df.union(ids_df), 71).count() == 70
