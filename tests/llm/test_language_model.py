import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import context_mixing as mixing
from shelfrank.llm.context_counts import ContextCounts, _count
from shelfrank.llm.language_model import LanguageModel, _compute_unigram_stats
from shelfrank.llm.numbering import KeyIndexer
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    make_clean_rows,
    generate_text,
)

TRAINING_ROWS = [row[:2] for row in make_clean_rows()] + [
    (900, None),
    (901, f"Two two {'y' * 50}"),
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_byte_contexts(text):
    """Yield the gate index and the per-predictor keys for each byte."""
    history = b"\xfe" * 8
    for byte in text.encode().lower() + b"\xff":
        word_length = next(
            (offset for offset in range(7) if not 32 < history[-1 - offset] < 0xFE), 7
        )
        keys = [
            int.from_bytes(history[8 - order :] + bytes([byte]), "big")
            for order in [*mixing.CONTEXT_ORDERS, word_length]
        ]
        yield min(word_length, mixing.NUM_GATES - 1), keys
        history = history[1:] + bytes([byte])


@cache
def counts_by_hand():
    """Return reference counts per predictor, context and bit prefix of the next byte."""
    keys = (
        pair
        for _, text in TRAINING_ROWS
        for _, keys in reference_byte_contexts(text or "")
        for pair in enumerate(keys)
    )
    return Counter(
        (predictor, bit, key >> 7 - bit) for predictor, key in keys for bit in range(8)
    )


@cache
def log_odds_by_hand(predictor, key, left_out=0):
    counts, log_odds = counts_by_hand(), []
    for bit in range(8):
        same_bit_count = counts[predictor, bit, key >> 7 - bit]
        flipped_bit_count = counts[predictor, bit, (key >> 7 - bit) ^ 1]
        log_odds.append(
            max(
                -127,
                min(
                    127,
                    round(
                        12
                        * math.log(
                            (same_bit_count - left_out + 0.2)
                            / (flipped_bit_count + 0.2)
                        )
                    ),
                ),
            )
        )
    return log_odds


def reference_bit_cost(mixer, text):
    weights = mixer.weights.astype(float)
    gradient = np.zeros(mixer.weights.shape)
    bits = 0.0
    for position, (gate, keys) in enumerate(reference_byte_contexts(text), 1):
        inputs = np.array([log_odds_by_hand(*pair) for pair in enumerate(keys)]) / 12
        probabilities = 1 / (1 + np.exp(-(weights[:, gate] * inputs).sum(axis=0)))
        bits -= np.log2(probabilities).sum()
        gradient[:, gate] += (1 - probabilities) * inputs
        if position % mixing.BLOCK_BYTES == 0:
            weights = weights + mixer.learning_rate * gradient
            gradient = 0 * gradient
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_corpus_df(spark, TRAINING_ROWS))


@pytest.fixture(scope="module")
def mixer(spark, model):
    return mixing.Mixer(
        model.contexts.predicting(make_corpus_df(spark, [])).frequent.value,
        model.weights,
    )


@pytest.mark.parametrize("frequent_words", [20, 10**6])
def test_unigram_baseline_is_exact_for_any_broadcast_size(spark, model, frequent_words):
    token_counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize(text)
    )
    rows = TRAINING_ROWS[-5:] + [row[:2] for row in make_edge_case_rows()]
    total_tokens = token_counts.total()
    expected = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in token_counts for token in tokens),
                total_tokens,
                score,
            )
        )
    scored_df = model.score(make_corpus_df(spark, rows), frequent_words)
    assert_same_rows(collect_rows(scored_df.drop("score", "bits_per_byte")), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


@pytest.mark.parametrize("left_out", [0, 1])
def test_predictors_match_reference_counts(spark, model, left_out):
    for predictor_index, predictor in enumerate(
        model.contexts.predicting(make_corpus_df(spark, []), left_out).frequent.value
    ):
        keys = sorted(
            key
            for index, bit, key in counts_by_hand()
            if (index, bit) == (predictor_index, 7)
        )
        assert predictor.keys.tolist() == keys
        assert predictor.log_odds.tolist() == [
            log_odds_by_hand(predictor_index, key, left_out) for key in keys
        ]


@pytest.mark.parametrize("frequent_entries", [0, 2000, 10**6])
def test_context_counts_have_no_collisions_for_any_broadcast_size(
    spark, model, mixer, frequent_entries
):
    sharded_model = replace(
        model,
        contexts=ContextCounts.count(
            make_corpus_df(spark, TRAINING_ROWS), text_bytes=20 << 20
        ),
    )
    texts = [
        None,
        "",
        "Never Seen 日本語",
        TRAINING_ROWS[0][1],
        TRAINING_ROWS[-1][1],
        generate_text("held out", 300),
        "a",
        "a",
    ]
    scored_df = sharded_model.score(
        make_corpus_df(spark, list(enumerate(texts))), frequent_entries=frequent_entries
    )
    expected = [
        -reference_bit_cost(mixer, text or "") * math.log10(2) for text in texts
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-5)


def test_batched_mixing_matches_bytewise_reference(mixer):
    texts = [
        "",
        "a",
        "ñ" * 128,
        "x" * 255,
        *(generate_text(seed, 10 * seed, "south") for seed in range(30)),
    ]
    expected = [reference_bit_cost(mixer, text) for text in texts]
    assert mixer.bits(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_byte_probabilities_sum_to_one(mixer):
    predictor = mixer.predictors[-1]
    keys = (np.unique(predictor.keys >> 8)[:200, None] << 8) + np.arange(
        256, dtype=np.uint64
    )
    log_odds = predictor.predict(keys.ravel()).reshape(-1, 256, 8)
    mixed_log_odds = (0.7 * log_odds[:100] + 0.4 * log_odds[100:200]) / 12
    assert (1 / (1 + np.exp(-mixed_log_odds))).prod(axis=2).sum(
        axis=1
    ) == pytest.approx(1)


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text("held out", 300)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    original_row, shuffled_row = (
        model.score(make_corpus_df(spark, [(0, text), (1, shuffled)]))
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.bits_per_byte < 2.2 and shuffled_row.bits_per_byte > 4
    assert original_row.score == pytest.approx(
        -original_row.bits_per_byte * (len(text.encode()) + 1) * math.log10(2)
    )


def test_warm_start_and_online_updates_reduce_bit_cost(mixer):
    in_domain = pa.array([generate_text("familiar")])
    out_of_domain = pa.array(["the quick brown fox jumps over the lazy dog " * 99])
    assert mixer.bits(in_domain) < replace(
        mixer, weights=mixing.initial_weights()
    ).bits(in_domain)
    assert mixer.bits(out_of_domain) < replace(mixer, learning_rate=0).bits(
        out_of_domain
    )


def test_warm_start_weights_are_trained_on_all_documents(spark):
    documents_df = make_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 6)) for doc_id in range(700)]
    )
    model = LanguageModel.fit(documents_df.repartition(3), frequent_entries=2000)
    predictors = model.contexts.predicting(
        make_corpus_df(spark, []), left_out=1
    ).frequent.value
    bucketed_rows = documents_df.selectExpr(
        "text", "pmod(xxhash64(text), 5) AS lot"
    ).collect()
    weights = mixing.initial_weights()
    for bucket, learning_rate in enumerate([0.008, 0.008, 0.004, 0.004, 0.002]):
        texts = pa.array([row.text for row in bucketed_rows if row.lot == bucket])
        weights = (
            mixing.Mixer(predictors, weights, learning_rate).final_weights(texts)
            / len(texts)
        ).astype(np.float32)
    assert model.weights == pytest.approx(weights, abs=1e-6)


@pytest.mark.parametrize(("step", "bytes_per_byte"), [("counting", 13), ("mixing", 6)])
def test_peak_memory_is_small_multiple_of_batch_size(mixer, step, bytes_per_byte):
    # Synthetic texts of random letters.
    letters = np.random.default_rng(0).choice(
        np.frombuffer(b"abcd  ", np.uint8), (3000, 2000)
    )
    texts = pa.array([row.tobytes().decode() for row in letters])
    tracemalloc.start()
    try:
        {"counting": mixing.count_contexts, "mixing": mixer.bits}[step](texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_byte * letters.size


def test_release_deletes_intermediate_files_and_preserves_input(spark, model, tmp_path):
    make_corpus_df(spark, TRAINING_ROWS[:5]).selectExpr(
        "text", "0L AS lot"
    ).write.parquet(f"{tmp_path}/texts")
    texts_df = spark.read.parquet(f"{tmp_path}/texts")
    predictions = model.contexts.predicting(texts_df, frequent_entries=2000)
    files = [
        Path(urlparse(file).path)
        for table in (predictions.texts, predictions.answers)
        for file in table.inputFiles()
    ]
    predictions.release()
    assert files and not any(file.exists() for file in files)
    assert texts_df.count() == 5 and model.contexts.table.count() > 0


def test_counting_memory_does_not_grow_with_duplicate_batches():
    # Synthetic texts of random letters.
    letters = np.random.default_rng(0).choice(
        np.frombuffer(b"abcdefg ", np.uint8), (200, 2000)
    )
    batch = pa.record_batch({"text": [row.tobytes().decode() for row in letters]})

    def measure_peak_and_count(num_copies):
        tracemalloc.start()
        try:
            count_buffers = (
                buffer
                for output_batch in _count([batch] * num_copies, 3)
                for buffer in output_batch["counts"].to_pylist()
            )
            total_count = sum(
                int(np.frombuffer(buffer, "<u8").sum()) for buffer in count_buffers
            )
            return tracemalloc.get_traced_memory()[1], total_count
        finally:
            tracemalloc.stop()

    measure_peak_and_count(1)
    (small_input_peak, _), (large_input_peak, total_count) = measure_peak_and_count(
        24
    ), measure_peak_and_count(96)
    assert total_count == mixing.NUM_PREDICTORS * 96 * (letters.size + len(letters))
    assert large_input_peak < 1.1 * small_input_peak


def test_join_with_text_batches_shuffles_only_lookup_results(spark, model):
    tables_before = spark.catalog.listTables()
    predictions = model.contexts.predicting(
        make_corpus_df(spark, TRAINING_ROWS).selectExpr("text", "0L AS lot"),
        frequent_entries=2000,
    )
    batch_sizes_df = predictions.map(
        lambda batch, _: pa.record_batch({"texts": [len(batch)]}), "texts bigint"
    )
    assert (
        batch_sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert sum(row.texts for row in batch_sizes_df.collect()) == len(TRAINING_ROWS)
    assert spark.catalog.listTables() == tables_before


def test_frequent_long_word_is_counted_and_flagged_for_skew(spark, model):
    texts = [f" {'y' * 50} unheard-of-{i} " for i in range(40)]
    frequent_tokens = model.tokens.filter("length(token) < 25").toArrow()
    assert (
        _compute_unigram_stats(pa.array(texts), frequent_tokens)[
            "repeating"
        ].to_pylist()
        == [["y" * 50]] * 40
    )
    scored_df = model.score(make_corpus_df(spark, list(enumerate(texts))))
    assert [(row.n_tokens, row.n_known) for row in scored_df.collect()] == [(3, 2)] * 40


def test_mixing_handles_multi_chunk_texts_and_control_bytes(mixer, monkeypatch):
    monkeypatch.setattr(mixing, "_KEYS_AT_ONCE", 100)
    monkeypatch.setattr(mixing, "_BLOCKS_AT_ONCE", 6)
    # The second text is synthetic, with control bytes around words of every length.
    texts = [
        generate_text("long", 400),
        "\x00".join("abcdefghi"[:length] for length in range(10)) + "\x1f 日本語です",
    ]
    assert mixer.bits(pa.array(texts)) == pytest.approx(
        [reference_bit_cost(mixer, text) for text in texts], rel=1e-4
    )


def test_key_indices_are_stable_across_table_resizes():
    keys = np.random.default_rng(0).integers(0, 3000, 20_000).astype(np.uint64) ** 5
    indexer = KeyIndexer(expected_keys=1)
    indices = np.concatenate(
        [indexer.numbers(chunk) for chunk in np.array_split(keys, 70)]
    )
    assert indexer.keys[indices].tolist() == keys.tolist()
    assert sorted(indexer.keys.tolist()) == sorted(set(keys.tolist()))
