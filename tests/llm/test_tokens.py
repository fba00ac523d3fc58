import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh64_digest

from shelfrank.llm.differencing import partition_into_windows, partition_within_capacity
from shelfrank.llm.grammar import Grammar, ShardError
from shelfrank.llm.packing import pack_documents, pad_sequences, explode_pieces
from shelfrank.llm.token_shards import TokenStore
from shelfrank.llm.tokenizing import PieceEncoder, TextEncoder
from tests.helpers import session_setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_edge_case_rows,
    make_clean_rows,
    generate_text,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*"aZé日1.,!'<\n\t\r\x1c\x00", " ", " ", "'s", "'ll", "Σ", "İ"]
FRAGMENTS += ["\u00a0", "\u0085", "\u2003", "\u3000", "\u0301"]
FRAGMENTS += ["<|endoftext|>", "word", " word", " Дом", "ß", "ĳ", "ª"]


def load_reference_tokenizer(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def hash_text(text):
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), "big", signed=True)


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_piece_encoder_matches_reference_tokenizer(file):
    tokenizer = load_reference_tokenizer(file)
    rng = random.Random(0)
    encoder = PieceEncoder(tokenizer, cache_bytes=20_000)
    assert encoder.cuts_texts
    for _ in range(10):
        assert_encodes_like(
            encoder,
            tokenizer,
            ["".join(rng.choices(FRAGMENTS, k=size % 30)) for size in range(600)],
        )
    assert_encodes_like(encoder, tokenizer, [text or "" for text in EDGE_CASE_TEXTS])
    assert_encodes_like(encoder, tokenizer, ["", ""])


def test_split_sensitive_tokenizer_falls_back_to_whole_texts():
    tokenizer = load_reference_tokenizer(TOKENIZER_FILES[0])
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = PieceEncoder(tokenizer)
    assert not encoder.cuts_texts
    assert_encodes_like(encoder, tokenizer, ["one, two.\nthree", ""])


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), max_size=9),
    st.integers(1, 90),
    st.data(),
)
def test_grammar_round_trips_any_slice(phrases, repeats, data):
    ids = np.array(
        [token_id for phrase in phrases for token_id in phrase * repeats], np.uint32
    )
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert np.array_equal(grammar.decode(), ids)
    assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


@pytest.mark.parametrize("vocabulary", [50, 200_000])
def test_repeated_passages_compress_to_nested_rules(vocabulary):
    rng = np.random.default_rng(0)
    noise = rng.integers(vocabulary, size=80_000)
    passage = rng.integers(vocabulary, size=500)
    ids = np.concatenate([noise, np.tile(passage, 600), np.full(100_000, 7)]).astype(
        np.uint32
    )
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert (
        len(grammar.sequence) < 1.1 * len(noise)
        and grammar.expansion_lengths.max() > 100
    )
    for start in rng.integers(len(ids), size=30):
        assert np.array_equal(
            grammar.decode(start, start + 700), ids[start : start + 700]
        )
    with pytest.raises(ShardError):
        Grammar.from_bytes(grammar.to_bytes()[:-2])


def test_token_store_round_trips_ids_in_document_order(spark, tmp_path):
    rows = make_clean_rows() + make_edge_case_rows()
    tokenizer = load_reference_tokenizer(TOKENIZER_FILES[1])
    TokenStore.write(
        make_corpus_df(spark, rows),
        TextEncoder.from_file(spark, TOKENIZER_FILES[1], 2),
        str(tmp_path),
        shard_tokens=3000,
    )
    store = TokenStore.open(spark, str(tmp_path))

    rows.sort(key=lambda row: (row[0] is not None, row[0], hash_text(row[1])))
    ids = [[*encode_text(tokenizer, text), 2] for _, text, _ in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
        strict=False,
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.token_ids)) for row in stored_rows] == list(
        expected
    )

    token_stream = [token_id for document in ids for token_id in document]
    span_rows = store.span(2500, 9001).orderBy("start").collect()
    assert (
        len(span_rows) > 2
        and unpack_token_ids(b"".join(row.token_ids for row in span_rows))
        == token_stream[2500:9001]
    )


def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        duplicates_df = make_corpus_df(spark, [(None, "one word")] * 300)
        store = TokenStore.write(
            duplicates_df,
            TextEncoder.from_file(spark, TOKENIZER_FILES[1], 2),
            str(tmp_path),
        )
    assert store.shards.count() > 1
    assert sorted(row.start for row in store.documents().collect()) == list(
        range(0, 900, 3)
    )


def get_window_sizes(sizes, windows):
    return sorted(sum(sizes[index] for index in window) for window in windows)


def test_differencing_matches_published_examples():
    sizes = [8, 7, 6, 5, 4]
    assert get_window_sizes(sizes, partition_into_windows(sizes, 2)) == [14, 16]
    assert get_window_sizes(sizes, partition_into_windows(sizes, 3)) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 7, 30])
def test_sparse_merge_matches_dense_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 100)
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(
                a + b
                for a, b in zip(
                    partitions.pop(), reversed(partitions.pop()), strict=True
                )
            )
        )
    assert (
        get_window_sizes(sizes, partition_into_windows(sizes, count)) == partitions[0]
    )


def test_window_count_increases_until_all_items_fit():
    assert get_window_sizes([6, 6, 6], partition_within_capacity([6, 6, 6], 10)) == [
        6,
        6,
        6,
    ]
    assert get_window_sizes([5] * 4, partition_within_capacity([5] * 4, 10)) == [10, 10]
    assert partition_within_capacity([], 10) == []


@pytest.mark.parametrize(("capacity", "padding"), [(64, 1), (2048, 1), (512, 0)])
def test_packs_every_token_exactly_once_without_gaps(spark, capacity, padding):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 1 + seed**3 % 211) for seed in range(600)),
                *["tie"] * 50,
            ]
        )
    )
    encoder = TextEncoder.from_file(spark, TOKENIZER_FILES[0], 1)
    tokenizer = load_reference_tokenizer(TOKENIZER_FILES[0])
    sequences_df = pack_documents(
        make_corpus_df(spark, list(texts.items())), encoder, capacity, padding
    )

    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    pieces = explode_pieces(sequences_df).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(
            tokens_by_sequence[piece.sequence_id]
        ) and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.token_ids)
    assert tokens_by_doc == {
        doc_id: [*encode_text(tokenizer, text), 1] for doc_id, text in texts.items()
    }
    assert any(piece.start and piece.doc_tokens <= capacity for piece in pieces) == (
        padding == 0
    )
    assert sum(map(len, tokens_by_sequence.values())) > 0.98 * capacity * len(
        tokens_by_sequence
    )

    padded_df = pad_sequences(sequences_df, 9, capacity, one_length=True)
    padded_tokens = {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in padded_df.collect()
    }
    assert padded_tokens == {
        sequence_id: ids + [9] * (capacity - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }
    assert {len(ids) for ids in padded_tokens.values()} == {capacity}


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [(size, np.full(size, 5, "<u4").tobytes()) for size in (1, 3, 4, 6, 8)]
    padded_rows = pad_sequences(
        spark.createDataFrame(rows, "n_tokens bigint, token_ids binary"), 9, 8
    ).collect()
    assert [unpack_token_ids(row.token_ids) for row in padded_rows] == [
        [5],
        [5] * 3 + [9] * 5,
        [5] * 4,
        [5] * 6 + [9] * 2,
        [5] * 8,
    ]


def test_documents_just_over_half_capacity_are_split_instead_of_padded(spark):
    documents_df = make_corpus_df(
        spark, [(doc_id, " word" * 1100) for doc_id in range(600)]
    ).coalesce(1)
    sizes = [
        row.n_tokens
        for row in pack_documents(
            documents_df, TextEncoder.from_file(spark, TOKENIZER_FILES[0], 1)
        ).collect()
    ]
    assert sum(sizes) == 600 * 1101 > 0.99 * 2048 * len(sizes) and max(sizes) <= 2048


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "twice"), (1, "twice"), (None, None)]
    pieces_df = explode_pieces(
        pack_documents(
            make_corpus_df(spark, rows),
            TextEncoder.from_file(spark, TOKENIZER_FILES[0], 1),
        )
    )
    assert sorted((piece.length, piece.doc_id) for piece in pieces_df.collect()) == [
        (1, None),
        (3, 1),
        (3, 1),
    ]
