"""Encode texts as token ids using a ``tokenizers`` JSON file.

The library spends most of its time splitting text and building objects, and repeats that work for every occurrence of
a word. Texts are therefore split into pieces at boundaries where a word-by-word tokenizer must also split, and each
Python worker encodes only the pieces missing from its cache. If splitting changes the token ids of a probe text, the
encoder falls back to encoding whole texts.
"""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.batches import sizes_to_offsets, to_list_array
from shelfrank.llm.words import from_utf8_bytes, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each call rehashes the cached pieces, so use large batches to amortize the cost.
ENCODE_BATCH_BYTES = 9 << 20

_CACHE_BYTES = 72 << 20
_PIECES_PER_BATCH = 200
_PROBE_TEXT = (
    "It's  a test.\n\nOf  words,  don't\nstop...\t 12 345, ΟΔΟΣ. e\u0301! x \u00a0 y \u0301z\r\n"
    "www.a.b/c;\n 日本 語: a?b Straße Дом "
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin and Cyrillic letters, none of which changes form depending on adjacent characters.
_PLAIN_LETTERS = [
    chr(code) for code in (*range(0x180), *range(0x400, 0x460)) if chr(code).isalpha()
]
_GAP = 1
_WORD_START = 2
_LETTER = 4
_PUNCTUATION = 8


@dataclass(frozen=True)
class _TokenizerDefinition:
    """A tokenizer's JSON definition.

    A worker caches the broadcast value, and with it the encoder, until it runs a task that doesn't use the broadcast.
    """

    json: str

    @cached_property
    def encoder(self) -> "PieceEncoder":
        return PieceEncoder(Tokenizer.from_str(self.json))


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer and its end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> "TextEncoder":
        """Load a tokenizer JSON file. Relative paths resolve against ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        return cls(
            spark.sparkContext.broadcast(
                _TokenizerDefinition(path.read_text(encoding="utf-8"))
            ),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts that include it."""
        ids, offsets = self.definition.value.encoder.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class PieceEncoder:
    """Tokenizer wrapper that encodes without adding special tokens and caches up to ``cache_bytes`` of pieces."""

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = _CACHE_BYTES) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        unsafe_lead_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        self._roles = bytes(
            _GAP * (byte in b" \n")
            | _WORD_START * (byte > ord(" ") and byte not in unsafe_lead_bytes)
            | _LETTER * bytes([byte]).isalpha()
            | _PUNCTUATION * (byte in b".,!?;:")
            for byte in range(256)
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a  {token}  b{token}." for token in added_tokens)]
        )
        self._word_start, self._spellings = _infer_word_encoding(tokenizer)
        self.cuts_texts = np.array_equal(
            self._encode_by_piece(probes)[0], self._encode_whole(probes)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return (
            self._encode_by_piece(texts)
            if self.cuts_texts
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_bytes(texts)
        piece_offsets = self._cuts(data, text_offsets)
        if self._pieces.nbytes + self._ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, since frequent pieces tend to be seen early.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        cached_count = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, from_utf8_bytes(data, piece_offsets)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._pieces[cached_count:])]
        )
        ids = self._ids.take(dict_encoded.indices[cached_count:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ].astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a space or newline preceding a word, and between a letter and punctuation."""
        byte_flags = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_flags[:-1] & _GAP > 0) & (
            byte_flags[1:] & _WORD_START > 0
        )
        is_boundary[1:-1] |= (byte_flags[:-1] & _LETTER > 0) & (
            byte_flags[1:] & _PUNCTUATION > 0
        )
        # Trailing whitespace in one text must not be treated as a prefix of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Encode uncached pieces. A space followed by plain letters skips pre-tokenization and goes to the model."""
        letters = "".join(map(chr, self._spellings))
        is_plain = pc.match_substring_regex(
            pieces, f"^ [{letters}]+$" if letters else "^$"
        )
        plain_pieces = pieces.filter(is_plain)
        other_pieces = pieces.filter(pc.invert(is_plain))
        words = (
            "".join(plain_pieces.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split(" ")[1:]
        )
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("I", [0])
        for word in words:
            ids.extend([token.id for token in tokenize(self._word_start + word)])
            offsets.append(len(ids))
        chunks = (
            other_pieces[start : start + _PIECES_PER_BATCH]
            for start in range(0, len(other_pieces), _PIECES_PER_BATCH)
        )
        encoded = pa.concat_arrays(
            [
                *map(self._encode_pieces, chunks),
                to_list_array(np.asarray(ids), np.asarray(offsets)),
            ]
        )
        return encoded.take(np.argsort(pc.sort_indices(is_plain)))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(pieces))
        return to_list_array(
            np.array(encoded.ids, TOKEN_ID_DTYPE), sizes_to_offsets(sizes)
        )


def _infer_word_encoding(tokenizer: Tokenizer) -> tuple[str, dict[int, str]]:
    """Infer the word prefix passed to the model, and a translation table for letters that don't split a word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
            if tokenizer.pre_tokenizer
            else []
        )

    word_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
    translation_table = {}
    if not any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        for letter in _PLAIN_LETTERS:
            translated = "".join(pre_tokenize(f" {letter}")).removeprefix(word_prefix)
            if (
                pre_tokenize(f" a{letter}{letter}a")
                == [f"{word_prefix}a{translated}{translated}a"]
                and " " not in translated
            ):
                translation_table[ord(letter)] = translated
    return word_prefix, translation_table


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive ``offsets`` into binary values of little-endian unsigned 32-bit integers."""
    return from_utf8_bytes(
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    ).view(pa.binary())
