"""Vectorized tokenization of text batches that avoids creating a Python object per token."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import sizes_to_parent_indices


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII outside ``allowed_chars`` to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else ord(" ")
        for byte in range(256)
    ).lower()


_LETTERS_TABLE = _build_translation_table(string.ascii_letters)
_ALPHANUMERIC_TABLE = _build_translation_table(string.ascii_letters + string.digits)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a batch. Text ``i`` has tokens ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return sizes_to_parent_indices(self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one value per vocabulary entry, over the tokens of each text."""
        has_tokens = self.counts > 0
        sums = np.zeros(len(has_tokens), np.result_type(values, np.int64))
        sums[has_tokens] = np.add.reduceat(
            values.take(self.codes), self.bounds[:-1][has_tokens], dtype=sums.dtype
        )
        return sums


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalizing the tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - num_empty_before
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return tokenize_whitespace(_translate_bytes(texts, _ALPHANUMERIC_TABLE))


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and combining marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
    return tokenize_whitespace(_translate_bytes(pc.utf8_lower(cleaned), _LETTERS_TABLE))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of :func:`to_utf8_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    data, offsets = to_utf8_bytes(texts)
    return from_utf8_bytes(data.tobytes().translate(table), offsets)
