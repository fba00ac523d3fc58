"""Bit-level text prediction with online logistic context mixing (Mahoney, 2005).

Each predictor counts the bytes that follow a context (the last few bytes or the current word) to estimate the log-odds
of the next bit. A mixer computes a weighted sum of those log-odds, selecting the weight set by position in the word
(the gate) and in the byte. The weights are updated with one gradient step after each block of a text.

A key packs a context and its next byte into 64 bits, so contexts never collide and one lookup covers eight bits.
Log-odds are stored relative to the observed bit value, so mixing yields the probability of the observed bit without
unpacking any bits.

Every key of a byte is a suffix of its max-order key. Only max-order keys are therefore computed per byte, and each
predictor's keys are derived from the much smaller set of distinct max-order keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.batches import (
    sizes_to_offsets,
    byte_lengths,
    distinct,
    find_run_starts,
    slice_by_size,
)
from shelfrank.llm.numbering import HASH_MULTIPLIER, KeyIndexer
from shelfrank.llm.words import to_utf8_bytes

CONTEXT_ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
NUM_GATES = 4
BLOCK_BYTES = 256
LEARNING_RATE = 0.002

# Sentinel bytes that never occur in UTF-8: END terminates a text, and _START pads the history of its first bytes.
END, _START = 0xFF, 0xFE

_HISTORY_BYTES = 7
_GATE_BITS = 2
# Small enough for the arrays of one step to fit in the CPU cache.
_TEXTS_PER_BATCH = 20
_BLOCKS_AT_ONCE = 256
_KEYS_AT_ONCE = 1 << 16
_MIXING_BATCH_BYTES = 3 << 20
_LOG_ODDS_SCALE = 12
_MAX_LOG_ODDS = 60
_PRIOR_COUNT = 0.2

# Maps a window's bitmask of word bytes to the number of consecutive word bytes directly before its last byte.
_WORD_BYTES = np.array(
    [_HISTORY_BYTES - (~pattern & 0x7F).bit_length() for pattern in range(256)],
    np.uint8,
)

_KEY_MASKS = np.array(
    [(256 << 8 * order) - 1 for order in range(_HISTORY_BYTES + 1)], np.uint64
)

# Signs that convert the nearest stored key's log-odds to the query key's, indexed by their XOR: 1 for the common prefix
# and -1 at the first differing bit. Later bits and keys from another context (XOR 256) have no counts, so they get 0.
_SIGNS = np.array(
    [([1] * (8 - xor.bit_length()) + [-1] + [0] * 7)[:8] for xor in range(256)]
    + [[0] * 8],
    np.int8,
)


def initial_weights() -> np.ndarray:
    """Return uniform weights for every predictor, gate and bit position."""
    return np.full((NUM_PREDICTORS, NUM_GATES, 8), 1.2 / NUM_PREDICTORS, np.float32)


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts with history padding and END. Return the bytes, padding offsets and sizes including END."""
    data, offsets = to_utf8_bytes(texts)
    separator = bytes([END, *[_START] * _HISTORY_BYTES])
    padded = separator.join(
        [b"", *np.split(data, offsets[1:-1]), bytes([_START]) * BLOCK_BYTES]
    )
    return (
        np.frombuffer(padded, np.uint8)[1:],
        offsets[:-1] + len(separator) * np.arange(len(texts)),
        np.diff(offsets) + 1,
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("!")) < _START - ord("!")


def _pieces(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _KEYS_AT_ONCE)
        for start in range(0, len(values), _KEYS_AT_ONCE)
    )


def _iter_max_order_keys(
    padded: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, max-order keys and in-word positions of each chunk of bytes after the initial padding."""
    for chunk in _pieces(padded[_HISTORY_BYTES:]):
        data = padded[chunk.start : chunk.stop + _HISTORY_BYTES]
        size = len(data) - _HISTORY_BYTES
        in_word = _is_word_byte(data).view(np.uint8)
        word_positions = np.zeros(size, np.uint8)
        for offset in range(_HISTORY_BYTES):
            word_positions += 1
            word_positions *= in_word[offset : offset + size]
        keys = np.ndarray(size, ">u8", data, strides=1).astype("<u8")
        for lag in range(CONTEXT_ORDERS[-1] + 1, _HISTORY_BYTES + 1):
            keys.view(np.uint8)[lag::8] = data[_HISTORY_BYTES - lag : -lag] * (
                word_positions >= lag
            )
        yield chunk, keys, word_positions


def _count_max_order_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct max-order keys and their counts, including keys for the padding between texts."""
    padded = _concat_with_padding(texts)[0]
    keys = np.empty(len(padded) - _HISTORY_BYTES, np.uint64)
    for chunk, chunk_keys, _ in _iter_max_order_keys(padded):
        keys[chunk] = chunk_keys
    keys.sort()
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _to_word_keys(max_order_keys: np.ndarray) -> np.ndarray:
    in_word = _is_word_byte(max_order_keys.astype(">u8").view(np.uint8))
    return max_order_keys & _KEY_MASKS[_WORD_BYTES].take(
        np.packbits(in_word, bitorder="little")
    )


def distinct_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted distinct keys that each predictor looks up for ``texts``."""
    keys = _count_max_order_keys(texts)[0]
    keys_by_predictor = [distinct(_to_word_keys(keys))]
    for order in reversed(CONTEXT_ORDERS):
        keys = distinct(keys & _KEY_MASKS[order])
        keys_by_predictor.insert(0, keys)
    return keys_by_predictor


def assign_stripes(keys: np.ndarray, stripes: int) -> np.ndarray:
    """Hash-partition keys by context into ``stripes`` groups."""
    return ((keys >> 8) * HASH_MULTIPLIER >> 32) % stripes


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def sum_over_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each element, the total count of its run of equal values."""
    run_starts = find_run_starts(values)
    return np.add.reduceat(counts, run_starts).repeat(
        np.diff(run_starts, append=len(values))
    )


def count_contexts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each predictor's sorted distinct keys and their counts over all bytes of ``texts``."""
    keys, counts = _count_max_order_keys(texts)
    in_text = keys & 0xFF != _START
    keys, counts = keys[in_text], counts[in_text]
    counts_by_predictor = [sum_by_key(_to_word_keys(keys), counts)]
    for order in reversed(CONTEXT_ORDERS):
        keys, counts = sum_by_key(keys & _KEY_MASKS[order], counts)
        counts_by_predictor.insert(0, (keys, counts))
    return counts_by_predictor


def bit_log_odds(keys: np.ndarray, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Compute the int8-quantized log-odds of each key's last eight bits, each conditioned on the preceding bits.

    Keys that share a context must be contiguous and sorted. Set ``left_out`` to 1 for leave-one-out estimates, which
    exclude the current byte and suit texts that contributed to the counts.
    """
    log_odds = np.empty((len(keys), 8), np.int8)
    total_counts = sum_over_runs(keys >> 8, counts)
    for bit in range(8):
        match_counts = sum_over_runs(keys >> 7 - bit, counts)
        odds = (match_counts - left_out + _PRIOR_COUNT) / (
            total_counts - match_counts + _PRIOR_COUNT
        )
        log_odds[:, bit] = np.clip(np.rint(np.log(odds) * _LOG_ODDS_SCALE), -127, 127)
        total_counts = match_counts
    return log_odds


@dataclass(frozen=True)
class Predictor:
    """A lookup table of sorted keys and their :func:`bit_log_odds`. Missing contexts fall back to ``rest``."""

    keys: np.ndarray
    log_odds: np.ndarray
    rest: "Predictor | None" = None

    def backed_by(self, rest: "Predictor") -> "Predictor":
        """Return this predictor with ``rest`` as its fallback, without copying its arrays."""
        return replace(self, rest=rest)

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the ``keys`` whose context is missing and falls back to ``rest``."""
        return self._nearest(keys)[1] > 0xFF

    def predict(self, keys: np.ndarray) -> np.ndarray:
        """Return the log-odds of arbitrary keys, fastest when they are sorted. Unseen contexts get even odds."""
        log_odds, xor_distance = self._nearest(keys)
        log_odds *= _SIGNS.take(xor_distance, axis=0)
        if self.rest:
            log_odds[xor_distance > 0xFF] = self.rest.predict(keys[xor_distance > 0xFF])
        return log_odds

    def _nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of each key's longest-prefix match and the XOR of the two keys, capped at 256."""
        if not len(self.keys):
            return np.zeros((len(keys), 8), np.int8), np.full(len(keys), 256)
        right_idx = np.searchsorted(self.keys, keys)
        left_xor, right_xor = (
            self.keys.take(idx, mode="clip") ^ keys
            for idx in (right_idx - 1, right_idx)
        )
        xor_distance = np.minimum(np.minimum(left_xor, right_xor), 256).astype(np.intp)
        return (
            self.log_odds.take(right_idx - (left_xor < right_xor), axis=0, mode="clip"),
            xor_distance,
        )


Predictors = tuple[Predictor, ...]

_StepIterator = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Mixer:
    """A logistic mixer, holding the predictors and the initial weights used for every text."""

    predictors: Predictors
    weights: np.ndarray
    learning_rate: float = LEARNING_RATE

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, including END. Each text updates its own copy of the weights."""
        nats = np.zeros(len(texts))
        for text_indices, weights, steps in self._runs(texts):
            for log_odds, weight_indices, gate_mask in steps:
                inverse_probs = self._step(log_odds, weight_indices, gate_mask, weights)
                losses = gate_mask @ np.log(inverse_probs, out=inverse_probs)
                nats[text_indices[: len(losses)]] += losses.sum(
                    axis=(1, 2), dtype=float
                )
        return nats / np.log(2)

    def final_weights(self, texts: pa.Array) -> np.ndarray:
        """Return the final weights summed over all texts."""
        weight_sums = np.zeros(self.weights.shape)
        for _, weights, steps in self._runs(texts):
            for step in steps:
                self._step(*step, weights)
            weight_sums += weights.sum(axis=1, dtype=float)
        return weight_sums

    def _runs(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, _StepIterator]]:
        """Process texts in chunks, longest first, since their keys and log-odds need many times their size in memory."""
        sizes = byte_lengths(texts) + _HISTORY_BYTES + 1
        longest_first = np.argsort(-sizes)
        for chunk in slice_by_size(sizes[longest_first], _MIXING_BATCH_BYTES):
            for batch, steps in self._side_by_side(texts.take(longest_first[chunk])):
                text_indices = longest_first[chunk][batch]
                yield text_indices, np.repeat(
                    self.weights[:, None], len(text_indices), axis=1
                ), steps

    def _side_by_side(self, texts: pa.Array) -> Iterator[tuple[slice, _StepIterator]]:
        """Batch texts, sorted by descending size, so that each numpy call is vectorized across several of them."""
        padded, starts, sizes = _concat_with_padding(texts)
        max_order_keys, codes = _encode_contexts(padded)
        del padded
        table = self._log_odds(max_order_keys)
        blocks = np.lib.stride_tricks.sliding_window_view(codes, BLOCK_BYTES)
        for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _TEXTS_PER_BATCH)
            yield batch, _iter_steps(table, blocks, starts[batch], sizes[batch])

    def _log_odds(self, max_order_keys: np.ndarray) -> np.ndarray:
        """Build a table with eight log-odds packed into one int64 for each max-order key and predictor."""
        *low_order_predictors, highest_order_predictor, word_predictor = self.predictors
        table = np.empty((len(max_order_keys), NUM_PREDICTORS), np.int64)
        indexer = KeyIndexer(2 * _KEYS_AT_ONCE)
        table[:, -1] = _lookup_log_odds(word_predictor, _to_word_keys(max_order_keys))
        table[:, -2] = _lookup_log_odds(
            highest_order_predictor, max_order_keys & _KEY_MASKS[CONTEXT_ORDERS[-1]]
        )
        key_ids = [
            indexer.numbers(max_order_keys[chunk] & _KEY_MASKS[CONTEXT_ORDERS[-2]])
            for chunk in _pieces(max_order_keys)
        ]
        low_orders = zip(low_order_predictors, CONTEXT_ORDERS[:-1], strict=True)
        log_odds = np.column_stack(
            [
                _lookup_log_odds(predictor, indexer.keys & _KEY_MASKS[order])
                for predictor, order in low_orders
            ]
        )
        for chunk, chunk_ids in zip(_pieces(max_order_keys), key_ids, strict=True):
            table[chunk, :-2] = log_odds.take(chunk_ids, axis=0)
        return table

    def _step(
        self,
        log_odds: np.ndarray,
        weight_indices: np.ndarray,
        gate_mask: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Predict each unfinished text's next block, update its weights, and return each bit's inverse probability."""
        weights = weights[:, : len(log_odds)]
        inputs = (
            log_odds.transpose(2, 0, 1)
            .copy()[..., None]
            .view(np.int8)
            .astype(np.float32)
        )
        scaled_weights = (weights / -_LOG_ODDS_SCALE).reshape(NUM_PREDICTORS, -1, 8)

        # Loop over predictors to keep the arrays small. Indices are always in range; mode="wrap" is just the fastest.
        neg_logits = scaled_weights[0].take(weight_indices, axis=0, mode="wrap")
        neg_logits *= inputs[0]
        buffer = np.empty_like(neg_logits)
        for predictor_inputs, predictor_weights in zip(
            inputs[1:], scaled_weights[1:], strict=True
        ):
            predictor_weights.take(weight_indices, axis=0, mode="wrap", out=buffer)
            neg_logits += np.multiply(buffer, predictor_inputs, out=buffer)

        if max(neg_logits.max(), -neg_logits.min()) > _MAX_LOG_ODDS:
            neg_logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=neg_logits)
        inverse_odds = np.exp(neg_logits, out=neg_logits)
        inverse_probs = np.add(inverse_odds, 1, out=buffer)
        inputs *= np.divide(inverse_odds, inverse_probs, out=inverse_odds)
        weights += gate_mask @ inputs * (self.learning_rate / _LOG_ODDS_SCALE)
        return inverse_probs


def _encode_contexts(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct max-order keys and a code per byte: its key index in the high bits, its gate in the low."""
    codes = np.empty(len(padded) - _HISTORY_BYTES, np.uint32)
    indexer = KeyIndexer(len(padded) // 5 + _KEYS_AT_ONCE)
    for chunk, keys, word_positions in _iter_max_order_keys(padded):
        gates = np.minimum(word_positions, np.full_like(word_positions, NUM_GATES - 1))
        codes[chunk] = indexer.numbers(keys) << _GATE_BITS | gates
    return indexer.keys.copy(), codes


def _lookup_log_odds(predictor: Predictor, keys: np.ndarray) -> np.ndarray:
    """Return each key's eight log-odds packed into one int64. Duplicate keys are looked up only once."""
    order = np.argsort(keys)
    log_odds = np.empty(len(keys), np.int64)
    keys = keys.take(order)
    run_starts = find_run_starts(keys)
    log_odds[order] = (
        predictor.predict(keys.take(run_starts))
        .view(np.int64)
        .repeat(np.diff(run_starts, append=len(keys)))
    )
    return log_odds


def _iter_steps(
    table: np.ndarray, blocks: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> _StepIterator:
    """Yield, per step, the log-odds, weight indices and gate mask for the next block of every unfinished text.

    None of these depend on the weights, so they are precomputed for many steps at once.
    """
    chunk_bytes = _BLOCKS_AT_ONCE // len(sizes) * BLOCK_BYTES
    for chunk_start in range(0, sizes[0], chunk_bytes):
        block_offsets = np.arange(
            chunk_start, min(chunk_start + chunk_bytes, sizes[0]), BLOCK_BYTES
        )
        step_idx, text_idx = np.nonzero(sizes > block_offsets[:, None])
        codes = blocks[starts[text_idx] + block_offsets[step_idx]]
        bytes_left = sizes[text_idx] - block_offsets[step_idx]
        log_odds = table.take(codes >> _GATE_BITS, axis=0, mode="wrap")
        gates = codes.astype(np.uint8) & NUM_GATES - 1
        weight_indices = gates + NUM_GATES * text_idx[:, None]
        for block in np.flatnonzero(bytes_left < BLOCK_BYTES):
            gates[block, bytes_left[block] :] = NUM_GATES
        gate_mask = (
            gates[:, None] == np.arange(NUM_GATES, dtype=np.uint8)[:, None]
        ).view(np.int8)
        for start, stop in pairwise(sizes_to_offsets(np.bincount(step_idx)).tolist()):
            yield log_odds[start:stop], weight_indices[start:stop], gate_mask[
                start:stop
            ].astype(np.float32)
