"""Re-Pair compression of token ids (Larsson and Moffat, 2000), with random-access decoding.

Frequent symbol pairs are iteratively replaced with new symbols. Instead of one pair at a time, each pass over the
sequence replaces all pairs that meet a count threshold, which decreases with each pass. Where two pairs overlap, the
more frequent one takes precedence.

A serialized grammar consists of a header (``RPR1``, bytes per symbol, and the numbers of terminals, rules and sequence
symbols) followed by its five arrays in field order, all little-endian.
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np

from shelfrank.errors import ShelfrankError
from shelfrank.llm.batches import sizes_to_offsets, to_list_array, find_run_starts

# A rule takes as much space as four 16-bit symbols, so replacing a less frequent pair saves nothing.
MIN_PAIR_COUNT = 5

_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"RPR1"
_SYMBOL_DTYPE = np.dtype("<u4")
_SYMBOLS_PER_CHECKPOINT = 256
_COUNT_DIVISOR = 8
_MIN_SAVING_PER_PASS = 0.02
_TABLE_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ShardError(ShelfrankError):
    """Raised when bytes are not a valid serialized grammar."""


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. The lowest symbols map to token ids in ``terminals``, and the rest to pairs in ``rules``.

    ``expansion_lengths`` holds the number of ids each rule expands to. ``marks`` holds the checkpoints: the decoded
    offset of every 256th symbol in ``sequence``, followed by the total number of ids.
    """

    terminals: np.ndarray
    expansion_lengths: np.ndarray
    marks: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_pair_count: int = MIN_PAIR_COUNT
    ) -> "Grammar":
        """Replace pairs until a pass at ``min_pair_count`` saves less than 2% or the symbol range is exhausted."""
        terminals = np.flatnonzero(np.bincount(ids)).astype(_SYMBOL_DTYPE)
        dtype = np.dtype("<u2" if len(terminals) <= 3 << 14 else "<u4")
        id_to_symbol = np.zeros(ids.max(initial=0) + 1, dtype)
        id_to_symbol[terminals] = np.arange(len(terminals))
        sequence = id_to_symbol.take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(terminals), _SYMBOL_DTYPE)

        threshold = len(ids) >> 11
        while len(sequence) > 1:
            threshold = max(threshold // _COUNT_DIVISOR, min_pair_count)
            prev_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, len(lengths), threshold)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=_SYMBOL_DTYPE)]
            )
            if (
                threshold == min_pair_count
                and prev_length - len(sequence) < _MIN_SAVING_PER_PASS * prev_length
            ):
                break
        block_sizes = np.add.reduceat(
            lengths[sequence],
            np.arange(0, len(sequence), _SYMBOLS_PER_CHECKPOINT),
            dtype=np.int64,
        )
        return cls(
            terminals,
            lengths[len(terminals) :],
            sizes_to_offsets(block_sizes).astype(_SYMBOL_DTYPE),
            rules,
            sequence,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by :meth:`to_bytes`. The arrays are zero-copy views of ``data``."""
        magic, width, num_terminals, num_rules, num_symbols = _HEADER.unpack(
            bytes(data[: _HEADER.size]).ljust(_HEADER.size)
        )
        num_checkpoints = -(-num_symbols // _SYMBOLS_PER_CHECKPOINT) + 1
        metadata_end = _HEADER.size + _SYMBOL_DTYPE.itemsize * (
            num_terminals + num_rules + num_checkpoints
        )
        if magic != _MAGIC or len(data) != metadata_end + width * (
            2 * num_rules + num_symbols
        ):
            raise ShardError("the bytes are cut off or aren't a Re-Pair grammar")
        metadata = np.frombuffer(
            data,
            _SYMBOL_DTYPE,
            num_terminals + num_rules + num_checkpoints,
            _HEADER.size,
        )
        pairs, sequence = np.split(
            np.frombuffer(data, f"<u{width}", offset=metadata_end), [2 * num_rules]
        )
        return cls(
            *np.split(metadata, [num_terminals, num_terminals + num_rules]),
            pairs.reshape(-1, 2),
            sequence,
        )

    def to_bytes(self) -> bytes:
        """Serialize the grammar."""
        sizes = (
            self.sequence.itemsize,
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
        )
        return b"".join(
            [
                _HEADER.pack(_MAGIC, *sizes),
                *(array.tobytes() for array in astuple(self)),
            ]
        )

    def __len__(self) -> int:
        return int(self.marks[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols between the enclosing checkpoints."""
        start, stop, _ = slice(start, stop).indices(len(self))
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_block * _SYMBOLS_PER_CHECKPOINT : stop_block * _SYMBOLS_PER_CHECKPOINT
        ]
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.expansion_lengths]
        )
        if len(symbols) > len(lengths):
            expansions = to_list_array(
                self._expand(np.arange(len(lengths)), lengths),
                sizes_to_offsets(lengths),
            )
            ids = expansions.take(symbols).values.to_numpy()
        else:
            ids = self._expand(symbols, lengths)
        return ids[start - int(self.marks[start_block]) :][: max(stop - start, 0)]

    def _expand(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids breadth-first, using the expansion lengths to position each right child."""
        offsets = sizes_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], _SYMBOL_DTYPE)
        positions = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            ids[positions[~is_rule]] = self.terminals[symbols[~is_rule]]
            (left, right), positions = (
                self.rules[symbols[is_rule] - len(self.terminals)].T,
                positions[is_rule],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass. Return the shortened sequence and the new rules, numbered from ``next_symbol``."""
    pairs = np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.itemsize,
    ).copy()
    max_new_rules = min(
        np.iinfo(sequence.dtype).max - next_symbol, np.iinfo(np.uint16).max
    )
    frequent = _find_frequent_pairs(pairs, min_count)[::-1][:max_new_rules][::-1]
    ranks = _rank_pairs(pairs, frequent)
    positions = _select_non_overlapping(ranks)

    # Skip pairs that have too few occurrences left after resolving overlaps.
    selected_ranks = ranks[positions]
    is_used = np.bincount(selected_ranks, minlength=len(frequent) + 1) >= min(
        min_count, MIN_PAIR_COUNT - 1
    )
    rank_to_symbol = (next_symbol - 1 + np.cumsum(is_used)).astype(sequence.dtype)
    used_indices = np.flatnonzero(is_used.take(selected_ranks))
    positions = positions.take(used_indices)
    selected_ranks = selected_ranks.take(used_indices)

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions], keep_mask[1:][positions] = (
        rank_to_symbol.take(selected_ranks),
        False,
    )
    return replaced.compress(keep_mask), frequent[is_used[1:]].view(
        sequence.dtype
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the pairs that occur at least ``min_count`` times, sorted by ascending frequency."""
    sorted_pairs = np.sort(pairs)
    run_starts = find_run_starts(sorted_pairs)
    counts = np.diff(run_starts, append=len(sorted_pairs))
    frequent_runs = np.flatnonzero(counts >= min_count)
    return sorted_pairs[
        run_starts[frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]]
    ]


def _rank_pairs(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``frequent``, or 0. Hash collisions defer the rarer pair to a later pass."""
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(_HASH_MULTIPLIER >> (64 - bits) | 1)
    table = np.zeros(1 << _TABLE_BITS, np.uint16)
    np.maximum.at(
        table,
        frequent * multiplier >> (bits - _TABLE_BITS),
        np.arange(1, len(frequent) + 1, dtype=np.uint16),
    )
    ranks = table.take(pairs * multiplier >> (bits - _TABLE_BITS))
    return ranks * (np.insert(frequent, 0, 0).take(ranks) == pairs)


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return positions whose pair outranks both neighbours. In a run of one symbol, select every other position."""
    padded = np.pad(ranks, 1)
    max_neighbour_rank = np.maximum(padded[:-2], padded[2:])
    is_selected = ranks > max_neighbour_rank
    is_selected[::2] |= (ranks[::2] == max_neighbour_rank[::2]) & (ranks[::2] > 0)
    return np.flatnonzero(is_selected)
