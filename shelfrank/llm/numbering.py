"""Incremental dictionary encoding of 64-bit keys, with memory that grows only with the number of distinct keys."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An empty slot points to the last element of the key array, which holds a sentinel that matches no valid key.
_FREE, _NO_KEY = -1, np.iinfo(np.uint64).max


class KeyIndexer:
    """Open-addressing hash table that assigns each distinct key a dense id, starting at 0.

    The maximum uint64 value is reserved as a sentinel and must not be used as a key.
    """

    def __init__(self, expected_keys: int) -> None:
        self._count = 0
        self._allot(expected_keys)

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys seen so far, ordered by id."""
        return self._keys[: self._count]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, assigning the next available ids to unseen keys."""
        if self._count + len(keys) >= len(self._keys):
            self._grow(2 * self._count + len(keys))
        slots, num_probes = self._first_slots(keys), 0
        ids = self._slots.take(slots)
        pending = np.flatnonzero(self._keys.take(ids) != keys)
        keys = keys.take(pending)
        slots = slots.take(pending)
        while len(pending):
            inserted = self._claim(slots)
            first_new_id = self._count
            self._count += len(inserted)
            self._slots[slots.take(inserted)] = np.arange(
                first_new_id, self._count, dtype=np.int32
            )
            self._keys[first_new_id : self._count] = keys.take(inserted)
            ids[pending] = probed_ids = self._slots.take(slots)
            collisions = np.flatnonzero(self._keys.take(probed_ids) != keys)
            num_probes = num_probes + 1
            pending = pending.take(collisions)
            keys = keys.take(collisions)
            slots = self._moved(slots.take(collisions), num_probes)
        return ids

    def _allot(self, capacity: int) -> None:
        self._keys = np.empty(capacity + 1, np.uint64)
        self._keys[_FREE] = _NO_KEY
        self._slots = np.full(2 << capacity.bit_length(), _FREE, np.int32)

    def _grow(self, capacity: int) -> None:
        keys = self.keys
        self._allot(capacity)
        self.keys[:] = keys
        ids = np.arange(len(keys))
        slots = self._first_slots(keys)
        num_probes = 0
        while len(ids):
            inserted = self._claim(slots)
            num_probes = num_probes + 1
            self._slots[slots[inserted]] = ids[inserted]
            ids = np.delete(ids, inserted)
            slots = self._moved(np.delete(slots, inserted), num_probes)

    def _claim(self, slots: np.ndarray) -> np.ndarray:
        """Reserve each distinct empty slot in ``slots`` and return one index into ``slots`` for each.

        The caller must fill the reserved slots.
        """
        empty_indices = np.flatnonzero(self._slots.take(slots) == _FREE)
        empty_slots = slots.take(empty_indices)
        self._slots[empty_slots] = empty_indices
        return empty_indices.compress(self._slots.take(empty_slots) == empty_indices)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * HASH_MULTIPLIER
        slots >>= 65 - len(self._slots).bit_length()
        return slots.view(np.int64)

    def _moved(self, slots: np.ndarray, probe_step: int) -> np.ndarray:
        return (slots + probe_step) & (len(self._slots) - 1)
