"""A cuckoo filter (Fan et al., 2014) with 16-bit tags (fingerprints). Unlike a Bloom filter, it supports deletion."""

from dataclasses import dataclass

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_TAG_DTYPE = np.dtype("<u2")
_EMPTY_TAG = 0
_TAG_HASH_MULTIPLIER = 0x5BD1E995


@dataclass
class CuckooFilter:
    """An approximate set of 64-bit hashes, with no false negatives and a false positive rate of about 1 in 10,000."""

    buckets: np.ndarray

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with a load factor of at most two thirds."""
        bucket_count = 1 << (len(hashes) * 3 // (2 * _SLOTS_PER_BUCKET)).bit_length()
        while not (
            cuckoo_filter := cls(
                np.zeros((bucket_count, _SLOTS_PER_BUCKET), _TAG_DTYPE)
            )
        ).insert(hashes):
            bucket_count *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        return cls(
            np.frombuffer(data, _TAG_DTYPE).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    def to_bytes(self) -> bytes:
        """Serialize the tags in bucket order."""
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter."""
        tags, bucket_ids = self._place(hashes)
        candidates = np.hstack(
            [self.buckets[bucket_ids], self.buckets[self._other(bucket_ids, tags)]]
        )
        return (candidates == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, in which case the filter has lost entries and must be rebuilt."""
        tags, bucket_ids = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(tags):
                break
            # Insert one pending tag per bucket. A full bucket evicts a tag, which is retried in its alternate bucket.
            target_buckets, tag_indices = np.unique(bucket_ids, return_index=True)
            is_free = self.buckets[target_buckets] == _EMPTY_TAG
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self.buckets[target_buckets, slots], tags[tag_indices] = (
                tags[tag_indices],
                self.buckets[target_buckets, slots],
            )
            bucket_ids[tag_indices] = self._other(target_buckets, tags[tag_indices])
            tags, bucket_ids = tags[tags != _EMPTY_TAG], bucket_ids[tags != _EMPTY_TAG]
        return not len(tags)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one tag per hash. Each hash must be a member, as a false positive would remove another entry's tag."""
        tags, bucket_ids = self._place(hashes)
        for tag, *bucket_pair in zip(
            tags, bucket_ids, self._other(bucket_ids, tags), strict=True
        ):
            pair_idx, slot = np.argwhere(self.buckets[bucket_pair] == tag)[0]
            self.buckets[bucket_pair[pair_idx], slot] = _EMPTY_TAG

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(hashes >> 48, 1).astype(_TAG_DTYPE), (
            hashes % len(self.buckets)
        ).astype(np.int64)

    def _other(self, bucket_ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return bucket_ids ^ (tags.astype(np.int64) * _TAG_HASH_MULTIPLIER >> 8) % len(
            self.buckets
        )
