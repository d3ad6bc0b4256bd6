"""A cuckoo filter with vectorized insert, delete and lookup over arrays of 64-bit hashes.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Each item is stored as a
16-bit fingerprint in one of two four-slot buckets. There are no false negatives, and the false
positive rate is about 1 in 8,000 when the filter is full.
"""

import numpy as np

from ledgersync.llm.arrays import mix64

_SLOTS = 4
_EMPTY = 0
_MAX_EVICTIONS = 500


class FilterFull(Exception):
    """Raised when an insert finds no free slot. The filter has lost an item and must be rebuilt."""


class CuckooFilter:
    def __init__(self, data: bytes):
        self._table = np.frombuffer(data, "<u2").reshape(-1, _SLOTS).copy()
        self._mask = len(self._table) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with a load factor of at most 50%."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS * num_buckets))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFull:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        entries = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (entries == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            pending = ~self._replace(
                buckets, fingerprints, np.full_like(fingerprints, _EMPTY), fingerprints
            )
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            if not len(fingerprints):
                return
            # One item per full bucket evicts an entry, which is retried in its alternate bucket.
            full_buckets, idx = np.unique(buckets, return_index=True)
            slots = rng.integers(_SLOTS, size=len(full_buckets))
            self._table[full_buckets, slots], fingerprints[idx] = (
                fingerprints[idx],
                self._table[full_buckets, slots],
            )
            buckets[idx] = self._other(full_buckets, fingerprints[idx])
        raise FilterFull

    def delete(self, hashes: np.ndarray) -> None:
        """Delete inserted items. Deleting a non-member may remove a member it collides with."""
        fingerprints, buckets = self._locate(hashes)
        if not self._replace(
            buckets, fingerprints, fingerprints, np.full_like(fingerprints, _EMPTY)
        ).all():
            raise KeyError("an item to delete is not in the filter")

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = mix64(hashes)
        return ((bits >> 32) % 0xFFFF + 1).astype(np.uint16), (
            bits & self._mask
        ).astype(np.intp)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) & self._mask).astype(np.intp)

    def _replace(
        self, buckets, fingerprints, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` with ``new`` in either bucket of each item; return a success mask."""
        replaced = np.zeros(len(fingerprints), bool)
        for candidate_buckets in (buckets, self._other(buckets, fingerprints)):
            for slot in range(_SLOTS):
                matches = np.flatnonzero(
                    ~replaced & (self._table[candidate_buckets, slot] == old)
                )
                target_buckets, first_idx = np.unique(
                    candidate_buckets[matches], return_index=True
                )
                self._table[target_buckets, slot] = new[matches[first_idx]]
                replaced[matches[first_idx]] = True
        return replaced
