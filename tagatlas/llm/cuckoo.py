"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes."""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost an item and must be rebuilt larger."""


class CuckooFilter:
    """An approximate set with deletion: no false negatives, about 1 false positive in 10,000."""

    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with a load factor of at most 50%."""
        num_buckets = 1 << max(3, (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length())
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.add(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % len(self._buckets)

    def _homes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's fingerprint and its two candidate buckets.

        Fingerprints are never 0, which marks an empty slot.
        """
        fingerprints = (hashes >> 40) % 0xFFFF + 1
        primary = hashes % len(self._buckets)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        entries = self._buckets[bucket].tolist()
        if old in entries:
            self._buckets[bucket, entries.index(old)] = new
        return old in entries

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each item may be in the filter."""
        fingerprints, primary, alternate = self._homes(hashes)
        slots = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert items that are not yet in the filter, relocating existing entries as needed."""
        rng = random.Random(0)
        for fingerprint, primary, bucket in zip(
            *(array.tolist() for array in self._homes(hashes))
        ):
            if self._swap(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = bucket, rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[slot] = int(self._buckets[slot]), fingerprint
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Delete members. Deleting a non-member may remove a member with the same fingerprint."""
        for fingerprint, primary, alternate in zip(
            *(array.tolist() for array in self._homes(hashes))
        ):
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("the item is not in the filter")
