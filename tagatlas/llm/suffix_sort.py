"""Merge-sort selected suffixes of a byte string, comparing them with polynomial hashes.

Precomputed prefix hashes give the hash of any substring in constant time. A binary search over
lengths finds the longest common prefix (LCP) of two suffixes, and the next byte orders them. Hashes
may collide, so the result is verified against the bytes and the sort is retried if it is wrong.
"""

import random
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tagatlas.llm.arrays import sizes_to_offsets

# The product of two residues modulo this prime fits in 63 bits.
PRIME = (1 << 31) - 1
_VERIFY_BATCH_BYTES = 1 << 22


@lru_cache(maxsize=4)
def _powers(base: int, prime: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.int64)
    for _ in range(doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers.astype(np.int32)


class _HashedSuffixes:
    """Hash-based comparator for suffixes given by start and length, indexed in input order."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ):
        self._starts = starts
        self._lengths = lengths
        self._prime = prime
        self._longest = int(lengths.max(initial=0))
        self._data = np.pad(data, (0, self._longest + 1))
        self._powers = _powers(base, prime, len(data).bit_length())
        terms = self._powers[: len(data)].astype(np.int64) * data % prime
        self._prefixes = sizes_to_offsets(terms) % prime

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes of each suffix pair, assuming no hash collisions."""
        a, b = self._starts[left], self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        prefix_a = self._prefixes[a]
        prefix_b = self._prefixes[b]
        # A substring's hash is scaled by the power at its start, so cross-multiply to compare.
        scale_a = self._powers[a]
        scale_b = self._powers[b]
        lcp = np.zeros(len(a), dtype=np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_diff = (self._prefixes[a + candidate] - prefix_a) * scale_b
            hash_diff -= (self._prefixes[b + candidate] - prefix_b) * scale_a
            np.copyto(lcp, candidate, where=hash_diff % self._prime == 0)
        return lcp

    def _next_bytes(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at ``offsets``, or -1 past the end of the suffix."""
        byte = self._data[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte, -1)

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a value with the sign of left minus right, and the LCP length, for each pair."""
        lcp = self._common_length(left, right)
        return self._next_bytes(left, lcp) - self._next_bytes(right, lcp), lcp

    def really_share(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check byte by byte that every pair shares a prefix of length ``lcp``."""
        windows = sliding_window_view(self._data, self._longest + 1)
        batch_size = max(1, _VERIFY_BATCH_BYTES // (self._longest + 1))
        for offset in range(0, len(left), batch_size):
            batch = slice(offset, offset + batch_size)
            mismatches = (
                windows[self._starts[left[batch]]]
                != windows[self._starts[right[batch]]]
            )
            mismatches[:, -1] = True
            if (mismatches.argmax(axis=1) < lcp[batch]).any():
                return False
        return True


def _merge_sort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a stable bottom-up merge sort.

    Each suffix's merged position is found by a binary search in the other run.
    """
    order = np.arange(len(groups))
    group_start = np.searchsorted(groups, groups)
    group_size = np.searchsorted(groups, groups, "right") - group_start
    position, width = order - group_start, 1
    while width < group_size.max(initial=0):
        other_run = (position - position % width) ^ width
        merging = np.flatnonzero(other_run < group_size)
        suffix_ids = order[merging]
        is_right = (position[merging] & width) > 0
        start = group_start[merging] + other_run[merging]
        low = start.copy()
        high = np.minimum(start + width, group_start[merging] + group_size[merging])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sign, _ = suffixes.compare(order[middle], suffix_ids[active])
            sorts_after = (sign < 0) | ((sign == 0) & is_right[active])
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        order[merging - width * is_right + low - start] = suffix_ids
        width *= 2
    return order


def build_suffix_and_lcp_arrays(
    data: np.ndarray,
    groups: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for each group of suffixes.

    Suffix i is ``data[starts[i]:][:lengths[i]]``, and ``groups`` must be ascending. For each
    adjacent pair in a sorted group, return the indices of the smaller and larger suffix and their
    LCP length. The sort is stable, and the result is exact for any ``prime``.
    """
    pair_starts = np.flatnonzero(groups[1:] == groups[:-1])
    rng = random.Random(0)
    while True:
        suffixes = _HashedSuffixes(
            data, starts, lengths, rng.randrange(2, prime), prime
        )
        order = _merge_sort(suffixes, groups)
        left = order[pair_starts]
        right = order[pair_starts + 1]
        sign, lcp = suffixes.compare(left, right)
        # Hash collisions can also make a merge write two suffixes to the same position.
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if (
            is_permutation
            and (sign <= 0).all()
            and suffixes.really_share(left, right, lcp)
        ):
            if (left < right)[sign == 0].all():
                return left, right, lcp
