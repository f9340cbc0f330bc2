"""Split texts into excerpts so that identical byte windows fall in excerpts with the same seed.

A window's seed is its fixed-length substring with the lowest hash, and its anchor is the seed's
start offset. This is the minimizer of Roberts et al. (2004): it depends only on the window's
content, and adjacent windows usually share it. An excerpt spans all consecutive windows with the
same anchor.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tagatlas.llm.arrays import is_run_start

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24


class Excerpts(NamedTuple):
    """Ordered excerpts; ``start``, ``anchor`` and ``end`` are offsets in the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    seed: np.ndarray
    # Whether the excerpt duplicates the previous one, which happens throughout periodic text.
    echoes: np.ndarray


@lru_cache(maxsize=4)
def _powers(base: int, doublings: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of ``base`` (from exponent 1) and its inverse (from 0), modulo 2^64."""
    powers, inverse_powers = (
        np.cumprod(np.full(1 << doublings, factor, dtype=np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    return powers, inverse_powers * np.uint64(base)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Anchoring(NamedTuple):
    """Minimizer parameters: the window and seed lengths in bytes, and the hash variant."""

    window: int
    seed: int
    variant: int = 0

    def excerpts(self, data: np.ndarray, offsets: np.ndarray) -> Excerpts:
        """Extract excerpts. Texts must be at least one window long and total under 16 MiB."""
        powers, inverse_powers = _powers(
            _HASH_BASE + 8 * self.variant, len(data).bit_length()
        )
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(powers[: len(data)] * data, out=sums[1:])
        seed_hashes = (sums[self.seed :] - sums[: -self.seed]) * inverse_powers[
            : len(sums) - self.seed
        ]

        # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        packed = seed_hashes & ~position_mask | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed, self.window - self.seed + 1)

        is_boundary = np.append(is_run_start(minimizers), True)
        stops = offsets[1:] - self.window + 1
        is_boundary[offsets[:-1]] = is_boundary[stops] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_text = bounds[:-1] < stops[text_idx]
        text_idx = text_idx[in_text]
        start = bounds[:-1][in_text]
        end = bounds[1:][in_text] + self.window - 1
        anchor = (minimizers[start] & position_mask).astype(np.int64)

        is_repeat = ~is_run_start(
            text_idx, end - start, (sums[end] - sums[start]) * inverse_powers[start]
        )
        for first, stop in (
            np.flatnonzero(np.diff(is_repeat, append=False)).reshape(-1, 2) + 1
        ):
            shifted = data[start[first] : end[stop - 1]]
            if not np.array_equal(data[start[first - 1] : end[stop - 2]], shifted):
                is_repeat[first:stop] = False
        return Excerpts(
            text_idx, start, anchor, end, seed_hashes[anchor].view(np.int64), is_repeat
        )
