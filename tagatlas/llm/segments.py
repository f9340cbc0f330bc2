"""Find maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last`` and the sum of its scores."""

    first: int
    last: int
    score: float


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    These are defined recursively as the highest-scoring segment plus the maximal segments on
    either side of it.
    """
    # Each entry holds the first and last index, the prefix sums before and after the segment, and
    # the index of the nearest earlier entry with a lower starting prefix sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    prefix_sum = 0.0
    for index, score in enumerate(scores):
        first, start_sum, prefix_sum = index, prefix_sum, prefix_sum + score
        if score <= 0:
            continue
        predecessor = len(candidates) - 1
        while True:
            while predecessor >= 0 and candidates[predecessor][2] >= start_sum:
                predecessor = candidates[predecessor][4]
            if predecessor < 0 or candidates[predecessor][3] >= prefix_sum:
                break
            first, _, start_sum, _, next_predecessor = candidates[predecessor]
            del candidates[predecessor:]
            predecessor = next_predecessor
        candidates.append((first, index, start_sum, prefix_sum, predecessor))
    return [
        Segment(first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in candidates
    ]


class ExtremeValueLaw(NamedTuple):
    """Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    A sequence of length n is expected to contain ``rate * n * exp(-decay * s)`` segments that
    score above s.
    """

    rate: float = 1.0
    decay: float = 1.0

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given its sequence length."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores
        # In the far tail the p-value equals the expected count; use its log to avoid underflow.
        p_values = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
        return np.where(log_expected < -30, -log_expected, -np.log(p_values))

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> "ExtremeValueLaw":
        """Fit by maximum likelihood to each sequence's top segment score (0 if it has none)."""
        # Add a pseudo-observation with a score of 1 to keep the estimate finite.
        max_scores, lengths = np.append(max_scores, 1.0), np.append(
            lengths, lengths.max(initial=1)
        )
        n_nonzero = np.count_nonzero(max_scores)
        decays = np.geomspace(0.05, 5, 200)
        rates = np.array(
            [n_nonzero / (lengths @ np.exp(-decay * max_scores)) for decay in decays]
        )
        best_index = np.argmax(
            n_nonzero * np.log(rates * decays) - decays * max_scores.sum()
        )
        return cls(float(f"{rates[best_index]:.6g}"), float(decays[best_index]))
