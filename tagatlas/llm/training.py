"""Shared classifier utilities: size-bounded sampling and probability calibration."""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed overhead added to each row's size, so that a budget also bounds the row count.
_ROW_COST = 32
_LAYERS_PER_HALVING = 16


def bounded_sample(df: DataFrame, key: Column, size: Column, budget: int) -> DataFrame:
    """Return a deterministic sample with total ``size`` at most ``budget`` per boolean ``label``.

    Rows are hashed on ``key`` into at most 1,000 geometrically sized buckets. Each bucket is
    measured and included in full if it fits. A class within the budget is kept entirely.
    The added ``weight`` is the number of input rows that each sampled row represents.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 2) + 1
    bucket = F.floor(F.log2(key_hash) * _LAYERS_PER_HALVING)
    stats = df.groupBy("label", bucket).agg(
        F.count("*"), F.sum(size.cast("long") + _ROW_COST)
    )

    selected = defaultdict(list)
    budget_used = Counter()
    total_rows = Counter()
    sampled_rows = Counter()
    for label, bucket_id, count, cost in sorted(stats.collect()):
        total_rows[label] += count
        if budget_used[label] + cost <= budget:
            selected[label].append(bucket_id)
            budget_used[label] += cost
            sampled_rows[label] += count

    weights = [
        F.when(
            (F.col("label") == label) & bucket.isin(bucket_ids),
            total_rows[label] / sampled_rows[label],
        )
        for label, bucket_ids in selected.items()
    ]
    weighted = df.withColumn("weight", F.coalesce(*weights, F.lit(None).cast("double")))
    return weighted.filter(F.col("weight").isNotNull())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


class Calibration(NamedTuple):
    """Platt scaling: a logistic mapping from raw scores to probabilities (Platt, 1999)."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        examples: np.ndarray | int = 1,
    ) -> "Calibration":
        """Fit by damped Newton steps; label smoothing keeps the fit finite on separable classes.

        ``examples`` is the number of observations of each (score, label) pair.
        """
        if not len(scores):
            return cls()
        positives = (labels * examples).sum()
        negatives = (~labels * examples).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.column_stack([scores, np.ones(len(scores))])
        weights = weights / weights.sum()

        def log_loss(params: np.ndarray) -> float:
            log_odds = features @ params
            return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

        params = np.zeros(2)
        while True:
            probs = sigmoid(features @ params)
            hessian = features.T @ (features * (weights * probs * (1 - probs))[:, None])
            step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[
                0
            ]
            prev_loss = log_loss(params)
            while log_loss(params + step) > prev_loss:
                step /= 2
            params += step
            if prev_loss - log_loss(params) < 1e-12:
                # Round so that floating-point summation order does not affect the result.
                return cls(*params.round(6).tolist())
