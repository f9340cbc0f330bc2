"""Shared helpers for the text models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
# Evidence is summed in fixed point because integer sums, unlike double sums, are order-independent.
LOG_ODDS_SCALE = 1_000_000


def is_held_out() -> Column:
    """Return whether a post is held out from training for evaluation."""
    return F.col("post_id") % HOLDOUT_MODULUS == 0


def to_fixed_point(log_odds: Column) -> Column:
    """Convert log odds to a fixed-point integer scaled by ``LOG_ODDS_SCALE``."""
    return (log_odds * LOG_ODDS_SCALE).cast("long")


def weight_of_evidence(
    class_count: Column, total_count: Column, base_rate: Column, smoothing: float
) -> Column:
    """Return a word's contribution to the log odds of a class, in fixed point.

    The class accounts for ``class_count`` of the word's ``total_count`` occurrences. ``smoothing``
    adds pseudo-counts at the base rate so that rare words are not overweighted.
    """
    odds = F.try_divide(
        class_count + smoothing * base_rate,
        total_count - class_count + smoothing * (1 - base_rate),
    )
    return to_fixed_point(F.log(odds) - F.log(F.try_divide(base_rate, 1 - base_rate)))


def surprise(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio, or null unless ``observed`` exceeds ``expected``.

    A value above 10 occurs by chance about once in a thousand.
    """
    return F.when(
        observed > expected,
        2 * (observed * F.log(observed / expected) - observed + expected),
    )
