"""Grouping regions by their hashtag profiles, with k-means on sparse rows.

MLlib would need each profile in one row and each mean as a dense vector as long as the vocabulary.
Here profiles stay one row per region and tag, and only their products with the means are kept.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import once, sum_if
from tagatlas.operators.joins import Measured, lookup, measure
from tagatlas.scratch import materialize, materialize_with

# Beyond these digits a sum depends on the order in which tasks finish, which must not break ties.
_DIGITS = 11
# A pass that saves less squared distance than this per region is not worth another.
_SETTLED = 0.002


class _Grouping(NamedTuple):
    """Regions with their ``cluster`` and, in ``products``, their dot product with each group's sum.

    ``squares`` holds the squared length of each group's sum.
    """

    regions: DataFrame
    sizes: list[int]
    squares: list[float]

    def tightness(self) -> float:
        """The number of regions less their summed squared distance to their group's mean."""
        parts = (
            square / size for square, size in zip(self.squares, self.sizes, strict=True)
        )
        return round(sum(parts), _DIGITS)

    def with_distances(self) -> DataFrame:
        """Add the squared ``distances`` from each region's profile to every group's mean."""

        def to_mean(product: Column, cluster: Column) -> Column:
            size = F.lit(self.sizes)[cluster]
            square = F.lit(self.squares)[cluster]
            return F.greatest(1 - 2 * product / size + square / size / size, F.lit(0.0))

        return self.regions.withColumn(
            "distances", once(F.transform("products", to_mean))
        )

    def with_best_moves(self) -> DataFrame:
        """Add each region's best other group as ``target``, and the ``gain`` of moving it alone.

        A region is ``misplaced`` if another group's mean is nearer than that of its own.
        """
        own = F.col("cluster")
        sizes = F.lit(self.sizes)
        distances = F.col("distances")

        def joining_cost(size: Column, cluster: Column) -> Column:
            return F.when(
                cluster != own, F.round(distances[cluster] * size / (size + 1), _DIGITS)
            )

        saving = F.round(
            F.try_divide(distances[own] * sizes[own], sizes[own] - 1), _DIGITS
        )
        cheapest = F.array_min("costs")
        return (
            self.with_distances()
            .withColumn("costs", F.transform(sizes, joining_cost))
            .withColumn("target", (F.array_position("costs", cheapest) - 1).cast("int"))
            .withColumn("gain", saving - cheapest)
            .withColumn("misplaced", F.array_min(distances) < distances[own])
        )


def _evaluate(profiles: DataFrame, assignment: Measured, groups: int) -> _Grouping:
    """One pass over the profiles, for a table of ``abbr`` and ``cluster``."""
    cluster = F.col("cluster")
    weight = F.col("weight")
    users = Window.partitionBy("tag")
    sums = {f"sum{i}": sum_if(cluster == i, weight).over(users) for i in range(groups)}
    products = F.array(*(F.sum(weight * F.col(name)) for name in sums))
    regions, totals = materialize_with(
        lookup(profiles, assignment, "abbr")
        .withColumns(sums)
        .groupBy("abbr", cluster)
        .agg(F.count("*").alias("tags"), products.alias("products")),
        **{f"size{i}": F.count_if(cluster == i) for i in range(groups)},
        **{
            f"square{i}": sum_if(cluster == i, F.col("products")[i])
            for i in range(groups)
        },
    )
    sizes, squares = (
        [totals[f"{name}{i}"] for i in range(groups)] for name in ("size", "square")
    )
    return _Grouping(regions, sizes, squares)


def _improve(
    current: _Grouping, evaluate: Callable[[DataFrame], _Grouping]
) -> _Grouping:
    """Move regions by Hartigan's rule, which unlike Lloyd's does not stall on sparse profiles.

    All that would gain move together. When that does not pay, only the better half does, down to
    the single best move, which always pays.
    """
    gain = F.col("gain")
    share = 1.0
    progress = math.inf
    while True:
        moves = current.with_best_moves()
        wanted, misplaced, cutoff, best = (
            moves.filter(gain > 0)
            .agg(
                F.count("*"),
                F.count_if("misplaced"),
                F.percentile_approx(gain, 1 - share),
                F.max(F.struct(gain, "abbr"))["abbr"],
            )
            .first()
        )
        if not wanted or (not misplaced and progress < _SETTLED * sum(current.sizes)):
            return current
        alone = wanted * share < 2
        moving = F.col("abbr") == best if alone else gain >= cutoff
        cluster = F.when(moving, F.col("target")).otherwise(F.col("cluster"))
        trial = evaluate(moves.withColumn("cluster", cluster))
        if alone or (all(trial.sizes) and trial.tightness() > current.tightness()):
            current, progress = trial, trial.tightness() - current.tightness()
        else:
            share /= 2


def cluster_profiles(profiles: DataFrame, groups: int = 6) -> DataFrame:
    """Split the regions of unit profiles into ``groups``, or one per distinct profile if fewer.

    A split by hash is improved until every region is nearest to its own group's mean and further
    moves hardly tighten the groups.
    """
    profiles = materialize(profiles)
    fingerprint = F.bit_xor(F.xxhash64("tag", F.round("weight", _DIGITS))).alias(
        "fingerprint"
    )
    regions = measure(profiles.groupBy("abbr").agg(fingerprint))
    founders = (
        regions.frame.select("fingerprint")
        .distinct()
        .orderBy("fingerprint")
        .take(groups)
    )

    def evaluate(assigned: DataFrame) -> _Grouping:
        assignment = regions.reshaped(assigned.select("abbr", "cluster"))
        return _evaluate(profiles, assignment, max(len(founders), 1))

    founded = [
        F.when(F.col("fingerprint") == row[0], i) for i, row in enumerate(founders)
    ]
    by_hash = F.pmod("fingerprint", F.lit(groups)).cast("int")
    start = evaluate(regions.frame.withColumn("cluster", F.coalesce(*founded, by_hash)))
    distance = F.sqrt(F.col("distances")[F.col("cluster")]).alias("distance")
    return (
        _improve(start, evaluate)
        .with_distances()
        .select("abbr", "tags", "cluster", distance)
    )
