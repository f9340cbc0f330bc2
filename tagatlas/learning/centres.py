"""Clustering of post locations into collection centres. Distances are Euclidean, in degrees."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import is_finite, evaluate_once, or_zero
from tagatlas.operators.geography import post_points
from tagatlas.operators.joins import Measured, measure
from tagatlas.operators.subscriptions import region_index

Point = tuple[float, float]

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 8
# Round centres to about a millimetre to hide floating-point noise from the summation order.
_STEPS_PER_DEGREE = 2**27


def _squared_distances(centres: Sequence[Point]) -> Column:
    def squared_distance(lat: Column, lon: Column) -> Column:
        delta_lat = F.col("lat") - lat
        delta_lon = F.col("lon") - lon
        return delta_lat * delta_lat + delta_lon * delta_lon

    lats, lons = ([centre[axis] for centre in centres] for axis in (0, 1))
    return F.zip_with(F.lit(lats), F.lit(lons), squared_distance)


def _k_means(points: Measured, k: int, max_iter: int, seed: int) -> list[Point]:
    """Run k-means weighted by ``posts`` and return at most ``k`` distinct centres."""
    # Initialization samples per partition, so partitioning must depend only on the data.
    num_partitions = max(_MIN_TASKS, math.ceil(points.rows / _POINTS_PER_TASK))
    training_data = (
        points.frame.repartition(num_partitions, "lat", "lon")
        .sortWithinPartitions("lat", "lon")
        .withColumn("features", array_to_vector(F.array("lat", "lon")))
    )
    model = KMeans(k=k, weightCol="posts", maxIter=max_iter, seed=seed).fit(
        training_data
    )
    rounded = (
        (c * _STEPS_PER_DEGREE).round() / _STEPS_PER_DEGREE
        for c in model.clusterCenters()
    )
    return sorted({tuple(centre.tolist()) for centre in rounded})


def fit_centres(
    points: DataFrame, k: int, max_iter: int = 20, seed: int = 0
) -> DataFrame:
    """Fit ``k`` distinct centres (at most one per distinct point) and count the posts in each."""
    finite_points = points.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    weighted = measure(
        finite_points.groupBy("lat", "lon").agg(F.count("*").alias("posts"))
    )
    distinct_points = weighted.frame.select("lat", "lon")
    if weighted.rows <= k:
        centres = sorted(map(tuple, distinct_points.take(k)))
    elif k == 1:
        means = (
            F.sum(F.col(axis) * F.col("posts")) / F.sum("posts")
            for axis in ("lat", "lon")
        )
        centres = [tuple(weighted.frame.agg(*means).first())]
    else:
        centres = _k_means(weighted, k, max_iter, seed)
        # Initialization can yield fewer than k centres on small inputs; add the farthest points.
        while len(centres) < k:
            min_sq_dist = F.array_min(_squared_distances(centres))
            centres.append(
                tuple(distinct_points.orderBy(min_sq_dist.desc(), "lat", "lon").first())
            )

    nearest_centre = (F.array_position("distances", F.array_min("distances")) - 1).cast(
        "int"
    )
    posts_per_centre = (
        weighted.frame.withColumn(
            "distances", evaluate_once(_squared_distances(centres))
        )
        .groupBy(nearest_centre.alias("centre"))
        .agg(F.sum("posts").alias("posts"))
    )
    centres_array = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return (
        points.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(centres_array).alias("centre", "at"))
        .join(posts_per_centre, "centre", "left")
        .withColumns({"lat": F.col("at")[0], "lon": F.col("at")[1]})
        .select("centre", "lat", "lon", or_zero("posts"))
    )


def compute_activity_centres(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Cluster the distinct posts located in any region, with k set to the number of regions."""
    matched_posts = region_index(regions).join(posts.select("post_id", "lat", "lon"))
    return fit_centres(post_points(matched_posts), regions.count())
