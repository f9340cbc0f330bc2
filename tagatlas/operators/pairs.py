"""Pair generation within groups, for operators whose output is pairwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.session import shuffle_partitions

_TILE_SIZE = 64


def explode_pairs(groups: DataFrame, members_col: str) -> DataFrame:
    """Explode a sorted array of distinct members into one row per pair: ``first`` < ``second``.

    Callers should first filter out members that cannot appear in the result. Large groups are
    split into square tiles and repartitioned, which bounds the number of pairs generated per row
    and distributes each large group across tasks. ``groups`` is scanned twice.
    """
    passthrough_cols = [name for name in groups.columns if name != members_col]
    group_size = F.size(members_col)
    last_tile_index = ((group_size - 1) / _TILE_SIZE).cast("int")

    def slice_tile(index_col: str) -> Column:
        return F.slice(members_col, F.col(index_col) * _TILE_SIZE + 1, _TILE_SIZE)

    small_groups = groups.filter(group_size <= _TILE_SIZE).select(
        *passthrough_cols,
        F.col(members_col).alias("_firsts"),
        F.col(members_col).alias("_seconds")
    )
    tiled_groups = (
        groups.filter(group_size > _TILE_SIZE)
        .withColumn("_row", F.explode(F.sequence(F.lit(0), last_tile_index)))
        .withColumn("_column", F.explode(F.sequence("_row", last_tile_index)))
        .select(
            *passthrough_cols,
            slice_tile("_row").alias("_firsts"),
            slice_tile("_column").alias("_seconds")
        )
        .repartition(shuffle_partitions(groups.sparkSession), "_firsts", "_seconds")
    )
    return (
        small_groups.unionByName(tiled_groups)
        .withColumn("first", F.explode("_firsts"))
        .withColumn("second", F.explode("_seconds"))
        .filter(F.col("first") < F.col("second"))
        .select(*passthrough_cols, "first", "second")
    )
