"""Ranks and running totals that avoid shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import or_zero
from tagatlas.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, by: SortOrder, order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Spark pushes limits of up to 1000 below the shuffle, so even a very large group shuffles at
    most ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Rows are range-partitioned and summed within each partition. A group that spans partitions is
    offset by its total from the preceding ones. The ``by`` columns must not be null.
    """
    range_partitioned = df.repartitionByRange(*by, *order_by)
    # Range boundaries are sampled; materialize so that both reads below see the same partitions.
    materialized = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = ["_slice", *by]

    # This window processes one row per partition and group, regardless of the input size.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*partition_keys, F.sum("_sum").over(preceding_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.withColumn("_sum", F.sum(value).over(running_window))
        .join(F.broadcast(offsets), partition_keys, "left")
        .select(*df.columns, (F.col("_sum") + or_zero("_carried")).alias(output_col))
    )


def add_row_number(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``by`` is empty."""
    return running_total(df, by, order_by, F.lit(1), output_col)
