"""Partitioning and file layout helpers for sinks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.session import settings_applied

# Spark's directory name placeholder for a null or empty partition value.
_NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
# Even a small write can span many partition files, which a single task would open sequentially.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


class BatchId(NamedTuple):
    """Identifier for a stream's micro-batch. Both fields are stable across replays."""

    stream: str
    number: int


def partition_label(value: Column) -> Column:
    """Encode a partition value as a path-safe label. Data files retain the original value."""
    # Spark's reserved label starts with underscores, so encode a leading underscore too.
    return F.regexp_replace(F.url_encode(value.cast("string")), "^_", "%5F")


def collect_partition_labels(value: Column) -> Column:
    """Aggregate the distinct partition labels, as escaped on disk, into a space-separated string."""
    escaped = F.regexp_replace(
        F.regexp_replace(partition_label(value), "%", "%25"), r"\*", "%2A"
    )
    return F.concat_ws(
        " ",
        F.collect_set(F.when(escaped != "", escaped).otherwise(_NULL_PARTITION_LABEL)),
    )


def write_files(
    df: DataFrame,
    location: str,
    format: str,
    partition_cols: Sequence[str],
    sort_by: Sequence[Column | str] = (),
    rebalance: bool = True,
) -> None:
    """Write ``df`` to a new directory, partitioned by ``partition_cols``.

    ``rebalance`` shuffles rows so that small partitions get one file and large ones are split
    across tasks. The shuffle is not worth its cost when there are very few partitions.
    """
    if partition_cols and rebalance:
        df = df.hint("rebalance", *partition_cols)
    if sort_by:
        df = df.sortWithinPartitions(*partition_cols, *sort_by)
    with settings_applied(
        df.sparkSession, _MAX_PARALLELISM_SETTINGS if partition_cols else {}
    ):
        df.write.format(format).partitionBy(*partition_cols).save(location)
