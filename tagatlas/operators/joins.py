"""Joins between a large, possibly skewed fact table and a lookup table.

The lookup table is broadcast only after its size has been measured. Above the threshold it is
shuffled, and the fact table's hot keys are salted so that no task receives all rows of a hot key.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tagatlas.scratch import materialize_with_metrics
from tagatlas.session import shuffle_partitions

# Session config keys and their defaults: the broadcast size threshold, and the maximum number of
# rows per key that a single task should process.
BROADCAST_BYTES = ("spark.tagatlas.broadcastBytes", 32 << 20)
HOT_KEY_ROWS = ("spark.tagatlas.hotKeyRows", 1_000_000)

# Any key outside the top 200 has under 0.5% of the rows; adaptive execution handles that skew.
_MAX_SALTED_KEYS = 200
# Streaming keys cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


class Measured(NamedTuple):
    """A DataFrame with its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    def reshaped(self, frame: DataFrame) -> "Measured":
        """Reuse these statistics for a derived DataFrame, which must be no larger than this one."""
        return Measured(frame, self.rows, self.size)

    def renamed(self, **new_names: str) -> "Measured":
        """Return a copy with columns renamed according to ``old_name="new_name"`` arguments."""
        columns = [new_names.get(name, name) for name in self.frame.columns]
        return self.reshaped(self.frame.toDF(*columns))


def _get_int_conf(frame: DataFrame, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(frame.sparkSession.conf.get(key, str(default)))


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``frame`` in bytes."""
    field_sizes = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in frame.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    field_sizes += [
        8 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
        for field in frame.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return sum(field_sizes, F.lit(8 + 8 * len(frame.columns)).cast("long"))


def measure(frame: DataFrame) -> Measured:
    """Materialize a DataFrame, collecting its row count and size during the write."""
    materialized, metrics = materialize_with_metrics(
        frame, rows=F.count("*"), size=F.sum(estimate_row_bytes(frame))
    )
    return Measured(materialized, metrics["rows"], metrics["size"] or 0)


def can_broadcast(table: Measured) -> bool:
    """Return whether the table's size is within the broadcast threshold."""
    return table.size <= _get_int_conf(table.frame, BROADCAST_BYTES)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    uses: str | None = None,
    key_part: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup``; ``how`` is inner, left, left_semi or left_anti.

    Two options let a shuffle join avoid scanning ``facts`` for hot keys. ``uses`` names a column of
    ``lookup`` with the fact row count per key, and requires every frequent key to be in ``lookup``.
    ``key_part`` is a DataFrame that holds part of each fact's join key and is cheaper to scan, such
    as the ids of long texts: if none of its values is hot, no full key can be.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(lookup, Measured):
        lookup = measure(lookup)
    if lookup.size <= _get_int_conf(facts, BROADCAST_BYTES):
        return facts.join(F.broadcast(lookup.frame), join_keys, how)
    if key_part is not None and not _has_hot_key(key_part):
        return facts.join(lookup.frame.hint("merge"), join_keys, how)
    return salted_join(facts, lookup.frame, join_keys, how, uses)


def _has_hot_key(key_values: DataFrame) -> bool:
    key_counts = key_values.groupBy(F.xxhash64(*key_values.columns)).count()
    return not key_counts.filter(
        F.col("count") > _get_int_conf(key_values, HOT_KEY_ROWS)
    ).isEmpty()


def _salts_per_key(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], uses: str | None
) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if no key needs salting."""
    if facts.isStreaming:
        return F.lit(_STREAM_SALT_BUCKETS)
    rows_per_task = _get_int_conf(facts, HOT_KEY_ROWS)
    num_partitions = shuffle_partitions(facts.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType) for name in join_keys)
    )
    key_counts = (
        lookup.select(key_hash, uses) if uses else facts.groupBy(key_hash).count()
    )
    hot_keys = key_counts.toDF("key", "count").filter(F.col("count") > rows_per_task)
    bucket_counts = [
        F.when(
            key_hash == hot_key_hash,
            min(num_partitions, math.ceil(row_count / rows_per_task)),
        )
        for hot_key_hash, row_count in hot_keys.orderBy(F.desc("count")).take(
            _MAX_SALTED_KEYS
        )
    ]
    return F.coalesce(*bucket_counts, F.lit(1)) if bucket_counts else None


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    uses: str | None = None,
) -> DataFrame:
    """Shuffle join, salting the hot keys of ``facts`` and replicating their ``lookup`` rows."""
    num_buckets = _salts_per_key(facts, lookup, join_keys, uses)
    if num_buckets is None:
        return facts.join(lookup.hint("merge"), list(join_keys), how)
    # The partition id separates duplicate rows and, unlike rand(), is stable across retries.
    # Rows are cast to strings because maps and variants cannot be hashed directly.
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct("*").cast("string"))
    salt = F.when(num_buckets > 1, F.pmod(row_hash, num_buckets)).otherwise(0)
    salted_facts = facts.select("*", salt.cast("int").alias("_salt"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
