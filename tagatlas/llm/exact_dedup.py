"""Find exact duplicate texts by most-significant-digit radix partitioning, without hash digests.

A text's key is its length followed by its ASCII-lowercased bytes. Each pass splits every unresolved
bucket by the next digit of the key, until the bucket has one row or its texts are fully compared.
Digits get wider with each pass, so a one-megabyte text takes four passes.

Buckets are only counted, with map-side aggregation, so a huge duplicate group is never sent to a
single task. The first pass shuffles a few bytes per row and resolves most rows; only the rest are
materialized.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.text import ascii_lower, text_or_empty, unpack_record
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import materialize, release

_BUCKET_KEYS = ["bucket", "digit"]


class RadixConfig(NamedTuple):
    """The first digit's width in bytes, the growth factor per pass, and the maximum width."""

    first_width: int = 128
    growth: int = 32
    max_width: int = 1 << 20


def _extract_digit(offset: int, width: int) -> Column:
    # N characters span at least N bytes, so only this prefix needs to be lowercased.
    prefix = ascii_lower(F.substring(text_or_empty("record.text"), 1, offset + width))
    return F.substring(prefix.cast("binary"), offset + 1, width)


def _text_byte_length() -> Column:
    return F.octet_length(text_or_empty("record.text")).cast("long")


def _find_shared_buckets(rows: DataFrame, *extra_aggs: Column) -> Measured:
    """Find (bucket, digit) groups with multiple rows and assign each a child bucket id."""
    counts = rows.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("size"), *extra_aggs)
    shared = counts.filter(F.col("size") > 1)
    # The ids are non-deterministic, but are materialized before anything reads them.
    return measure(shared.withColumn("child", F.monotonically_increasing_id()))


def _assign_child_buckets(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.select("doc_id", "record", F.col("child").alias("bucket"), *extra_cols)


def _mark_unique_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "record",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )


def _mark_resolved_rows(rows: DataFrame) -> DataFrame:
    """Mark duplicates among rows left-joined to their bucket; unmatched rows are unique."""
    return rows.select(
        "record",
        F.coalesce("winner.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("winner.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def _radix_partition(documents: DataFrame, config: RadixConfig) -> DataFrame:
    rows = documents.select("doc_id", F.struct("*").alias("record"))
    rows = rows.withColumns(
        {"bucket": _text_byte_length(), "digit": _extract_digit(0, config.first_width)}
    )
    buckets = _find_shared_buckets(rows)
    resolved = [
        _mark_unique_rows(
            lookup_join(rows, buckets, _BUCKET_KEYS, "left_anti", uses="size")
        )
    ]
    unresolved = _assign_child_buckets(
        lookup_join(rows, buckets, _BUCKET_KEYS, uses="size")
    )
    unresolved = materialize(
        unresolved.withColumn("row", F.monotonically_increasing_id())
    )

    offset = width = config.first_width
    while True:
        width = min(width * config.growth, config.max_width)
        rows = unresolved.withColumn("digit", _extract_digit(offset, width))
        offset += width
        canonical = F.max(F.struct("doc_id", "row")).alias("winner")
        buckets = _find_shared_buckets(
            rows, canonical, (F.max(_text_byte_length()) > offset).alias("open")
        )
        joined = lookup_join(rows, buckets, _BUCKET_KEYS, "left", uses="size").drop(
            *_BUCKET_KEYS
        )
        if buckets.frame.filter("open").isEmpty():
            return reduce(DataFrame.union, [*resolved, _mark_resolved_rows(joined)])

        joined = materialize(joined)
        release(unresolved, buckets.frame)
        resolved.append(
            _mark_resolved_rows(joined.filter(~F.col("open").eqNullSafe(True)))
        )
        unresolved = _assign_child_buckets(joined.filter("open"), "row")


def mark_exact_duplicates(
    documents: DataFrame, config: RadixConfig = RadixConfig()
) -> DataFrame:
    """Add the duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag, to every row.

    Exactly one row per group is kept: one with the largest ``doc_id``, even if entire rows are
    duplicated. A null id ranks lowest. Null and empty texts are treated as equal.
    """
    return unpack_record(_radix_partition(documents, config))


def drop_exact_duplicates(
    documents: DataFrame, config: RadixConfig = RadixConfig()
) -> DataFrame:
    """Return one unchanged row per distinct text, as chosen by :func:`mark_exact_duplicates`."""
    return _radix_partition(documents, config).filter("kept").select("record.*")
