"""Deduplicate lines across documents, incrementally and reversibly.

A line's key is the SHA-256 of the trimmed, ASCII-lowercased line. The index keeps an exact count of
the documents that reference each key. Keys that reach the threshold are also stored in sharded
cuckoo filters, at a few bytes per key. These prefilter a batch's lines so that only likely
boilerplate is looked up in the exact table. As documents are inserted and deleted, the exact counts
determine when a key is added to or removed from its filter, which makes filter deletions safe.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory
from tagatlas.llm.arrays import is_run_start
from tagatlas.llm.cuckoo import CuckooFilter, FilterFullError
from tagatlas.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    let,
    split_lines,
    row_key,
    text_or_empty,
    unpack_record,
)
from tagatlas.llm.workers import map_batches
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import materialize, materialize_with_metrics, release

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, documents long, owner long",
    "filters": "shard long, slots binary",
}
_RULES_FILE = "rules.json"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for treating a line as boilerplate, and the number of filter shards."""

    min_chars: int = 40
    min_documents: int = 5
    # Also caps the parallelism of filter operations, so use a few times the cluster's core count.
    shards: int = 4096


def _keys(rules: LineRules) -> Column:
    """Compute the key of each line of ``text``, or null if the line is too short."""

    def hash_line(stripped: Column) -> Column:
        digest = F.unhex(F.sha2(ascii_lower(stripped), 256))
        return F.when(F.length(stripped) >= rules.min_chars, digest)

    def strip(line: Column) -> Column:
        return F.btrim(line, F.lit(WHITE_SPACE))

    return F.transform(F.transform(split_lines(text_or_empty()), strip), hash_line)


def _extract_line_keys(documents: DataFrame, rules: LineRules) -> DataFrame:
    """Return the ``row``, ``line`` number and ``key`` of every line that is long enough."""
    keys = F.posexplode_outer(_keys(rules)).alias("line", "key")
    return (
        documents.select(row_key().alias("row"), "text")
        .select("row", keys)
        .dropna(subset="key")
    )


def _remove_lines(documents: DataFrame, lines_to_drop: Measured) -> DataFrame:
    """Add line counts and ``kept_text``, each ``row``'s text without its ``dropped`` lines."""
    dropped = F.coalesce("dropped", F.array())

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.concat_ws("\n", F.transform(kept_indices, lambda i: lines[i]))

    rows = documents.select(row_key().alias("row"), F.struct("*").alias("record"))
    all_lines = split_lines(text_or_empty("record.text"))
    cleaned = lookup_join(
        rows, lines_to_drop, "row", "left", key_part=documents.select("doc_id")
    ).select(
        "record",
        F.size(all_lines).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
        let(all_lines, join_kept_lines).alias("kept_text"),
    )
    return unpack_record(cleaned)


def _build_count_updates(counts: DataFrame, is_valid: Column) -> DataFrame:
    """Keep counts that are still valid, zero the rest, and record the old count as ``before``."""
    return counts.select(
        "key",
        F.when(is_valid, F.col("documents")).otherwise(0).alias("documents"),
        F.when(is_valid, F.col("owner")).alias("owner"),
        F.col("documents").alias("before"),
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, CuckooFilter | None, Iterator[pa.RecordBatch]]]:
    """Yield the id, filter (or None) and key batches of each shard in a partition."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [
                *np.flatnonzero(is_run_start(batch["shard"].to_numpy())).tolist(),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))

    for shard, shard_batches in groupby(
        split_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        first_batch = next(shard_batches)
        if slots := first_batch["slots"][0].as_py():
            yield shard, CuckooFilter(slots), chain([first_batch[1:]], shard_batches)
        else:
            yield shard, None, chain([first_batch], shard_batches)


def _probe_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for _, shard_filter, key_batches in _iter_shards(batches):
        for batch in key_batches if shard_filter else ():
            yield {
                "key": batch["key"].filter(
                    shard_filter.might_hold(batch["hash"].to_numpy())
                )
            }


def _update_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each shard's filter after applying key inserts and deletes, or null on overflow."""
    for shard, shard_filter, key_batches in _iter_shards(batches):
        changes = pa.concat_batches(
            [batch.select(["hash", "enters"]) for batch in key_batches]
        )
        hashes, is_insert = (
            column.to_numpy(zero_copy_only=False) for column in changes.columns
        )
        try:
            if shard_filter:
                shard_filter.remove(hashes[~is_insert])
                shard_filter.add(hashes[is_insert])
            slots = bytes(shard_filter or CuckooFilter.of(hashes))
        except FilterFullError:
            slots = None
        yield {"shard": [shard], "slots": [slots]}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Every update returns a new index.

    A document consists of all rows with the same ``doc_id``, so duplicate rows count once and
    inserts are idempotent. Rows with a null id form a single document, which ranks lowest.
    """

    rules: LineRules
    # Distinct (key, doc_id) pairs, which allow deleting a document without its text.
    references: DataFrame
    # Per key, the number of ``documents`` and their largest id, the ``owner`` that keeps the line.
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules = LineRules()) -> "LineIndex":
        """Create an empty index."""
        # limit(0) tells the optimiser that the tables are empty, so it can eliminate joins.
        return cls(
            rules,
            *(
                spark.createDataFrame([], ddl).limit(0)
                for ddl in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        directory = StorageDirectory(spark, path)
        tables = (
            spark.read.schema(ddl).parquet(directory / name)
            for name, ddl in _TABLE_SCHEMAS.items()
        )
        return cls(LineRules(**json.loads(directory.read_text(_RULES_FILE))), *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        directory = StorageDirectory(self.counts.sparkSession, path)
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(directory / name)
        directory.create(_RULES_FILE, json.dumps(asdict(self.rules)).encode())

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Return a new index with ``documents`` added, without rereading already indexed text."""
        return self._with_lines(_extract_line_keys(documents, self.rules))

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Return a new index as if these ``doc_id``s were never inserted, ignoring unknown ids."""
        doc_key = F.struct(F.col("doc_id").cast("long").alias("id")).alias("document")
        to_delete = documents.select(doc_key, F.lit(True).alias("leaves")).distinct()
        references = self.references.select("*", doc_key)
        marked = materialize(
            lookup_join(references, to_delete, "document", "left").drop("document")
        )
        remaining = marked.filter(F.col("leaves").isNull()).select("key", "doc_id")
        affected = measure(marked.filter("leaves").select("key", "leaves").distinct())
        # A deleted reference may be the key's owner, so recount from the remaining references.
        base_counts = _build_count_updates(
            lookup_join(self.counts, affected, "key", "left"), F.col("leaves").isNull()
        )
        return self._recounted(
            remaining, base_counts, lookup_join(remaining, affected, "key", "left_semi")
        )

    def boilerplate(self) -> DataFrame:
        """Return the rows of ``counts`` that reach the ``min_documents`` threshold."""
        return self.counts.filter(F.col("documents") >= self.rules.min_documents)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (boilerplate removed) to every row.

        A key's owner keeps all its lines with that key; they are dropped from every other document,
        indexed or not. A null or empty text counts as one empty line. The input is never modified,
        so cleaning it again after a deletion restores lines that are no longer boilerplate.
        """
        lines = materialize(_extract_line_keys(documents, self.rules))
        lines_to_drop = self._drops(lines)
        release(lines)
        return _remove_lines(documents, lines_to_drop)

    def ingest(self, documents: DataFrame) -> tuple["LineIndex", DataFrame]:
        """:meth:`insert` a batch and :meth:`clean` it with the new index, hashing lines once."""
        lines = materialize(_extract_line_keys(documents, self.rules))
        index = self._with_lines(lines)
        lines_to_drop = index._drops(lines)
        release(lines)
        return index, _remove_lines(documents, lines_to_drop)

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        new_refs = materialize(
            lines.select("key", "row.doc_id").subtract(self.references)
        )
        base_counts = _build_count_updates(self.counts, F.lit(True))
        return self._recounted(self.references.union(new_refs), base_counts, new_refs)

    def _drops(self, lines: DataFrame) -> Measured:
        """Collect the line numbers to remove from each affected ``row`` as ``dropped``."""
        candidates = map_batches(
            self._routed(lines.select("key").distinct()), _probe_filters, "key binary"
        )
        matched = lookup_join(lines, self.boilerplate().join(candidates, "key"), "key")
        duplicates = matched.filter(~F.col("row.doc_id").eqNullSafe(F.col("owner")))
        return measure(
            duplicates.groupBy("row").agg(F.collect_set("line").alias("dropped"))
        )

    def _routed(self, keys: DataFrame) -> DataFrame:
        """Partition keys and filters by shard, sorting each shard's filter before its keys."""
        # Salt the shard hash so that it is independent of the hash used within the filter.
        shard = F.pmod(F.xxhash64(F.lit("shard"), "key"), self.rules.shards)
        rows = keys.withColumns({"shard": shard, "hash": F.xxhash64("key")})
        rows = rows.unionByName(self.filters, allowMissingColumns=True)
        return rows.repartition("shard").sortWithinPartitions(
            "shard", F.col("slots").isNull()
        )

    def _recounted(
        self, references: DataFrame, base_counts: DataFrame, uncounted_refs: DataFrame
    ) -> "LineIndex":
        """Return a new index with ``uncounted_refs`` added to ``base_counts`` and filters updated."""
        totals = materialize(
            base_counts.union(
                uncounted_refs.select("key", F.lit(1), "doc_id", F.lit(0))
            )
            .groupBy("key")
            .agg(
                F.sum("documents").alias("documents"),
                F.max("owner").alias("owner"),
                F.sum("before").alias("before"),
            )
        )
        was_boilerplate, is_boilerplate = (
            F.col(name) >= self.rules.min_documents for name in ("before", "documents")
        )
        changes = totals.filter(was_boilerplate != is_boilerplate).select(
            "key", is_boilerplate.alias("enters")
        )
        filters, metrics = materialize_with_metrics(
            map_batches(
                self._routed(changes), _update_filters, _TABLE_SCHEMAS["filters"]
            ),
            full=F.count_if(F.col("slots").isNull()),
        )
        counts = totals.filter(F.col("documents") > 0).drop("before")
        index = LineIndex(self.rules, references, counts, filters)
        return index._with_new_filters() if metrics["full"] else index

    def _with_new_filters(self) -> "LineIndex":
        """Rebuild the filters from the exact counts. Shards fill evenly, so all are resized."""
        keys = self.boilerplate().select("key", F.lit(True).alias("enters"))
        sharded = replace(self, filters=self.filters.limit(0))._routed(keys)
        return replace(
            self,
            filters=materialize(
                map_batches(sharded, _update_filters, _TABLE_SCHEMAS["filters"])
            ),
        )


def drop_repeated_lines(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Index the documents and :meth:`LineIndex.clean` them in a single call."""
    _, cleaned = LineIndex.empty(documents.sparkSession, rules).ingest(documents)
    return cleaned
