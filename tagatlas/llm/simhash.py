"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints that differ in at most d bits match in at least 8 - d of their 8 bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs that reach
that minimum are verified by exact Hamming distance.

A single corpus-wide index would have only 2,048 posting lists, each with 1/256 of the corpus, so
the index is sharded. Two near-duplicates differ in at most d // 2 bytes in one of their halves, so
using each combination of a half's remaining bytes as a shard key misses no pairs. Identical
fingerprints are indexed once. Oversized shards are split on additional bytes, and are tiled only if
they are still too large.
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.arrays import split_by_budget, expand_ranges, assign_run_ids
from tagatlas.llm.text import (
    ROW_KEY_SCHEMA,
    ascii_lower,
    let,
    row_key,
    text_or_empty,
    split_words,
)
from tagatlas.llm.workers import map_groups, map_sub_batches
from tagatlas.operators.components import connected_components
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.scratch import materialize

_FINGERPRINT_BYTES = 8
_SHARD_KEYS = ["mask", "shard"]
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_SHINGLE_BATCH_SIZE = 1 << 18
_COUNT_BATCH_SIZE = 1 << 20


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    return let(split_words(ascii_lower(text)), hash_shingles)


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _majority_bits(rows: pa.RecordBatch) -> dict:
    hash_counts = pc.list_value_length(rows["hashes"]).to_numpy()
    bin_offsets = np.repeat(np.arange(len(rows)) * 256, hash_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(rows)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in _as_bytes(rows["hashes"].flatten().to_numpy()).T
    ]
    fingerprint = np.packbits(2 * np.hstack(bit_counts) > hash_counts[:, None]).view(
        np.int64
    )
    return {"row": rows["row"], "fingerprint": fingerprint}


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each ``row``'s ``fingerprint`` from the bits set in over half its shingle hashes."""
    hashes = _shingle_hashes(text_or_empty(), shingle_words)
    hashed = documents.select(row_key().alias("row"), hashes.alias("hashes"))
    schema = f"row {ROW_KEY_SCHEMA}, fingerprint long"
    return materialize(
        map_sub_batches(hashed, _majority_bits, schema, "hashes", _SHINGLE_BATCH_SIZE)
    )


def _build_masks(position_sets: Iterable[tuple[int, ...]]) -> Column:
    """Build an array column with one bitmask for each set of byte positions."""
    patterns = (
        bytes(255 * (i in positions) for i in range(_FINGERPRINT_BYTES))
        for positions in position_sets
    )
    masks = (int.from_bytes(pattern, "little", signed=True) for pattern in patterns)
    return F.array(*map(F.lit, masks)).cast("array<long>")


def _shard_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint one shard per ``mask``, so near-duplicates share at least one."""
    half = _FINGERPRINT_BYTES // 2
    n_key_bytes = half - max_distance // 2
    position_sets = [
        *combinations(range(half), n_key_bytes),
        *combinations(range(half, _FINGERPRINT_BYTES), n_key_bytes),
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(_build_masks(position_sets)).alias("mask")
    )
    return entries.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_oversized_shards(entries: DataFrame, block_rows: int) -> Measured:
    return measure(
        entries.groupBy(*_SHARD_KEYS).count().filter(F.col("count") > 2 * block_rows)
    )


def _split_shards(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split shards on every extension of their key to the byte count near-duplicates must share.

    Only ``max_distance`` bytes then vary within a shard, so its size no longer scales with the
    corpus.
    """
    extended_masks = _build_masks(
        combinations(range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance)
    )
    mask = F.col("mask")
    extended_mask = F.col("wider")
    return (
        entries.withColumn("wider", F.explode(extended_masks))
        .filter(extended_mask.bitwiseAND(mask) == mask)
        .withColumn(
            "shard",
            F.xxhash64(extended_mask, extended_mask.bitwiseAND(F.col("fingerprint"))),
        )
        .drop("wider")
    )


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition oversized shards into blocks and assign a ``tile`` to each pair of blocks."""
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    tile = F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
    return (
        lookup_join(
            entries,
            _find_oversized_shards(entries, block_rows),
            _SHARD_KEYS,
            "left",
            uses="count",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .filter((block != other_block) | (n_blocks == 1))
        .select(*entries.columns, tile.alias("tile"))
    )


def _build_index_entries(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Assign fingerprints to bounded-size groups so every near-duplicate pair shares a group."""
    entries = _shard_fingerprints(fingerprints, max_distance)
    oversized_shards = _find_oversized_shards(entries, block_rows)
    unsplit_entries = lookup_join(
        entries, oversized_shards, _SHARD_KEYS, "left_anti", uses="count"
    ).withColumn("tile", F.lit(0))
    if not oversized_shards.rows:
        return unsplit_entries
    split_entries = _split_shards(
        lookup_join(entries, oversized_shards, _SHARD_KEYS, "left_semi", uses="count"),
        max_distance,
    )
    return unsplit_entries.unionByName(_assign_tiles(split_entries, block_rows))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, pointing every entry at its root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _link_within_tiles(max_distance: int, entries: pa.RecordBatch) -> dict:
    """Return edges with the same connected components as each tile's near-duplicate pairs."""
    columns = (*_SHARD_KEYS, "tile", "fingerprint")
    mask, shard, tile, fingerprints = (entries[name].to_numpy() for name in columns)
    is_indexed = _as_bytes(mask) == 0
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance - (~is_indexed).sum(axis=1)

    # Build sorted posting lists, with one posting per entry and byte outside its shard mask.
    entry_ids, byte_positions = np.nonzero(is_indexed)
    terms = (
        assign_run_ids(mask, shard, tile)[entry_ids] * _FINGERPRINT_BYTES
        + byte_positions
    ) * 256
    terms += _as_bytes(fingerprints)[is_indexed]
    order = np.argsort(terms, kind="stable")
    postings = entry_ids[order]
    ranks = np.argsort(order)
    pair_counts = np.searchsorted(terms[order], terms, "right") - ranks - 1

    roots = np.arange(len(entries))
    for batch in split_by_budget(
        np.bincount(entry_ids, pair_counts).astype(np.int64), _COUNT_BATCH_SIZE
    ):
        posting_slice = slice(*np.searchsorted(entry_ids, [batch.start, batch.stop]))
        left_postings, right_postings = expand_ranges(
            ranks[posting_slice] + 1, pair_counts[posting_slice]
        )
        pairs = (
            entry_ids[posting_slice][left_postings] * len(entries)
            + postings[right_postings]
        )
        pairs, shared_bytes = np.unique(pairs, return_counts=True)
        left, right = np.divmod(
            pairs[shared_bytes >= min_shared_bytes[pairs // len(entries)]], len(entries)
        )
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        _union_roots(
            roots, left[distances <= max_distance], right[distances <= max_distance]
        )

    non_roots = np.flatnonzero(roots != np.arange(len(entries)))
    endpoints = fingerprints[non_roots], fingerprints[roots[non_roots]]
    return {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 2048
) -> DataFrame:
    """Assign a connected ``component`` to each distinct ``fingerprint`` with a near-duplicate.

    Each task indexes at most about ``2 * block_rows`` fingerprints together.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("shared bytes can reveal distances from 0 to 6 bits only")
    entries = _build_index_entries(fingerprints, max_distance, block_rows)
    find_edges = partial(_link_within_tiles, max_distance)
    edges = map_groups(entries, [*_SHARD_KEYS, "tile"], find_edges, "a long, b long")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _summarize_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> Measured:
    """Return the group's ``first`` row and size for each fingerprint in a multi-row group."""
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    with_components = distinct.join(
        find_fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    members = materialize(
        with_components.filter(
            F.col("component").isNotNull() | (F.col("n") > 1)
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min("first")["row"].alias("first"), F.sum("n").alias("group_size")
    )
    return measure(
        lookup_join(members.drop("first"), groups, "component").drop("component")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. Repeated shingles count each
    time, and a text with fewer than ``shingle_words`` words forms a single shingle. A group is a
    connected component of fingerprints linked within ``max_distance`` bits. Its id is its smallest
    ``doc_id``, or null if all its ids are null. Duplicate rows are preserved and counted. Null and
    blank texts get fingerprint 0, which is matched like any other.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = lookup_join(
        fingerprints,
        _summarize_duplicate_groups(fingerprints, max_distance),
        "fingerprint",
        "left",
        uses="n",
    )
    return grouped.select(
        "row.doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "row.doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`find_near_duplicate_groups`.

    The retained row's ``doc_id`` equals the group id.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = lookup_join(
        fingerprints,
        _summarize_duplicate_groups(fingerprints, max_distance),
        "fingerprint",
        uses="n",
    )
    duplicate_keys = grouped.groupBy(
        "row", (F.col("row") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = measure(
        duplicate_keys.filter(~F.col("stays") | (F.col("count") > 1))
    )

    rows = documents.select(row_key().alias("row"), F.struct("*").alias("record"))
    deduplicated = lookup_join(rows, duplicate_keys, "row", "left_anti", uses="count")
    tied_keys = duplicate_keys.reshaped(duplicate_keys.frame.filter("stays"))
    if not tied_keys.frame.isEmpty():
        tied_rows = lookup_join(rows, tied_keys, "row", "left_semi", uses="count")
        tiebreaker = [F.col("record").cast("string")]
        deduplicated = deduplicated.union(
            top_n_per_group(tied_rows, ["row"], tiebreaker, 1).drop("rank")
        )
    return deduplicated.select("record.*")
