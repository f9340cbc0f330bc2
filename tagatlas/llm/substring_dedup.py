"""Remove every substring of a minimum length that occurs more than once in a corpus.

Identical windows have identical anchors (see :mod:`tagatlas.llm.anchors`), so the corpus-wide
suffix array can be partitioned into small independent ones, one per seed. Seeds are counted first
so that only excerpts with a repeated seed are shuffled. Each task sorts a seed's excerpts by the
bytes before the anchor to find where maximal repeats can start, then sorts the suffixes starting
there. Adjacent suffixes with a long enough longest common prefix (LCP) are the repeats.

Hot seeds are salted across multiple tasks to handle skew. Each task finds the repeats within its
bucket and emits one representative of each distinct window. The representatives are compared in a
further pass that uses the whole window as the seed. This bounds group sizes without missing any
repeats, and every match is verified against the actual bytes.

Word-level repeats are found by running the same search over fixed-width word hashes.
"""

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.anchors import Anchoring
from tagatlas.llm.arrays import (
    split_by_budget,
    expand_ranges,
    flatten_binary_array,
    build_list_array,
    merge_intervals,
    assign_run_ids,
)
from tagatlas.llm.suffix_sort import build_suffix_and_lcp_arrays
from tagatlas.llm.text import (
    ROW_KEY_SCHEMA,
    let,
    row_key,
    text_or_empty,
    unpack_record,
    split_words,
)
from tagatlas.llm.workers import map_groups, map_sub_batches, with_computed_columns
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffles_released,
)

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# A chunk holds ``bytes`` from document ``row``, starting at offset ``origin``.
_CHUNK_KEYS = ["row", "origin"]
_CHUNK_FIELDS = f"row {ROW_KEY_SCHEMA}, origin long"
# Long texts are split into overlapping chunks of this many windows, which also caps their anchors.
_WINDOWS_PER_CHUNK = 1 << 17
_SUFFIX_BATCH_SIZE = 1 << 18
_WORD_HASH_BYTES = 6


def _hash_words(text: Column) -> Column:
    """Encode a text as concatenated word hashes of ``_WORD_HASH_BYTES`` bytes each."""

    def hash_to_hex(word: Column) -> Column:
        return F.lpad(F.hex(F.xxhash64(word)), 2 * _WORD_HASH_BYTES, "0")

    return F.unhex(F.array_join(F.transform(split_words(text), hash_to_hex), ""))


def _pieces(documents: DataFrame, encoded: Column, window: int) -> DataFrame:
    """Split the ``encoded`` texts into bounded-size chunks, with each window in exactly one."""

    def split_into_chunks(text_bytes: Column) -> Column:
        def build_chunk(origin: Column) -> Column:
            content = F.substring(
                text_bytes, origin + 1, _WINDOWS_PER_CHUNK + window - 1
            )
            return F.struct(origin.cast("long").alias("origin"), content.alias("bytes"))

        last_start = F.length(text_bytes) - window
        origins = F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_CHUNK))
        return F.when(last_start >= 0, F.transform(origins, build_chunk))

    keyed = documents.select(row_key().alias("row"), "text")
    return keyed.select("row", F.inline(let(encoded, split_into_chunks)))


def _build_span_lists(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: int
) -> pa.Array:
    """Build a list array of length ``rows`` containing each row's merged, sorted spans."""
    row_ids, starts, ends = merge_intervals(row_ids, starts, ends)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_list_array(row_ids, spans, rows)


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _extract_seeds(anchoring: Anchoring, pieces: pa.RecordBatch) -> dict:
    """Extract each chunk's seeds. Periodic runs match themselves, so emit their spans directly."""
    data, offsets = flatten_binary_array(pieces["bytes"])
    chunk_ids, start, _, end, seed, is_periodic = anchoring.excerpts(data, offsets)
    periodic_ids = np.flatnonzero(is_periodic)
    shift = (pieces["origin"].to_numpy() - offsets[:-1])[chunk_ids[periodic_ids]]
    return {
        "row": pieces["row"],
        "origin": pieces["origin"],
        "seeds": build_list_array(
            chunk_ids[~is_periodic], seed[~is_periodic], len(pieces)
        ),
        "spans": _build_span_lists(
            chunk_ids[periodic_ids],
            start[periodic_ids - 1] + shift,
            end[periodic_ids] + shift,
            len(pieces),
        ),
    }


def _extract_excerpts(anchoring: Anchoring, pieces: pa.RecordBatch) -> dict:
    """Extract the excerpts requested in the ``orders`` column, each as a separate chunk."""
    data, offsets = flatten_binary_array(pieces["bytes"])
    excerpts = anchoring.excerpts(data, offsets)
    non_periodic_ids = np.flatnonzero(~excerpts.echoes)
    chunk_ids = np.repeat(
        np.arange(len(pieces)), pc.list_value_length(pieces["orders"]).to_numpy()
    )
    extra_buckets, seed_positions = np.divmod(
        pieces["orders"].flatten().to_numpy(), _WINDOWS_PER_CHUNK
    )
    requested_ids = non_periodic_ids[
        np.searchsorted(excerpts.text[non_periodic_ids], chunk_ids) + seed_positions
    ]
    start = excerpts.start[requested_ids]
    return {
        "row": pieces["row"].take(chunk_ids),
        "origin": pieces["origin"].to_numpy()[chunk_ids] + start - offsets[chunk_ids],
        "bytes": _slice_bytes(data, start, excerpts.end[requested_ids]),
        "anchor": excerpts.anchor[requested_ids] - start,
        "seed": excerpts.seed[requested_ids],
        "shares": extra_buckets + 1,
    }


class _Repeats(NamedTuple):
    """Spans of excerpts that also occur elsewhere, as offsets from the start of the excerpt."""

    excerpt: np.ndarray
    start: np.ndarray
    end: np.ndarray
    # True if the other occurrence sorts first. Among identical windows, at least one is never
    # flagged.
    second: np.ndarray


def _find_repeats_by_suffix_sort(
    excerpts: pa.Array, groups: np.ndarray, prefix_lengths: np.ndarray, window: int
) -> _Repeats:
    """Find repeats within each group of excerpts. ``prefix_lengths`` bytes precede each anchor."""
    data, offsets = flatten_binary_array(excerpts)
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = offsets[1:] - anchors

    # A maximal repeat starts where two excerpts diverge when scanned backwards from the anchor.
    left, right, lcp = build_suffix_and_lcp_arrays(
        data[::-1], groups, len(data) - anchors, prefix_lengths
    )
    branch_points = np.unique(groups[left] * window + lcp)
    max_lcp = np.full(len(groups), -1)
    np.maximum.at(max_lcp, np.concatenate([left, right]), np.tile(lcp, 2))
    first_branch = np.searchsorted(
        branch_points, groups * window + np.maximum(window - suffix_lengths, 0)
    )
    branch_counts = np.maximum(
        np.searchsorted(branch_points, groups * window + max_lcp, "right")
        - first_branch,
        0,
    )

    repeats = [np.zeros((len(_Repeats._fields), 0), dtype=np.int64)]
    for batch in split_by_budget(
        np.bincount(groups, branch_counts).astype(np.int64), _SUFFIX_BATCH_SIZE
    ):
        low, high = np.searchsorted(groups, [batch.start, batch.stop])
        excerpt_ids, branch_ids = expand_ranges(
            first_branch[low:high], branch_counts[low:high]
        )
        order = np.argsort(branch_ids, kind="stable")
        excerpt_ids = excerpt_ids[order] + low
        branch_ids = branch_ids[order]
        lookback = branch_points[branch_ids] % window
        text = data[offsets[low] : offsets[high]]
        starts = anchors[excerpt_ids] - lookback - offsets[low]
        *pairs, lcp = build_suffix_and_lcp_arrays(
            text, branch_ids, starts, lookback + suffix_lengths[excerpt_ids]
        )
        is_match = lcp >= window
        for second, suffix in enumerate(side[is_match] for side in pairs):
            start = prefix_lengths[excerpt_ids[suffix]] - lookback[suffix]
            repeats.append(
                [
                    excerpt_ids[suffix],
                    start,
                    start + lcp[is_match],
                    np.full(len(start), second),
                ]
            )
    excerpt, start, end, second = np.hstack(repeats)
    return _Repeats(excerpt, start, end, second.astype(bool))


def _find_representative_spans(
    excerpts: np.ndarray, sizes: np.ndarray, repeats: _Repeats, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (excerpt, start, end) for spans of ``excerpts`` with no window flagged ``second``."""
    is_redundant = repeats.second & np.isin(repeats.excerpt, excerpts)
    # Add empty sentinel intervals at both ends of each excerpt so all unflagged windows form gaps.
    sentinels = [np.zeros_like(excerpts), sizes[excerpts] - window + 1]
    excerpt_ids, start, stop = merge_intervals(
        np.concatenate([repeats.excerpt[is_redundant], excerpts, excerpts]),
        np.concatenate([repeats.start[is_redundant], *sentinels]),
        np.concatenate([repeats.end[is_redundant] - window + 1, *sentinels]),
    )
    gaps = np.flatnonzero(excerpt_ids[1:] == excerpt_ids[:-1])
    return excerpt_ids[gaps], stop[gaps], start[gaps + 1] + window - 1


def _match_excerpts(window: int, excerpts: pa.RecordBatch) -> dict:
    """Return repeated spans (``origin`` to ``end``) and representative ``bytes`` for hot seeds."""
    origin, prefix_lengths, seed, salt, n_buckets = (
        excerpts[name].to_numpy().astype(np.int64)
        for name in ("origin", "anchor", "seed", "share", "shares")
    )
    data, offsets = flatten_binary_array(excerpts["bytes"])
    sizes = np.diff(offsets)
    groups = assign_run_ids(seed, salt)

    # Identical excerpts have identical suffixes, so deduplicate them before sorting.
    content_ids = excerpts["bytes"].dictionary_encode().indices.to_numpy()
    unique = np.unique_all(groups * len(excerpts) + content_ids)
    duplicates = np.flatnonzero(unique.counts[unique.inverse_indices] > 1)
    distinct = unique.indices
    candidates = distinct[np.bincount(groups[distinct])[groups[distinct]] > 1]
    repeats = _find_repeats_by_suffix_sort(
        excerpts["bytes"].take(candidates),
        groups[candidates],
        prefix_lengths[candidates],
        window,
    )
    repeats = repeats._replace(excerpt=candidates[repeats.excerpt])

    repeated_spans = merge_intervals(
        np.concatenate([repeats.excerpt, duplicates]),
        np.concatenate([repeats.start, np.zeros_like(duplicates)]),
        np.concatenate([repeats.end, sizes[duplicates]]),
    )
    representative_ids, span_starts, span_ends = _find_representative_spans(
        distinct[n_buckets[distinct] > 1], sizes, repeats, window
    )
    representatives = _slice_bytes(
        data,
        offsets[representative_ids] + span_starts,
        offsets[representative_ids] + span_ends,
    )
    excerpt_ids, start, end = map(
        np.concatenate,
        zip(repeated_spans, (representative_ids, span_starts, span_ends)),
    )
    return {
        "row": excerpts["row"].take(excerpt_ids),
        "origin": origin[excerpt_ids] + start,
        "end": origin[excerpt_ids] + end,
        "bytes": [None] * len(repeated_spans[0]) + representatives,
    }


def _build_excerpt_requests(seeds: DataFrame, group_rows: int) -> Measured:
    """List each chunk's repeated seed positions, each packed with its number of salt buckets."""
    anchors = seeds.select(*_CHUNK_KEYS, F.posexplode("seeds").alias("number", "seed"))
    repeated_seeds = measure(anchors.groupBy("seed").count().filter(F.col("count") > 1))
    packed_request = F.floor(
        (F.col("count") - 1) / group_rows
    ) * _WINDOWS_PER_CHUNK + F.col("number")
    matched_anchors = lookup_join(anchors, repeated_seeds, "seed", uses="count")
    requests = measure(
        matched_anchors.groupBy(*_CHUNK_KEYS).agg(
            F.collect_set(packed_request).alias("orders")
        )
    )
    release(repeated_seeds.frame)
    return requests


def _find_excerpt_matches(
    requested_chunks: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Find the repeats and representatives among the excerpts requested in ``orders``."""
    schema = f"{_CHUNK_FIELDS}, bytes binary, anchor int, seed long, shares int"
    extract_excerpts = partial(_extract_excerpts, anchoring)
    excerpts = map_sub_batches(
        requested_chunks, extract_excerpts, schema, "bytes", _WINDOWS_PER_CHUNK
    )
    # The partition id spreads out duplicate rows and, unlike rand(), is stable across retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *_CHUNK_KEYS), F.col("shares"))
    return map_groups(
        excerpts.withColumn("share", salt),
        ["seed", "share"],
        partial(_match_excerpts, anchoring.window),
        f"{_CHUNK_FIELDS}, end long, bytes binary",
    )


def _merge_spans(unit: int, rows: pa.RecordBatch) -> dict:
    row_ids = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["found"]).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in rows["found"].flatten().flatten())
    # A repeat may start or end mid-unit, so round inwards to exclude partial units.
    return {
        "spans": _build_span_lists(
            row_ids, (starts + unit - 1) // unit, ends // unit, len(rows)
        )
    }


def _find_repeated_spans(
    documents: DataFrame, encoded: Column, unit: int, min_units: int, group_rows: int
) -> Measured:
    """Find the maximal repeated ``spans`` of each ``row`` with any, in units of ``unit`` bytes."""
    window = unit * min_units
    chunks = _pieces(documents, encoded, window)
    span_dfs = []
    intermediates = []
    for iteration in count():
        anchoring = Anchoring(
            window, window if iteration else max(1, window // 4), iteration
        )
        schema = f"{_CHUNK_FIELDS}, seeds array<long>, spans {_SPANS_SCHEMA}"
        extract_seeds = partial(_extract_seeds, anchoring)
        seeds = materialize(
            map_sub_batches(chunks, extract_seeds, schema, "bytes", _WINDOWS_PER_CHUNK)
        )
        requests = _build_excerpt_requests(seeds, group_rows)
        requested_chunks = lookup_join(
            chunks, requests, _CHUNK_KEYS, key_part=seeds.select(*_CHUNK_KEYS)
        )
        matches, metrics = materialize_with_metrics(
            _find_excerpt_matches(requested_chunks, anchoring),
            witnesses=F.count("bytes"),
        )
        release(requests.frame)
        intermediates += [seeds, matches]
        span = F.struct(F.col("origin").alias("start"), "end")
        span_dfs.append(seeds.select("row", F.explode("spans").alias("span")))
        span_dfs.append(matches.filter(F.col("bytes").isNull()).select("row", span))
        if not metrics["witnesses"]:
            break
        chunks = matches.filter(F.col("bytes").isNotNull()).drop("end")

    rows = (
        reduce(DataFrame.union, span_dfs)
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
    )
    merge = partial(_merge_spans, unit)
    spans = measure(
        with_computed_columns(
            rows, merge, f"spans {_SPANS_SCHEMA}", found=F.col("spans")
        )
    )
    release(*intermediates)
    return spans


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _with_word_counts(
    repeated_spans: Measured, documents: DataFrame, min_words: int, group_rows: int
) -> Measured:
    """Add each row's repeated ``words`` count, so spans and counts need one join to the texts."""
    word_hashes = _hash_words(text_or_empty())
    word_spans = _find_repeated_spans(
        documents, word_hashes, _WORD_HASH_BYTES, min_words, group_rows
    )
    counts = word_spans.frame.select(
        "row", _total_length(F.col("spans")).alias("words")
    )
    joined = measure(repeated_spans.frame.join(counts, "row", "full"))
    release(repeated_spans.frame, word_spans.frame)
    return joined


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``content`` and concatenate the remaining bytes."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content).cast("long"))

    def slice_content(start: Column, end: Column) -> Column:
        return F.substring(content, start.cast("int") + 1, (end - start).cast("int"))

    # Only strings can be concatenated in one step; the casts neither validate nor alter the bytes.
    parts = F.zip_with(starts, ends, slice_content).cast("array<string>")
    return F.concat_ws("", parts).cast("binary")


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 400,
    group_rows: int = 512,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single text. Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based ``start``, exclusive ``end``) and ``kept_bytes``, which is binary because a removal
    may split a character. Null and short texts have nothing removed. Repeated rows count as
    duplicates of each other regardless of their ids. Each sort handles at most about
    ``group_rows`` excerpts.

    A long run of short words can repeat without reaching ``min_bytes``. If ``report_words`` is set,
    a second search adds ``n_repeated_words``: the number of words, removed or not, in repeated runs
    of at least that many words. This search ignores whitespace and compares words by 48-bit hash.
    """
    if not (0 < min_bytes <= _WINDOWS_PER_CHUNK and group_rows > 1):
        raise ValueError(
            f"min_bytes must be from 1 to {_WINDOWS_PER_CHUNK}, and group_rows above 1"
        )
    if (
        report_words is not None
        and not 0 < report_words * _WORD_HASH_BYTES <= _WINDOWS_PER_CHUNK
    ):
        raise ValueError(
            f"report_words must be from 1 to {_WINDOWS_PER_CHUNK // _WORD_HASH_BYTES}"
        )
    rows = documents.select(row_key().alias("row"), F.struct("*").alias("record"))
    content = text_or_empty("record.text").cast("binary")
    spans = F.coalesce("spans", F.array())
    extra_columns = []
    with shuffles_released(documents.sparkSession):
        encoded = text_or_empty().cast("binary")
        repeated_spans = _find_repeated_spans(
            documents, encoded, 1, min_bytes, group_rows
        )
        if report_words:
            repeated_spans = _with_word_counts(
                repeated_spans, documents, report_words, group_rows
            )
            extra_columns.append(
                F.coalesce("words", F.lit(0)).alias("n_repeated_words")
            )
    deduplicated = lookup_join(
        rows, repeated_spans, "row", "left", key_part=documents.select("doc_id")
    ).select(
        "record",
        F.length(content).cast("long").alias("n_bytes"),
        _total_length(spans).alias("n_removed"),
        spans.alias("spans"),
        let(content, lambda text_bytes: _remove_spans(text_bytes, spans)).alias(
            "kept_bytes"
        ),
        *extra_columns,
    )
    return unpack_record(deduplicated)
