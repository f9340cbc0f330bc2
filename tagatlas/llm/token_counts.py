"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes store the
character and token counts of their subtree. An edit locates the affected leaves by character
offset, re-encodes only those, and updates their ancestors. The trees are plain array columns, so
they can be persisted with the texts and updated by a later job.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.arrays import expand_ranges, sizes_to_offsets
from tagatlas.llm.text import text_or_empty, unpack_record
from tagatlas.llm.tokenizer import CONTEXT_AFTER, CONTEXT_BEFORE, Encoder
from tagatlas.llm.workers import with_computed_columns
from tagatlas.operators.joins import lookup_join

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

# Initial pre-tokens per leaf. Edits can double this before the tree needs more leaves.
_LEAF_SIZE = 16

Leaves = tuple[list[int], list[int]]


class TokenTree:
    """Segment tree of counts in heap order: node 1 is the root; n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Leaves) -> "TokenTree":
        """Build a tree from per-leaf character and token counts, padding with empty leaves."""
        width = 1 << max(len(leaves[0]) - 1, 0).bit_length()

        def build_heap(level: list[int]) -> list[int]:
            nodes = level = level + [0] * (width - len(level))
            while len(level) > 1:
                level = [left + right for left, right in zip(level[::2], level[1::2])]
                nodes = level + nodes
            return [0, *nodes]

        return cls(*map(build_heap, leaves))

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf at a character offset, clamped to the text."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace the nodes from ``first`` to ``last`` inclusive with new leaves."""
        padding = last + 1 - first - len(leaves[0])
        heaps = (self.chars, self.tokens)
        if padding < 0:
            width = len(self.chars) // 2
            chars, tokens = (
                heap[width:first] + counts + heap[last + 1 :]
                for heap, counts in zip(heaps, leaves)
            )
            nonempty = [index for index, size in enumerate(chars) if size]
            rebuilt = TokenTree.over(
                ([chars[i] for i in nonempty], [tokens[i] for i in nonempty])
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for heap, counts in zip(heaps, leaves):
            heap[first : last + 1] = counts + [0] * padding
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    heap[node] = heap[2 * node] + heap[2 * node + 1]
                low, high = low // 2, high // 2


def _build_leaves(encoder: Encoder, texts: pa.Array, leaf_size: int) -> list[Leaves]:
    """Encode the texts and count characters and tokens per chunk of ``leaf_size`` pre-tokens."""
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.text_offsets) // leaf_size)
    row, leaf_idx = expand_ranges(np.zeros_like(leaf_counts), leaf_counts)
    leaf_offsets = np.append(
        encoded.text_offsets[row] + leaf_idx * leaf_size, encoded.text_offsets[-1]
    )
    byte_offsets = encoded.byte_offsets[leaf_offsets]
    continuation_bytes = np.flatnonzero(encoded.data >> 6 == 0b10)
    chars = np.diff(
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    ).tolist()
    tokens = np.diff(encoded.id_offsets[leaf_offsets]).tolist()
    bounds = sizes_to_offsets(leaf_counts).tolist()
    return [
        (chars[start:stop], tokens[start:stop])
        for start, stop in zip(bounds, bounds[1:])
    ]


def _apply_edits(
    encoder: Encoder,
    texts: list[str],
    trees: Sequence[TokenTree],
    edits: Sequence[list[dict]],
) -> list[int]:
    """Edit texts and trees in place, and return the number of re-encoded characters per text.

    The next edit of every document is batched, so that one call encodes all affected regions.
    """
    reencoded_chars, edit_idx = [0] * len(texts), 0
    pending = range(len(texts))
    while pending := [row for row in pending if edit_idx < len(edits[row])]:
        leaf_ranges, regions = [], []
        for row in pending:
            text = texts[row]
            tree = trees[row]
            edit = edits[row][edit_idx]
            start = max(0, min(edit["start"], len(text)))
            end = max(start, min(start + (edit["length"] or 0), len(text)))
            replacement = edit["replacement"] or ""
            # The split points at either end of the region must not depend on any edited character.
            first, left = tree.leaf_at(start - CONTEXT_AFTER)
            last, right = tree.leaf_at(end + CONTEXT_BEFORE - 1)
            leaf_ranges.append((first, last))
            regions.append(
                text[left:start] + replacement + text[end : right + tree.chars[last]]
            )
            texts[row] = text[:start] + replacement + text[end:]
            reencoded_chars[row] += len(regions[-1])
        new_leaves = _build_leaves(
            encoder, pa.array(regions, pa.large_string()), 2 * _LEAF_SIZE
        )
        for row, leaf_range, leaves in zip(pending, leaf_ranges, new_leaves):
            trees[row].replace(*leaf_range, leaves)
        edit_idx += 1
    return reencoded_chars


def _count_batch_tokens(encoder: Broadcast, rows: pa.RecordBatch) -> dict:
    texts = rows["text"].to_pylist()
    texts_without_tree = rows["text"].filter(rows["tree"].is_null())
    new_trees = map(
        TokenTree.over, _build_leaves(encoder.value, texts_without_tree, _LEAF_SIZE)
    )
    trees = [
        TokenTree(**sums) if sums else next(new_trees)
        for sums in rows["tree"].to_pylist()
    ]
    if any(tree.chars[1] != len(text) for tree, text in zip(trees, texts)):
        raise ValueError("a text was changed without its token tree")
    n_tokens_before = [tree.tokens[1] for tree in trees]
    reencoded_chars = _apply_edits(
        encoder.value, texts, trees, rows["edits"].to_pylist()
    )
    return {
        "text": texts,
        "tree": [(tree.chars, tree.tokens) for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
        "n_tokens_before": n_tokens_before,
        "reencoded_chars": reencoded_chars,
    }


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    edits: Column | None = None,
    trees: Column | None = None,
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and add ``tree`` and ``n_tokens`` columns.

    ``n_tokens_before`` is the count before the edits, and ``reencoded_chars`` is the number of
    characters re-encoded to apply them. ``trees`` is the ``tree`` column of an earlier result with
    the same tokenizer; only rows without a tree are encoded in full. No special tokens are added,
    and no shuffle is needed.

    An edit replaces ``length`` characters at ``start``, a zero-based code point offset into the
    text after all previous edits. Ranges are clamped to the text. A null length is treated as 0 and
    a null replacement or text as empty. Null edits and edits with a null start are skipped. Rows
    are processed independently, so null ids and duplicate rows are preserved.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )
    edits_col = F.coalesce(
        (F.lit(None) if edits is None else edits).cast(EDITS_SCHEMA), F.array()
    )
    return with_computed_columns(
        documents,
        partial(_count_batch_tokens, encoder),
        f"text string, tree {TREE_SCHEMA}, n_tokens long, n_tokens_before long, reencoded_chars long",
        text=text_or_empty(),
        tree=(F.lit(None) if trees is None else trees).cast(TREE_SCHEMA),
        edits=F.filter(edits_col, lambda edit: edit["start"].isNotNull()),
    )


def with_edits(documents: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each document's ``edits`` from an edit log, ordered by ``revision``.

    The log has ``doc_id``, ``revision``, ``start``, ``length`` and ``replacement``. Its rows are
    deduplicated, and those with a null or unmatched id are ignored. All edits of a document are
    collected into one row, so apply a very long history in several revision ranges.
    """
    entries = F.sort_array(
        F.collect_set(F.struct("revision", "start", "length", "replacement"))
    )
    edits = F.transform(entries, lambda entry: entry.dropFields("revision"))
    edits_by_doc = (
        edit_log.dropna(subset="doc_id").groupBy("doc_id").agg(edits.alias("edits"))
    )
    records = documents.select("doc_id", F.struct("*").alias("record"))
    return unpack_record(
        lookup_join(records, edits_by_doc, "doc_id", "left").drop("doc_id")
    )
