"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

The whole corpus is packed as a single bin packing instance. Spark counts the chunks by length (at
most ``capacity`` distinct lengths); :mod:`tagatlas.llm.bin_plan` turns the counts into numbered
slots; and each chunk is assigned a slot by its row number among chunks of the same length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.arrays import build_binary_array, expand_ranges, sizes_to_offsets
from tagatlas.llm.bin_plan import Slots, plan_bins
from tagatlas.llm.text import text_or_empty, unpack_record
from tagatlas.llm.tokenizer import Encoder
from tagatlas.llm.workers import map_sub_batches
from tagatlas.operators.joins import Measured, lookup_join
from tagatlas.operators.ranking import add_row_number
from tagatlas.scratch import materialize, release


def _chunk_batch(
    encoder: Broadcast, capacity: int, separator: int, documents: pa.RecordBatch
) -> dict:
    encoded = encoder.value.encode(documents["text"])
    doc_offsets = encoded.id_offsets[encoded.text_offsets]
    token_ids = np.insert(encoded.ids, doc_offsets[1:], separator).astype(
        "<u4", copy=False
    )
    sizes = np.diff(doc_offsets) + 1
    doc_idx, chunk_idx = expand_ranges(np.zeros_like(sizes), -(-sizes // capacity))
    length = np.minimum(sizes[doc_idx] - chunk_idx * capacity, capacity)
    return {
        "doc_id": documents["doc_id"].take(doc_idx),
        "piece": chunk_idx,
        "start": chunk_idx * capacity,
        "length": length,
        "ids": build_binary_array(token_ids, 4 * sizes_to_offsets(length)),
    }


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Tokenise each text, append ``separator``, and split into chunks of up to ``capacity`` tokens.

    Each chunk has a ``doc_id``, its index ``piece``, its ``start`` and ``length`` in tokens, and
    its token ``ids`` as little-endian uint32. A null or empty text yields only the separator.
    Duplicate rows each produce their own chunks, and a null ``doc_id`` stays null.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )
    return map_sub_batches(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        partial(_chunk_batch, encoder, capacity, separator),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _plan_slots(chunks: DataFrame, capacity: int) -> Measured:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = np.array(plan_bins(counts, capacity), dtype=np.int64).reshape(
        -1, len(Slots._fields)
    )
    table = pa.table(dict(zip(Slots._fields, plan.T)))
    return Measured(
        chunks.sparkSession.createDataFrame(table), len(table), table.nbytes
    )


def pack_sequences(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0, have no gaps, and hold at most ``capacity`` tokens. A length that
    is null or outside 1 to ``capacity`` raises ``ValueError``. Chunks of equal length are assigned
    to slots in row hash order, so the result is deterministic. Duplicate rows each get their own
    slot.
    """
    materialized = materialize(
        chunks.select(
            F.struct("*").alias("record"),
            F.col("length").cast("long"),
            F.xxhash64(F.struct("*").cast("string")).alias("draw"),
            # Tiebreaker that lets range partitioning split even a huge group of duplicate rows.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    slots = _plan_slots(materialized, capacity)
    numbered = add_row_number(materialized, ["length"], ["draw", "copy"], "number")
    release(materialized)

    slot_idx = F.col("number") - 1 - F.col("first_item")
    per_bin = F.col("per_bin")
    assigned = lookup_join(numbered, slots, "length").filter(
        slot_idx.between(0, F.col("bins") * per_bin - 1)
    )
    return unpack_record(
        assigned.select(
            "record",
            (F.col("first_bin") + F.floor(slot_idx / per_bin)).alias("sequence_id"),
            (F.col("offset") + slot_idx % per_bin * F.col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id`` and collect the ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))

    def concat_bytes(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))

    return packed.groupBy("sequence_id").agg(
        concat_bytes(chunks["ids"]).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
