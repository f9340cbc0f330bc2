"""Tests that bin-packing reduction preserves optimality and sequence packing is lossless."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagatlas.llm import queries
from tagatlas.llm.bin_plan import plan_bins, reduce_instance
from tagatlas.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from tagatlas.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from tests.support import frame, get_sample_dir


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.TRAINING_VOCABULARY)


def brute_force_min_bins(items: list[int], capacity: int) -> int:
    packings = {()}
    for item in sorted(items, reverse=True):
        packings = {
            tuple(sorted((*loads[:i], load + item, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + item <= capacity
        }
    return min(map(len, packings))


def best_fit_loads(items: list[int], capacity: int) -> list[int]:
    loads = []
    for item in sorted(items, reverse=True):
        if candidates := [load for load in loads if load + item <= capacity]:
            loads[loads.index(max(candidates))] += item
        else:
            loads.append(item)
    return loads


def split_into_chunks(rows, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def test_dominant_bins_are_part_of_an_optimal_packing():
    rng, size_counts = Random(1), Counter()
    for _ in range(1500):
        items = [rng.randint(rng.choice([1, 6]), 19) for _ in range(rng.randint(1, 9))]
        fixed, remaining = reduce_instance(Counter(items), 30)
        total_bins = sum(bins for _, bins in fixed) + brute_force_min_bins(
            list(remaining.elements()), 30
        )
        assert total_bins == brute_force_min_bins(items, 30), items
        size_counts.update(len(lengths) for lengths, _ in fixed)
    assert set(size_counts) == {1, 2, 3}


def test_remainder_packing_matches_best_fit_decreasing():
    rng = Random(2)
    for _ in range(100):
        items = rng.choices(rng.sample(range(1, 61), 12), k=rng.randrange(300))
        fixed, remaining = reduce_instance(Counter(items), 60)
        fixed_loads = [sum(lengths) for lengths, bins in fixed for _ in range(bins)]
        loads = Counter()
        for slots in plan_bins(Counter(items), 60):
            for bin_id in range(slots.first_bin, slots.first_bin + slots.bins):
                assert loads[bin_id] == slots.offset
                loads[bin_id] += slots.per_bin * slots.length
        assert sorted(loads.values()) == sorted(
            fixed_loads + best_fit_loads([*remaining.elements()], 60)
        )


def test_bin_plan_stays_small_for_a_trillion_items():
    rng = Random(3)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(plan_bins(counts, 2048)) < 20_000


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary):
    texts = ["a " * 2047, "a " * 2048, "x<|endoftext|>"]
    rows = make_edge_case_rows() + [(20 + n, text, "s") for n, text in enumerate(texts)]
    packed_df = pack_sequences(chunk_documents(documents(spark, rows), vocabulary))
    sequences = dict(
        list(collect_row_counts(assemble_sequences(packed_df), "sequence_id", "ids"))
    )
    placements = collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    recovered = [
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, sequence_id, offset in placements
    ]
    assert Counter(recovered) == Counter(split_into_chunks(rows, vocabulary))
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[-1]) for chunk in recovered
    )
    assert max(map(len, sequences.values())) == 4 * 2048


def test_packing_preserves_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, number string, offset string"
    packed_df = pack_sequences(frame(spark, schema, [(2, "mine", "replaced")] * 2), 4)
    assert set(collect_row_counts(packed_df, "*")) == {
        (2, "mine", 0, 0),
        (2, "mine", 0, 2),
    }
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(frame(spark, schema, [(0,), (5,), (None,), (4,)]), 4)


def test_handles_empty_input(spark, vocabulary):
    assert (
        pack_sequences(chunk_documents(documents(spark, []), vocabulary)).count() == 0
    )


def test_packs_sample_data_contiguously_with_minimal_padding(spark, vocabulary):
    data_dir = get_sample_dir("sf0.01")
    layout = collect_row_counts(queries.sequence_layout(spark, data_dir), "*")
    texts = collect_row_counts(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in split_into_chunks(texts, vocabulary)
    ]
    assert sorted(row[:5] for row in layout) == sorted(expected)

    token_counts = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(layout, key=lambda row: row[-1]):
        assert offset == token_counts[sequence_id] <= 2048 - length
        token_counts[sequence_id] += length
    assert len(token_counts) <= 1.005 * sum(token_counts.values()) / 2048 + 1
