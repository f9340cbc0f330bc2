"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tagatlas.llm import queries
from tagatlas.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    lower,
    make_edge_case_rows,
    split_words,
)
from tests.support import frame, get_sample_dir

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    tokens = split_words(lower(text))
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def cluster_fingerprints(fingerprints: set[int], max_distance: int) -> set[frozenset]:
    groups = set()
    for simhash in fingerprints:
        matching_groups = {
            group
            for group in groups
            if any(
                ((simhash ^ other) & ALL_BITS).bit_count() <= max_distance
                for other in group
            )
        }
        groups = groups - matching_groups | {
            frozenset({simhash}).union(*matching_groups)
        }
    return groups


def reference_simhash_dedup(rows) -> Counter:
    signatures = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    expected = Counter()
    for group in cluster_fingerprints({simhash for _, simhash in signatures}, 3):
        members = [
            (doc_id, simhash) for doc_id, simhash in signatures if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, to_signed_int64(simhash), min_doc_id, len(members))
            for doc_id, simhash in members
        )
    return expected


def test_groups_match_reference_on_edge_case_rows(spark):
    assert collect_row_counts(
        find_near_duplicate_groups(documents(spark, make_edge_case_rows())), "*"
    ) == reference_simhash_dedup(make_edge_case_rows())


def test_dedup_keeps_one_row_per_group(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    expected = [1, 4, 6, 7, 8, 9, 10, 10, None, -(2**62)]
    assert collect_row_counts(deduped_df, "doc_id", "row") == Counter(
        (doc_id, "mine") for doc_id in expected
    )


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 4), (1, 2048), (6, 16)])
def test_finds_connected_components_across_shards_and_tiles(
    spark, distance, block_rows
):
    rng, fingerprints = Random(distance), set()
    for centre, size in [(rng.getrandbits(64), size) for size in [300] + [2] * 300]:
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(distance // 2, distance))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    input_df = frame(
        spark, "fingerprint long", [(simhash,) for simhash in fingerprints]
    )
    labels = collect_row_counts(
        find_fingerprint_components(input_df, distance, block_rows),
        "fingerprint",
        "component",
    )
    actual = {
        frozenset(simhash for simhash, label in labels if label == component)
        for _, component in labels
    }
    assert actual == {
        group
        for group in cluster_fingerprints(fingerprints, distance)
        if len(group) > 1
    }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = reference_simhash_dedup(
        collect_row_counts(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert set(collect_row_counts(queries.simhash_groups(spark, data_dir), "*")) == {
        (doc_id, f"{simhash & ALL_BITS:016x}", *group)
        for doc_id, simhash, *group in expected
    }
