"""Test source targets against an exact water-filling reference, and sample sizes against targets."""

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from tagatlas.llm.mixing import (
    MixConfig,
    allocate_samples,
    mix_documents,
    named_weights,
)
from tagatlas.llm.queries import TRAINING_MIX
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import get_physical_plan


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    names = ["hot", "b", "C", "\U0001f642", "\uff5a", None]
    sources = rng.choices(names, [9, 1, 4, 2, 3, 1], k=900)
    return [(n, "w " * rng.randrange(30), source) for n, source in enumerate(sources)]


def reference_water_filling(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([3, 1, 2]),
        )
    )
    targets = {}
    while True:
        uncapped = weights.keys() - targets.keys()
        remaining_budget = Fraction(3, 2) * source_sizes.total() - sum(targets.values())
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if shares[name] > 2 * source_sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(99, "", "silent")], make_skewed_rows()]
)
def test_each_source_is_within_half_a_document_of_target(spark, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_water_filling(source_sizes)
    allocations = allocate_samples(documents(spark, rows), TRAINING_MIX).collect()

    expected_doc_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_doc_sizes
    for row in allocations:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in source_sizes
    )


def test_mix_matches_allocation_regardless_of_row_order_and_partitioning(
    spark, as_if_large
):
    copies = collect_row_counts(
        allocate_samples(documents(spark, make_skewed_rows()), TRAINING_MIX),
        "doc_id",
        "copies",
    )
    input_df = documents(spark, make_skewed_rows()[::-1]).repartition(5)
    mixed = mix_documents(input_df, TRAINING_MIX)
    assert mixed.columns == input_df.columns
    assert not re.search("Python|Arrow", get_physical_plan(mixed))
    assert collect_row_counts(mixed, "doc_id", "draw") == Counter(
        {(doc_id, "mine"): n for doc_id, n in copies}
    )


def test_excess_budget_caps_every_weighted_source_at_max_epochs(spark):
    rows = [(1, "a b", "x"), (2, "c", None), (3, "d", "unlisted")]
    config = MixConfig(named_weights({"x": 1, None: 9}), total_epochs=10, max_epochs=3)
    allocations = allocate_samples(documents(spark, rows), config)
    assert set(collect_row_counts(allocations, "doc_id", "copies")) == {
        (1, 3),
        (2, 3),
        (3, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), TRAINING_MIX).count() == 0
