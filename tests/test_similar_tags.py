"""Tests for tag similarity search, using synthetic context vectors."""

import math
from random import Random

import pytest

from tagatlas.learning.contexts import find_similar_tags
from tagatlas.learning.related import find_related_tags
from tests.support import assert_rows, frame, post, count_shuffled_rows

CONTEXT_SCHEMA = "tag STRING, posts BIGINT, word STRING, weight DOUBLE"


@pytest.mark.parametrize(("min_similarity", "limit"), [(0.3, 1), (0.2, 3), (0.0, 5)])
def test_top_matches_equal_brute_force_search(
    spark, monkeypatch, min_similarity, limit
):
    monkeypatch.setattr("tagatlas.learning.contexts._BLOCK_BYTES", 4000)
    rng, vectors = Random(7), {}
    for n in range(120):
        weights = {
            f"w{w}": rng.randint(1, 2) for w in rng.sample(range(14), rng.randint(1, 6))
        }
        norm = math.hypot(*weights.values())
        tag = (rng.randint(5, 9), f"#{rng.choice('aZé😷')}{n}")
        vectors[tag] = {word: weight / norm for word, weight in weights.items()}

    expected = []
    for (post_count, tag), vector in vectors.items():
        matches = []
        for (other_post_count, other_tag), other_vector in vectors.items():
            products = [
                vector[word] * other_vector[word]
                for word in vector.keys() & other_vector.keys()
            ]
            score = round(sum(products), 6)
            if (
                (other_post_count, other_tag) > (post_count, tag)
                and products[1:]
                and score >= min_similarity
            ):
                matches.append((-score, other_tag, other_post_count))
        for rank, (score, other_tag, other_post_count) in enumerate(
            sorted(matches)[:limit], 1
        ):
            expected.append(
                (tag, rank, other_tag, -score, post_count, other_post_count)
            )
    records = [
        (tag, n, *entry)
        for (n, tag), vector in vectors.items()
        for entry in vector.items()
    ]
    assert_rows(
        find_similar_tags(frame(spark, CONTEXT_SCHEMA, records), min_similarity, limit),
        expected,
    )


def test_identical_contexts_do_not_shuffle_all_pairs(spark):
    records = [(f"#{n:03}", 5, word, 0.5) for n in range(400) for word in "abcd"]
    matches_df = find_similar_tags(frame(spark, CONTEXT_SCHEMA, records), 0.3, limit=1)
    assert 0 < count_shuffled_rows(matches_df) < math.comb(400, 2) / 4
    assert_rows(
        matches_df, [(f"#{n:03}", 1, f"#{n + 1:03}", 1.0, 5, 5) for n in range(399)]
    )


def test_ranks_many_synonyms_without_shuffling_all_pairs(spark):
    tags = [f"#{n:03}" for n in range(400)]
    texts = [f"rain cloud {tag}" for tag in tags] * 5 + ["other"] * 18_000
    related_df = find_related_tags(
        frame(spark, "posts", [post(n, text) for n, text in enumerate(texts)])
    )
    assert 0 < count_shuffled_rows(related_df) < math.comb(400, 2) / 4
    expected = [
        (tag, *match)
        for n, tag in enumerate(tags)
        for match in enumerate(tags[n + 1 : n + 4], 1)
    ]
    assert_rows(related_df.select("tag", "rank", "related_tag"), expected)
