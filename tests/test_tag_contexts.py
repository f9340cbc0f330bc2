"""Tests for tag context vectors and the shuffle cost of comparing them, using synthetic posts."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tagatlas.functions.tags import DEFAULT_RULES
from tagatlas.learning.contexts import (
    build_corpus,
    find_similar_tags,
    build_context_vectors,
)
from tagatlas.learning.related import find_related_tags
from tests.support import LARGE_DATA_CONF, assert_rows, frame, count_shuffled_rows

POST_SCHEMA = "post_id BIGINT, text STRING"


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_context_vectors_match_python_reference_on_deduplicated_posts(
    spark, configure, settings
):
    configure(settings)
    rng, records = Random(3), [(None, None), (1, ""), (2, "#t1")]
    for n in range(2400):
        topic = rng.randrange(300)
        words = f"w{topic % 50} é{topic % 70} x{rng.randrange(600)}"
        records.append((n // 2 if n % 9 else None, f"{words} #t{topic} #g{topic % 10}"))
    records += records[::7]

    posts = [set(text.split()) for _, text in set(records) if text is not None]
    freq = Counter(token for tokens in posts for token in tokens)
    pair_counts = Counter(
        (a, b) for post in posts for a in post for b in post if a[0] == "#" != b[0]
    )
    significant_pairs, squared_norms = [], Counter()
    for (tag, word), observed in pair_counts.items():
        expected = freq[tag] / len(posts) * freq[word]
        deviance = 2 * (observed * math.log(observed / expected) - observed + expected)
        if (
            min(freq[tag], freq[word]) >= 5
            and observed >= max(2, 1.5 * expected)
            and deviance >= 6
        ):
            significant_pairs.append(
                (tag, word, deviance, (observed - expected) / freq[word])
            )
            squared_norms[tag] += deviance
    expected_rows = [
        (
            tag,
            freq[tag],
            word,
            math.sqrt(deviance / squared_norms[tag]),
            explained_fraction,
        )
        for tag, word, deviance, explained_fraction in significant_pairs
    ]

    corpus = build_corpus(
        frame(spark, POST_SCHEMA, records), DEFAULT_RULES, lambda w: ~w.startswith("#")
    )
    assert_rows(build_context_vectors(corpus), expected_rows)


def test_related_tags_avoids_shuffling_a_row_per_tag_word_cooccurrence(
    spark, monkeypatch
):
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        shuffle_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    rng = Random(5)
    vocabulary = [f"w{n}" for n in range(300)]
    records = [
        (n, " ".join([f"#t{n % 400}", *rng.sample(vocabulary, 40)]))
        for n in range(2000)
    ]
    find_related_tags(frame(spark, POST_SCHEMA, records))
    assert 0 < sum(shuffle_row_counts) < 2000 * 40 / 4


def test_shuffle_row_count_stays_bounded_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tagatlas.learning.contexts._BLOCK_BYTES", 3000)
    records = [(f"#{n:03}", 5, word, 0.5) for n in range(400) for word in "abcd"]
    contexts_df = frame(
        spark, "tag STRING, posts BIGINT, word STRING, weight DOUBLE", records
    )
    matches_df = find_similar_tags(contexts_df, 0.3, limit=1)
    assert 0 < count_shuffled_rows(matches_df) < 5 * 400
    assert_rows(
        matches_df, [(f"#{n:03}", 1, f"#{n + 1:03}", 1.0, 5, 5) for n in range(399)]
    )
