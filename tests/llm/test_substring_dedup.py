"""Tests for sparse suffix sort deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.llm import queries
from tagatlas.llm.substring_dedup import remove_repeated_passages
from tagatlas.llm.suffix_sort import PRIME, build_suffix_and_lcp_arrays
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_sample_dir

COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")


def reference_substring_dedup(rows, width: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        text[i : i + width] for _, text in texts for i in range(len(text))
    )
    expected = Counter()
    for doc_id, text in texts:
        mask = bytearray(b"-" * len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        kept_bytes = bytes(byte for byte, flag in zip(text, mask) if flag == ord("-"))
        expected[
            doc_id,
            len(text),
            mask.count(b"x"),
            len(re.findall(b"x+", mask)),
            kept_bytes,
        ] += 1
    return expected


def reference_word_ngram_dedup(rows, width: int) -> Counter:
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text, *_ in rows]
    ngram_counts = Counter(
        words[i : i + width] for _, words in tokenized for i in range(len(words))
    )
    expected = Counter()
    for doc_id, words in tokenized:
        starts = (
            i
            for i in range(len(words) - width + 1)
            if ngram_counts[words[i : i + width]] > 1
        )
        expected[
            doc_id, len({position for i in starts for position in range(i, i + width)})
        ] += 1
    return expected


def assert_matches_reference(spark, rows: list[tuple], width: int, **options) -> None:
    deduped_df = remove_repeated_passages(documents(spark, rows), width, **options)
    actual = collect_row_counts(
        deduped_df.withColumn("n_spans", F.size("spans")), *COLUMNS
    )
    assert actual == reference_substring_dedup(rows, width)


@pytest.mark.parametrize("prime", [PRIME, 101], ids=["real", "colliding"])
def test_suffixes_sort_in_lexicographic_byte_order(prime):
    rng = np.random.default_rng(1)
    for _ in range(40):
        data = rng.choice(np.uint8([0, 1, 255]), 80)
        groups, starts, lengths = np.sort(rng.integers(0, 3, 25)), *rng.integers(
            0, 40, (2, 25)
        )
        texts = [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        order = sorted(range(25), key=lambda i: (groups[i], texts[i]))
        assert list(
            zip(*build_suffix_and_lcp_arrays(data, groups, starts, lengths, prime))
        ) == [
            (left, right, len(os.path.commonprefix([texts[left], texts[right]])))
            for left, right in zip(order, order[1:])
            if groups[left] == groups[right]
        ]


def test_handles_edge_cases_periodic_text_and_min_length_boundary(spark):
    passage = generate_text(7, 400).encode("ascii", "ignore").decode()
    edge_cases = [
        "a" * 400,
        "b" * 401,
        "c" * 300_000,
        "xyz" * 500 + "!",
        "-" + "xyz" * 134,
    ]
    edge_cases += [
        f"{delimiter}{passage[:400]}{delimiter}{passage[500:899]}{delimiter}"
        for delimiter in "<>"
    ]
    edge_cases += [f"{delimiter}{passage[1000:1399]}{delimiter}" for delimiter in "éè"]
    assert_matches_reference(
        spark,
        make_edge_case_rows()
        + [(100 + n, text, "s") for n, text in enumerate(edge_cases)],
        400,
    )


@pytest.mark.parametrize(("width", "group_rows"), [(14, 512), (16, 8)])
def test_matches_reference_on_random_binary_alphabet_text(spark, width, group_rows):
    rng = Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(150)]
    assert_matches_reference(
        spark,
        [(n, text, "s") for n, text in enumerate(texts)],
        width,
        group_rows=group_rows,
    )


def test_deduplicates_frequent_passage_with_edits_and_varying_context(
    spark, as_if_large
):
    rng = Random(2)
    passage = generate_text(8, 40)
    rows = []
    for doc_id in range(300):
        edit_pos = rng.randrange(2 * len(passage))
        prefix = generate_text(rng.randrange(200), 6)
        suffix = generate_text(rng.randrange(200), 6)
        rows.append(
            (
                doc_id,
                f"{prefix}{passage[:edit_pos]}?{passage[edit_pos + 1 :]}{suffix}",
                "s",
            )
        )
    assert_matches_reference(spark, rows, 60, group_rows=32)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = collect_row_counts(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    repeated_words = dict(reference_word_ngram_dedup(texts, 51).keys())
    assert set(collect_row_counts(queries.passage_removals(spark, data_dir), "*")) == {
        (*stats, hashlib.sha256(kept_bytes).hexdigest(), repeated_words[stats[0]])
        for *stats, kept_bytes in reference_substring_dedup(texts, 400)
    }


def test_query_reports_repeats_over_50_words_below_removal_threshold(spark, tmp_path):
    # Synthetic passages: 51 short words, 50 short words and 51 long words.
    short_51, short_50, long_51 = (
        " ".join(f"{stem}{i}" for i in range(length))
        for stem, length in [("a", 51), ("b", 50), ("lengthy", 51)]
    )
    texts = [
        f"one {short_51} two",
        short_51.replace(" ", " \n"),
        f"three {short_50} four",
        short_50,
    ]
    texts += [long_51, f"five {long_51}", generate_text(9, 200)]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.passage_removals(spark, str(tmp_path))
    assert sorted(
        collect_row_counts(
            result_df, "doc_id", "n_removed", "n_repeated_words"
        ).elements()
    ) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, len(long_51), 51),
        (5, len(long_51), 51),
        (6, 0, 0),
    ]


def test_counts_repeated_words_in_edge_cases_and_templated_text(spark, as_if_large):
    rng = Random(3)
    prefix = generate_text(10, 12)
    suffix = generate_text(11, 12)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [f"{prefix} {i} {suffix}" for i in range(300)]
    texts += ["x " * 12, "y " * 13, "p q r " * 20_000]
    rows = make_edge_case_rows() + [
        (100 + n, text, "s") for n, text in enumerate(texts)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), group_rows=32, report_words=12
    )
    assert collect_row_counts(
        deduped_df, "doc_id", "n_repeated_words"
    ) == reference_word_ngram_dedup(rows, 12)
    actual = collect_row_counts(
        deduped_df.withColumn("n_spans", F.size("spans")), *COLUMNS
    )
    assert actual == reference_substring_dedup(rows, 400)
