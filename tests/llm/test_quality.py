"""Tests for text statistics against a Python reference and line filters on synthetic input."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tagatlas.llm import queries
from tagatlas.llm.quality import (
    assess_quality,
    filter_by_quality,
    get_line_rejection_reason,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import frame, get_physical_plan, get_sample_dir

COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_stats(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    n_repeat_words = len({i + offset for i in starts for offset in range(3)})
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    )


def test_statistics_match_reference_on_edge_case_and_random_rows(spark):
    rng, fragments = Random(1), ["a ", "b ", "A\t", "#<\n", "\n", "c\r\n", "é&& "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = make_edge_case_rows() + [
        (n, text, "s") for n, text in enumerate(texts + ["a " * 50_000])
    ]
    assessed_df = assess_quality(documents(spark, rows))
    expected = Counter(
        (doc_id, *reference_quality_stats(text)) for doc_id, text, _ in rows
    )
    assert collect_row_counts(assessed_df, "doc_id", *COLUMNS) == expected
    assert (True, True) not in collect_row_counts(assessed_df, "base_failed", "kept")


def test_line_rejection_reasons(spark):
    expected = {
        "": None,
        " \r": None,
        'She said: "It works."': None,
        "One sentence ends. The next is cut off": None,
        "これは文です。": None,
        "It costs $5 & lasts a day.": None,
        "A heading without a stop": "punctuation",
        "see www.example.org": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "Great### deal$$$ today.": "punctuation",
        "Home | News | Sport | About us.": "navigation",
        "» Read more...": "navigation",
        "© 2021 Nobody. All Rights Reserved.": "boilerplate",
        "They read the privacy policy " + "again and " * 20 + "again.": None,
    }
    lines_df = frame(spark, "line string", [(line,) for line in expected])
    assert (
        dict(
            list(
                collect_row_counts(
                    lines_df, "line", get_line_rejection_reason(F.col("line"))
                )
            )
        )
        == expected
    )


def test_cleans_documents_and_drops_those_losing_too_much_text(spark):
    body = generate_text(1, 100)
    menus = "\n".join(f"Item {n} | Next {n} | Last {n}" for n in range(30))
    input_df = documents(
        spark, [(1, f"Home\n{body}\n\nPrivacy policy", "s"), (2, body + menus, "s")]
    )
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert list(collect_row_counts(filtered_df, "doc_id", "text", "kept")) == [
        (1, f"{body}\n", "mine")
    ]


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_query_keeps_high_quality_documents_without_shuffles_or_udfs(spark):
    data_dir = get_sample_dir("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    labelled_df = verdicts_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = collect_row_counts(
        labelled_df.filter(~F.col("base_failed")), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
