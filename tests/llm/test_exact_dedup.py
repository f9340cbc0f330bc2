"""Test that radix partitioning finds the same duplicate groups as direct text comparison."""

from collections import Counter, defaultdict
from random import Random

from tagatlas.llm import queries
from tagatlas.llm.exact_dedup import (
    RadixConfig,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import collect_row_counts, documents, lower, make_edge_case_rows
from tests.support import assert_matches_sql, get_sample_dir

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text, _ in rows:
        groups[lower(text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )
    return expected


def test_edge_cases_match_reference(spark):
    marked = mark_exact_duplicates(documents(spark, make_edge_case_rows()))
    assert collect_row_counts(marked, *COLUMNS) == reference_exact_dedup(
        make_edge_case_rows()
    )
    assert set(collect_row_counts(marked, "record", "bucket", "_salt")) == {
        ("mine",) * 3
    }


def test_handles_split_multibyte_characters_and_skewed_group(spark, as_if_large):
    rng = Random(1)
    texts = ["".join(rng.choices("aAéè", k=rng.randrange(7))) for _ in range(400)]
    rows = [(n, text, "s") for n, text in enumerate(texts + ["Hot one"] * 200)]
    marked = mark_exact_duplicates(documents(spark, rows), RadixConfig(1, 2, 5))
    assert collect_row_counts(marked, *COLUMNS) == reference_exact_dedup(rows)


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    input_df = documents(
        spark, [(1, "a", "x"), (2, "A", "y"), (2, "A", "y"), (3, None, "z")]
    )
    deduplicated = drop_exact_duplicates(input_df)
    assert deduplicated.columns == input_df.columns
    assert sorted(
        collect_row_counts(deduplicated, "doc_id", "text", "kept").elements()
    ) == [
        (2, "A", "mine"),
        (3, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries.EXACT_COPIES_SQL, data_dir
    )
