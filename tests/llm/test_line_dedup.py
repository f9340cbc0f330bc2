"""Test that an incrementally updated index deduplicates lines the same way as a full rebuild."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tagatlas.llm import queries
from tagatlas.llm.cuckoo import CuckooFilter, FilterFullError
from tagatlas.llm.line_dedup import LineIndex, LineRules, drop_repeated_lines
from tests.llm.corpus import collect_row_counts, documents, lower, make_edge_case_rows
from tests.support import assert_matches_sql, frame, get_sample_dir

COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")
RULES = LineRules(min_chars=5, min_documents=2, shards=2)


def reference_line_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    expected = Counter()
    for doc_id, text, _ in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < RULES.min_chars or len(ids) < RULES.min_documents:
            return True
        return doc_id == max(ids - {None})

    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        expected[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return expected


def test_cuckoo_filter_removes_only_requested_keys():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(members)))
    assert cuckoo_filter.might_hold(members).all()
    assert cuckoo_filter.might_hold(non_members).mean() < 0.001
    cuckoo_filter.remove(members[::2])
    assert cuckoo_filter.might_hold(members[1::2]).all()
    assert cuckoo_filter.might_hold(members[::2]).mean() < 0.001
    with pytest.raises(FilterFullError):
        CuckooFilter.of(members[:10]).add(non_members)


def test_edge_cases_and_skewed_line_match_reference(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (n, f"own {n}\n\x0bHot LINE \r\nhot line\nfour", "s") for n in range(90)
    ]
    cleaned = drop_repeated_lines(documents(spark, rows), RULES)
    assert collect_row_counts(cleaned, *COLUMNS) == reference_line_dedup(rows, rows)


def test_index_inserts_and_deletes_across_save_and_load(spark, tmp_path):
    long_text = "\n".join(f"line {i}" for i in range(500))
    first_batch = [
        (1, "footer\nalone", "s"),
        (2, "footer", "s"),
        (None, "footer\nalone", "s"),
    ]
    second_batch = [
        (3, f"FOOTER\n{long_text}", "s"),
        (4, long_text, "s"),
        first_batch[0],
    ]
    all_docs = documents(spark, first_batch + second_batch)

    def assert_matches_reference(index: LineIndex, indexed_rows: list[tuple]) -> None:
        assert collect_row_counts(
            index.clean(all_docs), *COLUMNS
        ) == reference_line_dedup(first_batch + second_batch, indexed_rows)

    initial_index = LineIndex.empty(spark, RULES).insert(documents(spark, first_batch))
    assert_matches_reference(initial_index, first_batch)
    updated_index, cleaned = initial_index.ingest(documents(spark, second_batch))
    assert collect_row_counts(cleaned, *COLUMNS) == reference_line_dedup(
        second_batch, first_batch + second_batch
    )
    updated_index.insert(documents(spark, first_batch)).save(f"{tmp_path}/index")
    reloaded_index = LineIndex.load(spark, f"{tmp_path}/index")
    assert_matches_reference(reloaded_index, first_batch + second_batch)

    pruned_index = reloaded_index.delete(
        frame(spark, "doc_id long", [(3,), (3,), (None,), (99,)])
    )
    assert_matches_reference(pruned_index, [*first_batch[:2], second_batch[1]])
    slots = b"".join(
        slots
        for (slots,) in collect_row_counts(pruned_index.filters, "slots").elements()
    )
    assert (
        np.count_nonzero(np.frombuffer(slots, "<u2"))
        == pruned_index.boilerplate().count()
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    removals = queries.line_removals(spark, data_dir)
    assert assert_matches_sql(removals, queries.LINE_REMOVALS_SQL, data_dir)
