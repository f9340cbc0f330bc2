"""Tests that incremental token tree counts match a full re-encoding of the edited text."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagatlas.llm.token_counts import EDITS_SCHEMA, count_tokens, with_edits
from tagatlas.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Synthetic fragments that affect token boundaries in adjacent text.
FRAGMENTS = [
    *"     \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000..,,''!1Σé\u0301世🙂",
    *["s", "ll", "the", "ing", "A", "İ", "ß", "µ", "Ž", "<|endoftext|>"],
]


def generate_random_text(rng: Random, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments + 1)))


def apply_edits(text: str, edits: list[tuple]) -> str:
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def load_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pre_tokenization_preserves_token_ids(name):
    rng = Random(1)
    encode = load_encoder(resolve_tokenizer_path(name))
    texts = [generate_random_text(rng, 40) for _ in range(3000)]
    encoded = Encoder.from_file(resolve_tokenizer_path(name)).encode(pa.array(texts))
    offsets = encoded.id_offsets[encoded.text_offsets]
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert encoded.ids[start:stop].tolist() == encode(text), text


@pytest.mark.parametrize("name", VOCABULARIES)
def test_persisted_trees_update_counts_after_random_edits(spark, tmp_path, name):
    rng = Random(2)
    path = resolve_tokenizer_path(name)

    def generate_edits() -> list[tuple]:
        sizes = [
            rng.choices([0, 1, 3, 600], [5, 5, 5, 1], k=2)
            for _ in range(rng.randrange(30))
        ]
        return [
            (rng.randrange(500), n_deleted, generate_random_text(rng, max_fragments))
            for n_deleted, max_fragments in sizes
        ]

    rows = [
        (doc_id, generate_random_text(rng, 400), generate_edits(), generate_edits())
        for doc_id in range(300)
    ]
    input_df = frame(
        spark,
        f"doc_id long, text string, first {EDITS_SCHEMA}, second {EDITS_SCHEMA}",
        rows,
    )
    count_tokens(input_df, path, F.col("first")).write.parquet(f"{tmp_path}/trees")
    stored_df = spark.read.parquet(f"{tmp_path}/trees")
    counts_df = count_tokens(stored_df, path, F.col("second"), F.col("tree"))

    encode, expected = load_encoder(path), set()
    for doc_id, text, first_edits, second_edits in rows:
        intermediate = apply_edits(text, first_edits)
        final = apply_edits(text, first_edits + second_edits)
        expected.add((doc_id, final, len(encode(intermediate)), len(encode(final))))
    assert (
        set(
            collect_row_counts(
                counts_df, "doc_id", "text", "n_tokens_before", "n_tokens"
            )
        )
        == expected
    )


def test_edge_case_rows_and_edits_reencode_only_nearby_text(spark):
    path = resolve_tokenizer_path(VOCABULARIES[0])
    schema = "doc_id long, revision int, start long, length long, replacement string"
    edit_log = [
        (1, 2, 99, None, "!"),
        (1, 1, -5, 3, "new"),
        (1, 2, 99, None, "!"),
        (1, 3, None, 1, "x"),
    ]
    edit_log += [
        (6, 1, 3, 99, None),
        (11, 1, 100_000, 2, "?"),
        (None, 1, 0, 9, "x"),
        (77, 1, 0, 0, "x"),
    ]
    input_df = with_edits(
        documents(spark, make_edge_case_rows()), frame(spark, schema, edit_log)
    )
    counts_df = count_tokens(input_df, path, F.col("edits"))

    expected_edits = {1: [(0, 0, "new!")], 6: [(3, 99, "")], 11: [(100_000, 2, "?")]}
    texts = [
        apply_edits(text or "", expected_edits.get(doc_id, []))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    encode = load_encoder(path)
    actual = collect_row_counts(
        counts_df, "text", "n_tokens", "record", "reencoded_chars"
    )
    assert sorted(row[:3] for row in actual.elements()) == sorted(
        (text, len(encode(text)), "mine") for text in texts
    )
    assert 0 < max(row[3] for row in actual) < 300


def test_rejects_mismatched_token_tree(spark):
    path = resolve_tokenizer_path(VOCABULARIES[0])
    counts_df = count_tokens(documents(spark, [(1, generate_text(1, 50), "s")]), path)
    mismatched_df = counts_df.withColumn("text", F.lit("other"))
    with pytest.raises(PythonException, match="without its token tree"):
        count_tokens(mismatched_df, path, trees=F.col("tree")).collect()


def test_handles_empty_input(spark):
    assert not collect_row_counts(
        count_tokens(documents(spark, []), resolve_tokenizer_path(VOCABULARIES[0])),
        "n_tokens",
    )
