"""Tests for maximal segments against a reference and the toxicity model on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.llm import queries
from tagatlas.llm.segments import ExtremeValueLaw, find_maximal_segments
from tagatlas.llm.toxicity import drop_toxic, fit_toxicity
from tagatlas.llm.training import bounded_sample
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, get_sample_dir

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms.
INSULTS = ["grumpix", "snarlock", "blightor", "vexmonk"]


def reference_maximal_spans(scores: list[int], low: int, high: int) -> list[tuple]:
    spans = [(first, last) for first in range(low, high) for last in range(first, high)]
    scored_spans = [
        (sum(scores[first : last + 1]), first - last, first, last)
        for first, last in spans
    ]
    score, _, first, last = max(scored_spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = reference_maximal_spans(scores, low, first)
    right = reference_maximal_spans(scores, last + 1, high)
    return [*left, (first, last, score), *right]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(1), make_edge_case_rows()
    for doc_id in range(100, 700):
        insults = " ".join(rng.sample(INSULTS, 3)) if doc_id % 8 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 60)} {insults} {generate_text(1000 + doc_id, 60)}",
                "s",
            )
        )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(100, 700)]
    labels += [(None, 1), (1, 0), (2, None), (9, 0), (9, 0), (104, 0), (9999, 1)]
    return fit_toxicity(documents(spark, rows), frame(spark, LABEL_SCHEMA, labels))


def test_finds_all_maximal_segments():
    rng = Random(1)
    for _ in range(1000):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(25))]
        assert find_maximal_segments(scores) == reference_maximal_spans(
            scores, 0, len(scores)
        ), scores


def test_extreme_value_p_values_are_calibrated_across_lengths():
    rng = np.random.default_rng(1)
    lengths = np.repeat([100, 1000], 1000)
    sequences = [rng.normal(-0.5, 1, length) for length in lengths]
    max_scores = np.array(
        [
            max(segment.score for segment in find_maximal_segments(scores))
            for scores in sequences
        ]
    )
    distribution = ExtremeValueLaw.fit(max_scores, lengths)
    assert distribution.decay == pytest.approx(1, abs=0.15)
    is_significant = distribution.surprise(max_scores, lengths) > -np.log(0.1)
    assert is_significant.reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.1, 0.1], abs=0.03
    )


def test_finds_both_toxic_passages_in_long_document(spark, model):
    first = "GRUMPIX, ba «snarlock» vexmonk!"
    second = "blightorish vexmonks grumpix"
    text = f"  🙂 {generate_text(1, 9000)} {first}\n{generate_text(2, 9000)}\t{second}"
    (row,) = model.score(documents(spark, [(1, text, "s")])).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_keeps_non_toxic_edge_case_rows(spark, model):
    input_df = documents(spark, [*make_edge_case_rows(), (50, " ".join(INSULTS), "s")])
    assert collect_row_counts(drop_toxic(input_df, model), "*") == collect_row_counts(
        documents(spark, make_edge_case_rows()), "*"
    )


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(empty_df, frame(spark, LABEL_SCHEMA, []))
    assert not collect_row_counts(untrained_model.score(empty_df), "score")
    assert set(
        collect_row_counts(
            untrained_model.score(documents(spark, make_edge_case_rows())), "score"
        )
    ) == {(0.0,)}


def test_training_sample_respects_budget_and_preserves_class_weights(spark):
    input_df = spark.range(50_000).withColumn("label", F.col("id") < 50)
    sample_df = bounded_sample(input_df, F.col("id"), F.lit(968), budget=1_000_000)
    totals_df = sample_df.groupBy("label").agg(F.count("*"), F.round(F.sum("weight")))
    (_, majority_count, majority_weight), minority_totals = sorted(
        collect_row_counts(totals_df, "*")
    )
    assert 900 < majority_count <= 1000 and majority_weight == 49_950
    assert minority_totals == (True, 50, 50)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_rows = scores_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in labelled_rows
    )
    held_out = [row for row in labelled_rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if row.toxic == label] for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9
    assert np.mean(clean_preds) < 0.02
