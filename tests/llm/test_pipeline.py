"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tagatlas.llm.queries import read
from tagatlas.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, get_physical_plan


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150), f"s{doc_id % 4}")
        for doc_id in range(100, 400)
    ]
    # The toxic terms are synthetic.
    toxic_rows = [
        (doc_id, generate_text(doc_id, 150) + " grumpix vexmonk", "s0")
        for doc_id in range(400, 440)
    ]
    original = generate_text(7, 5000)
    duplicate_rows = [
        (500, original, "s1"),
        (501, original + " Ba.", "s2"),
        (502, clean_rows[0][1], "s3"),
    ]
    input_df = documents(
        spark, [*make_edge_case_rows(), *clean_rows, *toxic_rows, *duplicate_rows]
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(100, 430)]
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results = [read(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == input_df.dtypes
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_row_counts(df, "doc_id").elements())
        for df in results[:-1]
    )

    assert raw - non_toxic == Counter(range(400, 440))
    assert non_toxic - exact_deduped == Counter([1, 4, 9, None, -(2**62), 100])
    assert exact_deduped - near_deduped == Counter([3, 2**62, 501])
    assert mixed.keys() <= near_deduped.keys() and mixed.total() > near_deduped.total()
    first_chunks = collect_row_counts(results[-1].filter("piece = 0"), "doc_id")
    assert first_chunks == Counter(
        {(doc_id,): count for doc_id, count in mixed.items()}
    )


def test_salted_exact_dedup_preserves_metadata(spark, tmp_path, as_if_large):
    rows = [(doc_id, generate_text(1, 60), "a") for doc_id in range(200)] + [
        (None, None, None)
    ] * 2
    metadata_cols = {
        "meta": F.create_map(F.lit("id"), "doc_id"),
        "crawl.date": F.lit(None).cast("date"),
    }
    input_df = documents(spark, rows).withColumns(metadata_cols)
    deduped_df = corpus_pipeline.remove_exact_copies(spark, input_df, str(tmp_path))
    assert (
        "_salt" in get_physical_plan(deduped_df)
        and deduped_df.dtypes == input_df.dtypes
    )
    assert collect_row_counts(deduped_df, "doc_id", "meta.id") == Counter(
        [(199, 199), (None, None)]
    )


def test_every_stage_handles_all_null_rows(spark, tmp_path):
    frame(spark, "doc_id long, toxic int", [(None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    null_df = documents(spark, [(None, None, None)] * 3)
    counts = [
        stage(spark, null_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [3, 1, 1, 0, 3]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        frame(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
