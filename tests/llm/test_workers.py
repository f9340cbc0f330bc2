"""Tests that Python workers receive size-limited batches and complete groups."""

import numpy as np
from pyspark.sql import functions as F

from tagatlas.llm.workers import (
    SUB_BATCH_SIZE,
    map_batches,
    map_groups,
    with_computed_columns,
)
from tests.llm.corpus import collect_row_counts


def test_batch_size_is_bounded_for_large_rows(spark):
    input_df = (
        spark.newSession()
        .range(0, 300, 1, 1)
        .select(F.repeat(F.lit("x"), 10**5).alias("text"))
    )
    mapped_df = map_batches(
        input_df, lambda batches: ({"n": [len(batch)]} for batch in batches), "n long"
    )
    computed_df = with_computed_columns(
        input_df,
        lambda batch: {"n": [len(batch)] * len(batch)},
        "n long",
        10**9,
        text=F.col("text"),
    )
    for sizes_df in (mapped_df, computed_df):
        assert max(collect_row_counts(sizes_df, "n"))[0] * 10**5 < 3 * SUB_BATCH_SIZE


def test_groups_are_not_split_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    input_df = spark.range(100).select(F.floor(F.sqrt("id")).alias("root"))

    def count_group_rows(batch) -> dict:
        return dict(
            zip(["root", "n"], np.unique(batch["root"].to_numpy(), return_counts=True))
        )

    counts_df = map_groups(input_df, ["root"], count_group_rows, "root long, n long")
    assert sorted(collect_row_counts(counts_df, "*").elements()) == [
        (root, 2 * root + 1) for root in range(10)
    ]
