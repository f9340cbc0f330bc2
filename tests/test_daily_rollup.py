"""Tests for the daily rollup's shuffle volume and edge-case handling.

All counts are synthetic.
"""

from datetime import date

from tagatlas.jobs.counts import store_daily_rollup
from tagatlas.operators.stored import daily_rollup
from tests.support import (
    FAR_TIME_ZONE,
    assert_rows,
    timestamp_at,
    frame,
    count_shuffled_rows,
)


def test_country_rows_are_generated_after_shuffles(spark):
    counts_df = frame(
        spark,
        "stored_counts",
        [("EL", timestamp_at(10 * n), f"#t{n}", 1) for n in range(200)],
    )
    assert 0 < count_shuffled_rows(daily_rollup(counts_df)) <= 2 * 200


def test_hot_tag_is_partially_aggregated_before_shuffle(spark):
    counts_df = frame(
        spark, "stored_counts", [("EL", timestamp_at(0), "#hot", 1)] * 5000
    ).coalesce(4)
    assert 0 < count_shuffled_rows(daily_rollup(counts_df)) <= 10


def test_handles_nulls_duplicates_and_invalid_rows(spark, configure, tmp_path):
    configure(FAR_TIME_ZONE)
    records = [("EL", timestamp_at(0), "#a", 2)] * 2 + [
        ("EL", timestamp_at(10), "#a", 3),
        ("EL", timestamp_at(-10), "#a", 1),
    ]
    records += [
        ("ZZ", timestamp_at(10), "#a", 9),
        (None, timestamp_at(0), "#a", 5),
        ("*", timestamp_at(0), "#a", 1),
    ]
    records += [
        (None, timestamp_at(20), "#a", 2),
        ("EL", None, "", 7),
        ("EL", timestamp_at(0), "#A", 1),
    ]
    records += [("EL", timestamp_at(30), "#a", n) for n in (0, -1, None)] + [
        ("EL", timestamp_at(0), None, 4)
    ]
    day = date(2021, 3, 1)
    previous_day = date(2021, 2, 28)
    expected = [
        ("region", "EL", day, "#a", 7, 2, 4),
        ("region", "ZZ", day, "#a", 9, 1, 9),
        ("region", "*", day, "#a", 8, 3, 5),
        ("country", "*", day, "#a", 24, 3, 12),
    ]
    for single_row_group in [
        (previous_day, "#a", 1, 1, 1),
        (None, "", 7, 1, 7),
        (day, "#A", 1, 1, 1),
    ]:
        expected += [
            ("region", "EL", *single_row_group),
            ("country", "*", *single_row_group),
        ]
    assert_rows(
        store_daily_rollup(frame(spark, "stored_counts", records), str(tmp_path)),
        expected,
    )
    assert len(list(tmp_path.glob("data/*/by_day=*/part-*"))) == 3


def test_empty_input_produces_empty_table(spark, tmp_path):
    assert_rows(
        store_daily_rollup(frame(spark, "stored_counts", []), str(tmp_path)), []
    )
