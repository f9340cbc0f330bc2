"""Tests for sliding window counts: parity with a pure-Python reference and shuffle volume.

All tags and lines are synthetic.
"""

import re
from collections import Counter
from random import Random

import pytest

from tagatlas.operators.trends import sliding_counts
from tagatlas.plans.catalog import QUERIES
from tagatlas.streaming.windows import SlidingCounts
from tests.support import (
    EPOCH,
    FAR_TIME_ZONE,
    assert_rows,
    timestamp_at,
    frame,
    get_physical_plan,
    count_shuffled_rows,
    write_tables,
)

EPOCH_SECONDS = int(EPOCH.timestamp())


def make_occurrences_df(spark, occurrences):
    records = [
        (abbr, None if second is None else timestamp_at(second), tag)
        for abbr, second, tag in occurrences
    ]
    return frame(spark, "abbr STRING, seen TIMESTAMP, tag STRING", records)


def reference_window_counts(occurrences, size=60, slide=10) -> list[tuple]:
    counts = Counter(
        (abbr, timestamp_at(start), timestamp_at(start + size), tag)
        for abbr, second, tag in occurrences
        if second is not None
        for start in range(int(second) - size, int(second) + 1)
        if (EPOCH_SECONDS + start) % slide == 0 and start <= second < start + size
    )
    return [(*key, n) for key, n in counts.items()]


@pytest.mark.parametrize("size", [60, 600])
def test_shuffle_volume_does_not_grow_with_window_overlap(spark, size):
    tags_df = make_occurrences_df(spark, [("EL", 10 * n, f"#t{n}") for n in range(200)])
    assert 0 < count_shuffled_rows(sliding_counts(tags_df, "seen", size, 10)) <= 2 * 200


def test_hot_tag_is_aggregated_before_shuffle(spark):
    tags_df = make_occurrences_df(
        spark, [("EL", n % 10, "#hot") for n in range(5000)]
    ).coalesce(4)
    assert 0 < count_shuffled_rows(sliding_counts(tags_df, "seen", 60, 10)) <= 10


@pytest.mark.parametrize(("size", "slide"), [(60, 10), (10, 10), (25, 10), (13, 7)])
def test_handles_nulls_duplicates_gaps_and_pre_1970_timestamps(
    spark, configure, size, slide
):
    configure(FAR_TIME_ZONE)
    rng = Random(3)
    occurrences = [
        (
            rng.choice(["EL", None]),
            rng.randrange(-2000, 2000) / 4,
            rng.choice(["#a", "", None]),
        )
        for _ in range(150)
    ]
    occurrences += [
        ("EL", second, "#a")
        for second in (None, 0, 0, 60, -EPOCH_SECONDS - 0.5, -EPOCH_SECONDS - 100)
    ]
    occurrences += [("EL", None, "#never")]
    counts_df = sliding_counts(
        make_occurrences_df(spark, occurrences), "seen", size, slide
    )
    assert_rows(counts_df, reference_window_counts(occurrences, size, slide))
    assert_rows(sliding_counts(make_occurrences_df(spark, []), "seen", size, slide), [])


@pytest.mark.parametrize("slide", [-10, 0, 70])
def test_rejects_slide_that_is_non_positive_or_exceeds_window_size(spark, slide):
    with pytest.raises(Exception, match="slide"):
        sliding_counts(make_occurrences_df(spark, []), "seen", 60, slide)


def test_logged_windows_aggregate_across_batches_hours_and_sizes(spark, tmp_path):
    def append_and_run(occurrences, size):
        lines = [
            (n, abbr, timestamp_at(second), tag)
            for n, (abbr, second, tag) in enumerate(occurrences)
        ]
        folder = write_tables(tmp_path, text_lines=lines)
        return QUERIES["sliding_counts"](spark, folder, f"{tmp_path}/out", size=size)

    first_batch = [("EL", 3595, "#a"), ("EL", 3610, "#a"), (None, 3610, "#a")]
    late_batch = [("EL", 3590, "#a"), (None, 3600, "#a"), ("EL", 0, "#b")]
    append_and_run(first_batch, 60)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/counts"),
        reference_window_counts(first_batch),
    )
    assert_rows(
        append_and_run(late_batch, 60),
        reference_window_counts(first_batch + late_batch),
    )
    assert_rows(
        append_and_run(late_batch, 20),
        reference_window_counts(first_batch + late_batch)
        + reference_window_counts(late_batch, 20),
    )


def test_log_aggregation_shuffles_once_by_region_hour_and_tag(spark, tmp_path):
    folder = write_tables(tmp_path, text_lines=[(1, "EL", timestamp_at(0), "#a")])
    QUERIES["sliding_counts"](spark, folder, f"{tmp_path}/out")
    plan = get_physical_plan(SlidingCounts(spark, f"{tmp_path}/out").result())
    (partition_keys,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert re.findall(r"(\w+)#", partition_keys) == ["abbr", "hour", "tag"]
