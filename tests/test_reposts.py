"""Tests for repost tracing: number of input scans and edge-case handling.

All posts are synthetic.
"""

import pytest

from tagatlas.operators.joins import BROADCAST_BYTES
from tagatlas.operators.reposts import trace_reposts
from tests.support import LARGE_DATA_CONF, assert_rows, frame, post

SMALL_BROADCAST_CONF = {BROADCAST_BYTES[0]: 500}


@pytest.mark.parametrize(
    "settings", [{}, SMALL_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_scans_posts_once_for_reposts_and_once_for_originals(
    spark, configure, settings
):
    configure(settings)
    records = [post(n, f"Story {n} #a") for n in range(50)]
    records += [post(100 + n, f"RT @x: Story {n} #a") for n in range(50)]
    records += [post(200, "RT @x: Story 7…")]
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    posts_df = frame(spark, "posts", records)
    expected = [(100 + n, False, n, None) for n in range(50)] + [(200, True, 7, "#a")]
    assert_rows(
        trace_reposts(posts_df.mapInArrow(track_rows_read, posts_df.schema)), expected
    )
    assert rows_read.value == 2 * len(records)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_handles_nulls_empty_text_bare_ellipses_and_duplicate_ids(
    spark, configure, settings
):
    configure(settings)
    originals = [
        post(1, None),
        post(2, ""),
        post(3, "…"),
        post(4, "Wait #a …"),
        post(5, "Z"),
    ]
    originals += [post(6, "Tie #b"), post(6, "Tie…"), post(None, "Nameless #c")]
    originals += [(7, None, None, 1, "Timeless #d"), *[post(8, "😀 Again #e")] * 30]
    expected_by_body = {
        "": (False, 2, None),
        "…": (True, 3, None),
        "……": (True, 3, None),
        "Wait #a …": (True, 4, None),
        "W…": (True, 4, "#a"),
        "Z": (False, 5, None),
        "Z…": (True, 5, None),
        "Tie…": (True, 6, "#b"),
        "Name…": (True, None, "#c"),
        "Time…": (True, None, None),
        "😀…": (True, 8, "#e"),
        "😀 Again #e": (False, 8, None),
        "😀 Again": (False, None, None),
        "😀 Again #e!…": (True, None, None),
    }
    reposts = [
        post(n, f"RT @x: {body}") for n, body in enumerate(expected_by_body, start=100)
    ]
    expected = [
        (n, *outcome) for n, outcome in enumerate(expected_by_body.values(), start=100)
    ]
    posts_df = frame(
        spark, "posts", [*originals, *reposts, *reposts, post(100, "RT @y: Z")]
    )
    assert_rows(trace_reposts(posts_df), [*expected, (100, False, 5, None)])
    assert_rows(trace_reposts(frame(spark, "posts", originals)), [])
    assert_rows(trace_reposts(frame(spark, "posts", [])), [])
