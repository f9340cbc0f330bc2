"""Tests that each query with a DuckDB reference statement returns the same columns and rows."""

import inspect

import pytest

from tagatlas.plans import reports
from tagatlas.plans.catalog import QUERIES
from tests.support import (
    LARGE_DATA_CONF,
    FAR_TIME_ZONE,
    assert_matches_sql,
    get_sample_dir,
)

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | dict.fromkeys(
    ["publish_anchored_report", "refresh_report"], reports.ANCHORED_REPORT_SQL
)
STREAMING_QUERIES = [
    name for name in STATEMENTS if "schedule" in QUERIES[name].__annotations__
]
BATCH_QUERIES = [name for name in STATEMENTS if name not in STREAMING_QUERIES]


def make_sql_check(folder: str, has_rows: bool = True):
    def check(spark, name: str) -> None:
        row_count = assert_matches_sql(
            QUERIES[name](spark, folder), STATEMENTS[name], folder
        )
        assert bool(row_count) == has_rows

    return check


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(concurrently, name):
    concurrently(make_sql_check(get_sample_dir("sf0.001")))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(concurrently, awkward, name):
    concurrently(make_sql_check(awkward), FAR_TIME_ZONE)


@pytest.mark.parametrize(
    "name",
    [
        "box_coverage_audit",
        "feed_region_trends",
        "latest_window",
        "live_subscription_trends",
        "region_detail",
        "region_report",
        "replay_tag_renames",
        "running_counts",
        "sorted_tag_counts",
        "tag_cooccurrence",
    ],
)
def test_matches_sql_without_broadcast_joins(concurrently, awkward, name):
    concurrently(make_sql_check(awkward), LARGE_DATA_CONF)


@pytest.mark.parametrize(
    "name",
    [
        "anchor_distance",
        "append_window_snapshots",
        "apply_delete_notices",
        "backfill_window_counts",
        "collect_region_snapshot",
        "dense_post_areas",
        "distinctive_region_tags",
        "feed_to_map_report",
        "frequent_tag_sets",
        "live_page_topics",
        "load_staged_counts",
        "shared_counts_table",
    ],
)
def test_matches_sql_on_empty_tables(concurrently, empty, name):
    concurrently(make_sql_check(empty, has_rows=False))
