"""Queries that serve region detail page requests."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import pages
from tagatlas.operators.report import ANCHORED_SEARCH, topics_with_examples
from tagatlas.operators.stored import region_totals
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sources.tables import DataFolder
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule
from tagatlas.streaming.pages import PageTopics, union_requests_and_lines

_REQUESTS_SQL = """(
    SELECT request_id, requested_at, q.name, feature_id, abbr
    FROM page_requests q
    LEFT JOIN (SELECT properties.name AS name, min(id) AS feature_id FROM map_features GROUP BY ALL)
        USING (name)
    LEFT JOIN regions ON region_id = feature_id)"""


def _build_page_lookup(data: DataFolder) -> DataFrame:
    return pages.build_page_lookup(data["map_features"], data["regions"])


def region_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's slug and latest case totals (or 'No Data') for each request."""
    data = DataFolder(spark, data_dir)
    return pages.detail_pages(
        data["page_requests"], _build_page_lookup(data), data["case_reports"]
    )


REGION_DETAIL_SQL = f"""
    SELECT request_id, feature_id, coalesce(confirmed_cases::VARCHAR, 'No Data') AS confirmed_cases,
        coalesce(deaths::VARCHAR, 'No Data') AS deaths, replace(lower(name), ' ', '-') AS slug
    FROM {_REQUESTS_SQL} LEFT JOIN {sql.LATEST_CASE_TOTALS} USING (abbr)
"""


def rotate_examples(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Select four consecutive example posts for each request's region, from a random offset."""
    data = DataFolder(spark, data_dir)
    totals = region_totals(data["stored_counts"])
    examples = topics_with_examples(totals, data["posts"], ANCHORED_SEARCH)
    return pages.rotate_examples(
        data["page_requests"], _build_page_lookup(data), examples, seed=seed
    )


def live_page_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each streamed request with its region's top subtopic over the preceding minute."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    events = union_requests_and_lines(
        data.stream("page_requests"), data.stream("text_lines")
    )
    return PageTopics(_build_page_lookup(data), output).run(
        events, f"{output}/checkpoint", schedule
    )


LIVE_PAGE_TOPICS_SQL = f"""
    WITH asked AS (
        SELECT request_id, abbr, {sql.period_start("requested_at")} AS cutoff
        FROM {_REQUESTS_SQL} WHERE abbr IS NOT NULL),
    uses AS MATERIALIZED (SELECT abbr, {sql.utc_timestamp("received_at")} AS seen, tag FROM {sql.LINE_TAGS}),
    counts AS (
        SELECT abbr, cutoff, tag, count(*) AS n
        FROM (SELECT DISTINCT abbr, cutoff FROM asked) JOIN uses USING (abbr)
        WHERE seen >= cutoff - INTERVAL 60 SECOND AND seen < cutoff GROUP BY ALL)
    SELECT request_id, abbr, tag AS lead_tag, n
    FROM asked LEFT JOIN (SELECT *, {sql.rank("abbr, cutoff")} FROM counts QUALIFY rank = 2)
        USING (abbr, cutoff)
"""
