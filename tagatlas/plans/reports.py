"""Queries that build and publish the map report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagatlas.jobs.reports import MapInputs, export_features, publish_report
from tagatlas.operators.report import (
    ANCHORED_SEARCH,
    PLAIN_SEARCH,
    ExampleSearch,
    flatten_report,
    build_overview,
    region_topics,
)
from tagatlas.operators.stored import region_totals
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sinks.geojson import ReportDocument
from tagatlas.sources.tables import DataFolder, stream_batch_log
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule, run_chained
from tagatlas.streaming.reports import PostIndex, ReportRefresher, TrendsWithExamples
from tagatlas.streaming.windows import LineCollector, daily_window_log


def _enriched_features_sql(totals_sql: str) -> str:
    return f"""(
        SELECT id, properties.name AS name, topic_list, confirmed_cases, deaths
        FROM map_features LEFT JOIN regions ON region_id = id
        LEFT JOIN (SELECT abbr, list({{'tag': tag, 'n': n}} ORDER BY n DESC, tag)[2:11] topic_list
                   FROM {totals_sql} GROUP BY abbr HAVING count(*) > 1) USING (abbr)
        LEFT JOIN {sql.LATEST_CASE_TOTALS} USING (abbr))"""


def _report_sql(totals_sql: str, examples: str) -> str:
    return f"""
        SELECT id, name,
            array_to_string([t.tag || '=' || t.n FOR t IN topic_list], ' ') AS topics,
            confirmed_cases, deaths, array_to_string(ids, ',') AS tweets_id
        FROM {_enriched_features_sql(totals_sql)}
        LEFT JOIN {examples} ON folded_tag = lower(topic_list[1].tag)"""


def _publish(
    data: DataFolder, output: str | None, search: ExampleSearch, variable: str | None
) -> DataFrame:
    counts_path = data.path("stored_counts")
    posts_path = data.path("posts")
    document = ReportDocument.under(
        data.spark, resolve_output_folder(data.spark, output), variable
    )
    return flatten_report(
        publish_report(MapInputs.of(data), counts_path, posts_path, document, search)
    )


def _anchored_refresher(
    data: DataFolder, document: ReportDocument, output: str, activity: bool = False
) -> ReportRefresher:
    index = PostIndex(
        data.spark, data.path("posts"), f"{output}/examples", ANCHORED_SEARCH
    )
    inputs = MapInputs.of(data)
    return ReportRefresher(
        inputs, index.candidates, document, output, ANCHORED_SEARCH.limit, activity
    )


def _report_without_examples(data: DataFolder) -> DataFrame:
    return MapInputs.of(data).report(
        region_topics(region_totals(data["stored_counts"]))
    )


def region_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    variable: str | None = None,
) -> DataFrame:
    """Enrich each map feature with subtopics, the latest case totals and example posts."""
    return _publish(DataFolder(spark, data_dir), output, PLAIN_SEARCH, variable)


REGION_REPORT_SQL = _report_sql(
    sql.REGION_TOTALS, sql.example_lists(10, anchored=False)
)


def publish_anchored_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    variable: str | None = None,
) -> DataFrame:
    """Overwrite the published report, using example posts that also contain the anchor tag."""
    return _publish(DataFolder(spark, data_dir), output, ANCHORED_SEARCH, variable)


def refresh_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    variable: str | None = None,
) -> DataFrame:
    """Rebuild and publish the anchored report as new counts arrive."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = _anchored_refresher(
        data, ReportDocument.under(spark, output, variable), output
    )
    return flatten_report(
        job.run(data.stream("stored_counts"), f"{output}/refresher", schedule)
    )


ANCHORED_REPORT_SQL = _report_sql(
    sql.REGION_TOTALS, sql.example_lists(20, anchored=True)
)


def live_counts_to_site(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    variable: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Aggregate streaming text lines into the counts log and refresh a single report file from it.

    The collector and refresher share only the counts log. Use ``collect_lines`` and
    ``follow_counts`` to run them separately.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counts_log = daily_window_log(data["stored_counts"], f"{output}/counts")
    report_path = report or ReportDocument.under(spark, output, variable).path
    refresher = _anchored_refresher(
        data, ReportDocument(spark, report_path, variable), output, True
    )
    published_df = run_chained(
        partial(
            LineCollector(counts_log).run,
            data.stream("text_lines"),
            f"{output}/checkpoint",
        ),
        partial(refresher.run, stream_batch_log(counts_log), f"{output}/refresher"),
        schedule,
    )
    return flatten_report(published_df, "total_n", "newest_window")


_COUNTS_WITH_LINES_SQL = f"""(
    SELECT abbr, {sql.utc_timestamp("window_start")} AS window_start, tag, n FROM {sql.VALID_COUNTS}
    UNION ALL SELECT abbr, {sql.period_start("received_at")}, tag, 1 FROM {sql.LINE_TAGS})"""
_SITE_REPORT_SQL = _report_sql(
    f"(SELECT abbr, tag, sum(n)::BIGINT AS n FROM {_COUNTS_WITH_LINES_SQL} GROUP BY ALL)",
    sql.example_lists(20, anchored=True),
)
LIVE_COUNTS_TO_SITE_SQL = f"""
    SELECT * FROM ({_SITE_REPORT_SQL})
    LEFT JOIN (SELECT region_id AS id, sum(n)::BIGINT AS total_n, max(window_start) AS newest_window
               FROM {_COUNTS_WITH_LINES_SQL} JOIN regions USING (abbr) GROUP BY ALL) USING (id)
"""


def feed_to_map_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    variable: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline: ingest raw messages, store counts and publish the report."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    collector = TrendsWithExamples(data["regions"], output)
    document = ReportDocument.under(spark, output, variable)
    refresher = ReportRefresher(
        MapInputs.of(data), collector.examples.read, document, output
    )
    published_df = run_chained(
        partial(collector.run, data.stream("feed_messages"), f"{output}/checkpoint"),
        partial(
            refresher.run, stream_batch_log(collector.counts), f"{output}/refresher"
        ),
        schedule,
    )
    return flatten_report(published_df)


FEED_TO_MAP_REPORT_SQL = _report_sql(
    f"(SELECT abbr, tag, count(*) AS n FROM {sql.ENGLISH_FEED_TAGS} GROUP BY ALL)",
    f"""(SELECT folded_tag, list(post_id ORDER BY last_message DESC)[:10] AS ids
         FROM (SELECT lower(tag) AS folded_tag, post_id, max(message_id) AS last_message
               FROM {sql.tagged(sql.FEED_POSTS)} WHERE post_id IS NOT NULL GROUP BY ALL)
         GROUP BY folded_tag)""",
)


def map_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case totals, severity band and top five subtopics shown for each map feature."""
    return build_overview(_report_without_examples(DataFolder(spark, data_dir)))


MAP_OVERVIEW_SQL = f"""
    SELECT id, name, confirmed_cases, deaths, band,
        ['0–100', '100–500', '500–2000', '2000–5000', '5000–15000', '15000–50000', '50000–100000',
         '100000+'][band + 1] AS band_label,
        array_to_string(list_transform(topic_list[:5], lambda t, i: i || '. ' || t.tag), ' ')
        AS top_five
    FROM (SELECT *, {sql.severity_band("confirmed_cases")} AS band
          FROM {_enriched_features_sql(sql.REGION_TOTALS)})
"""


def feature_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    variable: str = "regionReport",
) -> DataFrame:
    """Export enriched features as GeoJSON lines and as one document in a JavaScript variable."""
    report = _report_without_examples(DataFolder(spark, data_dir))
    return export_features(report, resolve_output_folder(spark, output), variable)
