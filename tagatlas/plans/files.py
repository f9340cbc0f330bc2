"""File and socket jobs that take explicit locations instead of a data folder."""

import time

from pyspark.sql import DataFrame, SparkSession

from tagatlas.functions.geometry import BoundingBox
from tagatlas.functions.tags import TRACKED_TERMS, RULE_VARIANTS
from tagatlas.jobs.counts import get_region_partitioned_table
from tagatlas.jobs.loading import with_window_start, load_lines, summarize_load
from tagatlas.jobs.posts import top_tags_in_files
from tagatlas.jobs.reports import MapInputs, publish_report
from tagatlas.operators.report import ANCHORED_SEARCH, PLAIN_SEARCH, flatten_report
from tagatlas.operators.subscriptions import LANGUAGES, Subscription
from tagatlas.scratch import new_scratch_folder, scratch_scope
from tagatlas.sinks.geojson import ReportDocument
from tagatlas.sinks.table import Table
from tagatlas.sources.regions import read_region_csv, read_regions
from tagatlas.sources.staging import read_staging_folders
from tagatlas.sources.tables import stream_batch_log, read_table, stream_table
from tagatlas.sources.text import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    stream_socket_lines,
    stream_folder_lines,
)
from tagatlas.streaming.feed import FeedRelay, run_region_trends
from tagatlas.streaming.job import AVAILABLE_NOW, TIMED, Schedule
from tagatlas.streaming.reports import PostIndex, ReportRefresher
from tagatlas.streaming.snapshots import TimedCollection
from tagatlas.streaming.totals import LineTotals
from tagatlas.streaming.windows import (
    LineCollector,
    OnTimeTrends,
    daily_window_log,
    regional_window_log,
)


def file_top_tags(
    spark: SparkSession, location: str, variant: str = "fused", limit: int = 10
) -> DataFrame:
    """Return the top hashtags in text files using rule variant 'stream', 'fused' or 'unfused'."""
    if variant not in RULE_VARIANTS:
        raise ValueError(
            f"the variant must be one of {', '.join(RULE_VARIANTS)}, not {variant!r}"
        )
    return top_tags_in_files(spark, location, RULE_VARIANTS[variant], limit)


def watch_folder(
    spark: SparkSession, folder: str, output: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Maintain running hashtag counts as text files arrive in a folder."""
    job = LineTotals(spark, output)
    return job.run(stream_folder_lines(spark, folder), f"{output}/checkpoint", schedule)


def collect_from_socket(
    spark: SparkSession,
    abbr: str,
    counts: str,
    host: str = DEFAULT_HOST,
    port: int = DEFAULT_PORT,
    schedule: Schedule = TIMED,
) -> DataFrame:
    """Count one region's tags from a socket for a set duration, then load the counts table.

    Socket sources are not replayable, so each run uses a new checkpoint.
    """
    work_dir = new_scratch_folder(spark, "socket")
    job = TimedCollection(spark, f"{work_dir}/windows", counts)
    return job.run(
        stream_socket_lines(spark, abbr, host, port), f"{work_dir}/checkpoint", schedule
    )


def relay_feed(
    spark: SparkSession,
    source: str,
    output: str,
    terms: tuple[str, ...] = TRACKED_TERMS,
    languages: tuple[str, ...] = LANGUAGES,
    box: str | None = None,
    mode: str = "any",
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Forward feed posts filtered by terms, languages and a 'lat,lon,lat,lon' bounding box."""
    subscription = Subscription(
        terms, languages, BoundingBox.parse(box) if box else None, mode
    )
    job = FeedRelay(spark, output, subscription)
    return job.run(
        stream_table(spark, source, "feed_messages"), f"{output}/checkpoint", schedule
    )


def count_feed(
    spark: SparkSession,
    source: str,
    regions: str,
    output: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count hashtags in a folder of raw feed messages by region and arrival-time window."""
    return run_region_trends(
        spark, source, regions, output, f"{output}/checkpoint", schedule
    )


def count_punctual_posts(
    spark: SparkSession,
    source: str,
    regions: str,
    output: str,
    schedule: Schedule = AVAILABLE_NOW,
    files_per_batch: int = 0,
) -> DataFrame:
    """Aggregate a folder of posts by region and event-time window, quarantining late posts."""
    job = OnTimeTrends(read_regions(spark, regions), output)
    posts = stream_table(spark, source, "posts", files_per_batch)
    return job.run(posts, f"{output}/checkpoint", schedule)


def publish_map(
    spark: SparkSession,
    features: str,
    regions: str,
    counts: str,
    case_reports: str,
    posts: str,
    output: str,
    anchored: bool = False,
    variable: str | None = None,
    times: int = 1,
    pause: float = 5.0,
) -> DataFrame:
    """Publish the report from a map file, region list and any job's counts; times=0 loops forever.

    All inputs are reloaded on each iteration, so this picks up overwrites as well as appends.
    """
    inputs = MapInputs(features, regions, case_reports)
    search = ANCHORED_SEARCH if anchored else PLAIN_SEARCH
    document = ReportDocument.under(spark, output, variable)
    publish_count = 0
    while True:
        with scratch_scope(spark):
            report = publish_report(inputs, counts, posts, document, search)
        publish_count += 1
        if publish_count == times:
            return flatten_report(report)
        time.sleep(pause)


def collect_lines(
    spark: SparkSession,
    source: str,
    earlier: str,
    output: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Add counts from a folder of regional text lines to a table seeded from ``earlier``."""
    counts = daily_window_log(
        read_table(spark, earlier, "stored_counts"), f"{output}/counts"
    )
    lines = stream_table(spark, source, "text_lines")
    return LineCollector(counts).run(lines, f"{output}/checkpoint", schedule)


def follow_counts(
    spark: SparkSession,
    features: str,
    regions: str,
    counts: str,
    case_reports: str,
    posts: str,
    report: str,
    work: str,
    variable: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the anchored report in the file ``report`` as a streaming job writes new counts."""
    job = ReportRefresher(
        MapInputs(features, regions, case_reports),
        PostIndex(spark, posts, f"{work}/examples", ANCHORED_SEARCH).candidates,
        ReportDocument(spark, report, variable),
        work,
        ANCHORED_SEARCH.limit,
        activity=True,
    )
    counts_stream = stream_batch_log(regional_window_log(spark, counts))
    return flatten_report(job.run(counts_stream, f"{work}/refresher", schedule))


def load_staging_folders(
    spark: SparkSession, staging: str, output: str, window: str | None = None
) -> DataFrame:
    """Load JSON counts from per-region staging folders, leaving the source files unchanged."""
    counts = get_region_partitioned_table(spark, f"{output}/counts")
    bad_lines = Table(spark, f"{output}/bad_lines")
    lines = with_window_start(read_staging_folders(spark, staging), counts, window)
    return summarize_load(counts, load_lines(lines, counts, bad_lines))


def check_region_list(spark: SparkSession, location: str) -> DataFrame:
    """Read regions from a headerless CSV file and flag invalid bounding boxes."""
    return read_region_csv(spark, location)
