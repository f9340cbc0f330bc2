"""Streaming queries on posts and text lines. Reuse ``output`` to resume from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.functions.times import MINUTE, WINDOW_SECONDS
from tagatlas.operators.stored import daily_activity
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sources.tables import DataFolder
from tagatlas.streaming.closing import BurstAlerts, WindowHistory
from tagatlas.streaming.episodes import TagEpisodes
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule
from tagatlas.streaming.snapshots import RegionSnapshots
from tagatlas.streaming.totals import ExampleIndex, RunningCounts
from tagatlas.streaming.windows import (
    LateCorrectedCounts,
    PostCollector,
    SlidingCounts,
    WindowPreview,
    daily_window_log,
)

_LINE_WINDOWS_SQL = f"""(
    SELECT abbr, {sql.period_start("received_at")} AS window_start, tag, count(*) AS n
    FROM {sql.LINE_TAGS} GROUP BY ALL)"""


def collect_region_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Write each region's latest window as a JSON snapshot and return the final snapshots."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = RegionSnapshots(spark, output)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


COLLECT_REGION_SNAPSHOT_SQL = f"""
    SELECT abbr, window_start, tag AS hashtags, n AS count FROM {_LINE_WINDOWS_SQL}
    QUALIFY window_start = max(window_start) OVER (PARTITION BY abbr)
"""


def append_window_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append every non-empty window's counts, sorted by count, to each region's JSON history."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = WindowHistory(spark, output)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


APPEND_WINDOW_SNAPSHOTS_SQL = f"""
    SELECT abbr, window_start, tag AS hashtags, n AS count, {sql.rank("abbr, window_start")}
    FROM {_LINE_WINDOWS_SQL}
"""


def window_preview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Show the top ten hashtags per window, across all regions, while the stream runs."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = WindowPreview(spark, output)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


WINDOW_PREVIEW_SQL = f"""
    SELECT window_start, {sql.rank("window_start")}, tag, n
    FROM (SELECT window_start, tag, sum(n)::BIGINT AS n FROM {_LINE_WINDOWS_SQL} GROUP BY ALL)
    QUALIFY rank <= 10
"""


def sliding_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    size: int = MINUTE,
    slide: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count hashtags per region in ``size``-second windows sliding every ``slide`` seconds."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = SlidingCounts(spark, output, size, slide)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


SLIDING_COUNTS_SQL = f"""
    SELECT abbr, pane - to_seconds(back) AS window_start,
        pane + to_seconds(60 - back) AS window_end, tag, sum(n)::BIGINT AS n
    FROM (SELECT abbr, window_start AS pane, tag, n, unnest(range(0, 60, 10)) AS back
          FROM {_LINE_WINDOWS_SQL})
    GROUP BY ALL
"""


def late_corrected_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count hashtags by event time, updating stored windows when late posts arrive."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = LateCorrectedCounts(spark, output)
    return job.run(data.stream("posts"), f"{output}/checkpoint", schedule)


LATE_CORRECTED_COUNTS_SQL = f"""
    SELECT {sql.period_start("ts")} AS window_start, tag, count(*) AS n,
        count(*) FILTER (received_at > ts + INTERVAL 10 SECOND) AS late_n
    FROM {sql.tagged("posts")} GROUP BY ALL
"""


def shared_counts_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stream hashtag counts to a plain Parquet table, compact it and return daily activity."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counts = daily_window_log(data["stored_counts"], f"{output}/counts")
    job = PostCollector(data["regions"], counts)
    job.run(data.stream("posts"), f"{output}/checkpoint", schedule)
    counts.merge_files()
    return daily_activity(counts.read())


SHARED_COUNTS_TABLE_SQL = f"""
    SELECT abbr, window_start::DATE AS day, tag, sum(n)::BIGINT AS n,
        count(DISTINCT window_start) AS windows
    FROM (SELECT abbr, {sql.utc_timestamp("window_start")} AS window_start, tag, n FROM {sql.VALID_COUNTS}
          UNION ALL SELECT abbr, {sql.period_start("ts")}, tag, 1
          FROM {sql.tagged(sql.assign_regions(sql.ENGLISH_POSTS))})
    GROUP BY ALL
"""


def running_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running total for each region and hashtag."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = RunningCounts(data["regions"], output)
    return job.run(data.stream("posts"), f"{output}/checkpoint", schedule)


RUNNING_COUNTS_SQL = f"""
    SELECT abbr, tag, count(*) AS total, {sql.utc_timestamp("max(ts)")} AS last_ts
    FROM {sql.tagged(sql.assign_regions(sql.ENGLISH_POSTS))} GROUP BY abbr, tag
"""


def tag_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each hashtag's occurrences into episodes, splitting on gaps over one minute."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = TagEpisodes(spark, output)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


TAG_EPISODES_SQL = f"""
    WITH uses AS (
        SELECT *, seen > lag(seen) OVER (PARTITION BY tag ORDER BY seen) + INTERVAL 60 SECOND paused
        FROM (SELECT tag, abbr, {sql.utc_timestamp("received_at")} AS seen FROM {sql.LINE_TAGS}))
    SELECT tag, min(seen) AS first_at, max(seen) AS last_at, count(*) AS n,
        count(DISTINCT abbr) AS regions
    FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY tag ORDER BY seen) AS episode
          FROM uses)
    GROUP BY tag, episode
"""


def tag_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when a hashtag's rate spikes above its trailing five-minute baseline."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = BurstAlerts(spark, output)
    return job.run(data.stream("posts"), f"{output}/checkpoint", schedule)


TAG_BURST_ALERTS_SQL = f"""
    SELECT *, coalesce(sum(n) OVER recent, 0)::BIGINT AS baseline
    FROM (SELECT tag, {sql.period_start("received_at", 60)} AS minute_start, count(*) AS n
          FROM {sql.tagged("posts")} GROUP BY ALL)
    WINDOW recent AS (PARTITION BY tag ORDER BY minute_start
                      RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY n >= 5 AND 5 * n > 3 * baseline
"""


def live_example_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Index the ten latest posts per hashtag so that example lookups avoid scanning posts."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = ExampleIndex(spark, output)
    return job.run(data.stream("posts"), f"{output}/checkpoint", schedule)


LIVE_EXAMPLE_INDEX_SQL = f"""
    SELECT folded_tag, {sql.rank("folded_tag", "ts DESC, post_id DESC")}, post_id, ts
    FROM (SELECT DISTINCT lower(tag) AS folded_tag, post_id, {sql.utc_timestamp("ts")} AS ts
          FROM {sql.tagged("posts")})
    QUALIFY rank <= 10
"""
