"""Queries on the raw feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagatlas.jobs.posts import store_decoded
from tagatlas.operators.subscriptions import Subscription, region_box
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sources.feed import POST_COLUMNS
from tagatlas.sources.tables import DataFolder, stream_batch_log
from tagatlas.streaming.archive import DeduplicatedArchive, SoftDeleteArchive
from tagatlas.streaming.feed import FeedHealth, FeedRelay, run_region_trends
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule, run_chained
from tagatlas.streaming.subscribers import SubscriptionRelay, SubscriptionTrends

_STATUS_SQL = r"""
    CASE WHEN NOT regexp_matches(coalesce(payload, ''), '[^ \t\r\n]') THEN 'blank'
         WHEN body IS NULL THEN 'malformed' WHEN text IS NULL THEN 'no_text' ELSE 'post' END"""


def decode_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode raw messages into typed posts and quarantine the rest with a rejection reason."""
    messages = DataFolder(spark, data_dir)["feed_messages"]
    decoded_messages = store_decoded(messages, resolve_output_folder(spark, output))
    return decoded_messages.select("message_id", "status", *POST_COLUMNS)


DECODE_POSTS_SQL = rf"""
    WITH decoded AS (
        SELECT *, {_STATUS_SQL} AS status,
            try_cast(regexp_extract(body ->> 'timestamp_ms', '^\d+$') AS BIGINT) AS millis
        FROM {sql.FEED})
    SELECT message_id, status, post_id,
        coalesce(make_timestamp(if(millis < 253402300800000, millis, NULL) * 1000),
                 {sql.utc_timestamp("received_at")}) AS ts,
        text, lang, lat, lon
    FROM decoded WHERE status = 'post'
    UNION ALL BY NAME SELECT message_id, status FROM decoded WHERE status <> 'post'
"""


def feed_region_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the raw feed and write hashtag counts per region and ten-second window."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    feed_path = data.path("feed_messages")
    regions_path = data.path("regions")
    return run_region_trends(
        spark, feed_path, regions_path, output, f"{output}/checkpoint", schedule
    )


FEED_REGION_TRENDS_SQL = f"""
    SELECT abbr, {sql.period_start("received_at")} AS window_start, tag, count(*) AS n
    FROM {sql.ENGLISH_FEED_TAGS} GROUP BY ALL
"""


def relay_feed_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    abbr: str = "EL",
) -> DataFrame:
    """Forward the text of every message that matches the given region's subscription."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = FeedRelay(spark, output, Subscription(box=region_box(data["regions"], abbr)))
    return job.run(data.stream("feed_messages"), f"{output}/checkpoint", schedule)


RELAY_FEED_TEXT_SQL = f"""
    SELECT * FROM (
        SELECT message_id, text, {sql.HAS_TERM} AS by_term,
            EXISTS (SELECT * FROM regions WHERE abbr = 'EL' AND {sql.IN_BOX}) AS by_box
        FROM {sql.FEED_POSTS} WHERE lang = 'en')
    WHERE by_term OR by_box
"""


def drop_redelivered_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the feed by post ID, regardless of how late duplicates arrive."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = DeduplicatedArchive(spark, output)
    return job.run(data.stream("feed_messages"), f"{output}/checkpoint", schedule)


DROP_REDELIVERED_POSTS_SQL = f"""
    SELECT DISTINCT ON (post_id) post_id, message_id, {sql.utc_timestamp("received_at")} AS received_at, text
    FROM {sql.FEED_POSTS} WHERE post_id IS NOT NULL ORDER BY received_at, message_id
"""


def apply_delete_notices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the feed's delete notices to the post archive, tag totals and examples."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = SoftDeleteArchive(spark, output)
    return job.run(data.stream("feed_messages"), f"{output}/checkpoint", schedule)


APPLY_DELETE_NOTICES_SQL = f"""
    WITH notices AS (
        SELECT DISTINCT {sql.json_string("body", "$.delete.status.id_str")} AS deleted_id
        FROM {sql.FEED} WHERE text IS NULL)
    SELECT tag, count(*) - count(deleted_id) AS n, count(deleted_id) AS retracted_n,
        arg_max(post_id, message_id) FILTER (deleted_id IS NULL) AS example_id
    FROM {sql.tagged(f"({DROP_REDELIVERED_POSTS_SQL})")} LEFT JOIN notices ON deleted_id = post_id
    GROUP BY tag
"""


def live_subscription_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Route feed posts by term or bounding box, then count tags per subscription and window."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    relay_job = SubscriptionRelay(data["subscriptions"], output)
    trends_job = SubscriptionTrends(spark, output)
    return run_chained(
        partial(relay_job.run, data.stream("feed_messages"), f"{output}/checkpoint"),
        partial(
            trends_job.run, stream_batch_log(relay_job.forwarded), f"{output}/windows"
        ),
        schedule,
    )


LIVE_SUBSCRIPTION_TRENDS_SQL = f"""
    WITH received AS (
        SELECT subscription_id, received_at, text
        FROM (SELECT *, list_filter({sql.USED_TERMS}, lambda word: word <> '') AS words
              FROM {sql.FEED_POSTS})
        JOIN {sql.SUBSCRIPTION_BOXES} ON list_contains(langs, lang)
        WHERE list_has_any(words, list_transform(terms, lambda term: lower(term))) OR {sql.IN_BOX})
    SELECT subscription_id, {sql.period_start("received_at")} AS window_start, tag, count(*) AS n
    FROM {sql.tagged("received")} GROUP BY ALL
"""


def feed_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count posts, rate-limit notices, malformed messages and empty batches per minute."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = FeedHealth(spark, output)
    return job.run(data.stream("feed_messages"), f"{output}/checkpoint", schedule)


FEED_HEALTH_SQL = f"""
    SELECT {sql.period_start("received_at", 60)} AS minute_start, count(*) AS messages,
        count(text) AS posts,
        count(*) FILTER (text IS NULL AND json_type(body, '$.limit') = 'OBJECT') AS limit_notices,
        count(*) FILTER ({_STATUS_SQL} = 'malformed') AS malformed,
        (12 - count(DISTINCT {sql.period_start("received_at", 5)}))::INT AS silent_batches
    FROM {sql.FEED} GROUP BY minute_start
"""
