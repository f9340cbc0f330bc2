"""Streaming jobs that consume the raw feed."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import MINUTE, WINDOW_SECONDS, floor_time
from tagatlas.operators.subscriptions import (
    LANGUAGES,
    Subscription,
    region_index,
    regional_tags,
    apply_subscription,
)
from tagatlas.operators.trends import tumbling_counts
from tagatlas.scratch import cached
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.sources.feed import (
    REJECT_SCHEMA,
    decode_feed,
    select_posts,
    select_rejects,
)
from tagatlas.sources.regions import read_regions
from tagatlas.sources.tables import stream_table
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from tagatlas.streaming.windows import regional_window_log, window_totals


class FeedJob(StreamJob):
    """Decodes each batch once, routing posts to :meth:`store_posts` and the rest to ``rejects``."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.rejects = BatchLog(spark, f"{output_path}/rejects", REJECT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # These jobs use arrival time. Drop unused columns here, because the optimizer does not
        # prune them from a cached batch.
        return decode_feed(stream_df).drop("ts", "limit_notice")

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            self.rejects.append(select_rejects(batch_df), batch_id)
            self.store_posts(select_posts(batch_df), batch_id)

    @abstractmethod
    def store_posts(self, posts_df: DataFrame, batch_id: BatchId) -> None:
        """Write the outputs derived from one batch of posts."""


class RegionTrends(FeedJob):
    """Writes hashtag counts per region and arrival-time window to ``counts``."""

    def __init__(
        self,
        regions: DataFrame,
        output_path: str,
        size: int = WINDOW_SECONDS,
        languages: Sequence[str] = LANGUAGES,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(regions.sparkSession, output_path)
        self.counts = regional_window_log(regions.sparkSession, f"{output_path}/counts")
        self._regions = region_index(regions)
        self._size = size
        self._languages = languages
        self._rules = rules

    def count(self, posts_df: DataFrame) -> DataFrame:
        """Count tags per region and window for one batch of posts."""
        tags_df = regional_tags(posts_df, self._regions, self._languages, self._rules)
        return tumbling_counts(tags_df, "received_at", size=self._size)

    def store_posts(self, posts_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.append(self.count(posts_df), batch_id)

    def result(self) -> DataFrame:
        return window_totals(self.counts)


def run_region_trends(
    spark: SparkSession,
    source_path: str,
    regions: str,
    output_path: str,
    checkpoint_path: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Run :class:`RegionTrends` on the feed at ``source_path`` and return the stored counts."""
    job = RegionTrends(read_regions(spark, regions), output_path)
    return job.run(
        stream_table(spark, source_path, "feed_messages"), checkpoint_path, schedule
    )


class FeedRelay(FeedJob):
    """Writes the text of each post matching a subscription to ``forwarded`` as JSON Lines."""

    def __init__(
        self, spark: SparkSession, output_path: str, subscription: Subscription
    ):
        super().__init__(spark, output_path)
        schema = "message_id BIGINT, text STRING, by_term BOOLEAN, by_box BOOLEAN"
        self.forwarded = BatchLog(
            spark, f"{output_path}/forwarded", schema, format="json"
        )
        self._subscription = subscription

    def store_posts(self, posts_df: DataFrame, batch_id: BatchId) -> None:
        matched_df = apply_subscription(posts_df, self._subscription)
        self.forwarded.append(
            matched_df.select("message_id", "text", "by_term", "by_box"), batch_id
        )

    def result(self) -> DataFrame:
        return self.forwarded.read()


class FeedHealth(StreamJob):
    """Tracks per-minute message counts by type and the number of empty five-second intervals.

    In the ``minutes`` table, ``heard`` is a bitmask of the intervals in which a message arrived.
    """

    _INTERVAL_SECONDS = 5
    _KINDS = ("messages", "posts", "limit_notices", "malformed")

    def __init__(self, spark: SparkSession, output_path: str):
        counter_fields = ", ".join(f"{name} BIGINT" for name in self._KINDS)
        schema = f"minute_start TIMESTAMP, {counter_fields}, heard INT"
        self.minutes = BatchLog(spark, f"{output_path}/minutes", schema)

    def _per_minute(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._KINDS)
        return df.groupBy("minute_start").agg(*sums, F.bit_or("heard").alias("heard"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        second_of_minute = F.pmod(F.unix_seconds("received_at"), F.lit(MINUTE))
        interval_index = (second_of_minute / self._INTERVAL_SECONDS).cast("int")
        return decode_feed(stream_df).select(
            floor_time("received_at", MINUTE).alias("minute_start"),
            F.lit(1).alias("messages"),
            (F.col("status") == "post").cast("int").alias("posts"),
            F.col("limit_notice").cast("int").alias("limit_notices"),
            (F.col("status") == "malformed").cast("int").alias("malformed"),
            F.call_function("shiftleft", F.lit(1), interval_index).alias("heard"),
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.minutes.append(self._per_minute(batch_df), batch_id)

    def result(self) -> DataFrame:
        empty_intervals = MINUTE // self._INTERVAL_SECONDS - F.bit_count("heard")
        minutes_df = self._per_minute(self.minutes.read())
        return minutes_df.withColumn("silent_batches", empty_intervals).drop("heard")
