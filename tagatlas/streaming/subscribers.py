"""Streaming hashtag counts per subscription: a relay job and a downstream aggregation job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import WINDOW_SECONDS
from tagatlas.operators.subscriptions import SubscriptionIndex
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import sum_counts, tumbling_counts
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.streaming.feed import FeedJob
from tagatlas.streaming.job import StreamJob
from tagatlas.streaming.windows import WINDOW_COUNTS_SCHEMA

_WINDOW_KEY = ["subscription_id", "window_start"]


class SubscriptionRelay(FeedJob):
    """Append each matched post to ``forwarded`` once, with an array of its ``subscribers``."""

    def __init__(self, subscriptions: DataFrame, output_path: str):
        super().__init__(subscriptions.sparkSession, output_path)
        schema = "message_id BIGINT, received_at TIMESTAMP, text STRING, subscribers ARRAY<BIGINT>"
        self.forwarded = BatchLog(
            subscriptions.sparkSession, f"{output_path}/forwarded", schema
        )
        self._subscriptions = SubscriptionIndex(subscriptions)

    def store_posts(self, posts: DataFrame, batch_id: BatchId) -> None:
        subscribers = self._subscriptions.subscribers(posts, "message_id")
        self.forwarded.append(posts.join(subscribers, "message_id"), batch_id)

    def result(self) -> DataFrame:
        return self.forwarded.read()


class SubscriptionTrends(StreamJob):
    """Aggregate the relay's output into tag ``counts`` per subscription and arrival-time window."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        size: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        schema = f"subscription_id BIGINT, {WINDOW_COUNTS_SCHEMA}"
        self.counts = BatchLog(
            spark, f"{output_path}/counts", schema, sort_by=_WINDOW_KEY
        )
        self._size = size
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return explode_tags(stream, rules=self._rules)

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Pre-aggregate by subscriber list before exploding to one row per subscriber.
        grouped_counts = tumbling_counts(
            batch_df, "received_at", ["subscribers"], self._size
        )
        exploded_counts = grouped_counts.withColumn(
            "subscription_id", F.explode("subscribers")
        )
        self.counts.append(sum_counts(exploded_counts, _WINDOW_KEY), batch_id)

    def result(self) -> DataFrame:
        return sum_counts(self.counts.read(), _WINDOW_KEY)
