"""Deduplicated archives of feed posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.functions.times import to_epoch_hour
from tagatlas.scratch import cached, materialize_with_metrics
from tagatlas.sinks.layout import BatchId, collect_partition_labels
from tagatlas.sinks.log import BatchLog
from tagatlas.sources.feed import decode_feed, deleted_post_id
from tagatlas.streaming.job import StatefulJob
from tagatlas.streaming.windows import hourly_partitioning

_DELIVERY_SCHEMA = "post_id STRING, message_id BIGINT, received_at TIMESTAMP"


class DeduplicatedArchive(StatefulJob):
    """Deduplicates the feed by post ID and writes each post's earliest delivery to ``posts``.

    The state store holds only delivery metadata per post, not the text. State never expires because
    a redelivery can arrive at any time. If an out-of-order delivery predates the stored one, the
    file containing the stored row is rewritten.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        schema = f"{_DELIVERY_SCHEMA}, text STRING"
        self.posts = BatchLog(
            spark,
            f"{output_path}/posts",
            schema,
            partition_by=hourly_partitioning("received_at"),
        )

    def events(self, decoded_df: DataFrame) -> DataFrame:
        """Return messages as events keyed by ``post_id``; null text marks a delete notice."""
        return decoded_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union each batch's events with the aggregated state of the posts they refer to."""
        events_df = self.events(decode_feed(stream_df)).dropna(subset="post_id")
        delivery = F.when(
            F.col("text").isNotNull(), F.struct("received_at", "message_id")
        )
        events_df = events_df.select("post_id", delivery.alias("delivery"), "text")
        state_df = events_df.groupBy("post_id").agg(
            F.min("delivery").alias("first"),
            F.max("delivery.received_at").alias("last_at"),
            F.count("delivery").alias("deliveries"),
            F.count_if(F.col("delivery").isNull()).alias("notices"),
        )
        return events_df.unionByName(state_df, allowMissingColumns=True)

    def changes(self, batch_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the changed posts and the hour partitions that may contain their stored rows.

        A post changes when it gets a new earliest delivery or its first delete notice.
        ``message_id``, ``received_at`` and ``text`` are null if the earliest delivery is unchanged.
        """
        delivery = F.col("delivery")
        is_event = F.col("deliveries").isNull()
        with cached(batch_df):
            batch_summary = batch_df.filter(is_event).groupBy("post_id")
            batch_summary = batch_summary.agg(
                F.min(F.when(delivery.isNotNull(), F.struct(delivery, "text"))).alias(
                    "best"
                ),
                F.count(delivery).alias("new_deliveries"),
                F.count_if(delivery.isNull()).alias("new_notices"),
            )
            is_earliest = F.col("best.delivery") == F.col("first")
            is_deleted = F.col("notices") > 0
            hour_range = F.sequence(
                to_epoch_hour("first.received_at"), to_epoch_hour("last_at")
            )
            changes_df, metrics = materialize_with_metrics(
                batch_summary.join(batch_df.filter(~is_event), "post_id")
                .filter(
                    is_earliest
                    | (is_deleted & (F.col("notices") == F.col("new_notices")))
                )
                .withColumn("best", F.when(is_earliest, F.col("best")))
                .select(
                    "post_id",
                    "best.delivery.*",
                    "best.text",
                    is_deleted.alias("deleted"),
                    F.when(
                        F.col("deliveries") > F.col("new_deliveries"), hour_range
                    ).alias("hours"),
                ),
                stored=F.count("hours"),
            )
        hours_df = changes_df.select(F.explode("hours")).agg(
            collect_partition_labels(F.col("col"))
        )
        return changes_df.drop("hours"), (
            hours_df.first()[0].split() if metrics["stored"] else []
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.posts.resume(batch_id):
            self.advance_state(batch_df)
            return
        changes_df, hours = self.changes(batch_df)
        stale_files = self.posts.files_holding(changes_df.select("post_id"), hour=hours)
        unchanged_df = self.posts.read_files(stale_files).join(
            changes_df, "post_id", "left_anti"
        )
        self.posts.append(
            unchanged_df.unionByName(changes_df.drop("deleted")), batch_id, stale_files
        )

    def result(self) -> DataFrame:
        return self.posts.read()


def _hourly_totals(posts_df: DataFrame) -> DataFrame:
    tags_df = posts_df.withColumn("tag", F.explode("tags"))
    is_deleted = F.col("deleted")
    return tags_df.groupBy(to_epoch_hour("received_at").alias("hour"), "tag").agg(
        F.count_if(~is_deleted).alias("n"),
        F.count_if(is_deleted).alias("retracted_n"),
        F.max(F.when(~is_deleted, F.struct("message_id", "post_id"))).alias("example"),
    )


class SoftDeleteArchive(DeduplicatedArchive):
    """An archive that applies delete notices as soft deletes and maintains per-tag ``totals``.

    Deleted posts are stored in the ``by_deleted=true`` partition with their tags but no text.
    ``totals`` holds hourly partial aggregates, which are recomputed for any hour that loses a post.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, rules: TagRules = DEFAULT_RULES
    ):
        self.posts = BatchLog(
            spark,
            f"{output_path}/posts",
            f"{_DELIVERY_SCHEMA}, text STRING, tags ARRAY<STRING>, deleted BOOLEAN",
            partition_by={
                "deleted": F.col("deleted"),
                **hourly_partitioning("received_at"),
            },
        )
        self.totals = BatchLog(
            spark,
            f"{output_path}/totals",
            "hour BIGINT, tag STRING, n BIGINT, retracted_n BIGINT, "
            "example STRUCT<message_id: BIGINT, post_id: STRING>",
            partition_by={"hour": F.col("hour")},
        )
        self._rules = rules

    def events(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.withColumn(
            "post_id", F.coalesce("post_id", deleted_post_id())
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.posts.resume(batch_id):
            self.advance_state(batch_df)
            return
        changes_df, hours = self.changes(batch_df)
        # Write the posts last, because a replay must read them as they were before the batch.
        totals_df = _hourly_totals(
            self._changed(self.posts.read(hour=hours), changes_df)
        )
        self.totals.append(totals_df, batch_id, self.totals.files(hour=hours))
        stale_files = self.posts.files_holding(changes_df.select("post_id"), hour=hours)
        self.posts.append(
            self._changed(self.posts.read_files(stale_files), changes_df),
            batch_id,
            stale_files,
        )

    def _changed(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return ``existing_df`` with the upserts and soft deletes in ``changes_df`` applied."""
        is_new = F.col("message_id").isNotNull()
        change_flags_df = changes_df.select("post_id", is_new, "deleted").toDF(
            "post_id", "displaced", "gone"
        )
        new_posts_df = changes_df.filter(is_new).withColumn(
            "tags", tags_of(F.col("text"), self._rules)
        )
        return (
            existing_df.join(change_flags_df, "post_id", "left")
            .filter(~F.col("displaced").eqNullSafe(True))
            .withColumn("deleted", F.coalesce("gone", "deleted"))
            .drop("displaced", "gone")
            .unionByName(new_posts_df)
            .withColumn("text", F.when(~F.col("deleted"), F.col("text")))
        )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy("tag")
            .agg(
                F.sum("n").alias("n"),
                F.sum("retracted_n").alias("retracted_n"),
                F.max("example")["post_id"].alias("example_id"),
            )
        )
