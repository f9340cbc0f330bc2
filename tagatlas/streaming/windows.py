"""Windowed counts that are exact regardless of arrival order.

Counts are additive, so most jobs here aggregate each micro-batch independently and add it to a
table. They keep no executor state, drop no late records and leave no window unemitted on shutdown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import (
    LATE_SECONDS,
    MINUTE,
    WINDOW_SECONDS,
    floor_time,
    to_epoch_hour,
    is_late,
    shift_time,
    utc_day,
)
from tagatlas.operators.stored import filter_valid_counts
from tagatlas.operators.subscriptions import LANGUAGES, region_index, regional_tags
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import (
    REGION_KEY,
    sliding_counts,
    sum_counts,
    top_tags,
    tumbling_counts,
)
from tagatlas.scratch import materialize_with_metrics
from tagatlas.session import shuffle_partitions
from tagatlas.sinks.layout import BatchId, collect_partition_labels
from tagatlas.sinks.log import BatchLog
from tagatlas.sinks.table import Table, merge_by_sum
from tagatlas.sources.schemas import SCHEMAS
from tagatlas.streaming.job import StreamJob

WINDOW_COUNTS_SCHEMA = "window_start TIMESTAMP, tag STRING, n BIGINT"


def hourly_partitioning(time_col: str = "window_start") -> dict[str, Column]:
    """Return an hourly partition spec, so batches can skip listing and reading old partitions."""
    return {"hour": to_epoch_hour(time_col)}


def materialize_with_hours(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and return it with the epoch hours in which its windows start."""
    materialized, metrics = materialize_with_metrics(
        df, hours=collect_partition_labels(to_epoch_hour("window_start"))
    )
    return materialized, metrics["hours"].split()


def regional_window_log(spark: SparkSession, location: str) -> BatchLog:
    """Return a plain Parquet log of additive window counts, partitioned by day and region."""
    partition_cols = {"day": utc_day("window_start"), "abbr": F.col("abbr")}
    return BatchLog(
        spark, location, SCHEMAS["stored_counts"], partition_by=partition_cols
    )


def daily_window_log(historical_counts: DataFrame, location: str) -> BatchLog:
    """Return a window count log partitioned by day, seeded once with valid historical counts."""
    counts = BatchLog(
        historical_counts.sparkSession,
        location,
        SCHEMAS["stored_counts"],
        partition_by={"day": utc_day("window_start")},
        sort_by=["abbr", "window_start"],
    )
    counts.append(filter_valid_counts(historical_counts), BatchId("earlier", 0))
    return counts


def window_totals(counts: BatchLog) -> DataFrame:
    """Aggregate a window count log to one row per region, window and tag."""
    return sum_counts(counts.read(), ["abbr", "window_start"])


def watermarked_counts(
    tags: DataFrame,
    time_col: str,
    size: int = WINDOW_SECONDS,
    slide: int | None = None,
    lateness: int = LATE_SECONDS,
    by: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Count tags per window on a stream, for any sink. State is kept for ``lateness`` seconds.

    Rows behind the watermark may be dropped, so this suits sources that deliver in time order.
    """
    window = F.window(time_col, f"{size} seconds", f"{slide or size} seconds")
    return (
        tags.withWatermark(time_col, f"{lateness} seconds")
        .groupBy(*by, window, "tag")
        .agg(F.count("*").alias("n"))
        .select(*by, F.col("window.start").alias("window_start"), "tag", "n")
    )


class OnTimeTrends(StreamJob):
    """Compute regional tag ``counts`` by event time, routing late-arriving posts to ``late``.

    Lateness is based on each post's event and arrival timestamps rather than a watermark, so the
    result does not depend on where the stream was stopped and restarted.
    """

    def __init__(
        self,
        regions: DataFrame,
        output_path: str,
        lateness: int = LATE_SECONDS,
        languages: Sequence[str] = LANGUAGES,
        rules: TagRules = DEFAULT_RULES,
    ):
        spark = regions.sparkSession
        self.counts = regional_window_log(spark, f"{output_path}/counts")
        self.late = BatchLog(spark, f"{output_path}/late", SCHEMAS["posts"])
        self._regions = region_index(regions)
        self._lateness = lateness
        self._languages = languages
        self._rules = rules

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        arrived_late = is_late(self._lateness)
        self.late.append(batch_df.filter(arrived_late), batch_id)
        tags = regional_tags(
            batch_df.filter(~arrived_late), self._regions, self._languages, self._rules
        )
        self.counts.append(tumbling_counts(tags, "ts"), batch_id)

    def result(self) -> DataFrame:
        return window_totals(self.counts)


class PostCollector(StreamJob):
    """Append regional tag counts for all posts to a log, windowed by event time."""

    def __init__(
        self,
        regions: DataFrame,
        counts: BatchLog,
        languages: Sequence[str] = LANGUAGES,
        rules: TagRules = DEFAULT_RULES,
    ):
        self.counts = counts
        self._regions = region_index(regions)
        self._languages = languages
        self._rules = rules

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        tags = regional_tags(batch_df, self._regions, self._languages, self._rules)
        self.counts.append(tumbling_counts(tags, "ts"), batch_id)

    def result(self) -> DataFrame:
        return window_totals(self.counts)


class LateCorrectedCounts(StreamJob):
    """Maintain event-time ``counts``, updating windows of any age when late posts arrive.

    Each batch is aggregated independently and merged into the affected hourly partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        size: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        schema = f"{WINDOW_COUNTS_SCHEMA}, late_n BIGINT"
        hour = to_epoch_hour("window_start")
        self.counts = Table(
            spark,
            f"{output_path}/counts",
            schema,
            partition_by="hour",
            partition_value=hour,
        )
        self._size = size
        self._rules = rules

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_counts = (
            explode_tags(batch_df, rules=self._rules)
            .groupBy(floor_time("ts", self._size).alias("window_start"), "tag")
            .agg(F.count("*").alias("n"), F.count_if(is_late()).alias("late_n"))
        )
        self.counts.merge(batch_counts, merge_by_sum("n", "late_n"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class LineJob(StreamJob):
    """Base class for jobs that explode text lines into ``abbr, received_at, tag`` rows."""

    def __init__(self, rules: TagRules):
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return explode_tags(
            stream.select("abbr", "received_at", "value"), "value", self._rules
        )


class LineCollector(LineJob):
    """Append regional tag counts from text lines to a log, windowed by arrival time."""

    def __init__(self, counts: BatchLog, rules: TagRules = DEFAULT_RULES):
        super().__init__(rules)
        self.counts = counts

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.append(tumbling_counts(batch_df, "received_at"), batch_id)

    def result(self) -> DataFrame:
        return window_totals(self.counts)


class SlidingCounts(LineJob):
    """Compute regional tag ``counts`` over ``size``-second windows, every ``slide`` seconds."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        size: int = MINUTE,
        slide: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(rules)
        schema = "abbr STRING, window_start TIMESTAMP, window_end TIMESTAMP, tag STRING, n BIGINT"
        self.counts = BatchLog(spark, f"{output_path}/counts", schema)
        self._size = size
        self._slide = slide

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.append(
            sliding_counts(batch_df, "received_at", self._size, self._slide), batch_id
        )

    def result(self) -> DataFrame:
        # Shuffle data compresses well when a tag's adjacent windows are colocated and store their
        # duration instead of their end time. Partitioning by hour still limits skew from hot tags.
        size = F.unix_seconds("window_end") - F.unix_seconds("window_start")
        counts = self.counts.read().withColumns(
            {"hour": to_epoch_hour("window_start"), "size": size}
        )
        # Partial and final aggregation run in the same task, so halve the rows per partition.
        num_partitions = 2 * shuffle_partitions(counts.sparkSession)
        repartitioned = counts.repartition(num_partitions, "abbr", "hour", "tag")
        window_end = shift_time("window_start", F.col("size")).alias("window_end")
        totals = sum_counts(repartitioned, ["abbr", "hour", "window_start", "size"])
        return totals.select("abbr", "window_start", window_end, "tag", "n")


class WindowPreview(LineJob):
    """Rank the top tags per window across all regions and print each batch's latest window."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        limit: int = 10,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(rules)
        self.counts = BatchLog(
            spark,
            f"{output_path}/counts",
            WINDOW_COUNTS_SCHEMA,
            partition_by=hourly_partitioning(),
        )
        self._limit = limit

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        counts, hours = materialize_with_hours(
            tumbling_counts(batch_df, "received_at", by=[])
        )
        if hours:
            self.counts.append(counts, batch_id)
            up_to_latest = (
                F.col("window_start") <= counts.agg(F.max("window_start")).scalar()
            )
            ranked_tags = self._leaders(
                self.counts.read(hour=[max(hours, key=int)]).filter(up_to_latest)
            )
            ranked_tags.orderBy(F.desc("window_start"), "rank").show(self._limit)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_tags(
            sum_counts(counts, ["window_start"]), ["window_start"], self._limit
        )

    def result(self) -> DataFrame:
        return self._leaders(self.counts.read())
