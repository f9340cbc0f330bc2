"""Jobs that write each window's result once, when the window closes."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    to_epoch_hour,
    expand_epoch_hours,
    shift_time,
)
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.trends import rank_all_tags, sum_counts, tumbling_counts
from tagatlas.scratch import materialize, materialize_with_metrics
from tagatlas.sinks.layout import BatchId, collect_partition_labels
from tagatlas.sinks.log import BatchLog
from tagatlas.sinks.table import Table
from tagatlas.streaming.job import StreamJob
from tagatlas.streaming.windows import (
    WINDOW_COUNTS_SCHEMA,
    hourly_partitioning,
    materialize_with_hours,
)


class WindowFinalizer(StreamJob):
    """Counts tags per arrival-time window and finalizes each window once a later one starts.

    The latest window's counts are kept in the ``open`` table, which survives restarts, and its
    result is computed on demand. Append mode with a watermark would withhold that window and drop
    late data; here late data corrects the stored results. ``lookback`` is the number of seconds of
    earlier windows that a window's result depends on.
    """

    def __init__(
        self,
        results: BatchLog,
        output_path: str,
        by: Sequence[str],
        tags: Column,
        size: int,
        lookback: int = 0,
    ):
        schema = ", ".join([*(f"{name} STRING" for name in by), WINDOW_COUNTS_SCHEMA])
        self.results = results
        self.closed = BatchLog(
            results.spark,
            f"{output_path}/counts",
            schema,
            partition_by=hourly_partitioning(),
        )
        self.open = Table(results.spark, f"{output_path}/open", schema)
        self._by = by
        self._tags = tags
        self._size = size
        self._lookback = lookback

    @abstractmethod
    def evaluate(self, counts_df: DataFrame) -> DataFrame:
        """Compute the result rows from aggregated window counts."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep rows without tags, since they still signal that their window has started.
        return stream_df.select(
            *self._by, "received_at", F.explode_outer(self._tags).alias("tag")
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        start_seconds = F.unix_seconds("window_start")
        new_counts_df = tumbling_counts(batch_df, "received_at", self._by, self._size)
        open_counts_df = self.open.read().withColumn("open_since", start_seconds)
        counts_df, metrics = materialize_with_metrics(
            new_counts_df.unionByName(open_counts_df, allowMissingColumns=True),
            newest=F.max(start_seconds),
            stragglers=F.min(start_seconds) < F.min("open_since"),
            hours=collect_partition_labels(to_epoch_hour("window_start")),
        )
        counts_df = counts_df.drop("open_since")
        is_open = start_seconds == F.lit(metrics["newest"])
        # Write each output before the tables it is derived from, so a replay reads the same inputs.
        if not self.results.resume(batch_id):
            self._log(counts_df.filter(~is_open), metrics, batch_id)
        self.closed.append(counts_df.filter(~is_open).dropna(subset="tag"), batch_id)
        self.open.replace(
            sum_counts(counts_df.filter(is_open), [*self._by, "window_start"]), batch_id
        )

    def result(self) -> DataFrame:
        open_counts_df, hours = materialize_with_hours(self.open.read())
        is_open = (
            F.col("window_start") == open_counts_df.agg(F.max("window_start")).scalar()
        )
        return self.results.read().unionByName(
            self._evaluated(open_counts_df, hours).filter(is_open)
        )

    def _evaluated(self, counts_df: DataFrame, hours: Sequence[str]) -> DataFrame:
        """Compute the results for ``hours`` from ``counts_df`` and previously closed windows."""
        closed_df = self.closed.read(
            hour=expand_epoch_hours(hours, before=self._lookback)
        )
        combined_df = closed_df.unionByName(counts_df.dropna(subset="tag"))
        return self.evaluate(sum_counts(combined_df, [*self._by, "window_start"]))

    def _log(self, closing_df: DataFrame, metrics: dict, batch_id: BatchId) -> None:
        """Write the results that the counts in ``closing_df`` finalize or correct."""
        hours = expand_epoch_hours(metrics["hours"].split(), after=self._lookback)
        offset = F.explode(
            F.sequence(F.lit(0), F.lit(self._lookback), F.lit(self._size))
        )
        affected_windows = measure(
            closing_df.withColumn("ahead", offset)
            .select(
                *self._by,
                shift_time("window_start", F.col("ahead")).alias("window_start"),
            )
            .filter(F.unix_seconds("window_start") < F.lit(metrics["newest"]))
            .distinct()
        )
        join_keys = affected_windows.frame.columns
        hours_to_read = hours if metrics["stragglers"] or self._lookback else []
        results_df = lookup_join(
            self._evaluated(closing_df, hours_to_read),
            affected_windows,
            join_keys,
            "left_semi",
        )
        stale_files = []
        if metrics["stragglers"]:
            existing_df = self.results.read(hour=hours)
            existing_df = materialize(
                lookup_join(existing_df, affected_windows, join_keys, "left_semi")
            )
            results_df = materialize(results_df.select(existing_df.columns))
            stale_df = existing_df.subtract(results_df)
            stale_files = self.results.files_holding(stale_df, hour=hours)
            unchanged_df = (
                self.results.read_files(stale_files)
                .select(existing_df.columns)
                .subtract(stale_df)
            )
            results_df = results_df.subtract(existing_df).union(unchanged_df)
        self.results.append(results_df, batch_id, stale_files)


class WindowHistory(WindowFinalizer):
    """Writes each region's ranked tag counts for every non-empty window to ``history`` as JSON."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        size: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        history = BatchLog(
            spark,
            f"{output_path}/history",
            "abbr STRING, window_start TIMESTAMP, hashtags STRING, count BIGINT, rank INT",
            format="json",
            partition_by={"abbr": F.col("abbr"), **hourly_partitioning()},
            sort_by=["window_start", "rank"],
        )
        super().__init__(
            history, output_path, ["abbr"], tags_of(F.col("value"), rules), size
        )

    def evaluate(self, counts_df: DataFrame) -> DataFrame:
        ranked_df = rank_all_tags(counts_df, ["abbr", "window_start"])
        return ranked_df.withColumnsRenamed({"tag": "hashtags", "n": "count"})


class BurstAlerts(WindowFinalizer):
    """Writes ``alerts`` for tags whose per-minute count spikes above their own baseline.

    A burst is a count that is at least ``min_count`` and exceeds ``factor`` times the tag's mean
    over the preceding ``baseline_minutes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        min_count: int = 5,
        factor: int = 3,
        baseline_minutes: int = 5,
        rules: TagRules = DEFAULT_RULES,
    ):
        schema = "tag STRING, window_start TIMESTAMP, n BIGINT, baseline BIGINT"
        alerts = BatchLog(
            spark, f"{output_path}/alerts", schema, partition_by=hourly_partitioning()
        )
        tags = tags_of(F.col("text"), rules)
        super().__init__(
            alerts, output_path, [], tags, MINUTE, lookback=baseline_minutes * MINUTE
        )
        count = F.col("n")
        self._is_burst = (count >= min_count) & (
            count * baseline_minutes > F.col("baseline") * factor
        )

    def evaluate(self, counts_df: DataFrame) -> DataFrame:
        tag_window = Window.partitionBy("tag").orderBy(F.unix_seconds("window_start"))
        baseline = F.sum("n").over(tag_window.rangeBetween(-self._lookback, -1))
        return counts_df.withColumn("baseline", F.coalesce(baseline, F.lit(0))).filter(
            self._is_burst
        )

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("window_start", "minute_start")
