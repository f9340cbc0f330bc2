"""Enrich a stream of page requests with lead topics from a stream of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    floor_time,
    to_epoch_hour,
    expand_epoch_hours,
    shift_time,
)
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import lead_topics, sum_counts, tumbling_counts
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.sinks.table import Table, merge_by_upsert
from tagatlas.sources.schemas import SCHEMAS
from tagatlas.streaming.job import StreamJob
from tagatlas.streaming.windows import hourly_partitioning, materialize_with_hours

_WINDOW_KEY = ["abbr", "window_start"]


def union_requests_and_lines(requests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union both streams into the input for :class:`PageTopics`, so they share one checkpoint."""
    return requests_df.select("request_id", "requested_at", "name").unionByName(
        lines_df.select("abbr", "received_at", "value"), allowMissingColumns=True
    )


class PageTopics(StreamJob):
    """Writes the lead topic for each request to ``answers``.

    The topic is computed over the ``lookback`` seconds before the request's window.

    A stream-stream join would pair every request with every recent line of a busy region. Instead,
    lines are pre-aggregated into window counts, and the topic is computed once per region and
    window. Late-arriving lines correct the answers that were already written.
    """

    def __init__(
        self,
        directory_df: DataFrame,
        output_path: str,
        lookback: int = MINUTE,
        size: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        spark = directory_df.sparkSession
        self.counts = BatchLog(
            spark,
            f"{output_path}/counts",
            SCHEMAS["stored_counts"],
            partition_by=hourly_partitioning(),
        )
        self.answers = Table(
            spark,
            f"{output_path}/answers",
            "abbr STRING, window_start TIMESTAMP, request_id BIGINT, lead_tag STRING, n BIGINT",
            partition_by="hour",
            partition_value=to_epoch_hour("window_start"),
        )
        self._regions = measure(directory_df.select("name", "abbr").dropna())
        self._lookback = lookback
        self._size = size
        self._rules = rules

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        tags_df = explode_tags(
            batch_df.select("abbr", "received_at", "value"), "value", self._rules
        )
        new_counts_df, hours = materialize_with_hours(
            tumbling_counts(tags_df, "received_at", size=self._size)
        )
        self.counts.append(new_counts_df, batch_id)

        requests_df = lookup_join(
            batch_df.select("request_id", "requested_at", "name"), self._regions, "name"
        )
        window_start = floor_time("requested_at", self._size).alias("window_start")
        pending_df = requests_df.select("abbr", window_start, "request_id")
        if hours and self.answers.version:
            pending_df = pending_df.unionByName(self._outdated_by(new_counts_df, hours))
        self._answer(pending_df, batch_id)

    def _to_later_windows(self, counts_df: DataFrame) -> DataFrame:
        """Explode each row into every later window whose lookback period includes it."""
        offsets = F.sequence(
            F.lit(self._size), F.lit(self._lookback), F.lit(self._size)
        )
        shifted_start = shift_time("window_start", F.col("ahead"))
        return counts_df.withColumn("ahead", F.explode(offsets)).withColumn(
            "window_start", shifted_start
        )

    def _outdated_by(self, new_counts_df: DataFrame, hours: list[str]) -> DataFrame:
        affected_windows_df = (
            self._to_later_windows(new_counts_df).select(*_WINDOW_KEY).distinct()
        )
        answers_df = self.answers.read_partitions(
            expand_epoch_hours(hours, after=self._lookback)
        )
        return lookup_join(
            answers_df, affected_windows_df, _WINDOW_KEY, "left_semi"
        ).select(*_WINDOW_KEY, "request_id")

    def _answer(self, requests_df: DataFrame, batch_id: BatchId) -> None:
        requests_df, hours = materialize_with_hours(requests_df)
        if hours:
            recent_counts_df = self.counts.read(
                hour=expand_epoch_hours(hours, before=self._lookback)
            )
            windows_df = requests_df.select(*_WINDOW_KEY).distinct()
            matched_df = lookup_join(
                self._to_later_windows(recent_counts_df),
                windows_df,
                _WINDOW_KEY,
                "left_semi",
            )
            topics_df = lead_topics(
                sum_counts(matched_df, _WINDOW_KEY), _WINDOW_KEY
            ).withColumnRenamed("lead_n", "n")
            answers_df = lookup_join(requests_df, topics_df, _WINDOW_KEY, "left")
            self.answers.merge(answers_df, merge_by_upsert("request_id"), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read().select("request_id", "abbr", "lead_tag", "n")
