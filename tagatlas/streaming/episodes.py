"""Sessionization of hashtag occurrences into episodes of continuous use."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import sum_if
from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import MINUTE, floor_time, shift_time
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.streaming.windows import LineJob


class TagEpisodes(LineJob):
    """Sessionizes each tag into episodes separated by more than ``gap_seconds`` of inactivity.

    A session window would cause skew by sending all occurrences of a hot tag to one task.
    Occurrences in the same ``gap_seconds`` time bucket always share an episode, so each bucket is
    pre-aggregated into an interval and only the intervals are merged. A late event that bridges two
    episodes merges them in the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        gap_seconds: int = MINUTE,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(rules)
        schema = "tag STRING, first_at TIMESTAMP, last_at TIMESTAMP, n BIGINT, abbrs ARRAY<STRING>"
        self.stretches = BatchLog(spark, f"{output_path}/stretches", schema)
        self._gap = gap_seconds

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        tag_window = Window.partitionBy("tag").orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            tag_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_episode = F.col("first_at") > shift_time(max_previous_end, self._gap)
        return (
            intervals_df.withColumn("after_pause", is_new_episode)
            .withColumn("episode", F.count_if("after_pause").over(tag_window))
            .select("*", F.posexplode("abbrs").alias("index", "abbr"))
            .groupBy("tag", "episode")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                sum_if(F.col("index") == 0, F.col("n")).alias("n"),
                F.collect_set("abbr").alias("abbrs"),
            )
            .drop("episode")
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        intervals_df = batch_df.groupBy(
            "tag", floor_time("received_at", self._gap).alias("period")
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n"),
            F.collect_set("abbr").alias("abbrs"),
        )
        self.stretches.append(intervals_df, batch_id)

    def result(self) -> DataFrame:
        region_count = F.size("abbrs").cast("long")
        return (
            self._join_up(self.stretches.read())
            .withColumn("regions", region_count)
            .drop("abbrs")
        )
