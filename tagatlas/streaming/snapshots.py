"""Collection jobs that count tags in a stream of lines and load the counts when the run stops."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import LATE_SECONDS, WINDOW_SECONDS, to_epoch_hour
from tagatlas.jobs.counts import get_region_partitioned_table
from tagatlas.jobs.loading import drain_staging
from tagatlas.operators.stored import WINDOW_KEY
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import latest_window, tumbling_counts
from tagatlas.scratch import materialize_with_metrics
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.table import Table
from tagatlas.sources.schemas import SCHEMAS
from tagatlas.sources.staging import parse_staged_lines
from tagatlas.streaming.job import UpsertJob
from tagatlas.streaming.windows import LineJob, watermarked_counts

_SNAPSHOT_COLUMN_MAPPING = {"tag": "hashtags", "n": "count"}


class RegionSnapshots(LineJob):
    """Maintains a snapshot of each region's latest window that contains tags.

    Snapshots are written to ``staging`` as JSON during the run and loaded into ``counts`` on
    shutdown. Each record has ``hashtags`` and ``count``; the path encodes the region and window.
    A window interrupted by a shutdown resumes from the loaded counts after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        size: int = WINDOW_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(rules)
        self.staging = Table(
            spark,
            f"{output_path}/staging",
            format="json",
            partition_by="abbr",
            subfolder="second",
            sort_by=[F.desc("count"), "hashtags"],
            keep=0,
        )
        self.counts = get_region_partitioned_table(spark, f"{output_path}/counts")
        self.bad_lines = Table(spark, f"{output_path}/bad_lines")
        self._size = size

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_counts_df, metrics = materialize_with_metrics(
            tumbling_counts(batch_df, "received_at", size=self._size),
            regions=F.to_json(F.collect_set("abbr")),
        )
        regions = json.loads(metrics["regions"])
        staged_df = parse_staged_lines(
            self._staged_lines().filter(F.col("abbr").isin(regions))
        )
        existing_df = self.counts.read_partitions(regions).unionByName(
            staged_df.select(*WINDOW_KEY, "n")
        )
        # Take the max, because a staged count already includes the loaded count for its window.
        existing_df = existing_df.groupBy(*WINDOW_KEY).agg(F.max("n").alias("n"))
        start_seconds = F.unix_seconds("window_start").alias("second")
        snapshots_df = latest_window(new_counts_df.unionByName(existing_df)).select(
            "abbr", start_seconds, "tag", "n"
        )
        self.staging.replace_partitions(
            snapshots_df.withColumnsRenamed(_SNAPSHOT_COLUMN_MAPPING), batch_id
        )

    def _staged_lines(self) -> DataFrame:
        window_start = F.timestamp_seconds(F.col("second").cast("long"))
        return (
            self.staging.read_raw_lines()
            .withColumn("window_start", window_start)
            .drop("second")
        )

    def finish(self) -> None:
        drain_staging(self._staged_lines(), self.staging, self.counts, self.bad_lines)

    def result(self) -> DataFrame:
        return self.counts.read().withColumnsRenamed(_SNAPSHOT_COLUMN_MAPPING)


class TimedCollection(UpsertJob):
    """Computes window counts from time-ordered lines and loads them into ``counts`` on shutdown.

    The load overwrites only the partitions of regions that appear in this collection.
    """

    def __init__(
        self,
        spark: SparkSession,
        windows_path: str,
        counts: str,
        size: int = WINDOW_SECONDS,
        lateness: int = LATE_SECONDS,
        rules: TagRules = DEFAULT_RULES,
    ):
        partition_options = {
            "partition_by": "hour",
            "partition_value": to_epoch_hour("window_start"),
        }
        super().__init__(
            Table(spark, windows_path, SCHEMAS["stored_counts"], **partition_options),
            WINDOW_KEY,
        )
        self.counts = get_region_partitioned_table(spark, counts)
        self._size = size
        self._lateness = lateness
        self._rules = rules

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tags_df = explode_tags(stream_df, "value", self._rules)
        return watermarked_counts(
            tags_df, "received_at", self._size, lateness=self._lateness
        )

    def finish(self) -> None:
        self.counts.replace_partitions(self.table.read())

    def result(self) -> DataFrame:
        return self.counts.read()
