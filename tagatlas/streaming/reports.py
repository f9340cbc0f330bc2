"""Jobs that publish a complete map report after every micro-batch of new counts."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.files import uris_to_paths
from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.jobs.reports import MapInputs
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.report import (
    PLAIN_SEARCH,
    ExampleSearch,
    example_candidates,
    latest_examples,
    region_topics,
    with_examples,
)
from tagatlas.operators.stored import filter_valid_counts
from tagatlas.operators.trends import SKIPPED_RANKS, MAX_SUBTOPICS, tag_rank_order
from tagatlas.sinks.geojson import ReportDocument
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.sinks.table import Table
from tagatlas.sources.tables import read_table
from tagatlas.streaming.feed import RegionTrends
from tagatlas.streaming.job import StatefulJob


class PostIndex:
    """An index of the latest posts per tag, kept in sync with an externally updated posts table.

    New files are indexed incrementally. A modified or deleted file triggers a full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        posts: str,
        index_path: str,
        search: ExampleSearch = PLAIN_SEARCH,
        rules: TagRules = DEFAULT_RULES,
    ):
        self._index = Table(spark, index_path, sort_by=["folded_tag"])
        self._posts = posts
        self._search = search
        self._rules = rules

    def candidates(self) -> DataFrame:
        """Refresh the index if the posts have changed, and return the example candidates."""
        posts_df = read_table(self._index.spark, self._posts, "posts")
        files = self._files(posts_df)
        indexed_fingerprint = self._index.note
        if indexed_fingerprint != (current_fingerprint := self._describe(files)):
            high_water_mark = int(indexed_fingerprint.partition(" ")[0] or 0)
            if indexed_fingerprint == self._describe(
                [file for file in files if file[0] <= high_water_mark]
            ):
                modified_at = F.col("_metadata.file_modification_time")
                new_posts_df = posts_df.filter(
                    modified_at > F.timestamp_millis(F.lit(high_water_mark))
                )
                self._index.append(self._newest(new_posts_df), note=current_fingerprint)
            else:
                self._index.replace(self._newest(posts_df), note=current_fingerprint)
        return self._index.read()

    def _newest(self, posts: DataFrame) -> DataFrame:
        candidates_df = example_candidates(
            posts, anchored=self._search.anchored, rules=self._rules
        )
        return latest_examples(candidates_df, self._search.limit)

    @staticmethod
    def _files(posts: DataFrame) -> list[tuple[int, int, str]]:
        """List each input file's modification time, size and path without reading its contents."""
        files_df = posts.sparkSession.read.format("binaryFile").load(
            uris_to_paths(posts.inputFiles())
        )
        metadata_df = files_df.select(
            F.unix_millis("modificationTime"), "length", "path"
        )
        return sorted(map(tuple, metadata_df.collect()))

    @staticmethod
    def _describe(files: list[tuple[int, int, str]]) -> str:
        """Return a fingerprint: the latest modification time and a hash of the file listing."""
        return f"{files[-1][0] if files else 0} {hashlib.sha256(repr(files).encode()).hexdigest()}"


class ReportRefresher(StatefulJob):
    """Publishes the report after each batch of a stream of window counts.

    Totals are kept in the state store and increase monotonically, so only a region's previous
    ``leaders`` and the tags updated by the batch need to be ranked. Each refresh uses the current
    map, cases and example candidates (from ``load_candidates``). With ``activity``, every region
    also includes its ``total_n`` and ``newest_window``.
    """

    def __init__(
        self,
        inputs: MapInputs,
        load_candidates: Callable[[], DataFrame],
        document: ReportDocument,
        output_path: str,
        examples: int = PLAIN_SEARCH.limit,
        activity: bool = False,
    ):
        schema = "abbr STRING, tag STRING, n BIGINT, newest_window TIMESTAMP, rank INT"
        self.leaders = Table(document.spark, f"{output_path}/leaders", schema)
        self.document = document
        self._inputs = inputs
        self._candidates = load_candidates
        self._examples = examples
        self._activity = activity
        self._has_published = False

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # A null tag marks the rollup row across all of a region's tags.
        tag = F.explode(F.array("tag", F.lit(None)))
        grouped = (
            filter_valid_counts(stream_df).withColumn("tag", tag).groupBy("abbr", "tag")
        )
        return grouped.agg(
            F.sum("n").alias("n"), F.max("window_start").alias("newest_window")
        )

    def begin(self) -> None:
        self._has_published = False

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.leaders.holds(batch_id):
            self.advance_state(batch_df)
        grouped = batch_df.unionByName(self.leaders.read().drop("rank")).groupBy(
            "abbr", "tag"
        )
        totals_df = grouped.agg(
            *(F.max(name).alias(name) for name in ("n", "newest_window"))
        )
        group_keys = ["abbr", F.col("tag").isNull()]
        limit = SKIPPED_RANKS + MAX_SUBTOPICS
        self.leaders.replace(
            top_n_per_group(totals_df, group_keys, tag_rank_order(), limit), batch_id
        )
        self.document.publish(self.report())
        self._has_published = True

    def finish(self) -> None:
        if not self._has_published:
            self.document.publish(self.report())

    def report(self) -> DataFrame:
        """Build the report from the current top-ranked tags."""
        leaders_df = self.leaders.read()
        topics_df = region_topics(leaders_df.dropna(subset="tag"))
        topics_df = with_examples(topics_df, self._candidates(), self._examples)
        if self._activity:
            region_totals_df = leaders_df.filter(
                F.col("tag").isNull()
            ).withColumnRenamed("n", "total_n")
            topics_df = region_totals_df.select(
                "abbr", "total_n", "newest_window"
            ).join(topics_df, "abbr", "left")
        return self._inputs.report(topics_df)

    def result(self) -> DataFrame:
        return self.document.read()


class TrendsWithExamples(RegionTrends):
    """Writes the feed's ``counts``, plus each batch's latest deliveries per tag to ``examples``."""

    def __init__(
        self,
        regions: DataFrame,
        output_path: str,
        search: ExampleSearch = PLAIN_SEARCH,
        rules: TagRules = DEFAULT_RULES,
    ):
        super().__init__(regions, output_path, rules=rules)
        schema = "folded_tag STRING, post_id STRING, recency BIGINT"
        self.examples = BatchLog(
            regions.sparkSession, f"{output_path}/examples", schema
        )
        self._search = search

    def store_posts(self, posts: DataFrame, batch_id: BatchId) -> None:
        posts_with_id_df = posts.dropna(subset="post_id")
        candidates_df = example_candidates(
            posts_with_id_df, "message_id", self._search.anchored, self._rules
        )
        # Write the examples first, because new counts trigger a report refresh that reads them.
        self.examples.append(
            latest_examples(candidates_df, self._search.limit), batch_id
        )
        super().store_posts(posts, batch_id)
