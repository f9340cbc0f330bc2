"""Running totals and indexes over the full history of a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.operators.cases import get_latest_county_reports, sum_counties
from tagatlas.operators.report import example_candidates, latest_examples
from tagatlas.operators.sketches import report_heavy_tags, update_heavy_tags
from tagatlas.operators.subscriptions import LANGUAGES, region_index, regional_tags
from tagatlas.operators.tags import explode_tags
from tagatlas.operators.trends import count_tags
from tagatlas.scratch import materialize
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.table import Table
from tagatlas.streaming.job import StreamJob, UpsertJob
from tagatlas.streaming.windows import LineJob

_NUM_BUCKETS = 16


def _bucketed_table(
    spark: SparkSession, location: str, schema: str, key_col: str
) -> Table:
    bucket = F.pmod(F.xxhash64(key_col), _NUM_BUCKETS)
    return Table(spark, location, schema, partition_by="bucket", partition_value=bucket)


class RunningCounts(UpsertJob):
    """Maintain running ``totals`` and the latest post timestamp per region and tag."""

    def __init__(
        self,
        regions: DataFrame,
        output_path: str,
        languages: Sequence[str] = LANGUAGES,
        rules: TagRules = DEFAULT_RULES,
    ):
        schema = "abbr STRING, tag STRING, total BIGINT, last_ts TIMESTAMP"
        totals = Table(
            regions.sparkSession, f"{output_path}/totals", schema, partition_by="abbr"
        )
        super().__init__(totals, ["abbr", "tag"])
        self._regions = region_index(regions)
        self._languages = languages
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            regional_tags(stream, self._regions, self._languages, self._rules)
            .groupBy("abbr", "tag")
            .agg(F.count("*").alias("total"), F.max("ts").alias("last_ts"))
        )


class LineTotals(UpsertJob):
    """Maintain running ``totals`` per tag from plain text lines, e.g. from a watched directory."""

    def __init__(
        self, spark: SparkSession, output_path: str, rules: TagRules = DEFAULT_RULES
    ):
        totals = _bucketed_table(
            spark, f"{output_path}/totals", "tag STRING, n BIGINT", "tag"
        )
        super().__init__(totals, ["tag"])
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_tags(explode_tags(stream, "value", self._rules))


class LiveCaseTotals(UpsertJob):
    """Upsert each county's latest report into ``counties``; ``result`` sums them by state."""

    def __init__(self, spark: SparkSession, output_path: str):
        schema = "county_id BIGINT, date DATE, confirmed_cases BIGINT, deaths BIGINT, state STRING"
        super().__init__(
            _bucketed_table(spark, f"{output_path}/counties", schema, "county_id"),
            ["county_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_county_reports(stream)

    def result(self) -> DataFrame:
        return sum_counties(self.table.read())


class ExampleIndex(StreamJob):
    """Maintain the latest distinct posts for each lowercased tag in ``examples``.

    The latest posts overall are a subset of each batch's latest posts, so only those are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        limit: int = 10,
        rules: TagRules = DEFAULT_RULES,
    ):
        schema = "folded_tag STRING, post_id BIGINT, recency TIMESTAMP, rank INT"
        self.examples = _bucketed_table(
            spark, f"{output_path}/examples", schema, "folded_tag"
        )
        self._limit = limit
        self._rules = rules

    def _newest(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_examples(existing.unionByName(updates), self._limit)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return example_candidates(stream, rules=self._rules)

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.examples.merge(
            latest_examples(batch_df, self._limit), self._newest, batch_id
        )

    def result(self) -> DataFrame:
        ts = F.col("recency").alias("ts")
        return self.examples.read().select("folded_tag", "rank", "post_id", ts)


class HeavyTags(LineJob):
    """Track heavy-hitter tags per region in a fixed-size sketch, stored in ``summary``.

    ``share`` is the frequency threshold, as a fraction of the region's tag occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        share: float = 0.01,
        num_counters: int = 400,
        rules: TagRules = DEFAULT_RULES,
    ):
        if num_counters * share <= 1:
            raise ValueError(
                f"a share of {share} needs more than {1 / share:g} counters"
            )
        super().__init__(rules)
        schema = "abbr STRING, tag STRING, weight BIGINT, estimate BIGINT, total BIGINT"
        self.summary = Table(spark, f"{output_path}/summary", schema)
        self._share = share
        self._counters = num_counters

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        counts = materialize(count_tags(batch_df, ["abbr"]))
        self.summary.replace(
            update_heavy_tags(self.summary.read(), counts, self._counters), batch_id
        )

    def result(self) -> DataFrame:
        return report_heavy_tags(self.summary.read(), self._share, self._counters)
