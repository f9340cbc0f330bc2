"""Jobs on the window counts table. Each commits atomically or leaves the table unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.display import format_csv_line
from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import utc_day
from tagatlas.operators.renames import apply_renames
from tagatlas.operators.stored import (
    daily_rollup,
    region_totals,
    retag,
    upsert_counts,
    filter_valid_counts,
)
from tagatlas.operators.subscriptions import region_index, regional_tags
from tagatlas.operators.trends import sum_counts, tumbling_counts
from tagatlas.scratch import materialize, materialize_with_metrics
from tagatlas.sinks.table import Table
from tagatlas.sources.schemas import SCHEMAS


def get_region_partitioned_table(spark: SparkSession, location: str) -> Table:
    """Return a counts table partitioned so each region can be read or overwritten independently."""
    return Table(spark, location, SCHEMAS["stored_counts"], partition_by="abbr")


class CountsArchive:
    """A counts table partitioned by UTC day, so that a backfill rewrites only the affected days."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{SCHEMAS['stored_counts']}, action STRING, day DATE"
        self._table = Table(spark, location, schema, partition_by="day")

    def read(self) -> DataFrame:
        """Read the archived counts, one row per region, window and tag."""
        return self._table.read().drop("action", "day")

    def start_from(self, initial_counts: DataFrame) -> None:
        """Initialize the archive with historical counts; no-op if it already exists."""
        totals = sum_counts(
            filter_valid_counts(initial_counts), ["abbr", "window_start"]
        )
        metadata_cols = {"action": F.lit("kept"), "day": utc_day("window_start")}
        self._table.create(totals.withColumns(metadata_cols))

    def backfill(
        self, posts: DataFrame, regions: DataFrame, rules: TagRules = DEFAULT_RULES
    ) -> DataFrame:
        """Recompute and upsert the posts' window counts; return all rows with their ``action``."""
        recomputed = tumbling_counts(
            regional_tags(posts, region_index(regions), rules=rules), "ts"
        )
        day = utc_day("window_start")
        updates, metrics = materialize_with_metrics(
            recomputed, days=F.concat_ws(" ", F.collect_set(day.cast("string")))
        )
        days = metrics["days"].split()

        merged = upsert_counts(self._table.read_partitions(days), updates)
        self._table.replace_partitions(merged.withColumn("day", day))
        action = F.when(
            F.col("day").cast("string").isin(days), F.col("action")
        ).otherwise("kept")
        return self._table.read().withColumn("action", action).drop("day")


def rename_tag(
    counts: DataFrame, old_tag: str, new_tag: str, table: Table
) -> DataFrame:
    """Rename one tag and overwrite ``table``; ``counts`` may be read from that same table."""
    table.replace(retag(counts, old_tag, new_tag))
    return table.read()


def replay_renames(counts: DataFrame, rules: DataFrame, table: Table) -> DataFrame:
    """Apply a history of tag renames to the window counts and overwrite ``table``.

    Returns the total per region and final tag, with the number of ``source_tags`` mapped to it.
    """
    renamed = apply_renames(filter_valid_counts(counts), rules)
    table.replace(sum_counts(renamed, ["abbr", "window_start"]))
    return renamed.groupBy("abbr", "tag").agg(
        F.sum("n").alias("n"), F.count_distinct("source_tag").alias("source_tags")
    )


def store_daily_rollup(counts: DataFrame, location: str) -> DataFrame:
    """Roll up window counts into the daily table, overwriting the affected day partitions."""
    table = Table(counts.sparkSession, location, partition_by="day")
    table.replace_partitions(daily_rollup(counts))
    return table.read()


def export_csv_lines(counts: DataFrame, location: str) -> DataFrame:
    """Write each region's ``tag,n`` lines as headerless text, and return the exported rows."""
    line = format_csv_line("tag", "n").alias("line")
    lines = materialize(region_totals(counts).select("abbr", "tag", line))
    table = Table(counts.sparkSession, location, format="text", partition_by="abbr")
    table.replace(lines.select("abbr", F.col("line").alias("value")))
    return lines
