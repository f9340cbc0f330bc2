"""Approximate queries based on sketches and samples, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import sketches
from tagatlas.operators.audience import sample_anchor_posts
from tagatlas.operators.stored import filter_valid_counts
from tagatlas.operators.subscriptions import filter_by_language
from tagatlas.operators.tags import explode_tags
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sinks.table import Table, merge_by_upsert
from tagatlas.sources.tables import DataFolder
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule
from tagatlas.streaming.totals import HeavyTags


def approx_heavy_tags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Track each region's heavy-hitter hashtags in a stream without keeping state for every tag."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = HeavyTags(spark, output)
    return job.run(data.stream("text_lines"), f"{output}/checkpoint", schedule)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per hashtag."""
    return sketches.estimate_audience(
        explode_tags(DataFolder(spark, data_dir)["posts"])
    )


def approx_weekly_distinct_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct hashtags per region over a rolling week from stored daily sketches."""
    counts = filter_valid_counts(DataFolder(spark, data_dir)["stored_counts"])
    schema = "abbr STRING, day DATE, n BIGINT, sketch BINARY"
    sketch_table = Table(
        spark, resolve_output_folder(spark, output), schema, partition_by="day"
    )
    sketch_table.merge(
        sketches.daily_tag_sketches(counts), merge_by_upsert("abbr", "day")
    )
    return sketches.rolling_distinct_tags(sketch_table.read())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post arrival delays to help choose a watermark threshold."""
    return sketches.arrival_delays(DataFolder(spark, data_dir)["posts"])


def sample_region_examples(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw an unbiased sample of anchor-tagged posts within each region to show as examples."""
    data = DataFolder(spark, data_dir)
    return sample_anchor_posts(
        filter_by_language(data["posts"]), data["regions"], seed=seed
    )
