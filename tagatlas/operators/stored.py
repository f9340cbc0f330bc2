"""Queries and maintenance for stored window counts: ``abbr, window_start, tag, n``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.common import sum_if
from tagatlas.functions.times import utc_day
from tagatlas.operators.trends import sum_counts
from tagatlas.session import shuffle_partitions

WINDOW_KEY = ("abbr", "window_start", "tag")


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep the rows with a non-null tag and a positive count."""
    return counts.filter(F.col("tag").isNotNull() & (F.col("n") > 0))


def region_totals(counts: DataFrame) -> DataFrame:
    """Sum the counts per region and tag across all stored windows."""
    return sum_counts(filter_valid_counts(counts))


def tag_activity(counts: DataFrame) -> DataFrame:
    """Return each tag's total count, number of active windows and latest window."""
    return (
        filter_valid_counts(counts)
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n"),
            F.count_distinct("window_start").alias("windows"),
            F.max("window_start").alias("last_window"),
        )
    )


def daily_activity(counts: DataFrame) -> DataFrame:
    """Return the total count and number of windows per region, UTC day and tag."""
    window_counts = sum_counts(counts, ["abbr", "window_start"])
    by_day = window_counts.groupBy("abbr", utc_day("window_start").alias("day"), "tag")
    return by_day.agg(F.sum("n").alias("n"), F.count("*").alias("windows"))


def retag(counts: DataFrame, old_tag: str, new_tag: str) -> DataFrame:
    """Rename a tag by exact match and merge rows by key; ``renamed_n`` is the old tag's count."""
    is_renamed = F.col("tag") == old_tag
    tag = F.when(is_renamed, new_tag).otherwise(F.col("tag")).alias("tag")
    return (
        filter_valid_counts(counts)
        .groupBy("abbr", "window_start", tag)
        .agg(F.sum("n").alias("n"), sum_if(is_renamed, F.col("n")).alias("renamed_n"))
    )


def upsert_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing counts, recording the ``action`` taken for each key."""
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        filter_valid_counts(existing)
        .withColumnRenamed("n", "old")
        .unionByName(updates.withColumnRenamed("n", "new"), allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(F.sum(old).alias("old"), F.sum(new).alias("new"))
        .select(*WINDOW_KEY, F.coalesce(new, old).alias("n"), action.alias("action"))
    )


def daily_rollup(counts: DataFrame) -> DataFrame:
    """Compute daily totals, active windows and window peaks per tag at region and country level.

    Both levels are computed in the same (day, tag) partition. Rows are pre-aggregated before the
    repartition, so even a hot tag contributes at most one row per region and window of that day.
    """
    regional = sum_counts(filter_valid_counts(counts), ["abbr", "window_start"])
    # These tasks both sort and aggregate, so fix the partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(counts.sparkSession)
    by_day = regional.withColumn("day", utc_day("window_start")).repartition(
        num_partitions, "day", "tag"
    )

    # Attach the country total to the first region of each window so that it is counted once.
    window = Window.partitionBy("day", "tag", "window_start")
    is_first_region = F.col("abbr").eqNullSafe(F.min("abbr").over(window))
    region_row = F.lit("region"), F.coalesce("abbr", F.lit("*")), "n"
    country_row = F.lit("country"), F.lit("*"), "country_n"
    per_window = (
        by_day.withColumn("country_n", F.when(is_first_region, F.sum("n").over(window)))
        .select(
            "day",
            "tag",
            F.stack(F.lit(2), *region_row, *country_row).alias("level", "abbr", "n"),
        )
        .filter(F.col("n").isNotNull())
    )
    return per_window.groupBy("level", "abbr", "day", "tag").agg(
        F.sum("n").alias("n"), F.count("*").alias("windows"), F.max("n").alias("peak")
    )
