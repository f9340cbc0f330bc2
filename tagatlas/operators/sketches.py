"""Approximate aggregations using bounded-size sketches, mergeable across tasks, days and batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.times import (
    MINUTE,
    floor_time,
    is_late,
    seconds_between,
    utc_day,
)
from tagatlas.operators.ranking import top_n_per_group

# 2^14 entries give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_BITS = 14


def estimate_audience(tags: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return each tag's exact count and approximate number of distinct ``authors``.

    A theta sketch keeps the lowest hashes, so it depends only on the set of authors, and it is
    exact for the long tail of low-cardinality tags.
    """
    approx_authors = F.theta_sketch_estimate(F.theta_sketch_agg("author_id", bits))
    return tags.groupBy("tag").agg(
        F.count("*").alias("n"), approx_authors.alias("authors")
    )


def daily_tag_sketches(counts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return the total count and a HyperLogLog ``sketch`` of tags for each region and day."""
    return counts.groupBy("abbr", utc_day("window_start").alias("day")).agg(
        F.sum("n").alias("n"), F.hll_sketch_agg(F.xxhash64("tag"), bits).alias("sketch")
    )


def rolling_distinct_tags(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct tags per day and over the trailing ``days`` days from daily sketches."""
    rolling_window = (
        Window.partitionBy("abbr").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "abbr",
        "day",
        "n",
        F.hll_sketch_estimate("sketch").alias("tags_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "tags_week"
        ),
    )


def arrival_delays(
    posts: DataFrame, period: int = 5 * MINUTE, accuracy: int = 10_000
) -> DataFrame:
    """Return late post counts and delay quantiles (rank error <= 1/accuracy) per arrival period."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = seconds_between("ts", "received_at")
    period_stats = posts.groupBy(
        floor_time("received_at", period).alias("period_start")
    ).agg(
        F.count("*").alias("posts"),
        F.count_if(is_late()).alias("late_posts"),
        F.percentile_approx(delay, list(percentiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(percentiles)
    }
    return period_stats.withColumns(quantile_columns).drop("quantiles")


def update_heavy_tags(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge new counts into a Misra-Gries summary of at most ``num_counters`` rows per region.

    The schema is ``abbr, tag, weight, estimate, total``. The top tags by weight are kept, and the
    weight at rank ``num_counters`` is subtracted from each, as in the mergeable summaries of
    Agarwal et al. (2012). ``estimate`` is a tag's count since it last entered the summary, and
    undercounts by at most ``total / num_counters``.
    """
    new_counts = counts.select(
        "abbr", "tag", F.col("n").alias("weight"), F.col("n").alias("estimate")
    )
    merged = (
        summary.drop("total")
        .unionByName(new_counts)
        .groupBy("abbr", "tag")
        .agg(F.sum("weight").alias("weight"), F.sum("estimate").alias("estimate"))
    )
    totals = (
        summary.groupBy("abbr")
        .agg(F.max("total").alias("n"))
        .unionByName(counts.select("abbr", "n"))
        .groupBy("abbr")
        .agg(F.sum("n").alias("total"))
    )
    cutoff_weight = F.when(F.col("rank") == num_counters, F.col("weight")).otherwise(0)
    return (
        top_n_per_group(merged, ["abbr"], [F.desc("weight"), "tag"], num_counters)
        .withColumn(
            "weight",
            F.col("weight") - F.max(cutoff_weight).over(Window.partitionBy("abbr")),
        )
        .join(totals, "abbr")
        .select(summary.columns)
    )


def report_heavy_tags(
    summary: DataFrame, min_share: float, num_counters: int
) -> DataFrame:
    """Return tags that may reach ``min_share`` of their region's total, with no false negatives."""
    threshold = F.col("total") * (min_share - 1 / num_counters)
    return summary.filter(F.col("estimate") >= threshold).drop("weight")
