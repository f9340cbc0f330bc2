"""Counting and ranking hashtags. A counts DataFrame has grouping columns, ``tag`` and ``n``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.times import WINDOW_SECONDS, floor_time, shift_time
from tagatlas.operators.joins import lookup_join
from tagatlas.operators.ranking import top_n_per_group, add_row_number

# A region's top tag is assumed to be the tracked subject itself; the next ten are its subtopics.
SKIPPED_RANKS = 1
MAX_SUBTOPICS = 10
REGION_KEY = ("abbr",)

GroupKeys = Sequence[Column | str]


def count_tags(tags: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Count occurrences of each tag. Partial aggregation reduces hot tags before the shuffle."""
    return tags.groupBy(*by, "tag").agg(F.count("*").alias("n"))


def sum_counts(counts: DataFrame, by: GroupKeys = REGION_KEY) -> DataFrame:
    """Sum the counts per group and tag."""
    return counts.groupBy(*by, "tag").agg(F.sum("n").alias("n"))


def tumbling_counts(
    tags: DataFrame,
    time_col: str,
    by: GroupKeys = REGION_KEY,
    size: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count occurrences per half-open, epoch-aligned window of ``size`` seconds."""
    return count_tags(tags, [*by, floor_time(time_col, size).alias("window_start")])


def _next_window_start(epoch_seconds: Column, slide: int) -> Column:
    """Return the smallest multiple of ``slide`` strictly greater than ``epoch_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(slide)) + slide


def sliding_counts(
    tags: DataFrame,
    time_col: str,
    size: int,
    slide: int,
    by: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Count occurrences in sliding windows of ``size`` seconds that start every ``slide`` seconds.

    Occurrences are pre-aggregated into panes shared by the windows, and only those counts are
    shuffled, so even a hot tag has one row per pane. A running sum adds each pane at the first
    window containing it and subtracts it after the last; windows in between are forward-filled.
    """
    if not 0 < slide <= size:
        raise ValueError(
            f"the slide must be from 1 to the size of {size} seconds, not {slide}"
        )
    panes = tumbling_counts(tags, time_col, by, math.gcd(size, slide)).repartition(
        *by, "tag"
    )
    pane_start = F.unix_seconds("window_start")
    n = F.col("n")
    deltas = F.stack(
        F.lit(2),
        _next_window_start(pane_start - size, slide),
        n,
        _next_window_start(pane_start, slide),
        -n,
    )
    window = Window.partitionBy(*by, "tag").orderBy("since")
    running_totals = (
        panes.select(*by, "tag", deltas.alias("since", "n"))
        .withColumns(
            {"n": F.sum(n).over(window), "until": F.lead("since").over(window)}
        )
        .filter((n > 0) & (F.col("since") < F.col("until")))
    )
    window_starts = F.explode(F.sequence("since", F.col("until") - slide, F.lit(slide)))
    return running_totals.withColumn("start", window_starts).select(
        *by,
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"),
        "tag",
        "n",
    )


def tag_rank_order() -> list[Column]:
    """Return the ranking sort order: count descending, then tag in code point order."""
    return [F.desc("n"), F.asc("tag")]


def top_tags(
    counts: DataFrame,
    by: Sequence[str] = REGION_KEY,
    limit: int = SKIPPED_RANKS + MAX_SUBTOPICS,
) -> DataFrame:
    """Return the most frequent tags in each group, with their ``rank``."""
    return top_n_per_group(counts, by, tag_rank_order(), limit).select(
        *by, "rank", "tag", "n"
    )


def subtopics(
    counts: DataFrame,
    by: Sequence[str] = REGION_KEY,
    offset: int = SKIPPED_RANKS,
    limit: int = MAX_SUBTOPICS,
) -> DataFrame:
    """Return the top ``limit`` tags in each group after skipping the first ``offset`` ranks."""
    return top_tags(counts, by, offset + limit).filter(F.col("rank") > offset)


def lead_topics(counts: DataFrame, by: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return each group's top subtopic as ``lead_tag`` and ``lead_n``."""
    top_subtopics = subtopics(counts, by, limit=1)
    return top_subtopics.select(
        *by, F.col("tag").alias("lead_tag"), F.col("n").alias("lead_n")
    )


def with_roles(ranked: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_id`` (null for unknown regions) and the report ``role`` to ranked tags."""
    rank = F.col("rank")
    role = (
        F.when(rank <= SKIPPED_RANKS, "skipped")
        .when(rank == SKIPPED_RANKS + 1, "lead")
        .otherwise("subtopic")
    )
    return ranked.join(regions.select("abbr", "region_id"), "abbr", "left").select(
        "abbr", "rank", "region_id", "tag", "n", role.alias("role")
    )


def rank_all_tags(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each tag's ``rank`` within its group. Scales to arbitrarily large groups."""
    ranked = add_row_number(counts, by, tag_rank_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def sort_counts(counts: DataFrame) -> DataFrame:
    """Sort all tags by ascending count and add their row number as ``position``."""
    numbered = add_row_number(counts, [], ["n", "tag"], "position")
    return numbered.select("position", "n", "tag").orderBy("position")


def overall_top(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the global top ``limit`` rows by count. Here ties are broken by descending tag."""
    top_counts = counts.orderBy(F.desc("n"), F.desc("tag")).limit(limit)
    sorted_entries = F.sort_array(F.collect_list(F.struct("n", "tag")), asc=False)
    indexed = top_counts.select(F.posexplode(sorted_entries).alias("index", "entry"))
    return indexed.select((F.col("index") + 1).alias("rank"), "entry.tag", "entry.n")


def latest_window(counts: DataFrame, by: Sequence[str] = REGION_KEY) -> DataFrame:
    """Sum the tag counts in each group's latest window."""
    window_keys = [*by, "window_start"]
    latest = counts.groupBy(*by).agg(F.max("window_start").alias("window_start"))
    return sum_counts(
        lookup_join(counts, latest, window_keys, "left_semi"), window_keys
    )


def rising_tags(
    tags: DataFrame,
    time_col: str,
    period: int,
    by: Sequence[str] = REGION_KEY,
    limit: int = 5,
) -> DataFrame:
    """Return the tags with the largest period-over-period count increase per group and period."""
    counts = count_tags(tags, [*by, floor_time(time_col, period).alias("period_start")])
    window = Window.partitionBy(*by, "tag").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(window) == shift_time(
        "period_start", -period
    )
    previous_n = F.when(is_consecutive, F.lag("n").over(window)).otherwise(0)
    delta = F.col("n") - F.col("previous_n")
    increases = counts.withColumn("previous_n", previous_n).filter(delta > 0)
    group_keys = [*by, "period_start"]
    ranked = top_n_per_group(increases, group_keys, [delta.desc(), "tag"], limit)
    return ranked.select(*group_keys, "rank", "tag", "n", "previous_n")
