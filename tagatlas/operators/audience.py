"""Regional hashtag reach, spread, co-occurrence and sampling over deduplicated posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules
from tagatlas.functions.times import seconds_between
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.operators.subscriptions import region_index
from tagatlas.operators.tags import explode_tags, post_tag_sets
from tagatlas.scratch import materialize


def _explode_regional_tags(
    posts: DataFrame, regions: DataFrame, extra_cols: Sequence[str], rules: TagRules
) -> DataFrame:
    """Return one row per distinct post, region and ``tag``; ``anchored`` flags anchor posts."""
    return (
        post_tag_sets(
            region_index(regions).join(posts), "abbr", *extra_cols, rules=rules
        )
        .withColumn("anchored", F.array_contains("tags", rules.anchor))
        .withColumn("tag", F.explode("tags"))
    )


def rank_anchor_cooccurrences(
    posts: DataFrame,
    regions: DataFrame,
    limit: int = 10,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each region's top tags by co-occurrence count with the anchor (``together``)."""
    pair_count = F.col("together")
    cooccurrences = (
        _explode_regional_tags(posts, regions, [], rules)
        .filter(F.col("tag") != rules.anchor)
        .groupBy("abbr", "tag")
        .agg(F.count_if("anchored").alias("together"), F.count("*").alias("posts"))
        .filter(pair_count > 0)
    )
    return top_n_per_group(
        cooccurrences, ["abbr"], [pair_count.desc(), "tag"], limit
    ).select(
        "abbr",
        "rank",
        "tag",
        pair_count,
        "posts",
        (pair_count / F.col("posts")).alias("share"),
    )


def tag_reach(
    posts: DataFrame,
    regions: DataFrame,
    limit: int = 11,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each region's top tags by distinct authors, with the top author's post count."""
    reach = (
        _explode_regional_tags(posts, regions, ["author_id"], rules)
        .groupBy("abbr", "tag", "author_id")
        .count()
        .groupBy("abbr", "tag")
        .agg(
            F.count("*").alias("authors"),
            F.sum("count").alias("posts"),
            F.max("count").alias("top_author_posts"),
        )
    )
    return top_n_per_group(reach, ["abbr"], [F.desc("authors"), "tag"], limit).select(
        "abbr", "rank", "tag", "authors", "posts", "top_author_posts"
    )


def compute_tag_spread(
    posts: DataFrame,
    regions: DataFrame,
    min_regions: int = 5,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the arrival order and lag per region for tags in at least ``min_regions`` regions."""
    # After aggregation a tag has one row per region, which bounds the window partition size.
    tag_window = Window.partitionBy("tag")
    return (
        _explode_regional_tags(posts, regions, ["ts"], rules)
        .groupBy("tag", "abbr")
        .agg(F.min("ts").alias("first_ts"), F.count("*").alias("posts"))
        .withColumn("regions", F.count("*").over(tag_window))
        .filter(F.col("regions") >= min_regions)
        .select(
            "tag",
            "abbr",
            F.row_number()
            .over(tag_window.orderBy("first_ts", "abbr"))
            .alias("arrival"),
            "first_ts",
            seconds_between(F.min("first_ts").over(tag_window), "first_ts").alias(
                "lag_seconds"
            ),
            "posts",
        )
    )


def sample_anchor_posts(
    posts: DataFrame,
    regions: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
    rules: TagRules = DEFAULT_RULES,
) -> DataFrame:
    """Uniformly sample each region's distinct anchor posts and add the ``candidates`` count.

    The posts with the lowest hashes are selected, so row order and duplicates have no effect.
    """
    tagged = explode_tags(region_index(regions).join(posts), rules=rules)
    anchor_posts = tagged.filter(F.col("tag") == rules.anchor)
    candidates = materialize(anchor_posts.select("abbr", "post_id").distinct())
    sample_hash = F.xxhash64(F.lit(seed), "abbr", "post_id")
    sampled = top_n_per_group(
        candidates, ["abbr"], [sample_hash, "post_id"], sample_size
    ).drop("rank")
    return sampled.join(
        candidates.groupBy("abbr").agg(F.count("*").alias("candidates")), "abbr"
    )
